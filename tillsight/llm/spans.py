"""Column expressions for arrays of spans, where each span is a byte range [``start``, ``stop``) in a text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    coalesce,
    collect_set,
    get,
    length,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from tillsight.llm.frames import let


def collect_merged_spans() -> Column:
    """Aggregate ``start`` and ``stop`` rows into a sorted array of spans, merging overlapping and adjacent ones.

    With starts and stops sorted independently, a gap occurs exactly where a stop is less than the next start.
    """

    def merge_spans(starts: Column, stops: Column) -> Column:
        new_starts = F.filter(
            starts, lambda start, i: coalesce(get(stops, i - 1) < start, lit(True))
        )
        new_stops = F.filter(
            stops, lambda stop, i: coalesce(stop < get(starts, i + 1), lit(True))
        )
        return zip_with(
            new_starts,
            new_stops,
            lambda start, stop: struct(start.alias("start"), stop.alias("stop")),
        )

    all_starts, all_stops = (
        sort_array(collect_set(struct("start", "stop"))[name])
        for name in ("start", "stop")
    )
    return let(
        all_starts,
        lambda starts: let(all_stops, lambda stops: merge_spans(starts, stops)),
    )


def attach_span_content(content: Column, spans: Column) -> Column:
    """Add a ``content`` field to each span, holding the bytes it covers."""

    def add_content(data: Column, span: Column) -> Column:
        return span.withField(
            "content", substring(data, span["start"] + 1, span["stop"] - span["start"])
        )

    return let(
        content.cast("binary"),
        lambda data: transform(spans, lambda span: add_content(data, span)),
    )


def remove_spans(content: Column, spans: Column) -> Column:
    """Return the bytes of ``content`` outside ``spans``, which must be sorted and non-overlapping."""

    def concat_gaps(data: Column) -> Column:
        starts = array_prepend(spans["stop"], 0)
        stops = array_append(spans["start"], length(data))
        gaps = zip_with(
            starts, stops, lambda start, stop: substring(data, start + 1, stop - start)
        )
        return array_join(gaps.cast("array<string>"), "").cast("binary")

    return let(content.cast("binary"), concat_gaps)
