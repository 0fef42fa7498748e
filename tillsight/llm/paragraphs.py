"""Detect paragraphs in texts, including those embedded in a line or wrapped over several lines.

Every long line is a paragraph. So is every repeated passage, regardless of line breaks: an *inner paragraph*.

1. Sample short excerpts as *seeds* by taking the minimum hash in each sliding window (Schleimer et al., "Winnowing",
   2003). Any two copies of a passage, exact or edited, share a seed.
2. Match each seed's context to its first identical occurrence. If a seed has differing contexts, match all their
   windows instead, so every previously seen paragraph-length window gets a *source*.
3. Extend the matches to the passage boundaries in both the text and its source, and extract the passage from both.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
)

from tillsight.llm.alignment import AlignmentSettings
from tillsight.llm.batches import (
    Columns,
    flatten_binary,
    map_batches,
    map_groups,
    concat_ranges,
    mix64,
    get_column_type,
)
from tillsight.llm.first_places import (
    to_structured_array,
    binary_slices,
    find_matching_runs,
    merge_spans,
)
from tillsight.llm.frames import copartition_with, id_sort_key, stored, total
from tillsight.llm.pieces import sliding_minima
from tillsight.llm.shingles import Shingles, find_words

_HASH_BASE = 0xD1342543DE82EF95
_RUN_DTYPE = np.dtype([("start", "i4"), ("stop", "i4"), ("shift", "i4")])


class Paragraphs(NamedTuple):
    """Paragraphs extracted from a batch of texts. Offsets are in bytes, relative to the start of each text.

    A paragraph extracted only as the source of a later passage is used for comparison and is not ``removable``.
    """

    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    removable: np.ndarray
    texts: pa.Array


def split_paragraphs(
    texts: pa.Array, inner_spans: pa.Array, min_words: int
) -> Paragraphs:
    """Extract lines of at least ``min_words`` and the ``inner_spans`` word ranges. Whole lines keep their newline."""
    content, bounds = flatten_binary(texts)
    word_starts, word_stops = find_words(content, bounds)
    line_bounds = np.union1d(bounds, np.flatnonzero(content == ord("\n")) + 1)
    first_words = np.searchsorted(word_starts, line_bounds)
    long_lines = np.flatnonzero(np.diff(first_words) >= min_words)

    _, span_starts, span_stops = _flatten_spans(
        inner_spans, np.searchsorted(word_starts, bounds)
    )
    start_lines = np.searchsorted(line_bounds, word_starts[span_starts], "right") - 1
    stop_lines = np.searchsorted(line_bounds, word_stops[span_stops - 1])
    is_line_aligned = (first_words[start_lines] == span_starts) & (
        first_words[stop_lines] == span_stops
    )
    starts = np.append(
        line_bounds[long_lines],
        np.where(is_line_aligned, line_bounds[start_lines], word_starts[span_starts]),
    )
    stops = np.append(
        line_bounds[long_lines + 1],
        np.where(is_line_aligned, line_bounds[stop_lines], word_stops[span_stops - 1]),
    )
    removable = np.append(
        np.ones(len(long_lines), bool),
        inner_spans.flatten().field("is_copy").to_numpy(zero_copy_only=False),
    )
    starts, stops, removable = np.unique(
        np.column_stack([starts, stops, removable]), axis=0
    ).T

    rows = np.searchsorted(bounds, starts, side="right") - 1
    slices = pa.array(
        [content[start:stop].tobytes() for start, stop in zip(starts, stops)],
        pa.large_binary(),
    )
    return Paragraphs(
        rows,
        starts - bounds[rows],
        stops - bounds[rows],
        removable > 0,
        slices.view(pa.large_string()),
    )


def find_inner_paragraphs(texts: DataFrame, alignment: AlignmentSettings) -> DataFrame:
    """Return the inner paragraph ``spans``, as word offsets, for each ``key`` whose ``text`` has any.

    ``texts`` must have one row per key. It is joined four times, which is cheapest if it comes from ``bucketed_texts``.
    """
    requests = _build_source_requests(texts, alignment)
    source_spans = requests.groupBy(col("source").alias("key")).agg(
        collect_set(struct("start", "stop")).alias("spans")
    )
    shingles = _map_text_spans(
        texts,
        source_spans,
        partial(_extract_span_shingles, alignment=alignment),
        "shingles binary",
    )
    requests_with_shingles = requests.join(
        shingles.withColumnRenamed("key", "source"), ["source", "start", "stop"]
    )
    sources = (
        copartition_with(requests_with_shingles, texts)
        .groupBy("key")
        .agg(
            collect_list(struct("source", "start", "shingles", "matches")).alias("from")
        )
    )
    passages = _map_text_spans(
        texts, sources, partial(_align_passages, alignment=alignment), "is_copy boolean"
    )
    return stored(
        passages.groupBy("key").agg(
            collect_set(struct("start", "stop", "is_copy")).alias("spans")
        )
    )


def _build_source_requests(texts: DataFrame, alignment: AlignmentSettings) -> DataFrame:
    """Find the source spans to align each text against. The search uses numeric surrogate ids assigned in key order."""
    sorted_keys = texts.select("key").orderBy(id_sort_key(col("key")))
    text_ids = stored(
        sorted_keys.select("key", monotonically_increasing_id().alias("number"))
    )

    def find_runs(
        df: DataFrame, extract_spans: Callable[..., Columns], expected_count: int
    ) -> DataFrame:
        return stored(
            find_matching_runs(
                _join_texts(df, texts),
                partial(extract_spans, alignment=alignment),
                expected_count,
            )
        )

    seed_runs = find_runs(
        text_ids,
        _extract_seeds,
        total(texts, octet_length("text")) // (2 * alignment.sure_run),
    )
    is_self_match = (col("number") == col("source")) & (col("shift") == 0)
    unresolved = seed_runs.filter(is_self_match)
    spans = unresolved.groupBy("number").agg(
        sort_array(collect_list(struct("start", "stop"))).alias("spans")
    )
    window_runs = find_runs(
        spans.join(text_ids, "number"),
        _extract_windows,
        2 * total(unresolved, col("stop") - col("start")),
    )

    matches = seed_runs.filter(~is_self_match).union(window_runs)
    schema = "number long, source long, start int, stop int"
    pad_spans = partial(_pad_source_spans, alignment=alignment)
    requests = map_groups(
        matches, ["number", "source"], [], pad_spans, f"{schema}, matches binary"
    )
    requests = requests.join(text_ids, "number").join(
        text_ids.toDF("source_key", "source"), "source"
    )
    return stored(
        requests.select(
            "key", col("source_key").alias("source"), "start", "stop", "matches"
        )
    )


def _join_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    return copartition_with(df, texts).join(texts, "key")


def _map_text_spans(
    texts: DataFrame,
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    extra_field: str,
) -> DataFrame:
    """Join ``df`` to ``texts`` and apply ``func`` to each batch, returning spans with one ``extra_field``."""
    schema = f"key {get_column_type(texts, 'key')}, start int, stop int, {extra_field}"
    return map_batches(_join_texts(df, texts), func, schema)


def _pad_source_spans(
    matches: pa.RecordBatch, _: np.ndarray, alignment: AlignmentSettings
) -> Columns:
    """Return the padded spans of each ``source`` to compare a text with, and the ``matches`` in each span.

    Padding grows with match length, since a longer match can keep more edited text above the similarity threshold.
    """
    group_keys = {
        name: matches[name].to_numpy() for name in ("number", "source", "shift")
    }
    runs = merge_spans(
        group_keys, matches["start"].to_numpy(), matches["stop"].to_numpy()
    )[0]
    padding = 2 * (runs["stop"] - runs["start"] + alignment.min_words)
    starts = np.maximum(runs["start"] - runs["shift"] - padding, 0)
    stops = runs["stop"] - runs["shift"] + padding
    spans, order, bounds = merge_spans(
        {name: runs[name] for name in ("number", "source")}, starts, stops
    )
    return spans | {
        "matches": binary_slices(
            to_structured_array(_RUN_DTYPE, runs).take(order), bounds
        )
    }


def _extract_seeds(batch: pa.RecordBatch, alignment: AlignmentSettings) -> Columns:
    """Return each ``seed`` with the span and ``content`` hash of its context.

    The context covers every minimum-length passage that contains the seed.
    """
    shingles = Shingles.of(batch["text"], alignment.shingle_words)
    seed_length = max(alignment.sure_run // 4, 1)
    bounds = shingles.bounds
    hash_spans = _make_span_hasher(shingles)
    window_size = alignment.sure_run - seed_length + 1
    positions = np.arange(bounds[-1])
    hashes = hash_spans(positions, np.minimum(positions + seed_length, bounds[-1]))
    minima = sliding_minima(np.pad(hashes, (0, window_size - 1)), window_size)
    minima[
        positions + alignment.sure_run > np.repeat(bounds[1:], shingles.counts())
    ] = 0
    seed_starts = np.flatnonzero(
        hashes == ~sliding_minima(~np.pad(minima, (window_size - 1, 0)), window_size)
    )
    rows = np.searchsorted(bounds, seed_starts, side="right") - 1
    # A text without words still has one shingle, whose hash is zero.
    is_valid = (shingles.counts()[rows] >= alignment.min_shingles) & (
        shingles.hashes[seed_starts] != 0
    )
    seed_starts = seed_starts[is_valid]
    rows = rows[is_valid]
    starts = np.maximum(
        seed_starts + seed_length - alignment.min_shingles, bounds[rows]
    )
    stops = np.minimum(seed_starts + alignment.min_shingles, bounds[rows + 1])
    spans = {
        "number": batch["number"].to_numpy()[rows],
        "start": starts - bounds[rows],
        "stop": stops - bounds[rows],
    }
    return spans | {
        "seed": hashes[seed_starts],
        "content": hash_spans(starts, stops) + mix64(hashes[seed_starts]),
    }


def _extract_windows(batch: pa.RecordBatch, alignment: AlignmentSettings) -> Columns:
    """Return all windows in ``spans`` of the minimum passage length or the run length that edited copies must share."""
    shingles = Shingles.of(batch["text"], alignment.shingle_words)
    span_rows, span_starts, span_stops = _flatten_spans(batch["spans"], shingles.bounds)
    windows = []
    for width in {alignment.sure_run, alignment.min_shingles}:
        counts = np.maximum(span_stops - span_starts - width + 1, 0)
        starts = concat_ranges(span_starts, counts)
        windows.append([np.repeat(span_rows, counts), starts, starts + width])
    rows, starts, stops = np.concatenate(windows, axis=1)
    row_offsets = shingles.bounds[rows]
    hashes = _make_span_hasher(shingles)(starts, stops)
    spans = {
        "number": batch["number"].to_numpy()[rows],
        "start": starts - row_offsets,
        "stop": stops - row_offsets,
    }
    return spans | {"seed": hashes, "content": hashes}


def _extract_span_shingles(
    batch: pa.RecordBatch, alignment: AlignmentSettings
) -> Columns:
    """Return the ``shingles`` of each span. Spans may extend past the end of their text."""
    spans = batch["spans"].flatten()
    rows = batch["spans"].value_parent_indices().to_numpy()
    hashes = list(_iter_shingle_hashes(batch, alignment))
    starts = spans.field("start")
    stops = spans.field("stop")
    slices = [
        hashes[row][start:stop].tobytes()
        for row, start, stop in zip(rows, starts.to_numpy(), stops.to_numpy())
    ]
    return {
        "key": batch["key"].take(rows),
        "start": starts,
        "stop": stops,
        "shingles": slices,
    }


def _align_passages(batch: pa.RecordBatch, alignment: AlignmentSettings) -> Columns:
    """Align each text with the sources in its ``from`` column and return the matching word spans on both sides."""
    keys = []
    starts = []
    stops = []
    trailing_words = alignment.shingle_words - 1
    for key, hashes, spans in zip(
        batch["key"].to_pylist(),
        _iter_shingle_hashes(batch, alignment),
        batch["from"].to_pylist(),
    ):
        for span in spans:
            source_hashes, offset = (
                np.frombuffer(span["shingles"], np.uint64),
                span["start"],
            )
            runs = np.frombuffer(span["matches"], _RUN_DTYPE).tolist()
            matches = [(start, stop, shift + offset) for start, stop, shift in runs]
            for copy_span, source_span in alignment.passages(
                hashes,
                source_hashes,
                matches,
                offset if span["source"] == key else None,
            ):
                keys += key, span["source"]
                starts += copy_span[0], offset + source_span[0]
                stops += (
                    copy_span[1] + trailing_words,
                    offset + source_span[1] + trailing_words,
                )
    return {
        "key": keys,
        "start": starts,
        "stop": stops,
        "is_copy": np.arange(len(keys)) % 2 == 0,
    }


def _iter_shingle_hashes(
    batch: pa.RecordBatch, alignment: AlignmentSettings
) -> Iterator[np.ndarray]:
    shingles = Shingles.of(batch["text"], alignment.shingle_words)
    return (shingles.hashes[start:stop] for start, stop in pairwise(shingles.bounds))


def _flatten_spans(
    spans: pa.Array, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's row index and its start and stop offsets in the concatenated rows."""
    rows = spans.value_parent_indices().to_numpy()
    flat = spans.flatten()
    return (
        rows,
        bounds[rows] + flat.field("start").to_numpy(),
        bounds[rows] + flat.field("stop").to_numpy(),
    )


def _make_span_hasher(
    shingles: Shingles,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that computes a position-independent polynomial hash of each shingle span in constant time."""
    count = len(shingles.hashes)
    powers, inverses = (
        np.cumprod(np.full(count, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(shingles.hashes * powers))
    return lambda starts, stops: mix64(
        (prefix_sums[stops] - prefix_sums[starts]) * inverses[starts]
    )
