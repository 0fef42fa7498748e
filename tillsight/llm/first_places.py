"""Match text spans to the first occurrence of the same content in the corpus.

There is a span for every few words, and with one row each they would cost more to shuffle than to compute. Spans with
the same destination are therefore packed into one row, in the binary ``places`` column.

1. The spans of a few texts form a *chunk*, identified by ``lot``. Only the chunk's first occurrence of each content is
   sent to the *bucket* for its seed, so a passage found in every text adds just one span per chunk to that bucket.
   Duplicates within a chunk get a dedicated bucket.
2. In each bucket, every span is matched to the first occurrence of its content.
3. The matches are regrouped by chunk, where duplicates inherit the match of their first occurrence and consecutive
   matches are merged.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillsight.llm.batches import (
    Columns,
    counts_to_offsets,
    flatten_binary,
    map_groups,
    map_partitions,
)

LOT_PLACES, BUCKET_PLACES = 2**19, 2**17

_SPAN_FIELDS = [("number", "i8"), ("start", "i4"), ("stop", "i4"), ("content", "u8")]
_PLACE = np.dtype([*_SPAN_FIELDS, ("seed", "u8")])
_MATCH = np.dtype([*_SPAN_FIELDS, ("source", "i8"), ("origin", "i8")])


def find_matching_runs(
    texts: DataFrame,
    extract_spans: Callable[[pa.RecordBatch], Columns],
    estimated_spans: int,
    chunk_size: int = LOT_PLACES,
) -> DataFrame:
    """Find the runs ``start`` to ``stop`` of text ``number`` that first occur in ``source``, at ``start - shift``.

    ``texts`` has one row per ``key``. ``extract_spans`` returns each span's text ``number``, its ``start`` and
    ``stop``, and hashes of its ``content`` and of a ``seed`` derived from that content. If different contents share a
    seed, the first occurrence of each is also returned, as its own source. ``estimated_spans`` is the approximate total
    number of spans.
    """
    buckets = max(
        estimated_spans // BUCKET_PLACES,
        texts.sparkSession.sparkContext.defaultParallelism,
    )

    def bucket_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return map(
            partial(_partition_into_buckets, buckets=buckets),
            _iter_chunks(map(extract_spans, batches), chunk_size),
        )

    # Sort so that a retried task produces the same chunks.
    bucketed = map_partitions(
        texts.sortWithinPartitions("key"),
        bucket_spans,
        "bucket long, lot long, places binary",
    )
    matches = map_groups(
        bucketed, ["bucket"], [], _find_bucket_matches, "lot long, matches binary"
    )
    return map_groups(
        matches,
        ["lot"],
        [],
        _merge_matches,
        "number long, source long, shift int, start int, stop int",
    )


def merge_spans(
    labels: Columns, starts: np.ndarray, stops: np.ndarray
) -> tuple[Columns, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans with equal ``labels``.

    Returns the merged spans, the indices that sort the input spans, and the offsets of each merged span in that order.
    """
    order = np.lexsort([starts, *labels.values()])
    sorted_labels = np.stack([label[order] for label in labels.values()])
    starts = starts[order]
    stops = stops[order]
    # Shift each label's spans past those of the previous label, so a single running maximum works for all labels.
    shifts = counts_to_offsets(np.diff(sorted_labels).any(axis=0)) << 32
    run_offsets = np.flatnonzero(
        np.append(
            True, (shifts + starts)[1:] > np.maximum.accumulate(shifts + stops)[:-1]
        )
    )
    spans = {
        "start": starts[run_offsets],
        "stop": np.maximum.reduceat(stops, run_offsets),
    }
    return (
        dict(zip(labels, sorted_labels.take(run_offsets, axis=1))) | spans,
        order,
        np.append(run_offsets, len(order)),
    )


def binary_slices(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the records between each pair of consecutive ``offsets`` into one binary value."""
    buffers = offsets * records.itemsize, records.view(np.uint8)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def to_structured_array(dtype: np.dtype, columns: Columns) -> np.ndarray:
    """Build a structured array from the columns named in ``dtype``."""
    records = np.empty(len(columns[dtype.names[0]]), dtype)
    for name in dtype.names:
        records[name] = columns[name]
    return records


def _iter_chunks(
    span_batches: Iterable[Columns], chunk_size: int
) -> Iterator[np.ndarray]:
    buffered, count = [], 0
    for columns in span_batches:
        buffered.append(to_structured_array(_PLACE, columns))
        count += len(buffered[-1])
        if count >= chunk_size:
            yield np.concatenate(buffered)
            buffered, count = [], 0
    if count:
        yield np.concatenate(buffered)


def _partition_into_buckets(places: np.ndarray, buckets: int) -> Columns:
    """Partition a chunk's spans into buckets by seed.

    The chunk id is the number of its first text. Duplicates within the chunk go to the negative bucket ``~chunk_id``.
    """
    chunk_id = places["number"][0]
    _, content_ids, counts = np.unique(
        places["content"], return_inverse=True, return_counts=True
    )
    is_first = counts[content_ids] == 1
    duplicate_indices = np.flatnonzero(~is_first)
    duplicates = places.take(duplicate_indices)
    source, origin = _find_first_occurrences(
        duplicates["content"], duplicates["number"], duplicates["start"]
    )
    is_first[duplicate_indices] = (source == duplicates["number"]) & (
        origin == duplicates["start"]
    )
    targets = np.append(
        (places["seed"][is_first] % np.uint64(buckets)).view(np.int64),
        np.full(len(duplicate_indices), ~chunk_id),
    )
    bucket_ids, packed = _pack_by_target(
        np.concatenate([places.compress(is_first), duplicates]), targets
    )
    return {
        "bucket": bucket_ids,
        "lot": np.full(len(bucket_ids), chunk_id),
        "places": packed,
    }


def _find_bucket_matches(rows: pa.RecordBatch, _: np.ndarray) -> Columns:
    data, byte_offsets = flatten_binary(rows["places"])
    spans, row_indices = data.view(_PLACE), np.repeat(
        np.arange(len(rows)), np.diff(byte_offsets) // _PLACE.itemsize
    )
    _, seed_ids, counts = np.unique(
        spans["seed"], return_inverse=True, return_counts=True
    )
    shared_indices = np.flatnonzero(counts[seed_ids] > 1)
    spans, row_indices, seed_ids = (
        spans.take(shared_indices),
        row_indices[shared_indices],
        seed_ids[shared_indices],
    )
    source, origin = _find_first_occurrences(
        spans["content"], spans["number"], spans["start"]
    )
    content_differs = (
        np.bincount(
            seed_ids, spans["content"] != _min_per_group(seed_ids, spans["content"])
        )[seed_ids]
        > 0
    )
    # In a chunk's duplicates bucket, the first occurrence of a content may not be the first in the corpus.
    content_differs &= rows["bucket"].to_numpy()[row_indices] >= 0
    should_emit = (
        content_differs | (source != spans["number"]) | (origin != spans["start"])
    )
    matches = to_structured_array(
        _MATCH,
        {name: spans[name] for name, _ in _SPAN_FIELDS}
        | {"source": source, "origin": origin},
    )
    chunk_ids, packed = _pack_by_target(
        matches.compress(should_emit), rows["lot"].to_numpy()[row_indices[should_emit]]
    )
    return {"lot": chunk_ids, "matches": packed}


def _merge_matches(rows: pa.RecordBatch, _: np.ndarray) -> Columns:
    matches = flatten_binary(rows["matches"])[0].view(_MATCH)
    source, origin = _find_first_occurrences(
        matches["content"], matches["source"], matches["origin"]
    )
    labels = {
        "number": matches["number"],
        "source": source,
        "shift": matches["start"] - origin,
    }
    return merge_spans(labels, matches["start"], matches["stop"])[0]


def _find_first_occurrences(
    content_hashes: np.ndarray, text_numbers: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each span, return the smallest text number with the same content, and its earliest start in that text."""
    _, content_ids = np.unique(content_hashes, return_inverse=True)
    first_numbers = _min_per_group(content_ids, text_numbers)
    return first_numbers, _min_per_group(
        content_ids,
        np.where(text_numbers == first_numbers, starts, np.iinfo(starts.dtype).max),
    )


def _min_per_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    minimums = np.full(
        group_ids.max(initial=0) + 1, np.iinfo(values.dtype).max, values.dtype
    )
    np.minimum.at(minimums, group_ids, values)
    return minimums[group_ids]


def _pack_by_target(
    records: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct ``targets``, and each target's records packed into one binary value."""
    distinct_targets, counts = np.unique(targets, return_counts=True)
    return distinct_targets, binary_slices(
        records.take(np.argsort(targets)), counts_to_offsets(counts)
    )
