"""Exact substring deduplication using suffix arrays over shards of the corpus.

A suffix array of the whole corpus does not fit on one machine, and sharding by document would miss duplicates across
shards. The corpus is therefore sharded by content: texts are split into ``pieces``, and pieces with the same anchor go
to the same shard. This co-locates all occurrences of a window, so the result matches that of a global suffix array.

A counting pass keeps the shards small. Pieces whose anchor occurs only once cannot contain a duplicate and are dropped.
Identical pieces are deduplicated before sharding, and an anchor needs no shard if all its pieces are exact duplicates.
Rare anchors that first occur close together share a shard, where consecutive pieces are merged again. If an anchor is
too frequent to fit in one shard, its pieces are split again using longer anchors.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    every,
    flatten,
    floor,
    inline,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tillsight.llm.batches import (
    Columns,
    flatten_binary,
    map_batches,
    map_groups,
    get_column_type,
)
from tillsight.llm.frames import attach, document_key, stored, text_or_empty
from tillsight.llm.pieces import split_into_pieces
from tillsight.llm.spans import collect_merged_spans, attach_span_content, remove_spans
from tillsight.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tillsight.llm.tables import read_documents

MIN_REPEAT_BYTES = 400
SHARD_BYTES = 2**19

_ANCHOR_BYTES = 64
# Anchors with at most _RARE_KINDS distinct pieces are rare, and are sharded by the text block where they first occur.
_RARE_KINDS, _STRETCH_BYTES = 32, 8192
# Small shards share a suffix array, up to roughly the size at which sorting no longer fits in the CPU cache.
_ARRAY_BYTES = 2**15
# Symbol encoding: 0 terminates the shard, 1 terminates each piece, and byte values start at 2.
_PIECE_END, _FIRST_BYTE = 1, 2


def find_duplicate_spans(
    docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return the sorted, merged duplicate ``spans`` for each document ``key`` that has any.

    Spans are UTF-8 byte ranges from ``start`` to ``stop``. A byte is in a span if it belongs to a substring of
    ``min_bytes`` that also occurs at another position, in the same row or any other, even if the two overlap.
    Every occurrence is reported, including the first, and substrings never cross document boundaries.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = docs.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("content")
    )
    spans = _find_window_spans(
        texts, min_bytes, min(_ANCHOR_BYTES, (min_bytes + 1) // 2), shard_bytes
    )
    return spans.groupBy("key").agg(collect_merged_spans().alias("spans"))


def remove_duplicate_spans(
    docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add the spans from ``find_duplicate_spans`` as ``removed_spans`` and the remaining content as ``kept_bytes``.

    A span boundary may split a multi-byte character. In ``kept_text``, partial characters are replaced with U+FFFD.
    """

    def build_output_columns(match: Column) -> dict[str, Column]:
        spans = coalesce(match["spans"], array())
        return {
            "removed_spans": spans,
            "kept_bytes": remove_spans(text_or_empty(), spans),
        }

    df = attach(
        docs,
        document_key(),
        stored(find_duplicate_spans(docs, min_bytes, shard_bytes)),
        build_output_columns,
    )
    return df.withColumn("kept_text", make_valid_utf8(col("kept_bytes").cast("string")))


def _find_window_spans(
    texts: DataFrame, window: int, anchor_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return spans (``key``, ``start``, ``stop``) covering duplicate windows in ``texts`` (``key``, ``content``)."""
    span_schema = f"key {get_column_type(texts, 'key')}, start int, stop int"
    split_fn = partial(_split_batch, window=window, anchor_bytes=anchor_bytes)
    pieces = stored(
        map_batches(
            texts,
            split_fn,
            f"{span_schema}, anchor long, occurrences int, digest binary",
        )
    )
    shared_anchors = stored(
        pieces.groupBy("anchor")
        .agg(F.sum("occurrences").alias("all"))
        .filter(col("all") > 1)
    )
    pieces = stored(pieces.join(shared_anchors, "anchor", "semi"))

    representative = F.min(struct("key", "start", "stop")).alias("example")
    distinct_pieces = pieces.groupBy("anchor", "digest").agg(
        (count("*") > 1).alias("copied"), representative
    )
    distinct_pieces = stored(
        distinct_pieces.select("anchor", "digest", "copied", "example.*")
    )
    copies = pieces.join(
        distinct_pieces.filter("copied"), ["anchor", "digest"], "semi"
    ).select("key", "start", "stop")

    is_oversized = (F.sum(col("stop") - col("start")) > shard_bytes) & lit(
        anchor_bytes < window
    )
    first_block_hash = xxhash64(
        F.min(struct("key", floor(col("start") / _STRETCH_BYTES)))
    )
    shard = (
        when(is_oversized, None)
        .when(count("*") <= _RARE_KINDS, first_block_hash)
        .otherwise(col("anchor"))
    )
    anchors = distinct_pieces.groupBy("anchor").agg(
        every("copied").alias("settled"), shard.alias("shard")
    )
    anchors = stored(anchors.filter(~col("settled")))
    contents = stored(
        _fetch_shard_content(texts, distinct_pieces.join(anchors, "anchor"), window)
    )

    has_shard = col("shard").isNotNull()
    search_fn = partial(_search_shards, window=window)
    spans = copies.union(
        map_groups(contents.filter(has_shard), ["shard"], [], search_fn, span_schema)
    )
    if anchors.filter(~has_shard).isEmpty():
        return spans
    oversized = contents.filter(~has_shard).select(
        struct("key", "start").alias("key"), "content"
    )
    subspans = _find_window_spans(
        oversized, window, window - (window - anchor_bytes) // 4, shard_bytes
    )
    return spans.union(
        subspans.select(
            "key.key", *(col("key.start") + col(name) for name in ("start", "stop"))
        )
    )


def _split_batch(batch: pa.RecordBatch, window: int, anchor_bytes: int) -> Columns:
    content, offsets = flatten_binary(batch["content"])
    pieces = split_into_pieces(content, offsets, window, anchor_bytes)
    view = memoryview(content)
    return {
        "key": batch["key"].take(pieces.rows),
        "start": pieces.starts - offsets[pieces.rows],
        "stop": pieces.stops - offsets[pieces.rows],
        "anchor": pieces.anchors,
        "occurrences": pieces.occurrences,
        "digest": [
            xxhash.xxh3_128_digest(view[a:b])
            for a, b in zip(pieces.starts.tolist(), pieces.stops.tolist())
        ],
    }


def _fetch_shard_content(texts: DataFrame, pieces: DataFrame, window: int) -> DataFrame:
    """Extract the ``content`` that each ``shard`` needs, reading each text only once.

    Pieces are merged only where their windows are consecutive. A window emitted twice would be a false duplicate.
    """
    windows = pieces.withColumn("stop", col("stop") - (window - 1))
    shard_spans = windows.groupBy("key", "shard").agg(
        collect_merged_spans().alias("spans")
    )
    labelled_spans = transform(
        "spans",
        lambda span: span.withField("stop", span["stop"] + (window - 1)).withField(
            "shard", col("shard")
        ),
    )
    spans_by_key = shard_spans.groupBy("key").agg(
        flatten(collect_list(labelled_spans)).alias("spans")
    )
    joined = spans_by_key.join(texts.dropDuplicates(["key"]), "key")
    return joined.select(
        "key", inline(attach_span_content(col("content"), col("spans")))
    )


def _search_shards(rows: pa.RecordBatch, shards: np.ndarray, window: int) -> Columns:
    """Find the duplicate windows in each shard and map them back to spans in the source texts."""
    content, offsets = flatten_binary(rows["content"])
    symbols = np.insert(content.astype(np.int16) + _FIRST_BYTE, offsets[1:], _PIECE_END)
    offsets = offsets + np.arange(len(offsets))
    _, first_shards = np.unique(offsets[shards[:-1]] // _ARRAY_BYTES, return_index=True)
    ranges = pairwise([*offsets[shards[first_shards]], len(symbols)])
    is_duplicate = np.concatenate(
        [_flag_duplicate_windows(symbols[start:stop], window) for start, stop in ranges]
    )

    starts, ends = np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    row_indices = np.searchsorted(offsets, starts, side="right") - 1
    shifts = rows["start"].to_numpy()[row_indices] - offsets[row_indices]
    return {
        "key": rows["key"].take(row_indices),
        "start": starts + shifts,
        "stop": ends + shifts + window - 1,
    }


def _flag_duplicate_windows(symbols: np.ndarray, window: int) -> np.ndarray:
    """Flag each position whose window fits within its piece and matches a neighbour in the suffix array."""
    text = np.append(symbols, np.int16(0))
    predecessors, lcp = compute_permuted_lcp(text, build_suffix_array(text))
    piece_ends = np.flatnonzero(symbols == _PIECE_END)
    remaining_bytes = np.repeat(
        piece_ends, np.diff(piece_ends, prepend=-1)
    ) - np.arange(len(symbols))
    is_duplicate = np.minimum(lcp[:-1], remaining_bytes) >= window
    is_duplicate[predecessors[:-1][is_duplicate]] = True
    return is_duplicate


def query_repeat_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes removed from each document as duplicates of 400 bytes or more, and hash the remaining content."""
    n_bytes = octet_length(text_or_empty()).cast("long")
    return remove_duplicate_spans(read_documents(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
