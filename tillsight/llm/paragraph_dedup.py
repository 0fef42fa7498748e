"""Remove exact and near-duplicate paragraphs across the corpus using MinHash LSH.

1. Split the texts into paragraphs. Paragraphs with the same words are collapsed into one *variant*, so very frequent
   ones add no extra cost.
2. Split each variant's MinHash signature into bands. Variants with an identical band share a bucket.
3. Compare shingle sets exactly within each bucket. Buckets with the same members are checked only once.
4. Keep the first paragraph in each connected component of verified pairs, and remove all other lines and copies.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from tillsight.llm.alignment import AlignmentSettings
from tillsight.llm.batches import Columns, map_batches, mix64, get_column_type
from tillsight.llm.exact_links import (
    BLOCK_ROWS,
    required_block_count,
    find_connecting_edges,
    build_shingle_sets,
)
from tillsight.llm.frames import (
    copartition_with,
    attach,
    temporarily_materialized,
    bucketed_texts,
    id_sort_key,
    document_key,
    stored,
)
from tillsight.llm.paragraphs import split_paragraphs, find_inner_paragraphs
from tillsight.llm.shingles import SHINGLE_WORDS, SIMILARITY_THRESHOLD, Shingles
from tillsight.llm.spans import collect_merged_spans, attach_span_content, remove_spans
from tillsight.llm.tables import read_documents
from tillsight.operators.components import connected_components


@dataclass(frozen=True)
class LshSettings:
    """MinHash LSH settings. ``recall`` is the collision probability for a pair exactly at the ``threshold``.

    Paragraphs shorter than ``min_words`` are ignored, since headings and short sentences recur without being copied.
    An exact duplicate of at least that length is always found, even mid-line or wrapped over several short lines.
    """

    threshold: float = SIMILARITY_THRESHOLD
    recall: float = 0.99
    max_hashes: int = 48
    shingle_words: int = SHINGLE_WORDS
    min_words: int = 28
    block_rows: int = BLOCK_ROWS
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and self.min_words >= self.shingle_words >= 1
        ):
            raise ValueError(
                f"threshold and recall must be shares, and a paragraph must hold a shingle: {self}"
            )

    def tune(self) -> tuple[int, int]:
        """Return (bands, hashes per band), using the longest bands that meet the recall to minimize false positives."""
        for band_size in range(self.max_hashes, 0, -1):
            miss_probability = 1 - self.threshold**band_size
            if miss_probability ** (self.max_hashes // band_size) <= 1 - self.recall:
                return (
                    ceil(log(1 - self.recall, miss_probability))
                    if miss_probability
                    else 1
                ), band_size
        raise ValueError(
            f"{self.max_hashes} hashes can't reach a recall of {self.recall}"
        )


def find_duplicate_paragraphs(
    docs: DataFrame, banding: LshSettings = LshSettings()
) -> DataFrame:
    """Return each duplicate's document ``key``, ``start`` and ``stop`` byte offsets, and canonical copy (``kept``).

    Matching ignores case and whitespace. A component's canonical paragraph is the one that ends first in the document
    with the smallest id, nulls last. Rows with the same id and text are treated as one document.
    """
    sort_key = id_sort_key(col("key"), col("stop"), col("start"))
    canonical = min_by(struct("key", "start", "stop"), sort_key).alias("kept")
    shared_cols = [first(name).alias(name) for name in ("size", "bands")]
    with bucketed_texts(docs) as texts:
        with temporarily_materialized(
            _compute_paragraph_bands(texts, banding)
        ) as banded:
            paragraphs = stored(banded.drop("size", "bands"))
            merged = banded.groupBy("digest").agg(
                canonical, count("*").alias("copies"), *shared_cols
            )
            merged = merged.select(
                "kept.*", "*", monotonically_increasing_id().alias("node")
            ).drop("kept")
            with temporarily_materialized(merged) as merged:
                variants = stored(merged.drop("bands"))
                members = stored(_find_bucket_collisions(merged, banding))
        shingle_sets = build_shingle_sets(
            _fetch_paragraph_texts(texts, variants.join(members, "node", "semi")),
            banding.shingle_words,
        )

    components = connected_components(
        find_connecting_edges(
            members, shingle_sets, banding.threshold, banding.block_rows
        )
    )

    duplicates = variants.join(components, "node", "left").filter(
        col("component").isNotNull() | (col("copies") > 1)
    )
    duplicates = stored(
        duplicates.select(
            "digest",
            "key",
            "start",
            "stop",
            coalesce("component", "node").alias("class"),
        )
    )
    canonical_by_digest = duplicates.join(
        stored(duplicates.groupBy("class").agg(canonical)), "class"
    ).select("digest", "kept")
    overlaps_canonical = (col("key") == col("kept.key")) & (
        col("start") < col("kept.stop")
    )
    candidates = paragraphs.filter("removable").join(canonical_by_digest, "digest")
    return candidates.filter(~overlaps_canonical).select("key", "start", "stop", "kept")


def remove_duplicate_paragraphs(
    docs: DataFrame, banding: LshSettings = LshSettings()
) -> DataFrame:
    """Remove the ``find_duplicate_paragraphs`` results from ``text`` and add their byte ranges as ``removed_spans``.

    Whole lines are removed with their line break. No rows are dropped, and texts without duplicates are unchanged,
    including null ones.
    """
    removals = stored(
        find_duplicate_paragraphs(docs, banding)
        .groupBy("key")
        .agg(collect_merged_spans().alias("spans"))
    )

    def build_output_columns(removal: Column) -> dict[str, Column]:
        cleaned_text = remove_spans(col("text"), removal["spans"]).cast("string")
        return {
            "text": when(removal.isNull(), col("text")).otherwise(cleaned_text),
            "removed_spans": coalesce(removal["spans"], array()),
        }

    return attach(docs, document_key(), removals, build_output_columns)


def _compute_paragraph_bands(texts: DataFrame, banding: LshSettings) -> DataFrame:
    inner_spans = find_inner_paragraphs(
        texts,
        AlignmentSettings(banding.min_words, banding.shingle_words, banding.threshold),
    )
    texts = texts.join(inner_spans, "key", "left")
    schema = (
        f"key {get_column_type(texts, 'key')}, start int, stop int, removable boolean"
    )
    schema += ", digest binary, size long, bands array<long>"
    return map_batches(texts, partial(_compute_batch_bands, banding=banding), schema)


def _compute_batch_bands(batch: pa.RecordBatch, banding: LshSettings) -> Columns:
    paragraphs = split_paragraphs(batch["text"], batch["spans"], banding.min_words)
    shingles, (n_bands, band_size) = (
        Shingles.of(paragraphs.texts, banding.shingle_words),
        banding.tune(),
    )
    signatures = shingles.signatures(n_bands * band_size, banding.seed).reshape(
        -1, n_bands, band_size
    )
    buckets = np.arange(n_bands, dtype=np.uint64) << np.uint64(32)
    for hash_index in range(band_size):
        buckets = mix64(buckets + signatures[:, :, hash_index])
    return {
        "key": batch["key"].take(paragraphs.rows),
        "start": paragraphs.starts,
        "stop": paragraphs.stops,
        "removable": paragraphs.removable,
        "digest": shingles.digests(),
        "size": shingles.counts(),
        "bands": pa.FixedSizeListArray.from_arrays(
            buckets.ravel().view(np.int64), n_bands
        ),
    }


def _find_bucket_collisions(variants: DataFrame, banding: LshSettings) -> DataFrame:
    """Return the members of buckets with collisions. Buckets are deduplicated on ``group``, a hash of their members."""
    entries = variants.select(explode("bands").alias("bucket"), "node", "size")
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("members"),
        bit_xor(xxhash64("node")).alias("group"),
        required_block_count(banding.block_rows).alias("blocks"),
    )
    groups = (
        buckets.filter(col("members") > 1)
        .groupBy("group", "blocks")
        .agg(F.min("bucket").alias("bucket"))
    )
    return entries.join(stored(groups), "bucket").select("group", "blocks", "node")


def _fetch_paragraph_texts(texts: DataFrame, variants: DataFrame) -> DataFrame:
    spans = collect_list(struct("start", "stop", "node", "copies")).alias("spans")
    spans_by_key = copartition_with(variants.groupBy("key").agg(spans), texts)
    paragraphs = spans_by_key.join(texts, "key").select(
        inline(attach_span_content(col("text"), col("spans")))
    )
    return paragraphs.select(
        "node", "copies", col("content").cast("string").alias("text")
    )


def query_paragraph_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without exact or near duplicates of earlier paragraphs, along with the removed spans."""
    removed_bytes = aggregate(
        "removed_spans", lit(0), lambda acc, span: acc + span["stop"] - span["start"]
    )
    return remove_duplicate_paragraphs(read_documents(spark, data_dir)).select(
        "doc_id",
        removed_bytes.cast("long").alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        "removed_spans",
        "text",
    )
