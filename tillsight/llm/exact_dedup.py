"""Exact deduplication against an indexed history.

The history's distinct SHA-256 digests are hash-partitioned into small shards. In each shard, a minimal perfect hash
function maps to slots holding the full digest and the key of the canonical document (the ``winner``). Documents are
looked up by digest, and those not in the history are deduplicated against each other. A document is only marked as a
duplicate after a byte-for-byte comparison with the canonical document.

Rows are aggregated by digest first, so each distinct text needs only one lookup. Texts are shuffled once.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from tillsight.llm.batches import binary_to_matrix, get_column_type
from tillsight.llm.frames import (
    document_key,
    select_documents,
    stored,
    text_or_empty,
    distinct_keyed_texts,
)
from tillsight.llm.perfect_hash import PerfectHash
from tillsight.llm.tables import read_documents
from tillsight.operators.summaries import collect_scalar

DIGESTS_PER_SHARD = 4096


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest used to index a text."""
    return unhex(sha2(text, 256))


@dataclass(frozen=True)
class History:
    """Historical ``documents`` and their ``index``, a plain table with one row per shard that can be saved as Parquet."""

    documents: DataFrame
    index: DataFrame
    digest: Callable[[Column], Column] = sha256

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        shard_size: int = DIGESTS_PER_SHARD,
        digest: Callable[[Column], Column] = sha256,
    ) -> "History":
        """Index ``documents``. For each digest, the document with the largest ``doc_id`` is canonical."""
        digests = stored(_aggregate_by_digest(documents, digest))
        n_shards = max(1, ceil(digests.count() / shard_size))
        key_type = get_column_type(digests, "last")
        schema = f"shard long, level_sizes array<long>, bits binary, digests binary, winners array<{key_type}>"
        index = (
            digests.withColumn("shard", _shard_id(n_shards))
            .groupBy("shard")
            .applyInArrow(_build_shard, schema)
        )
        return cls(documents, stored(index.withColumn("shards", lit(n_shards))), digest)

    def look_up(self, wanted: DataFrame) -> DataFrame:
        """Add ``known`` to a materialized table of distinct digests: the canonical key, or null if not indexed."""
        n_shards = collect_scalar(self.index, F.max("shards")) or 1
        # When lookups far outnumber indexed digests, salt each shard to spread it across several tasks.
        n_salts = max(1, ceil(wanted.count() / (n_shards * 4 * DIGESTS_PER_SHARD)))
        index = self.index.withColumn(
            "lane", explode(sequence(lit(0), lit(n_salts - 1)))
        )
        salted = wanted.withColumns(
            {"shard": _shard_id(n_shards), "lane": pmod(F.hash("digest"), lit(n_salts))}
        )
        schema = wanted.withColumn(
            "known", lit(None).cast(self.index.schema["winners"].dataType.elementType)
        ).schema
        cogrouped = salted.groupBy("shard", "lane").cogroup(
            index.groupBy("shard", "lane")
        )
        return cogrouped.applyInArrow(_search_shard, schema)


def find_duplicates(docs: DataFrame, history: History | None = None) -> DataFrame:
    """Map each row of ``docs`` to the canonical document with identical text.

    A match in the history takes precedence. Otherwise the row with the largest ``doc_id`` is canonical, with null ids
    sorting lowest. ``history`` defaults to the upper half of ``docs`` by id, which would take precedence anyway.

    Returns ``doc_id``, ``keep_id``, ``group_size`` (rows of ``docs`` with the same text), ``kept``, ``text_sha256``,
    ``in_history`` and the row's ``key``. If several rows share the canonical id and text, only one is ``kept``.
    """
    history = history or History.build(_filter_upper_half_by_id(docs))
    digests = stored(
        history.look_up(stored(_aggregate_by_digest(docs, history.digest)))
    )
    digests = digests.withColumns(
        {"winner": coalesce("known", "last"), "in_history": col("known").isNotNull()}
    )
    is_unique = (col("copies") == 1) & (col("winner") == col("last"))
    unique = digests.filter(is_unique).withColumns(
        {"key": col("last"), "kept": lit(True)}
    )
    resolved = _resolve_duplicates(
        _compare_bytes(docs, digests.filter(~is_unique), history)
    )
    return resolved.unionByName(unique.select(*resolved.columns)).select(
        col("key.id").alias("doc_id"),
        col("winner.id").alias("keep_id"),
        col("copies").alias("group_size"),
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
        "in_history",
        "key",
    )


def deduplicate_documents(docs: DataFrame, history: History | None = None) -> DataFrame:
    """Return the rows kept by ``find_duplicates``, with all their columns: at most one per distinct text."""
    return select_documents(docs, find_duplicates(docs, history).filter("kept"))


def _filter_upper_half_by_id(docs: DataFrame) -> DataFrame:
    return docs.filter(
        col("doc_id")
        >= lit(collect_scalar(docs, percentile_approx("doc_id", 0.5, 100)))
    )


def _aggregate_by_digest(
    docs: DataFrame, digest: Callable[[Column], Column]
) -> DataFrame:
    hashed = docs.select(
        digest(text_or_empty()).alias("digest"), document_key().alias("key")
    )
    return hashed.groupBy("digest").agg(
        F.max("key").alias("last"), count("*").alias("copies")
    )


def _shard_id(n_shards: int) -> Column:
    return pmod(xxhash64("digest"), lit(n_shards))


def _build_shard(rows: pa.Table) -> pa.Table:
    digests = binary_to_matrix(rows["digest"].combine_chunks(), np.uint64)
    perfect_hash = PerfectHash.build(digests)
    slot_order = np.argsort(perfect_hash.slots(digests))
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "level_sizes": [perfect_hash.level_sizes],
            "bits": [perfect_hash.bits],
            "digests": [digests[slot_order].tobytes()],
            "winners": pa.ListArray.from_arrays(
                [0, len(slot_order)], rows["last"].combine_chunks().take(slot_order)
            ),
        }
    )


def _search_shard(wanted: pa.Table, shard: pa.Table) -> pa.Table:
    canonical_keys = shard["winners"].combine_chunks().flatten()
    slots = pa.nulls(wanted.num_rows, pa.int64())
    if wanted.num_rows and shard.num_rows:
        digests = binary_to_matrix(wanted["digest"].combine_chunks(), np.uint64)
        indexed_digests = np.frombuffer(shard["digests"][0].as_py(), np.uint64).reshape(
            len(canonical_keys), -1
        )
        candidate_slots = PerfectHash(
            shard["level_sizes"][0].as_py(), shard["bits"][0].as_py()
        ).slots(digests)
        slots = pa.array(
            candidate_slots,
            mask=(indexed_digests[candidate_slots] != digests).any(axis=1),
        )
    return wanted.drop_columns(["shard", "lane"]).append_column(
        "known", canonical_keys.take(slots)
    )


def _compare_bytes(
    docs: DataFrame, duplicate_digests: DataFrame, history: History
) -> DataFrame:
    """Compare candidate duplicates with their canonical text. On a hash collision, keep the row's text in ``stray``."""
    text = text_or_empty()
    hashed = docs.select(
        history.digest(text).alias("digest"),
        document_key().alias("key"),
        text.alias("text"),
    )
    candidates = stored(
        hashed.join(
            duplicate_digests.select("digest", "winner", "last", "in_history"), "digest"
        )
    )

    is_in_docs = col("winner") == col("last")
    canonical = candidates.filter(is_in_docs & (col("key") == col("winner"))).select(
        "digest", "text"
    )
    history_keys = duplicate_digests.filter(~is_in_docs).select(
        "digest", col("winner").alias("key")
    )
    if not history_keys.isEmpty():
        canonical = canonical.unionByName(
            history_keys.join(distinct_keyed_texts(history.documents), "key").drop(
                "key"
            )
        )
    canonical = stored(
        canonical.dropDuplicates(["digest"]).withColumnRenamed("text", "original")
    )

    is_match = col("text").cast("binary").eqNullSafe(col("original").cast("binary"))
    compared = candidates.join(canonical, "digest", "left").select(
        struct("digest", when(~is_match, col("text")).alias("stray")).alias("group"),
        struct("key", monotonically_increasing_id().alias("number")).alias("row"),
        when(is_match & col("in_history"), col("winner")).alias("known"),
    )
    return stored(compared)


def _resolve_duplicates(compared: DataFrame) -> DataFrame:
    groups = stored(
        compared.groupBy("group").agg(
            count("*").alias("copies"), F.max("row").alias("best")
        )
    )
    canonical_key = coalesce("known", "best.key")
    return compared.join(groups, "group").select(
        "row.key",
        "group.digest",
        "copies",
        canonical_key.alias("winner"),
        col("known").isNotNull().alias("in_history"),
        ((col("row") == col("best")) & (col("row.key") == canonical_key)).alias("kept"),
    )


def query_exact_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical document: the one with identical text and the largest id."""
    duplicates = find_duplicates(read_documents(spark, data_dir))
    return duplicates.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
