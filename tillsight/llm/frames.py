"""Shared DataFrame helpers for keying documents, materializing results and joining them back to the documents."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    nullif,
    octet_length,
    row_number,
    to_json,
    transform,
    xxhash64,
)

from tillsight.sources.files import Folder
from tillsight.sources.scratch import materialize, create_scratch_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ADVISORY_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def text_or_empty(column_name: str = "text") -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return coalesce(col(column_name), lit(""))


def document_key(*extra_columns: str) -> Column:
    """Build a join key from a document's ``id`` and content hash, usable even when ids are null or duplicated.

    The key depends only on the row, so it is deterministic across scans and retries.
    """
    fields = {"id": col("doc_id"), "content": xxhash64(text_or_empty(), *extra_columns)}
    # Make the fields nullable to match a materialized key. Otherwise a join would add a cast and an extra shuffle.
    return F.struct(
        *(nullif(value, lit(None)).alias(name) for name, value in fields.items())
    )


def id_sort_key(key: Column, *tiebreakers: Column) -> Column:
    """Return a sort key that orders document keys by id, with nulls last."""
    return F.struct(key["id"].isNull(), key, *tiebreakers)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return transform(array(value), lambda x: body(x))[0]


def stored(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to the shared scratch folder and read it back, cleaning up its shuffle files."""
    with _override_conf(frame.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        return materialize(frame)


@contextmanager
def temporarily_materialized(frame: DataFrame) -> Iterator[DataFrame]:
    """Like ``stored``, but the table is deleted on exit, so derived results must be materialized inside the block."""
    spark = frame.sparkSession
    with Folder(spark, create_scratch_path(spark, "brief")).temporary_child() as folder:
        path = folder.child("rows").path
        with _override_conf(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
            frame.write.parquet(path)
        yield spark.read.schema(frame.schema).parquet(path)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``key`` and ``text`` of every row."""
    return docs.select(document_key().alias("key"), text_or_empty().alias("text"))


def distinct_keyed_texts(docs: DataFrame) -> DataFrame:
    """Like ``select_keyed_texts``, but deduplicated by ``key``."""
    return select_keyed_texts(docs).dropDuplicates(["key"])


@contextmanager
def bucketed_texts(docs: DataFrame) -> Iterator[DataFrame]:
    """Yield ``distinct_keyed_texts`` as a table bucketed by ``key``.

    Joining it to rows from ``copartition_with`` doesn't shuffle the texts. The table is dropped on exit, so derived
    results must be materialized inside the block.
    """
    spark = docs.sparkSession
    texts = distinct_keyed_texts(docs)
    table_name = f"tillsight_texts_{uuid.uuid4().hex}"
    with Folder(spark, create_scratch_path(spark, "texts")).temporary_child() as folder:
        try:
            _write_bucketed_table(
                texts,
                table_name,
                folder.child("rows").path,
                _estimate_bucket_count(docs),
            )
            yield spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def copartition_with(frame: DataFrame, texts: DataFrame) -> DataFrame:
    """Repartition ``frame`` by ``key`` to match the buckets of ``texts``, if it is bucketed.

    Grouping and joining on ``key`` then need no further shuffle.
    """
    partitioning = texts._jdf.queryExecution().sparkPlan().outputPartitioning()
    is_bucketed = partitioning.getClass().getSimpleName() == "HashPartitioning"
    return (
        frame.repartition(partitioning.numPartitions(), "key") if is_bucketed else frame
    )


def total(frame: DataFrame, column: Column) -> int:
    """Return the sum of ``column`` over all rows, or zero if there are none."""
    return frame.agg(F.sum(column)).first()[0] or 0


def with_struct_fields(frame: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column."""
    struct_col = _unique_name()
    frame = frame.withColumn(struct_col, struct)
    return frame.withColumns(
        {
            field: col(struct_col)[field]
            for field in frame.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def attach(
    frame: DataFrame,
    key: Column,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
    how: str = "left",
) -> DataFrame:
    """Join ``frame`` to ``results`` where ``key`` equals ``results.key``, avoiding column name collisions.

    ``build_columns`` receives a row's result as a struct and returns the columns to add to that row.
    """
    key_col = _unique_name()
    result_col = _unique_name()
    packed = results.select(
        col("key").alias(key_col),
        F.struct(*results.drop("key").columns).alias(result_col),
    )
    joined = frame.withColumn(key_col, key).join(packed, key_col, how)
    return joined.withColumns(dict(build_columns(col(result_col)))).drop(
        key_col, result_col
    )


def join_one_row_per_key(
    docs: DataFrame, key: Column, results: DataFrame
) -> tuple[DataFrame, str]:
    """Return one row of ``docs`` per ``key`` in ``results``, and the name of the added column holding its result.

    The other columns break ties between rows with the same key. Each task shuffles only its first row per key, so
    duplicates cause no skew.
    """
    key_col, tiebreaker_col, rank_col, result_col = (_unique_name() for _ in range(4))
    other_columns = [
        col(f"`{column.replace('`', '``')}`")
        for column in docs.columns
        if column.lower() != "text"
    ]
    keyed = docs.withColumns(
        {
            key_col: key,
            tiebreaker_col: to_json(F.struct(col("text").isNull(), *other_columns)),
        }
    )
    ranked = keyed.withColumn(
        rank_col, row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker_col))
    )
    packed = results.select(
        col("key").alias(key_col), F.struct(*results.columns).alias(result_col)
    )
    return (
        ranked.filter(col(rank_col) == 1)
        .join(packed, key_col)
        .drop(key_col, tiebreaker_col, rank_col),
        result_col,
    )


def select_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``key`` in ``keys``."""
    joined, result_col = join_one_row_per_key(docs, document_key(), keys.select("key"))
    return joined.drop(result_col)


def _estimate_bucket_count(docs: DataFrame) -> int:
    """Return roughly the texts' shuffle partition count, raised if needed so that no bucket exceeds an input split."""
    spark = docs.sparkSession
    total_bytes = total(docs, octet_length("text"))
    sql_conf = spark._jsparkSession.sessionState().conf()
    advisory_bytes = spark._jvm.org.apache.spark.util.Utils.byteStringAsBytes(
        spark.conf.get(_ADVISORY_PARTITION_SIZE_SETTING)
    )
    num_partitions = min(
        max(ceil(total_bytes / advisory_bytes), spark.sparkContext.defaultParallelism),
        sql_conf.numShufflePartitions(),
    )
    return max(num_partitions, ceil(total_bytes / sql_conf.filesMaxPartitionBytes()))


def _write_bucketed_table(
    frame: DataFrame, table_name: str, path: str, buckets: int
) -> None:
    """Write ``frame``, already grouped by ``key``, as a bucketed table. Each shuffle partition is one bucket's file."""
    spark = frame.sparkSession
    with (
        _override_conf(spark, "spark.sql.shuffle.partitions", str(buckets)),
        _override_conf(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        _override_conf(spark, "spark.sql.sources.bucketing.maxBuckets", str(buckets)),
        # Allowing a second concurrent writer lets tasks skip sorting their rows by bucket.
        _override_conf(spark, "spark.sql.maxConcurrentOutputFileWriters", "2"),
        _override_conf(spark, _SHUFFLE_CLEANUP_SETTING, "true"),
    ):
        frame.write.bucketBy(buckets, "key").saveAsTable(
            table_name, "parquet", path=path
        )


def _unique_name() -> str:
    return f"_{uuid.uuid4().int}"


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)
