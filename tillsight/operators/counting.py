"""Exact counts for high-cardinality grouping keys with bounded memory per task.

A plain ``groupBy`` keeps every group of an input split in one hash table and shuffles to a fixed number of partitions.
Here rows are pre-aggregated in chunks, which still reduces a hot key to one row per chunk, and the number of tasks
that sum the partial counts scales with the row count.
"""

from collections.abc import Iterator, Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructField, StructType

ROWS_PER_TASK = 500_000
CHUNK_BYTES = 32 * 2**20


def estimate_task_count(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Estimate one task per ``rows_per_task`` rows, at least one per core. Counting a stored table reads no columns."""
    return max(
        ceil(df.count() / rows_per_task),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def count_by_grouping_sets(
    df: DataFrame,
    grouping_sets: Sequence[Sequence[str]],
    tasks: int,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Count ``rows`` per ``group``, a struct of all grouping columns, null outside the set indexed by ``grouping``."""
    columns = list(
        dict.fromkeys(
            column for grouping_set in grouping_sets for column in grouping_set
        )
    )
    aliases = {column: f"value_{index}" for index, column in enumerate(columns)}
    projected = df.select(*columns).toDF(*aliases.values())

    def count_chunk(chunk: pa.Table) -> Iterator[pa.RecordBatch]:
        for set_index, grouping_set in enumerate(grouping_sets):
            table = chunk.select([aliases[column] for column in grouping_set])
            if any(map(pa.types.is_nested, table.schema.types)):
                # Arrow can't group by arrays or structs, so these are only aggregated after the shuffle.
                table = table.append_column("count_all", pa.repeat(1, len(table)))
            else:
                table = table.group_by(table.column_names, use_threads=False).aggregate(
                    [([], "count_all")]
                )
            for batch in table.to_batches(2**15):
                null_cols = {
                    field.name: pa.nulls(len(batch), field.type)
                    for field in chunk.schema
                }
                batch_cols = dict(zip(batch.schema.names, batch.columns))
                yield pa.record_batch(
                    null_cols
                    | batch_cols
                    | {"grouping": pa.repeat(set_index, len(batch))}
                )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= chunk_bytes:
                yield from count_chunk(pa.Table.from_batches(buffer))
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from count_chunk(pa.Table.from_batches(buffer))

    schema = StructType(
        [StructField(field.name, field.dataType) for field in projected.schema]
    )
    counts = projected.mapInArrow(
        count_partition,
        schema.add("count_all", "long").add("grouping", "long").toNullable(),
    )
    keys = ["grouping", *aliases.values()]
    totals = (
        counts.repartition(tasks, *keys)
        .groupBy(*keys)
        .agg(F.sum("count_all").alias("rows"))
    )
    group = struct(*(col(alias).alias(column) for column, alias in aliases.items()))
    return totals.select("grouping", group.alias("group"), "rows")
