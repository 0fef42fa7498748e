"""Running totals and row numbers over groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, spark_partition_id, zeroifnull

from tillsight.functions import ColumnOrName
from tillsight.operators.joins import join_null_safe
from tillsight.sources.scratch import materialize


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    measures: Mapping[str, Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum per group, including the current row, for each of the non-null ``measures``.

    ``order_by`` must be unique within a group; a measure of ``lit(1)`` then yields row numbers. A plain window would
    process a whole group, or the whole table if ungrouped, in a single task. Instead, this range-partitions the rows
    evenly, computes running totals within each partition, and adds the total of the preceding partitions as an offset.
    """
    # Range boundaries are sampled, so materialize to ensure both downstream branches see the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    keys = [*group_cols, "_slice"]

    offset_cols = {name: f"_before_{name}" for name in measures}
    offset_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a group that continues from the previous partition has an offset, so there is at most one row per partition.
    offsets = (
        partitioned.groupBy(*keys)
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            *keys,
            *(
                F.sum(name).over(offset_window).alias(offset_cols[name])
                for name in measures
            ),
        )
        .dropna(subset=list(offset_cols.values()))
    )

    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: F.sum(measure).over(window) + zeroifnull(offset_cols[name])
        for name, measure in measures.items()
    }
    joined = join_null_safe(partitioned, broadcast(offsets), keys, "left")
    return joined.withColumns(totals).drop("_slice", *offset_cols.values())
