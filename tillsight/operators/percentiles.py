"""Exact percentiles of groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exists,
    isnotnull,
    lit,
    log1p,
    signum,
    when,
)

from tillsight.operators.joins import fits_broadcast, join_null_safe
from tillsight.operators.key_filter import BloomFilter
from tillsight.sources.scratch import materialize


def compute_exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    min_rows: int = 1,
    resolution: int = 64,
) -> DataFrame:
    """Return the non-null count ``n`` and one column per percentile for each group where ``n >= min_rows``.

    Uses the nearest-rank method: the value at that percent of ``n``, rounded up, in ascending order. There is no
    interpolation.

    Groups are never fully sorted. The first pass counts each group's values in logarithmic buckets and finds the
    buckets containing the target ranks. The second pass sorts only the distinct values in those buckets. A bucket's
    relative width is about ``1 / resolution``: fine buckets suit a few large groups, coarse ones many small groups.
    """
    value = col(value_col).cast("double")
    bucket = (signum(value) * log1p(F.abs(value)) * resolution).cast("int")
    bucketed = df.filter(isnotnull(value_col)).select(
        *group_cols, bucket.alias("band"), value_col
    )
    bucket_keys = [*group_cols, "band"]

    def reaches_percentile(rank_col: str, percent: int | Column) -> Column:
        return col(rank_col) * 100 >= col("n") * percent

    group_window = Window.partitionBy(*group_cols)
    target_buckets = materialize(
        bucketed.groupBy(*bucket_keys)
        .count()
        .withColumns(
            {
                "n": F.sum("count").over(group_window),
                "end": F.sum("count").over(group_window.orderBy("band")),
            }
        )
        .withColumn("below", col("end") - col("count"))
        .filter(col("n") >= min_rows)
        .filter(
            exists(
                lit(list(percentiles.values())),
                lambda p: reaches_percentile("end", p)
                & ~reaches_percentile("below", p),
            )
        )
        .select(*bucket_keys, "n", "below")
    )
    if fits_broadcast(target_buckets):
        bucketed = join_null_safe(
            bucketed, broadcast(target_buckets), bucket_keys, "left_semi"
        )
    else:
        bucketed = BloomFilter(target_buckets.select(*bucket_keys)).narrow(
            bucketed, bucket_keys
        )

    value_counts = join_null_safe(
        bucketed.groupBy(*bucket_keys, value_col).count(), target_buckets, bucket_keys
    )
    cumulative_count = col("below") + F.sum("count").over(
        Window.partitionBy(*bucket_keys).orderBy(value_col)
    )
    agg_exprs = [
        F.min(when(reaches_percentile("position", p), col(value_col))).alias(name)
        for name, p in percentiles.items()
    ]
    return (
        value_counts.withColumn("position", cumulative_count)
        .groupBy(*group_cols, "n")
        .agg(*agg_exprs)
    )
