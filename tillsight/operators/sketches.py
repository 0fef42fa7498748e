"""Sketch aggregations for groups that span nearly all input partitions."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
)

SKETCH_BUCKETS = 256
# Counters per potentially frequent value. Keeps the count error below 5% of the frequency threshold.
COUNTERS_PER_VALUE = 50


def sketch_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    build: Callable[[Column], Column],
    unite: Callable[[Column], Column],
) -> DataFrame:
    """Return one row per group with its exact row count, ``transactions``, and a ``sketch`` of its values.

    ``build`` is the aggregate function that creates a sketch from values, and ``unite`` the one that merges sketches.

    Each task shuffles a sketch of many kilobytes per group. With a million tasks, the reducer for a hot key would
    receive gigabytes. To avoid this, aggregation runs in two stages: first per bucket of partitions, then per group.
    """
    bucket = (spark_partition_id() % SKETCH_BUCKETS).alias("lane")
    return (
        df.select(*group_cols, value.alias("value"), bucket)
        .groupBy(*group_cols, "lane")
        .agg(count("*").alias("transactions"), build(col("value")).alias("sketch"))
        # Without a grouping key, empty partitions would emit empty sketches, which some sketch types cannot merge.
        .groupBy(*group_cols, lit(0).alias("all"))
        .agg(
            F.sum("transactions").alias("transactions"),
            unite(col("sketch")).alias("sketch"),
        )
        .drop("all")
    )


def find_frequent_values(
    df: DataFrame, group_cols: Sequence[str], column: str, min_share: float
) -> DataFrame:
    """Find the values of ``column``, including null, in at least ``min_share`` of a group's rows, using fixed memory.

    ``transactions`` is a value's estimated row count and ``group_transactions`` is exact. The threshold is set 10%
    below ``min_share`` so that sketch error cannot cause false negatives.
    """
    threshold = 0.9 * min_share
    max_values = math.ceil(1 / threshold)
    num_counters = lit(max_values * COUNTERS_PER_VALUE)
    group_sketches = sketch_groups(
        df,
        group_cols,
        col(column),
        build=lambda values: call_function(
            "approx_top_k_accumulate", values, num_counters
        ),
        unite=lambda sketches: call_function(
            "approx_top_k_combine", sketches, num_counters
        ),
    )
    top_values = inline(
        call_function("approx_top_k_estimate", col("sketch"), lit(2 * max_values))
    )
    return (
        group_sketches.select(*group_cols, top_values, "transactions")
        .toDF(*group_cols, column, "transactions", "group_transactions")
        .filter(col("transactions") >= threshold * col("group_transactions"))
    )
