"""Mergeable quantile sketches stored as DataFrame rows (Masson, Rim and Lee, "DDSketch", 2019).

A sketch counts values in geometrically growing buckets, so a few hundred rows estimate any quantile within a fixed
relative error. Sketches are merged by summing bucket counts. Unlike sampling-based sketches, the result is independent
of partitioning and merge order, so sketches can be persisted and merged with those of later crawls.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, log, when, zeroifnull

RELATIVE_ERROR = 0.01


def sketch(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    relative_error: float = RELATIVE_ERROR,
) -> DataFrame:
    """Sketch the non-negative ``value_col`` per group as rows of ``keys``, ``bucket`` and ``count``, ignoring nulls."""
    gamma = (1 + relative_error) / (1 - relative_error)
    bucket_index = when(col(value_col) > 0, ceil(log(gamma, value_col)))
    counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, bucket_index.alias("bucket"))
        .count()
    )
    return counts.withColumn(
        "bucket", zeroifnull(F.pow(gamma, "bucket") * 2 / (gamma + 1))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's ``count`` and one named quantile column per entry in ``probabilities``.

    Each quantile is the smallest bucket value whose cumulative share of the count reaches the given probability.
    """
    window = Window.partitionBy(*keys)
    cumulative_counts = sketches.withColumns(
        {
            "reached": F.sum("count").over(window.orderBy("bucket")),
            "total": F.sum("count").over(window),
        }
    )
    quantile_cols = [
        F.min(when(col("reached") >= col("total") * probability, col("bucket"))).alias(
            name
        )
        for name, probability in probabilities.items()
    ]
    return cumulative_counts.groupBy(*keys).agg(
        F.sum("count").alias("count"), *quantile_cols
    )
