"""Segment merchants by their hourly sales profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from tillsight.functions.dates import HOURS_PER_DAY
from tillsight.operators.totals import count_transactions
from tillsight.plans.cleaning.purchases import prepare_purchases
from tillsight.sources.scratch import materialize
from tillsight.sources.tables import read_purchases


def cluster_by_trading_hours(
    purchases: DataFrame, num_segments: int = 6, min_purchases: int = 20, seed: int = 0
) -> DataFrame:
    """Cluster merchants with at least ``min_purchases`` into at most ``num_segments``, using k-means on their profiles.

    A profile is the share of a merchant's purchases in each hour of the day. ``distance`` is the Euclidean distance
    to the segment's centroid; a large value means the segment's recommendations may not suit the merchant.
    """
    hourly_counts = count_transactions(
        prepare_purchases(purchases, "merchant_id", "purchase_date"),
        "merchant_id",
        "hour",
    )
    profile = transform(
        sequence(lit(0), lit(HOURS_PER_DAY - 1)),
        lambda hour: coalesce(try_element_at("by_hour", hour), lit(0))
        / col("transactions"),
    )
    profiles = materialize(
        hourly_counts.groupBy("merchant_id")
        .agg(
            map_from_entries(collect_list(struct("hour", "transactions"))).alias(
                "by_hour"
            ),
            F.sum("transactions").alias("transactions"),
        )
        .filter(col("transactions") >= min_purchases)
        .select("merchant_id", "transactions", profile.alias("profile"))
    ).withColumn("features", array_to_vector("profile"))
    if profiles.isEmpty():
        return profiles.select(
            "merchant_id",
            "transactions",
            lit(0).alias("segment"),
            lit(0.0).alias("distance"),
        )

    # Unlike the block solver, the row solver handles fewer distinct profiles than segments.
    assignments = (
        KMeans(k=num_segments, seed=seed, solver="row", predictionCol="segment")
        .fit(profiles)
        .transform(profiles)
    )
    # The model's centroids lag its assignments by one iteration, so recompute them: one row per segment.
    centroids = assignments.groupBy("segment").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("mean")
    )
    squared_diffs = zip_with("profile", "mean", lambda share, mean: (share - mean) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assignments.join(broadcast(centroids), "segment").select(
        "merchant_id", "transactions", "segment", distance.alias("distance")
    )


def query_trading_hour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster merchants into six segments by their trading hours."""
    return cluster_by_trading_hours(read_purchases(spark, data_dir))
