"""Approximate heavy-hitter merchants and ticket quantiles, computed in one pass with fixed memory per group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from tillsight.operators.sketches import find_frequent_values, sketch_groups
from tillsight.plans.cleaning.purchases import prepare_purchases
from tillsight.schemas import AMOUNT
from tillsight.sources.tables import read_purchases

# At this size, a KLL sketch has a normalised rank error below 0.15% with 99% confidence.
QUANTILE_SKETCH_SIZE = 2048


def estimate_busiest_merchants(
    purchases: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Return merchants near or above ``min_share`` of a state's purchases, with estimated transaction counts."""
    heavy_hitters = find_frequent_values(
        prepare_purchases(purchases, "merchant_id", "state_id"),
        ["state_id"],
        "merchant_id",
        min_share,
    )
    return heavy_hitters.withColumnRenamed("group_transactions", "state_transactions")


def estimate_ticket_quantiles(
    purchases: DataFrame, percentiles: tuple[int, ...] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate purchase amount percentiles per city and category. Each estimate is a value observed in that group.

    Amounts are sketched as integer cents because doubles would lose precision on the largest values.
    """
    market_sketches = sketch_groups(
        prepare_purchases(purchases, "city_id", "purchase_amount"),
        ["city_id", "category"],
        F.round(col("purchase_amount") * 100).cast("bigint"),
        build=lambda cents: kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE),
        unite=lambda sketches: kll_merge_agg_bigint(sketches, QUANTILE_SKETCH_SIZE),
    )
    quantiles = kll_sketch_get_quantile_bigint(
        "sketch", lit([percentile / 100 for percentile in percentiles])
    )
    percentile_columns = {
        f"p{percentile}": (col("quantiles")[index].cast("decimal(20,0)") / 100).cast(
            AMOUNT
        )
        for index, percentile in enumerate(percentiles)
    }
    return (
        market_sketches.withColumn("quantiles", quantiles)
        .withColumns(percentile_columns)
        .drop("sketch", "quantiles")
    )


def query_approx_busiest_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which merchants have at least 1% of a state's purchases, without counting every merchant."""
    return estimate_busiest_merchants(read_purchases(spark, data_dir))


def query_approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ticket size percentiles per city and category as a pricing guide."""
    return estimate_ticket_quantiles(read_purchases(spark, data_dir))
