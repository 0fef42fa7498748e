"""Market competition and concentration metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillsight.functions.numbers import to_money, ratio
from tillsight.operators.ranking import build_ranking_order, top_n_per_group
from tillsight.plans.cleaning.purchases import prepare_purchases
from tillsight.sources.tables import read_purchases

TOP_MERCHANT_COUNT = 5


def city_competition(purchases: DataFrame) -> DataFrame:
    """Return the merchant count, top-five revenue share and Herfindahl index per city and category.

    The index, ``concentration``, is the sum of squared revenue shares and equals 1 for a single-merchant market. Only
    positive amounts are included, since refunds could make a share negative.
    """
    market_keys = ["city_id", "category"]
    merchant_totals = (
        prepare_purchases(purchases, "merchant_id", "city_id")
        .filter(col("purchase_amount") > 0)
        .groupBy(*market_keys, "merchant_id")
        .agg(F.sum("purchase_amount").alias("own_revenue"))
    )
    merchant_revenue = col("own_revenue").cast("double")
    market_revenue = col("revenue").cast("double")
    market_totals = merchant_totals.groupBy(*market_keys).agg(
        count("*").alias("merchants"),
        to_money(F.sum("own_revenue")).alias("revenue"),
        F.sum(merchant_revenue * merchant_revenue).alias("squares"),
    )
    top_merchants = top_n_per_group(
        merchant_totals,
        market_keys,
        build_ranking_order("own_revenue"),
        TOP_MERCHANT_COUNT,
    )
    return market_totals.join(
        top_merchants.groupBy(*market_keys).agg(
            F.sum("own_revenue").alias("leader_revenue")
        ),
        market_keys,
    ).select(
        *market_keys,
        "merchants",
        "revenue",
        ratio("revenue", "merchants").alias("revenue_per_merchant"),
        ratio("leader_revenue", "revenue").alias("top5_share"),
        ratio("squares", market_revenue * market_revenue).alias("concentration"),
    )


def query_city_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure competition and market concentration per city and category."""
    return city_competition(read_purchases(spark, data_dir))
