"""Merchant revenue rankings: Pareto analysis and top-N streaks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number

from tillsight.functions.dates import month_number
from tillsight.functions.numbers import to_money, ratio
from tillsight.operators.ranking import build_ranking_order
from tillsight.operators.running import with_running_totals
from tillsight.operators.summaries import collect_scalar
from tillsight.operators.totals import aggregate_sales
from tillsight.plans.cleaning.purchases import as_sales, prepare_purchases
from tillsight.plans.reports.figures import monthly_leaders
from tillsight.sources.tables import read_purchases


def merchant_revenue_pareto(purchases: DataFrame, core_percent: int = 80) -> DataFrame:
    """Rank merchants with positive revenue in descending order, with cumulative revenue and share.

    ``in_core`` flags the smallest set of merchants that accounts for at least ``core_percent`` of revenue.
    """
    totals = aggregate_sales(
        prepare_purchases(purchases, "merchant_id", "purchase_amount"), "merchant_id"
    )
    ranked = with_running_totals(
        totals.select("merchant_id", "revenue").filter(col("revenue") > 0),
        build_ranking_order("revenue", "merchant_id"),
        {"revenue_rank": lit(1), "running_revenue": col("revenue")},
    ).withColumn("running_revenue", to_money("running_revenue"))
    total_revenue = to_money(lit(collect_scalar(ranked, F.sum("revenue"))))
    return ranked.withColumns(
        {
            "running_share": ratio("running_revenue", total_revenue),
            "in_core": (col("running_revenue") - col("revenue")) * 100
            < total_revenue * core_percent,
        }
    )


def top_merchant_streaks(purchases: DataFrame, places: int = 5) -> DataFrame:
    """Return one row per streak of consecutive months in which a merchant is in a city's top ``places`` by revenue."""
    sales = as_sales(
        purchases, "merchant_id", "city_id", "purchase_date", "purchase_amount"
    )
    partition_keys = ["city_id", "merchant_id"]
    # Gaps and islands: month number minus row number stays constant across consecutive months.
    streak_id = month_number("month_start") - row_number().over(
        Window.partitionBy(*partition_keys).orderBy("month_start")
    )
    return (
        monthly_leaders(sales, places)
        .withColumn("streak", streak_id)
        .groupBy(*partition_keys, "streak")
        .agg(
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
            count("*").cast("int").alias("months"),
            F.min("revenue_rank").alias("best_rank"),
            to_money(F.sum("revenue")).alias("revenue"),
        )
        .drop("streak")
    )


def query_merchant_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank merchants by revenue and flag those that account for the top 80%."""
    return merchant_revenue_pareto(read_purchases(spark, data_dir))


def query_top_merchant_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how long merchants stay in their city's monthly top five."""
    return top_merchant_streaks(read_purchases(spark, data_dir))
