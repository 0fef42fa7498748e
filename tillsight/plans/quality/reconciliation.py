"""Reconciliation checks on published reports: gaps against source totals and changes after month-end close."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, col, count, lit

from tillsight.functions.dates import month_start
from tillsight.functions.numbers import to_money, to_money_or_zero, sum_where
from tillsight.operators.ranking import build_ranking_order, top_n_per_group
from tillsight.operators.totals import merge_totals
from tillsight.plans.cleaning.purchases import (
    as_sales,
    filter_not_null,
    prepare_purchases,
)
from tillsight.plans.reports.catalog import TIME_GRAIN, build_standard_reports
from tillsight.sources.scratch import materialize
from tillsight.sources.tables import read_purchases

# These reports aggregate all purchases, so their totals should match the source totals.
SUMMARY_REPORTS = (
    "q5_cities_analysis",
    "q5_recommended_categories",
    "q5_seasonality",
    "q5_recommended_hours",
    "q5_installment_analysis",
)


def report_totals_check(purchases: DataFrame) -> DataFrame:
    """Sum each summary report's rounded metrics and compare them with the source purchase totals."""
    sales = as_sales(purchases)
    rollup = materialize(merge_totals(sales, *TIME_GRAIN))
    source_totals = merge_totals(rollup).first()
    reports = build_standard_reports()

    def compute_report_totals(name: str) -> DataFrame:
        report = reports[name]
        return report.compute(rollup if report.grain == TIME_GRAIN else sales).agg(
            lit(name).alias("report"),
            count("*").alias("report_rows"),
            coalesce(F.sum("transactions"), lit(0)).alias("shown_transactions"),
            to_money_or_zero(F.sum(bround("revenue"))).alias("shown_revenue"),
        )

    return reduce(
        DataFrame.unionByName, map(compute_report_totals, SUMMARY_REPORTS)
    ).withColumns(
        {
            "missing_transactions": lit(source_totals.transactions or 0)
            - col("shown_transactions"),
            "revenue_gap": to_money(
                lit(source_totals.revenue or 0) - col("shown_revenue")
            ),
        }
    )


def top_merchants_run_diff(purchases: DataFrame, places: int = 5) -> DataFrame:
    """Return merchants whose rank in a city's monthly top N changed because of late-arriving purchases.

    The closing ranking uses only purchases received by month end, and the final ranking uses all purchases. A rank
    is null when the merchant is outside that ranking's top ``places``.
    """
    group_keys = ["month_start", "city_id"]
    revenues = (
        prepare_purchases(
            purchases, "merchant_id", "city_id", "purchase_date", "purchase_amount"
        )
        .groupBy(*group_keys, "merchant_id")
        .agg(
            sum_where(month_start("received_at") <= col("month_start")).alias(
                "closing_revenue"
            ),
            F.sum("purchase_amount").alias("final_revenue"),
        )
    )

    def rank_merchants(revenue_col: str, rank_col: str) -> DataFrame:
        return top_n_per_group(
            filter_not_null(revenues, revenue_col),
            group_keys,
            build_ranking_order(revenue_col, "merchant_id"),
            places,
            rank_col,
        )

    closing = rank_merchants("closing_revenue", "closing_rank")
    final = rank_merchants("final_revenue", "final_rank")
    comparison_cols = ["closing_rank", "final_rank", "closing_revenue", "final_revenue"]
    return (
        closing.unionByName(final, allowMissingColumns=True)
        .groupBy(*group_keys, "merchant_id")
        .agg(*(F.max(name).alias(name) for name in comparison_cols))
        .filter(~col("closing_rank").eqNullSafe(col("final_rank")))
    )


def query_report_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the five summary reports against the source purchases."""
    return report_totals_check(read_purchases(spark, data_dir))


def query_top_merchants_run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show where late-arriving purchases changed a monthly top five after month-end close."""
    return top_merchants_run_diff(read_purchases(spark, data_dir))
