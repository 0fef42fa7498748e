"""Demand-based opening hours and shift planning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, weekday

from tillsight.functions.dates import HOURS_PER_DAY
from tillsight.functions.numbers import to_money_or_zero, ratio_to_positive, sum_where
from tillsight.operators.day_windows import (
    find_top_revenue_windows,
    find_shortest_windows,
)
from tillsight.operators.gaps import fill_hours
from tillsight.operators.totals import aggregate_sales, count_transactions
from tillsight.plans.cleaning.purchases import prepare_purchases
from tillsight.sources.tables import read_purchases

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def find_best_opening_windows(
    purchases: DataFrame, window_lengths: Sequence[int] = (10, 12, 14)
) -> DataFrame:
    """Return the highest-revenue opening window and its revenue share per city, category and window length."""
    market_keys = ["city_id", "category"]
    hourly_sales = aggregate_sales(
        prepare_purchases(purchases, "city_id", "purchase_date", "purchase_amount"),
        *market_keys,
        "hour",
    )
    return find_top_revenue_windows(hourly_sales, market_keys, window_lengths).select(
        *market_keys,
        "hours_open",
        "open_hour",
        ((col("open_hour") + col("hours_open")) % HOURS_PER_DAY).alias("close_hour"),
        "revenue",
        ratio_to_positive("revenue", "day_revenue").alias("revenue_share"),
    )


def find_merchant_core_hours(
    purchases: DataFrame, coverage_percent: int = 80
) -> DataFrame:
    """Return the shortest daily window that covers ``coverage_percent`` of each merchant's purchases."""
    hourly_counts = count_transactions(
        prepare_purchases(purchases, "merchant_id", "purchase_date"),
        "merchant_id",
        "hour",
    )
    return find_shortest_windows(hourly_counts, ["merchant_id"], coverage_percent)


def pivot_revenue_by_weekday_hour(purchases: DataFrame) -> DataFrame:
    """Pivot each city's revenue into 24 hourly rows with one column per weekday."""
    valid_purchases = prepare_purchases(
        purchases, "city_id", "purchase_date", "purchase_amount"
    )
    hourly_revenue = (
        aggregate_sales(
            valid_purchases,
            "city_id",
            "hour",
            weekday("purchase_date").alias("weekday"),
        )
        .groupBy("city_id", "hour")
        .agg(
            *(
                sum_where(col("weekday") == index, "revenue").alias(day)
                for index, day in enumerate(WEEKDAYS)
            )
        )
    )
    return fill_hours(hourly_revenue, ["city_id"]).select(
        "city_id",
        col("hour").alias("hour_of_day"),
        *(to_money_or_zero(day).alias(day) for day in WEEKDAYS),
    )


def query_best_opening_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest-revenue 10-, 12- and 14-hour opening windows per city and category."""
    return find_best_opening_windows(read_purchases(spark, data_dir))


def query_merchant_core_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest daily window that covers 80% of each merchant's purchases."""
    return find_merchant_core_hours(read_purchases(spark, data_dir))


def query_weekday_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each city's revenue by hour and weekday for shift planning."""
    return pivot_revenue_by_weekday_hour(read_purchases(spark, data_dir))
