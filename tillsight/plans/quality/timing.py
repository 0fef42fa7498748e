"""Data quality checks on purchase event time (``purchase_date``) and arrival time (``received_at``)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    last_day,
    lit,
    row_number,
    zeroifnull,
)

from tillsight.functions.dates import day_of, start_of_day
from tillsight.functions.numbers import (
    to_money,
    to_money_or_zero,
    ratio,
    ratio_to_positive,
    sum_where,
)
from tillsight.operators.ranking import build_ranking_order
from tillsight.operators.totals import aggregate_sales
from tillsight.plans.cleaning.purchases import prepare_purchases
from tillsight.sources.tables import read_purchases


def month_completeness(
    purchases: DataFrame, cutoff_days: Sequence[int] = (0, 1, 7, 30)
) -> DataFrame:
    """Measure each month's completeness ``days_waited`` full days after month end, to help schedule the report run.

    Shares are relative to the data received so far, so they overstate the completeness of recent months.
    """
    days_late = datediff(day_of("received_at"), last_day("month_start")).alias(
        "days_late"
    )
    is_within_cutoff = col("days_late") <= col("days_waited")
    transactions = zeroifnull(sum_where(is_within_cutoff, "transactions"))
    revenue = to_money_or_zero(sum_where(is_within_cutoff, "revenue"))
    return (
        aggregate_sales(
            prepare_purchases(purchases, "purchase_date"), "month_start", days_late
        )
        .withColumn("days_waited", explode(lit(list(cutoff_days))))
        .groupBy("month_start", "days_waited")
        .agg(
            transactions.alias("transactions"),
            revenue.alias("revenue"),
            ratio(transactions, F.sum("transactions")).alias("transaction_share"),
            ratio_to_positive(revenue, F.sum("revenue")).alias("revenue_share"),
        )
    )


def midnight_stamp_bias(purchases: DataFrame) -> DataFrame:
    """Return hour 0's revenue and rank, with and without midnight timestamps, per category with sales in that hour.

    A timestamp of exactly 00:00:00 most likely means that only the date was recorded. Enough of these create a false
    peak at hour 0 in the hourly reports.
    """
    is_midnight = col("purchase_date") == start_of_day(col("sales_day"))
    hourly_sales = (
        prepare_purchases(purchases, "purchase_date", "purchase_amount")
        .groupBy("category", "hour")
        .agg(
            count("*").alias("transactions"),
            count_if(is_midnight).alias("stamped_transactions"),
            to_money(F.sum("purchase_amount")).alias("revenue"),
            to_money_or_zero(sum_where(~is_midnight)).alias("unstamped_revenue"),
        )
    )
    ranks = {
        f"{measure}_rank": row_number().over(
            Window.partitionBy("category").orderBy(
                *build_ranking_order(measure, "hour")
            )
        )
        for measure in ("revenue", "unstamped_revenue")
    }
    return hourly_sales.withColumns(ranks).filter(col("hour") == 0).drop("hour")


def query_month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each month's completeness at month end and 1, 7 and 30 days later."""
    return month_completeness(read_purchases(spark, data_dir))


def query_midnight_stamp_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how much purchases with date-only timestamps inflate hour 0."""
    return midnight_stamp_bias(read_purchases(spark, data_dir))
