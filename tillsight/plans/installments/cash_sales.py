"""Installment versus cash sales: ticket size differences and cannibalization."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    lit,
    sqrt,
    unix_date,
    var_samp,
    when,
)

from tillsight.functions.numbers import (
    to_money_or_zero,
    ratio,
    ratio_to_positive,
    sum_where,
)
from tillsight.operators.joins import join_lookup
from tillsight.operators.summaries import collect_scalar
from tillsight.plans.cleaning.purchases import prepare_purchases
from tillsight.sources.scratch import materialize
from tillsight.sources.tables import read_purchases


def installment_ticket_gap(purchases: DataFrame) -> DataFrame:
    """Run Welch's t-test on installment versus cash tickets for each city and category with at least two of each."""
    market_keys = ["city_id", "category"]
    amount_column = "purchase_amount"
    # Merging partial variances of identical amounts can leave a tiny floating-point error, giving a huge t-value.
    variance = when(
        F.min(amount_column) < F.max(amount_column), var_samp(amount_column)
    ).otherwise(0.0)
    payment_type_stats = (
        prepare_purchases(purchases, "city_id", amount_column)
        .groupBy(*market_keys, "in_installments")
        .agg(
            count("*").alias("n"),
            ratio(F.sum(amount_column), count("*")).alias("mean"),
            variance.alias("variance"),
        )
        .filter(col("n") > 1)
    )

    def select_stat(in_installments: bool, stat_column: str) -> Column:
        return F.max(when(col("in_installments") == in_installments, col(stat_column)))

    return (
        payment_type_stats.groupBy(*market_keys)
        .agg(
            select_stat(True, "n").alias("installment_count"),
            select_stat(False, "n").alias("cash_count"),
            select_stat(True, "mean").alias("installment_avg"),
            select_stat(False, "mean").alias("cash_avg"),
            sqrt(F.sum(col("variance") / col("n"))).alias("standard_error"),
        )
        .dropna(subset=["installment_count", "cash_count"])
        .withColumn(
            "t_value", ratio(col("installment_avg") - col("cash_avg"), "standard_error")
        )
    )


def installment_cannibalization(
    purchases: DataFrame, window_days: int = 90
) -> DataFrame:
    """Compare each merchant's cash revenue in the ``window_days`` before and after its first installment sale.

    The post-period starts on the day of that sale. A merchant is included only if its sales history spans the full
    pre-period and the dataset covers the full post-period.
    """
    valid_purchases = prepare_purchases(
        purchases, "merchant_id", "purchase_date", "purchase_amount"
    )
    is_installment = col("in_installments")
    merchant_dates = materialize(
        valid_purchases.groupBy("merchant_id").agg(
            F.min("sales_day").alias("first_day"),
            F.min(when(is_installment, col("sales_day"))).alias("start_day"),
            F.max("sales_day").alias("last_day"),
        )
    )
    max_epoch_day = lit(collect_scalar(merchant_dates, F.max(unix_date("last_day"))))
    adopters = (
        merchant_dates.filter(datediff("start_day", "first_day") >= window_days)
        .filter(unix_date("start_day") + window_days - 1 <= max_epoch_day)
        .select("merchant_id", "start_day")
    )

    day_offset = datediff("sales_day", "start_day")
    return (
        join_lookup(valid_purchases, adopters, "merchant_id")
        .filter(day_offset.between(-window_days, window_days - 1))
        .groupBy("merchant_id", "start_day")
        .agg(
            to_money_or_zero(sum_where(day_offset < 0)).alias("cash_before"),
            to_money_or_zero(sum_where((day_offset >= 0) & ~is_installment)).alias(
                "cash_after"
            ),
            to_money_or_zero(sum_where(is_installment)).alias("installment_after"),
        )
        .withColumn("cash_ratio", ratio_to_positive("cash_after", "cash_before"))
    )


def query_installment_ticket_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether installment and cash ticket sizes differ in each city and category."""
    return installment_ticket_gap(read_purchases(spark, data_dir))


def query_installment_cannibalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each merchant's cash revenue in the 90 days before and after it adopted installments."""
    return installment_cannibalization(read_purchases(spark, data_dir))
