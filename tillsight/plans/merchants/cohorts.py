"""Merchant retention and revenue by monthly cohort."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillsight.functions.dates import month_number
from tillsight.functions.numbers import to_money_or_zero, ratio
from tillsight.operators.gaps import fill_months
from tillsight.operators.totals import aggregate_sales
from tillsight.plans.cleaning.purchases import prepare_purchases
from tillsight.sources.tables import read_purchases


def new_merchant_cohorts(purchases: DataFrame) -> DataFrame:
    """Return monthly active merchants and revenue per cohort, defined by the month of a merchant's first sale."""
    merchant_months = aggregate_sales(
        prepare_purchases(purchases, "merchant_id", "purchase_date"),
        "merchant_id",
        "month_start",
    )
    cohort_months = (
        merchant_months.withColumn(
            "cohort_month", F.min("month_start").over(Window.partitionBy("merchant_id"))
        )
        .groupBy("cohort_month", "month_start")
        .agg(count("*").alias("active_merchants"), F.sum("revenue").alias("revenue"))
    )
    # Every merchant is active in its cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_merchants").over(Window.partitionBy("cohort_month"))
    return (
        fill_months(cohort_months, "cohort_month")
        .fillna({"active_merchants": 0})
        .select(
            "cohort_month",
            (month_number("month_start") - month_number("cohort_month")).alias(
                "age_months"
            ),
            cohort_size.alias("cohort_size"),
            "active_merchants",
            ratio("active_merchants", cohort_size).alias("active_share"),
            to_money_or_zero("revenue").alias("revenue"),
        )
    )


def query_new_merchant_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track retention and revenue for each monthly cohort of new merchants."""
    return new_merchant_cohorts(read_purchases(spark, data_dir))
