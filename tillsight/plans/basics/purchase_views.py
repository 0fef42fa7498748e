"""Views with one row per purchase, each showing the input and output of one cleaning or labelling rule."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.dates import hour_label, hour_of_day, month_label
from tillsight.functions.labels import fill_category, in_installments, installment_type
from tillsight.operators.joins import join_lookup
from tillsight.operators.layout import project
from tillsight.plans.cleaning.directory import merchant_names
from tillsight.sources.tables import read_merchants, read_purchases

LEDGER_HEADERS = {
    "purchase_date": "Date",
    "state_id": "State_ID",
    "city_id": "City",
    "merchant_id": "Merchant_ID",
    "category": "Category",
    "purchase_amount": "Amount",
}


def query_filled_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases with null categories replaced by a default label."""
    return read_purchases(spark, data_dir).withColumn("category", fill_category())


def query_listed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join purchases to merchant names from the directory, leaving the name null where none is listed."""
    return join_lookup(
        read_purchases(spark, data_dir),
        merchant_names(read_merchants(spark, data_dir)),
        "merchant_id",
    )


def query_purchase_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the purchase columns in ``LEDGER_HEADERS`` and rename them to their report headers."""
    return project(read_purchases(spark, data_dir), LEDGER_HEADERS)


def query_installment_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase's installment flag and the corresponding label."""
    is_installment = in_installments()
    return read_purchases(spark, data_dir).select(
        "merchant_id",
        "installments",
        is_installment.alias("in_installments"),
        installment_type(is_installment).alias("installment_type"),
    )


def query_month_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting month label of each purchase."""
    label = month_label("purchase_date").alias("month_year")
    return read_purchases(spark, data_dir).select("merchant_id", "purchase_date", label)


def query_purchase_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting hour of day of each purchase."""
    hour = hour_of_day("purchase_date").alias("hour")
    return read_purchases(spark, data_dir).select("merchant_id", "purchase_date", hour)


def query_hour_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase's hour of day with its four-digit label."""
    return query_purchase_hours(spark, data_dir).withColumn(
        "hour_label", hour_label("hour")
    )
