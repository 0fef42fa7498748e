"""City-level views of the profit model."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.numbers import margin_percent
from tillsight.plans.cleaning.purchases import prepare_purchases
from tillsight.plans.installments.profit import aggregate_profit
from tillsight.sources.tables import read_purchases


def query_city_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross profit, expected default loss and net profit by city, with and without installments."""
    purchases = prepare_purchases(read_purchases(spark, data_dir), "purchase_amount")
    return aggregate_profit(purchases, ["city_id", "in_installments"]).drop(
        "installment_revenue"
    )


def query_city_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's net profit as a percentage of its revenue, to one decimal place."""
    profit = aggregate_profit(
        prepare_purchases(read_purchases(spark, data_dir), "purchase_amount"),
        ["city_id"],
    )
    margin = margin_percent("net_profit", "revenue").alias("margin_pct")
    return profit.select("city_id", "revenue", "net_profit", margin)
