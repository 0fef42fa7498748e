"""Rankings of merchants and their markets by revenue or transaction count."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators.ranking import (
    build_ranking_order,
    get_most_frequent_value,
    top_n_per_group,
)
from tillsight.operators.totals import aggregate_sales
from tillsight.plans.cleaning.purchases import as_sales
from tillsight.plans.reports.figures import busiest_merchants, monthly_leaders
from tillsight.sources.tables import read_purchases


def query_monthly_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five merchant ids by revenue for each month and city, with exact totals."""
    return monthly_leaders(as_sales(read_purchases(spark, data_dir))).drop("priced")


def query_busiest_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty merchant ids by transaction count."""
    return busiest_merchants(as_sales(read_purchases(spark, data_dir)))


def query_main_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's most frequent city, with its revenue and transactions in that city."""
    return get_most_frequent_value(
        as_sales(read_purchases(spark, data_dir)), ["merchant_id"], "city_id"
    ).drop("priced")


def query_merchants_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all merchants sorted by revenue in descending order."""
    totals = aggregate_sales(read_purchases(spark, data_dir), "merchant_id").drop(
        "priced"
    )
    return totals.orderBy(*build_ranking_order("revenue", "merchant_id"))


def query_local_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three merchants by revenue per location, sorted by state, city and rank. The rank is dropped."""
    location_cols = ["state_id", "city_id"]
    totals = aggregate_sales(
        read_purchases(spark, data_dir), *location_cols, "merchant_id"
    )
    top_merchants = top_n_per_group(
        totals, location_cols, build_ranking_order("revenue", "merchant_id"), 3
    )
    return top_merchants.orderBy(*location_cols, "rank").select(
        *location_cols, "merchant_id", "revenue"
    )
