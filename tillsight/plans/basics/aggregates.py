"""Basic sums, counts and averages at the grains used by the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, count, grouping, when

from tillsight.operators.layout import format_thousands
from tillsight.operators.totals import compute_sales_kpis, aggregate_sales
from tillsight.plans.cleaning.purchases import prepare_purchases
from tillsight.sources.tables import read_purchases

COUNT_GRAINS = (
    ("merchant_id",),
    ("merchant_id", "city_id"),
    ("merchant_id", "category"),
    ("city_id", "category"),
)


def query_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase count as a single row. Cleaning is skipped because it preserves the row count."""
    return read_purchases(spark, data_dir).agg(count("*").alias("records"))


def query_monthly_merchant_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and transactions by month, city and merchant."""
    purchases = prepare_purchases(read_purchases(spark, data_dir))
    return aggregate_sales(purchases, "month_start", "city_id", "merchant_id").drop(
        "priced"
    )


def query_merchant_state_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average ticket by merchant id and state."""
    return compute_sales_kpis(
        read_purchases(spark, data_dir), "merchant_id", "state_id"
    ).drop("revenue", "transactions")


def query_transaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions at each of the ``COUNT_GRAINS`` in one pass. ``grain`` lists each row's grouping columns."""
    keys = ["merchant_id", "city_id", "category"]
    grain = concat_ws(",", *(when(grouping(key) == 0, key) for key in keys))
    grouped = prepare_purchases(read_purchases(spark, data_dir)).groupingSets(
        [list(columns) for columns in COUNT_GRAINS], *keys
    )
    return grouped.agg(grain.alias("grain"), count("*").alias("transactions")).select(
        "grain", *keys, "transactions"
    )


def query_city_category_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, transactions and average ticket by city and category."""
    return compute_sales_kpis(
        prepare_purchases(read_purchases(spark, data_dir)), "city_id", "category"
    )


def query_formatted_merchant_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's revenue and transactions, formatted as in the reports."""
    totals = aggregate_sales(read_purchases(spark, data_dir), "merchant_id").drop(
        "priced"
    )
    return format_thousands(totals, "revenue", "transactions")
