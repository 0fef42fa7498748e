"""Comparison of each merchant's average ticket with the average of each state it sells in."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillsight.functions.numbers import ratio
from tillsight.operators.joins import broadcast_if_small
from tillsight.operators.totals import compute_sales_kpis
from tillsight.plans.cleaning.directory import with_merchant_name
from tillsight.plans.cleaning.purchases import filter_not_null, prepare_purchases
from tillsight.sources.tables import read_merchants, read_purchases


def compare_merchant_state_tickets(
    purchases: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Return the merchant's average ticket, the statewide average and their ratio for each merchant id and state."""
    amounts = prepare_purchases(purchases, "state_id", "purchase_amount")
    state_averages = compute_sales_kpis(amounts, "state_id").select(
        "state_id", col("avg_ticket").alias("state_avg_ticket")
    )
    merchant_kpis = with_merchant_name(
        compute_sales_kpis(
            filter_not_null(amounts, "merchant_id"), "merchant_id", "state_id"
        ),
        merchants,
    )
    return merchant_kpis.join(broadcast_if_small(state_averages), "state_id").select(
        "merchant_id",
        "state_id",
        "merchant_name",
        "transactions",
        "avg_ticket",
        "state_avg_ticket",
        ratio("avg_ticket", "state_avg_ticket").alias("ticket_ratio"),
    )


def query_merchant_state_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each merchant's average ticket in a state with the statewide average."""
    return compare_merchant_state_tickets(
        read_purchases(spark, data_dir), read_merchants(spark, data_dir)
    )
