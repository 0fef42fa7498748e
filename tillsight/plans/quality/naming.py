"""Data quality checks on the merchant name lookup for purchases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
    lower,
    min_by,
    trim,
    when,
)

from tillsight.functions.numbers import to_money, ratio
from tillsight.operators.totals import compute_sales_kpis, aggregate_sales
from tillsight.plans.cleaning.directory import merchant_names, with_merchant_name
from tillsight.plans.cleaning.purchases import prepare_purchases
from tillsight.sources.tables import read_merchants, read_purchases


def merchant_lookup_coverage(purchases: DataFrame, merchants: DataFrame) -> DataFrame:
    """Return the merchant id count, transactions and revenue for each lookup ``status``.

    An id with sales is ``named``, ``unnamed`` (in the directory without a name) or ``unlisted`` (not in the directory).
    A directory id without sales is ``unused``, and purchases with a null id are ``no_id``.
    """
    merchant_sales = aggregate_sales(prepare_purchases(purchases), "merchant_id")
    directory = merchant_names(merchants).withColumn("listed", lit(True))
    status = (
        when(isnull("merchant_id"), "no_id")
        .when(isnull("transactions"), "unused")
        .when(isnull("listed"), "unlisted")
        .when(isnull("merchant_name"), "unnamed")
        .otherwise("named")
    )
    return (
        merchant_sales.join(directory, "merchant_id", "full")
        .groupBy(status.alias("status"))
        .agg(
            count("merchant_id").alias("merchant_ids"),
            coalesce(F.sum("transactions"), lit(0)).alias("transactions"),
            to_money(F.sum("revenue")).alias("revenue"),
        )
    )


def shared_merchant_names(purchases: DataFrame, merchants: DataFrame) -> DataFrame:
    """Return names shared by multiple ids with sales, with the pooled average ticket and the per-id min and max."""
    merchant_kpis = compute_sales_kpis(
        prepare_purchases(purchases, "merchant_id", "purchase_amount"), "merchant_id"
    )
    min_avg = F.min("avg_ticket")
    max_avg = F.max("avg_ticket")
    # Clamp the pooled average: when all ids have the same average, floating-point error could push it out of range.
    pooled_avg = least(
        max_avg, greatest(min_avg, ratio(F.sum("revenue"), F.sum("transactions")))
    )
    return (
        with_merchant_name(merchant_kpis, merchants)
        .groupBy("merchant_name")
        .agg(
            count("*").alias("merchant_ids"),
            F.sum("transactions").alias("transactions"),
            pooled_avg.alias("pooled_avg"),
            min_avg.alias("lowest_avg"),
            max_avg.alias("highest_avg"),
        )
        .filter(col("merchant_ids") > 1)
    )


def merchant_id_near_misses(purchases: DataFrame, merchants: DataFrame) -> DataFrame:
    """Return sales totals for merchant ids that match the directory only after trimming and lowercasing.

    ``listed_as`` is the smallest matching directory id. Correcting it would resolve ``merchant_name`` for those sales.
    """
    normalized_id = lower(trim("merchant_id")).alias("folded_id")
    directory = merchant_names(merchants)
    normalized_directory = directory.groupBy(normalized_id).agg(
        F.min("merchant_id").alias("listed_as"),
        min_by("merchant_name", "merchant_id").alias("merchant_name"),
    )
    return (
        aggregate_sales(prepare_purchases(purchases, "merchant_id"), "merchant_id")
        .join(directory, "merchant_id", "left_anti")
        .select("*", normalized_id)
        .join(normalized_directory, "folded_id")
        .select("merchant_id", "listed_as", "merchant_name", "transactions", "revenue")
    )


def query_merchant_lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much revenue resolves to a merchant name and how many directory merchants have no sales."""
    return merchant_lookup_coverage(
        read_purchases(spark, data_dir), read_merchants(spark, data_dir)
    )


def query_shared_merchant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List names shared by multiple merchant ids, with the range of their per-id average tickets."""
    return shared_merchant_names(
        read_purchases(spark, data_dir), read_merchants(spark, data_dir)
    )


def query_merchant_id_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchant ids with sales that fail the directory lookup only because of case or surrounding spaces."""
    return merchant_id_near_misses(
        read_purchases(spark, data_dir), read_merchants(spark, data_dir)
    )
