"""Cleaning and enrichment of purchases for analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from tillsight.functions.dates import day_of, hour_of_day, month_label, month_start
from tillsight.functions.labels import fill_category, in_installments, name_or_id
from tillsight.operators.joins import join_lookup
from tillsight.operators.totals import as_totals
from tillsight.plans.cleaning.directory import merchant_names
from tillsight.sources.tables import conform_purchases, read_merchants, read_purchases


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, the predicate is pushed down to the scan."""
    for column in columns:
        df = df.filter(isnotnull(column))
    return df


def prepare_purchases(purchases: DataFrame, *required_cols: str) -> DataFrame:
    """Drop purchases with a null in any of ``required_cols`` and add derived columns for grouping.

    Null categories are filled, and ``month_start``, ``sales_day``, ``hour`` and ``in_installments`` are added. Spark
    prunes any of these columns that are not used downstream.
    """
    return filter_not_null(conform_purchases(purchases), *required_cols).withColumns(
        {
            "category": fill_category(),
            "month_start": month_start("purchase_date"),
            "sales_day": day_of("purchase_date"),
            "hour": hour_of_day("purchase_date"),
            "in_installments": in_installments(),
        }
    )


def as_sales(purchases: DataFrame, *required_cols: str) -> DataFrame:
    """Apply ``prepare_purchases`` and convert the result to the totals schema that the reports expect."""
    return as_totals(prepare_purchases(purchases, *required_cols))


def enrich_with_names(
    purchases: DataFrame, name_lookup: DataFrame, may_salt: bool = False
) -> DataFrame:
    """Enrich purchases like ``enrich_purchases``, given a lookup with one row per id, as from ``merchant_names``.

    ``may_salt`` is passed on to ``join_lookup``.
    """
    purchases = conform_purchases(purchases).drop("merchant_name", "month_year", "hour")
    return (
        join_lookup(purchases, name_lookup, "merchant_id", may_salt)
        .withColumn("category", fill_category())
        .select(
            *(f"`{name.replace('`', '``')}`" for name in purchases.columns),
            name_or_id().alias("merchant_name"),
            month_label("purchase_date").alias("month_year"),
            hour_of_day("purchase_date").alias("hour"),
        )
    )


def enrich_purchases(purchases: DataFrame, merchants: DataFrame) -> DataFrame:
    """Fill null categories and add ``merchant_name``, ``month_year`` and ``hour``, keeping one row per purchase.

    A missing merchant name falls back to the merchant id. Extra purchase columns are preserved.
    """
    purchases = conform_purchases(purchases)
    return enrich_with_names(
        purchases, merchant_names(merchants, purchases.schema["merchant_id"].dataType)
    )


def query_enriched_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned and enriched purchases from ``data_dir``."""
    return enrich_purchases(
        read_purchases(spark, data_dir), read_merchants(spark, data_dir)
    )
