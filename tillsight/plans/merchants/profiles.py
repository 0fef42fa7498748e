"""Merchant profiles: top city, top category, and whether that matches the city's top category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, min_by, struct, when

from tillsight.functions.numbers import to_money
from tillsight.operators.joins import broadcast_if_small
from tillsight.operators.ranking import (
    get_most_frequent_value,
    with_most_frequent_value,
)
from tillsight.operators.totals import merge_totals
from tillsight.plans.cleaning.directory import with_merchant_name
from tillsight.plans.cleaning.purchases import as_sales, filter_not_null
from tillsight.sources.tables import read_merchants, read_purchases


def with_city_category(
    profiles: DataFrame, sales: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``city_category``, the most frequent category among all sales in each profile's ``top_city``."""
    top_categories = get_most_frequent_value(
        filter_not_null(sales, "city_id"), ["city_id"], "category"
    ).select("city_id", "category")
    joined = profiles.join(
        broadcast_if_small(top_categories.toDF("top_city", "city_category")),
        "top_city",
        how,
    )
    return joined.select(*profiles.columns, "city_category")


def merchant_profiles(purchases: DataFrame, merchants: DataFrame) -> DataFrame:
    """Return each merchant's sales totals, most frequent non-null city and category, and that city's top category."""
    sales = as_sales(purchases)
    totals = merge_totals(
        filter_not_null(sales, "merchant_id"), "merchant_id", "city_id", "category"
    )
    totals = with_most_frequent_value(totals, "merchant_id", "category", "top_category")
    city_sort_key = when(isnotnull("city_id"), struct(-col("transactions"), "city_id"))
    profiles = (
        merge_totals(totals, "merchant_id", "top_category", "city_id")
        .groupBy("merchant_id", "top_category")
        .agg(
            F.sum("transactions").alias("transactions"),
            to_money(F.sum("revenue")).alias("revenue"),
            count("city_id").alias("cities"),
            min_by("city_id", city_sort_key).alias("top_city"),
        )
    )
    return with_city_category(with_merchant_name(profiles, merchants), sales).select(
        "merchant_id",
        "merchant_name",
        "transactions",
        "revenue",
        "cities",
        "top_city",
        "top_category",
        "city_category",
        (col("top_category") == col("city_category")).alias("same_category"),
    )


def query_merchant_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each merchant by sales totals, top city and top category."""
    return merchant_profiles(
        read_purchases(spark, data_dir), read_merchants(spark, data_dir)
    )
