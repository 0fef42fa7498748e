"""Views with one row per merchant with sales: display name, top city and category, and comparison with that city."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.labels import category_match_label
from tillsight.operators.ranking import get_most_frequent_value
from tillsight.operators.totals import merge_totals
from tillsight.plans.cleaning.directory import with_merchant_name
from tillsight.plans.cleaning.purchases import as_sales
from tillsight.plans.merchants.profiles import with_city_category
from tillsight.sources.tables import read_merchants, read_purchases


def merchant_habits(sales: DataFrame) -> DataFrame:
    """Return the most frequent city (possibly null) and category for each non-null merchant id, with their counts."""
    # Each branch shuffles by merchant once and reuses that partitioning for the aggregation, ranking and join.
    totals = merge_totals(sales, "merchant_id", "city_id", "category").repartition(
        "merchant_id"
    )

    def get_top_value(column: str, alias: str) -> DataFrame:
        modes = get_most_frequent_value(totals, ["merchant_id"], column).select(
            "merchant_id", column, "transactions"
        )
        return modes.toDF("merchant_id", alias, f"{alias}_transactions")

    return get_top_value("city_id", "top_city").join(
        get_top_value("category", "top_category"), "merchant_id"
    )


def query_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display name of each merchant with sales, falling back to its id if the directory has no name."""
    merchant_ids = read_purchases(spark, data_dir).select("merchant_id").distinct()
    return with_merchant_name(merchant_ids, read_merchants(spark, data_dir))


def query_merchant_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent city and category of each merchant in ``data_dir``."""
    return merchant_habits(as_sales(read_purchases(spark, data_dir)))


def query_main_city_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant that has a main city, with that city's most frequent category."""
    sales = as_sales(read_purchases(spark, data_dir))
    main_cities = get_most_frequent_value(sales, ["merchant_id"], "city_id").select(
        "merchant_id", "city_id"
    )
    return with_city_category(
        main_cities.toDF("merchant_id", "top_city"), sales, how="inner"
    )


def query_category_match_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each merchant that has a main city by whether its top category matches that city's."""
    sales = as_sales(read_purchases(spark, data_dir))
    return with_city_category(merchant_habits(sales), sales, how="inner").select(
        "merchant_id",
        "top_category",
        "city_category",
        category_match_label("top_category", "city_category").alias("match_label"),
    )
