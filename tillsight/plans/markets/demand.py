"""Category mix across cities: association, lift and similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, least, lit, sqrt, when

from tillsight.functions.numbers import ratio
from tillsight.operators.gaps import fill_grid
from tillsight.operators.neighbours import find_cosine_neighbours
from tillsight.operators.summaries import collect_scalar
from tillsight.operators.totals import count_transactions
from tillsight.plans.cleaning.purchases import prepare_purchases
from tillsight.sources.scratch import materialize
from tillsight.sources.tables import read_purchases


def city_category_association(purchases: DataFrame) -> DataFrame:
    """Return one row with Pearson's chi-square and Cramér's V for city versus category.

    Both are null with fewer than two cities or categories. An empty cell contributes exactly its expected count, so
    these contributions are summed per city without materializing the empty cells.
    """
    cell_counts, city_totals, category_totals, grand_total = _build_contingency_table(
        purchases
    )
    expected = col("city_total").cast("double") * col("category_total") / grand_total
    nonempty_cells_term = F.sum((col("transactions") - expected) ** 2 / expected)
    empty_cells_term = (
        col("city_total").cast("double")
        * (grand_total - F.sum("category_total"))
        / grand_total
    )
    chi_square_by_city = (
        cell_counts.join(city_totals, "city_id")
        .join(category_totals, "category")
        .groupBy("city_id", "city_total")
        .agg((nonempty_cells_term + empty_cells_term).alias("chi_square"))
    )

    min_degrees_of_freedom = least("cities", "categories") - 1
    return (
        chi_square_by_city.agg(
            lit(grand_total).cast("bigint").alias("transactions"),
            count("*").alias("cities"),
            lit(category_totals.count()).cast("bigint").alias("categories"),
            F.sum("chi_square").alias("chi_square"),
        )
        .withColumn("chi_square", when(min_degrees_of_freedom > 0, col("chi_square")))
        .withColumn(
            "cramers_v",
            sqrt(ratio("chi_square", col("transactions") * min_degrees_of_freedom)),
        )
    )


def city_category_lift(purchases: DataFrame) -> DataFrame:
    """Return each category's share of purchases in every city, its overall share, and their ratio (lift).

    A lift below 1 means the category is under-served in the city; 0 means it is absent.
    """
    cell_counts, city_totals, category_totals, grand_total = _build_contingency_table(
        purchases
    )
    return (
        fill_grid(cell_counts, city_totals, category_totals, ["city_id", "category"])
        .fillna({"transactions": 0})
        .withColumn("city_share", ratio("transactions", "city_total"))
        .withColumn("market_share", ratio("category_total", lit(grand_total)))
        .withColumn("lift", ratio("city_share", "market_share"))
        .drop("city_total", "category_total")
    )


def find_similar_cities(purchases: DataFrame, num_neighbours: int = 5) -> DataFrame:
    """Return each city's nearest neighbours by cosine similarity of transaction counts per hour and category."""
    feature_key = concat_ws(" ", "hour", "category")
    profiles = count_transactions(
        prepare_purchases(purchases, "city_id", "purchase_date"),
        "city_id",
        "hour",
        "category",
    )
    features = profiles.select("city_id", feature_key, "transactions").toDF(
        "item", "feature", "weight"
    )
    neighbours = find_cosine_neighbours(features, num_neighbours).select(
        "item", "rank", "neighbour", "similarity"
    )
    return neighbours.toDF(
        "city_id", "similarity_rank", "similar_city_id", "similarity"
    )


def _build_contingency_table(
    purchases: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame, int]:
    """Return transaction counts by city and category, by city, by category and overall, scanning purchases once."""
    cell_counts = materialize(
        count_transactions(
            prepare_purchases(purchases, "city_id"), "city_id", "category"
        )
    )
    city_totals = cell_counts.groupBy("city_id").agg(
        F.sum("transactions").alias("city_total")
    )
    category_totals = cell_counts.groupBy("category").agg(
        F.sum("transactions").alias("category_total")
    )
    return (
        cell_counts,
        city_totals,
        category_totals,
        collect_scalar(cell_counts, F.sum("transactions")) or 0,
    )


def query_city_category_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the strength of association between city and category."""
    return city_category_association(read_purchases(spark, data_dir))


def query_city_category_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which categories are over- or under-served in each city."""
    return city_category_lift(read_purchases(spark, data_dir))


def query_similar_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's five nearest neighbours by demand profile."""
    return find_similar_cities(read_purchases(spark, data_dir))
