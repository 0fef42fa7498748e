"""Graph analysis of cities connected by shared merchants.

Purchases are aggregated into one basket of distinct cities per merchant, then into one edge weight per city pair. The
graph size therefore depends on the number of cities rather than on data volume.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    isnull,
    lit,
    size,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
)

from tillsight.operators.communities import detect_communities
from tillsight.operators.cooccurrence import compute_cooccurrence
from tillsight.operators.ranking import build_ranking_order, get_most_frequent_value
from tillsight.operators.totals import merge_totals
from tillsight.operators.walks import personalised_pagerank
from tillsight.plans.cleaning.purchases import as_sales, filter_not_null
from tillsight.sources.scratch import materialize
from tillsight.sources.tables import read_purchases


def build_shared_merchant_edges(merchant_cities: DataFrame) -> DataFrame:
    """Build weighted edges (``a``, ``b``, ``weight``) between cities from one ``cities`` array per merchant.

    A merchant in k cities adds 1 / (k - 1) to each pair, so a large chain contributes no more total weight to a city
    than a merchant with two locations.
    """
    city_count = size("cities")
    weights = array_repeat(F.pow(city_count - 1, -0.5), city_count)
    baskets = merchant_cities.filter(city_count > 1).select(
        col("cities").alias("items"), weights.alias("weights")
    )
    return compute_cooccurrence(baskets).filter(col("a") != col("b"))


def rank_expansion_cities(
    purchases: DataFrame, restart_probability: float = 0.15, tolerance: float = 1e-6
) -> DataFrame:
    """Score each city as a second location using personalised PageRank from the highest-revenue (primary) city.

    Each step of the random walk picks a purchase in the current city, then a purchase from the same merchant, and
    moves to that purchase's city. With ``restart_probability`` it returns to the primary city instead. The score is
    the city's stationary probability.
    """
    sales = as_sales(purchases, "merchant_id", "city_id", "purchase_amount")
    merchant_city_totals = materialize(merge_totals(sales, "merchant_id", "city_id"))
    city_totals = merge_totals(merchant_city_totals, "city_id")
    primary_city = city_totals.orderBy(
        *build_ranking_order("revenue", "city_id")
    ).first()
    if primary_city is None:
        return city_totals.select(
            "city_id", lit(False).alias("is_primary"), lit(0.0).alias("score")
        )

    # A merchant with n purchases, x in one city and y in another, adds x * y / n to the weight of their edge.
    baskets = (
        merchant_city_totals.groupBy("merchant_id")
        .agg(
            collect_list(struct("city_id", "transactions")).alias("visits"),
            F.sum("transactions").alias("n"),
        )
        .select(
            col("visits.city_id").alias("items"),
            transform("visits.transactions", lambda count: count / sqrt("n")).alias(
                "weights"
            ),
        )
    )
    scores = personalised_pagerank(
        compute_cooccurrence(baskets),
        primary_city.city_id,
        restart_probability,
        tolerance,
    )
    return city_totals.join(
        scores.withColumnRenamed("node", "city_id"), "city_id", "left"
    ).select(
        "city_id",
        (col("city_id") == primary_city.city_id).alias("is_primary"),
        zeroifnull("score").alias("score"),
    )


def detect_trade_areas(purchases: DataFrame) -> DataFrame:
    """Cluster cities into trade areas based on shared merchants.

    Areas are communities in the graph from ``build_shared_merchant_edges`` and fit it at least as well as grouping by
    state. ``shared_merchants`` counts a city's merchants that also sell elsewhere; a city with none forms its own area.
    ``area_id`` is the smallest city id in the area.
    """
    sales = as_sales(purchases, "merchant_id", "city_id")
    merchant_city_pairs = sales.select("merchant_id", "city_id").distinct()
    by_merchant = merchant_city_pairs.groupBy("merchant_id").agg(
        collect_list("city_id").alias("cities")
    )
    merchant_cities = materialize(by_merchant.select("cities"))
    cities = (
        merchant_cities.select(
            explode("cities").alias("city_id"), (size("cities") > 1).alias("is_shared")
        )
        .groupBy("city_id")
        .agg(count_if("is_shared").alias("shared_merchants"))
    )
    state_lookup = get_most_frequent_value(
        filter_not_null(sales, "state_id"), ["city_id"], "state_id"
    ).select("city_id", "state_id")
    cities = materialize(cities.join(state_lookup, "city_id", "left"))

    # Use even ids for states and odd ids for cities without a state to avoid collisions.
    state_community_id = coalesce(
        col("state_id").cast("bigint") * 2, col("city_id").cast("bigint") * 2 + 1
    )
    state_communities = (
        cities.filter(col("shared_merchants") > 0)
        .select("city_id", state_community_id)
        .toDF("node", "community")
    )
    communities = detect_communities(
        build_shared_merchant_edges(merchant_cities), state_communities
    ).withColumnRenamed("node", "city_id")

    area_window = Window.partitionBy(
        "community", when(isnull("community"), col("city_id"))
    )
    return cities.join(communities, "city_id", "left").select(
        "city_id",
        "shared_merchants",
        F.min("city_id").over(area_window).alias("area_id"),
        F.count("*").over(area_window).alias("area_size"),
    )


def query_expansion_city_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score cities as second locations for a merchant based in the highest-revenue city."""
    return rank_expansion_cities(read_purchases(spark, data_dir))


def query_trade_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into trade areas based on shared merchants."""
    return detect_trade_areas(read_purchases(spark, data_dir))
