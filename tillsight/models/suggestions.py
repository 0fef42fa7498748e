"""Recommend new cities for each merchant using item-based collaborative filtering.

Two cities have an affinity when they share more merchants than expected from their sizes. A candidate city's score is
its affinity to the merchant's existing cities, weighted by the merchant's share of purchases in each, plus a global
popularity term. The popularity weight is tuned on a validation period before the cutoff.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    concat,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    rint,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from tillsight.functions.dates import start_of_day
from tillsight.operators.joins import broadcast_if_small
from tillsight.operators.ranking import build_ranking_order, top_n_per_group
from tillsight.operators.summaries import collect_scalar
from tillsight.plans.cleaning.purchases import prepare_purchases
from tillsight.plans.markets.network import build_shared_merchant_edges
from tillsight.sources.scratch import materialize
from tillsight.sources.tables import read_purchases

BACKTEST_CUTOFF = dt.date(2024, 9, 1)
# Candidate popularity weights, applied per merchant city beyond the first. The earliest wins ties during tuning.
POPULARITY_WEIGHTS = (0.0, 0.1, 0.3, 1.0)
# Baseline weight that always applies, so that popularity breaks ties.
_MIN_POPULARITY_WEIGHT = 1e-6
# Candidate lookup keys: each matches either all cities related to one city or one position in the popularity ranking.
_CANDIDATE_SOURCES_TYPE = "array<struct<of_market:boolean,key:bigint,share:double>>"


def recommend_merchant_cities(
    purchases: DataFrame,
    cutoff: dt.date,
    places: int = 5,
    validation_days: int = 182,
    popularity_weights: Sequence[float] = POPULARITY_WEIGHTS,
) -> DataFrame:
    """Return each merchant's top ``places`` cities among those where it had no sales before ``cutoff``.

    ``entered`` indicates whether the merchant later sold there. The weight is chosen from ``popularity_weights`` to
    maximise the merchant hit rate in the last ``validation_days`` before the cutoff, training on earlier purchases.
    """
    ts = col("purchase_date")
    validation_start = cutoff - dt.timedelta(days=validation_days)
    city_counts = materialize(
        prepare_purchases(purchases, "merchant_id", "city_id", "purchase_date")
        .groupBy("merchant_id", "city_id")
        .agg(
            count_if(ts < start_of_day(validation_start)).alias("early"),
            count_if(ts < start_of_day(cutoff)).alias("past"),
        )
    )
    validation_recs = _generate_recommendations(
        _build_merchant_footprints(city_counts.filter(col("past") > 0), "early"),
        places,
        popularity_weights,
    )
    hits_by_weight = dict(
        validation_recs.filter("entered")
        .groupBy("say")
        .agg(count_distinct("merchant_id"))
        .collect()
    )
    best_weight = max(
        popularity_weights, key=lambda weight: hits_by_weight.get(weight, 0)
    )
    recommendations = _generate_recommendations(
        _build_merchant_footprints(city_counts, "past"), places, [best_weight]
    )
    return recommendations.select(
        "merchant_id", "suggestion_rank", "city_id", "entered"
    )


def _build_merchant_footprints(city_counts: DataFrame, count_col: str) -> DataFrame:
    """Return each merchant's ``cities`` with purchases in ``count_col``, their ``shares``, and those ``entered_later``."""
    has_purchases = col(count_col) > 0
    merchants = city_counts.groupBy("merchant_id").agg(
        collect_list(when(has_purchases, struct("city_id", count_col))).alias("own"),
        collect_list(when(~has_purchases, col("city_id"))).alias("entered_later"),
        F.sum(count_col).alias("total"),
    )
    shares = transform(f"own.{count_col}", lambda count: count / col("total")).alias(
        "shares"
    )
    active = merchants.filter(col("total") > 0)
    return materialize(
        active.select(
            "merchant_id", col("own.city_id").alias("cities"), shares, "entered_later"
        )
    )


def _generate_recommendations(
    footprints: DataFrame, places: int, popularity_weights: Sequence[float]
) -> DataFrame:
    """Generate recommendations for each popularity weight, identified by the ``say`` column.

    A merchant with k cities excludes at most k from the popularity ranking, so a city with no affinity can only be
    recommended if it ranks in the top ``places + k``.
    """
    popularity = broadcast_if_small(materialize(_compute_city_popularity(footprints)))
    # Repartition by merchant now to avoid shuffling the much larger candidate set later.
    merchants = footprints.repartition("merchant_id")
    city = col("city_id")
    city_keys = zip_with(
        "cities",
        "shares",
        lambda key, share: struct(lit(False), key.cast("bigint"), share),
    )
    positions = sequence(lit(1).cast("bigint"), size("cities") + places)
    popularity_keys = transform(positions, lambda key: struct(lit(True), key, lit(0.0)))
    candidate_sources = concat(
        city_keys.cast(_CANDIDATE_SOURCES_TYPE),
        popularity_keys.cast(_CANDIDATE_SOURCES_TYPE),
    )
    lookup = _compute_city_affinities(footprints).select(
        lit(False).alias("of_market"), "key", "city_id", "strength"
    )
    lookup = lookup.union(popularity.select(lit(True), "position", "city_id", lit(0.0)))

    candidates = (
        merchants.select(
            "merchant_id", "cities", "entered_later", inline(candidate_sources)
        )
        .join(broadcast_if_small(materialize(lookup)), ["of_market", "key"])
        .filter(~array_contains("cities", city))
        .groupBy(
            "merchant_id", city, array_contains("entered_later", city).alias("entered")
        )
        .agg(
            F.sum(col("share") * col("strength")).alias("affinity"),
            F.max(size("cities") - 1).alias("spread"),
        )
        .join(popularity, "city_id")
        .withColumn("say", explode(lit(list(popularity_weights))))
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    score = rint(col("affinity") * 1e9) / 1e9 + (
        _MIN_POPULARITY_WEIGHT + col("say") * col("spread")
    ) * col("popularity")
    return top_n_per_group(
        candidates,
        ["merchant_id", "say"],
        build_ranking_order(score, "city_id"),
        places,
        "suggestion_rank",
    )


def _compute_city_popularity(footprints: DataFrame) -> DataFrame:
    """Return each city's share of all merchant-city pairs and its rank (``position``) by that share."""
    cities = (
        footprints.select(explode("cities").alias("city_id")).groupBy("city_id").count()
    )
    return cities.select(
        "city_id",
        (col("count") / F.sum("count").over(Window.partitionBy())).alias("popularity"),
        row_number()
        .over(Window.orderBy(*build_ranking_order("count", "city_id")))
        .alias("position"),
    )


def _compute_city_affinities(footprints: DataFrame) -> DataFrame:
    """Compute ``strength``: edge weight in excess of its expected value, normalised per source city (``key``)."""
    edges = materialize(build_shared_merchant_edges(footprints))
    degrees = [
        F.sum("weight").over(Window.partitionBy(endpoint)) for endpoint in ("a", "b")
    ]
    expected = degrees[0] * degrees[1] / (collect_scalar(edges, F.sum("weight")) or 1)
    excess_edges = edges.withColumn(
        "excess", F.round(col("weight") - expected, 9)
    ).filter(col("excess") > 0)
    strength = col("excess") / F.sum("excess").over(Window.partitionBy("a"))
    return excess_edges.select(
        col("a").alias("key"), col("b").alias("city_id"), strength.alias("strength")
    )


def query_merchant_city_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest five new cities to each merchant, as of 1 September 2024."""
    return recommend_merchant_cities(read_purchases(spark, data_dir), BACKTEST_CUTOFF)
