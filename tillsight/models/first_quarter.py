"""Predict a revenue range for a new merchant's first months.

The initial revenue of earlier merchants is normalized by market volume over the same days, which accounts for
seasonality and growth. City and category effects are added on a log-like (asinh) scale, and the percentiles of the
residuals give the prediction interval.
"""

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    datediff,
    floor,
    lit,
    sinh,
    struct,
    when,
    zeroifnull,
)

from tillsight.operators.joins import broadcast_if_small, join_lookup
from tillsight.operators.summaries import from_pandas, collect_scalar
from tillsight.plans.cleaning.purchases import prepare_purchases
from tillsight.sources.scratch import materialize
from tillsight.sources.tables import read_purchases

BACKTEST_CUTOFF = dt.date(2024, 6, 1)
BACKTEST_LAST_START = dt.date(2024, 11, 30)
PERCENTILES = {"low": 10, "middle": 50, "high": 90}
# Shrinkage strength: a city or category with this many new merchants keeps half of its observed effect.
EFFECT_PRIOR_WEIGHT = 50
# Half-life of the exponential decay applied to each monthly cohort's total weight.
HALF_LIFE_DAYS = 120
DAYS_PER_YEAR = 365


def predict_new_merchant_revenue_range(
    purchases: DataFrame, cutoff: dt.date, last_start: dt.date, window_days: int = 90
) -> DataFrame:
    """Predict the initial revenue range of each merchant that starts from ``cutoff`` through ``last_start``.

    ``low``, ``middle`` and ``high`` are the 10th, 50th and 90th percentiles for its first ``window_days``, given the
    date, city and category of its first purchase. The model is trained on all merchants whose initial window ended
    before the cutoff, weighted by recency. A monthly cohort's weight is split among its merchants, which downweights
    the many established merchants whose first purchase only marks the start of the dataset.
    """
    horizon = (last_start - cutoff).days
    if not 0 <= horizon <= DAYS_PER_YEAR - window_days:
        raise ValueError(
            "the first days of all starters must lie within the year from the cutoff"
        )
    prepared = prepare_purchases(
        purchases, "merchant_id", "city_id", "purchase_date", "purchase_amount"
    )
    day = col("day")
    first_sale_dates = prepared.groupBy("merchant_id").agg(
        F.min("sales_day").alias("start_day")
    )
    start_dates = first_sale_dates.withColumn(
        "day", datediff("start_day", lit(cutoff))
    ).filter(day <= horizon)
    market_index = broadcast_if_small(
        _compute_market_volume_index(prepared, cutoff, window_days)
    )
    new_merchants = materialize(
        _add_initial_sales(prepared, start_dates, window_days).join(market_index, "day")
    )

    relative_size = asinh(col("actual_revenue").cast("double") / col("market"))
    training_df = materialize(
        _add_recency_weights(
            new_merchants.filter(day <= -window_days), -window_days
        ).withColumn("size", relative_size)
    )
    weight = col("weight")
    mean_size = (
        collect_scalar(training_df, F.sum(weight * col("size")) / F.sum(weight)) or 0.0
    )

    def with_expected_size(merchants: DataFrame) -> DataFrame:
        effect = F.sum(weight * (col("size") - mean_size)) / (
            F.sum(weight) + EFFECT_PRIOR_WEIGHT
        )
        expected = lit(mean_size)
        for feature in ("city_id", "category"):
            effects = training_df.groupBy(feature).agg(
                effect.alias(f"{feature}_effect")
            )
            merchants = merchants.join(broadcast_if_small(effects), feature, "left")
            expected += zeroifnull(f"{feature}_effect")
        return merchants.withColumn("expected", expected)

    residual_percentiles = _compute_residual_percentiles(
        with_expected_size(training_df)
    )
    return with_expected_size(new_merchants.filter(day >= 0)).select(
        "merchant_id",
        "start_day",
        "city_id",
        "category",
        "actual_revenue",
        *(
            F.round(
                sinh(col("expected") + residual_percentiles[name]) * col("market"), 2
            ).alias(name)
            for name in PERCENTILES
        ),
    )


def _add_recency_weights(merchants: DataFrame, last_day: int) -> DataFrame:
    """Add a recency ``weight`` with a mean of 1, using 30-day cohorts counted back from ``last_day``."""
    merchants = merchants.withColumn("age", floor((last_day - col("day")) / 30))
    global_window = Window.partitionBy()
    recency = F.pow(
        0.5, (col("age") - F.min("age").over(global_window)) * 30 / HALF_LIFE_DAYS
    )
    cohorts = merchants.groupBy("age").count().withColumn("recency", recency)
    weight = (
        col("recency")
        / F.sum("recency").over(global_window)
        * F.sum("count").over(global_window)
        / col("count")
    )
    return merchants.join(
        broadcast_if_small(cohorts.select("age", weight.alias("weight"))), "age"
    )


def _compute_residual_percentiles(training_df: DataFrame) -> Row:
    """Compute weighted percentiles of the residuals (``size - expected``), rounded to four decimals."""
    residual = F.round(col("size") - col("expected"), 4).alias("surprise")
    cumulative_share = F.sum("weight").over(Window.orderBy("surprise")) / F.sum(
        "weight"
    ).over(Window.partitionBy())
    cdf = (
        training_df.groupBy(residual)
        .agg(F.sum("weight").alias("weight"))
        .withColumn("share", F.round(cumulative_share, 9))
    )
    upper_tails = {
        name: when(col("share") >= percentile / 100, col("surprise"))
        for name, percentile in PERCENTILES.items()
    }
    return cdf.agg(
        *(zeroifnull(F.min(tail)).alias(name) for name, tail in upper_tails.items())
    ).first()


def _add_initial_sales(
    purchases: DataFrame, start_dates: DataFrame, window_days: int
) -> DataFrame:
    """Add each merchant's first-purchase city and category, and its ``actual_revenue`` in the first ``window_days``."""
    return (
        join_lookup(purchases, start_dates, "merchant_id")
        .filter(datediff("sales_day", "start_day") < window_days)
        .groupBy(*start_dates.columns)
        .agg(
            F.min(struct("purchase_date", "city_id", "category")).alias("first"),
            F.sum("purchase_amount").alias("actual_revenue"),
        )
        .select(
            *start_dates.columns, "first.city_id", "first.category", "actual_revenue"
        )
    )


def _compute_market_volume_index(
    purchases: DataFrame, cutoff: dt.date, window_days: int
) -> DataFrame:
    """Compute the ``market`` volume index for each ``day`` up to a year after the cutoff.

    The index is the mean daily purchase count over the ``window_days`` from that day, normalized to around 1.
    Volume from the cutoff on is projected from the previous year, scaled by the latest year-over-year growth.
    """
    day = datediff("sales_day", lit(cutoff))
    daily_counts = dict(purchases.filter(day < 0).groupBy(day).count().collect())
    history = pd.Series(daily_counts, dtype=float).reindex(
        range(min([-DAYS_PER_YEAR, *daily_counts]), 0)
    )
    growth = (
        history.loc[-window_days:].mean()
        / history.loc[-DAYS_PER_YEAR - window_days : -DAYS_PER_YEAR - 1].mean()
    )
    history = (history / history.loc[-DAYS_PER_YEAR:].mean()).fillna(1.0)
    next_year = history.loc[-DAYS_PER_YEAR:].set_axis(range(DAYS_PER_YEAR)) * (
        growth if pd.notna(growth) else 1.0
    )
    forward_mean = (
        pd.concat([history, next_year])
        .rolling(window_days)
        .mean()
        .shift(1 - window_days)
        .dropna()
    )
    volume = pd.DataFrame({"day": forward_mean.index, "market": forward_mean})
    return from_pandas(purchases.sparkSession, volume, "day int, market double")


def query_new_merchant_revenue_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the first 90 days' revenue of the merchants that start from June to November 2024."""
    return predict_new_merchant_revenue_range(
        read_purchases(spark, data_dir), BACKTEST_CUTOFF, BACKTEST_LAST_START
    )
