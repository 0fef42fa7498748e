"""Forecast monthly revenue by city.

A single city's history is too noisy to estimate seasonality, but all cities share the same pattern. The forecast is
therefore top-down: last year's market revenue is scaled by year-over-year growth, then allocated by recent city share.
"""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, greatest, lit, posexplode

from tillsight.functions.dates import month_number, month_start
from tillsight.functions.numbers import to_money_or_zero
from tillsight.operators.totals import aggregate_sales
from tillsight.plans.cleaning.purchases import prepare_purchases
from tillsight.sources.scratch import materialize
from tillsight.sources.tables import read_purchases

BACKTEST_CUTOFF = dt.date(2024, 12, 1)
# Monthly exponential decay factors for city share and market growth, applied over the full history.
SHARE_DECAY = 0.85
GROWTH_DECAY = 0.7


def forecast_city_revenue(
    purchases: DataFrame, cutoff: dt.date, months: int = 3
) -> DataFrame:
    """Return forecast and actual revenue per city with history, for up to 12 ``months`` from the ``cutoff`` month."""
    if not 1 <= months <= 12:
        raise ValueError(f"months must lie between 1 and 12, not {months}")
    first_month = month_start(lit(cutoff))
    # Offsets are relative to the first forecast month, so historical months are negative.
    offset = (month_number("month_start") - month_number(first_month)).alias("offset")
    prepared = prepare_purchases(
        purchases, "city_id", "purchase_date", "purchase_amount"
    )
    monthly_sales = materialize(aggregate_sales(prepared, "city_id", offset))
    history = monthly_sales.filter(col("offset") < 0)

    totals = history.groupBy("offset").agg(F.sum("revenue").cast("double")).collect()
    market_revenue = pd.Series(dict(totals), dtype=float).sort_index()
    weighted_total = sum(
        revenue * SHARE_DECAY**-month for month, revenue in market_revenue.items()
    )
    normalizer = 1 / weighted_total if weighted_total > 0 else 0.0
    scale_factors = [
        _forecast_market_revenue(market_revenue, month) * normalizer
        for month in range(months)
    ]

    weighted_revenue = F.sum(
        col("revenue").cast("double") * F.pow(lit(SHARE_DECAY), -col("offset"))
    )
    return (
        history.groupBy("city_id")
        .agg(weighted_revenue.alias("weighted_revenue"))
        .select("*", posexplode(lit(scale_factors)).alias("offset", "scale"))
        .join(monthly_sales, ["city_id", "offset"], "left")
        .select(
            "city_id",
            add_months(first_month, "offset").alias("month_start"),
            greatest(
                F.round(col("weighted_revenue") * col("scale"), 2), lit(0.0)
            ).alias("forecast_revenue"),
            to_money_or_zero("revenue").alias("actual_revenue"),
        )
    )


def _forecast_market_revenue(revenue: pd.Series, month: int) -> float:
    """Scale the same month last year by year-over-year growth, or use the recent average if that month is missing."""
    revenue = revenue[revenue > 0]
    if month - 12 not in revenue:
        return _exponential_weighted_mean(revenue) if len(revenue) else 0.0
    comparable = revenue[(revenue.index - 12).isin(revenue.index)]
    growth = (
        _exponential_weighted_mean(comparable)
        / _exponential_weighted_mean(revenue[comparable.index - 12])
        if len(comparable)
        else 1.0
    )
    return float(revenue[month - 12] * growth)


def _exponential_weighted_mean(by_month: pd.Series) -> float:
    return float(
        np.average(
            by_month,
            weights=GROWTH_DECAY ** (by_month.index.max() - by_month.index.to_numpy()),
        )
    )


def query_city_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each city's revenue for December 2024 to February 2025."""
    return forecast_city_revenue(read_purchases(spark, data_dir), BACKTEST_CUTOFF)
