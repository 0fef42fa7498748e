"""Predict churn among active merchants."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    least,
    lit,
    log,
    log1p,
    sequence,
    when,
    zeroifnull,
)

from tillsight.functions.numbers import sum_where
from tillsight.models.logistic import LogisticModel
from tillsight.operators.totals import count_transactions
from tillsight.plans.cleaning.purchases import prepare_purchases
from tillsight.sources.scratch import materialize
from tillsight.sources.tables import read_purchases

BACKTEST_CUTOFF = dt.date(2024, 12, 1)


def predict_merchant_churn(
    purchases: DataFrame,
    cutoff: dt.date,
    window_days: int = 90,
    training_periods: int = 4,
) -> DataFrame:
    """Predict the churn ``risk`` of each merchant with a sale in the ``window_days`` before ``cutoff``.

    Churn means no sale in the ``window_days`` from the cutoff; ``dropped_out`` is the actual outcome. The model is
    trained on ``training_periods`` earlier snapshots, ``window_days`` apart, whose outcomes were known by the cutoff.
    Each snapshot gives at most one example per merchant, and more periods use older history. The features measure
    sales frequency, recency and tenure.
    """
    daily_counts = count_transactions(
        prepare_purchases(purchases, "merchant_id", "purchase_date"),
        "merchant_id",
        "sales_day",
    )
    # Days from the sale to the snapshot date: 1 for the previous day, 0 or less on or after that date.
    days_ago = datediff(lit(cutoff), "sales_day") - col("periods_back") * window_days
    past_sale_age = when(days_ago > 0, days_ago)

    def count_sales_between(min_days_ago: int, max_days_ago: int) -> Column:
        return zeroifnull(
            sum_where(days_ago.between(min_days_ago, max_days_ago), "transactions")
        )

    features = {
        "latest_sales": log1p(count_sales_between(1, window_days // 3)),
        "recent_sales": log1p(count_sales_between(1, window_days)),
        "yearly_sales": log1p(count_sales_between(1, 365)),
        "silence": F.min(past_sale_age) * 3 / window_days,
        "tenure": log(least(F.max(past_sale_age), lit(365))),
    }
    snapshots = materialize(
        daily_counts.repartition("merchant_id")
        .withColumn("periods_back", explode(sequence(lit(0), lit(training_periods))))
        .groupBy("merchant_id", "periods_back")
        .agg(
            count_sales_between(1, window_days).alias("recent_transactions"),
            (count_sales_between(1 - window_days, 0) == 0).alias("dropped_out"),
            *(feature.alias(name) for name, feature in features.items()),
        )
        .filter(col("recent_transactions") > 0)
    )
    past_snapshots = snapshots.filter(col("periods_back") > 0)
    training_df = past_snapshots.withColumns(
        {"label": col("dropped_out").cast("int"), "weight": lit(1)}
    )
    predictions = LogisticModel.fit(training_df, list(features), 2).predict(
        snapshots.filter(col("periods_back") == 0)
    )
    return predictions.select(
        "merchant_id",
        "recent_transactions",
        "dropped_out",
        col("chances")[1].alias("risk"),
    )


def query_merchant_dropout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which active merchants make no sale in the 90 days from 1 December 2024."""
    return predict_merchant_churn(read_purchases(spark, data_dir), BACKTEST_CUTOFF)
