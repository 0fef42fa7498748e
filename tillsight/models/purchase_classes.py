"""Purchase-level classifiers for missing categories and installment propensity.

The strongest predictor is the class distribution of the merchant's earlier purchases. It is smoothed toward the
city's for merchants with little or no history, and toward the market's for small cities. A logistic regression
combines this target encoding with the features of the purchase itself.
"""

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    isnull,
    lit,
    log,
    when,
    zeroifnull,
)

from tillsight.functions.dates import start_of_day
from tillsight.functions.labels import in_installments
from tillsight.models.logistic import LogisticModel, quantize_feature
from tillsight.operators.joins import broadcast_if_small, join_lookup
from tillsight.sources.scratch import materialize
from tillsight.sources.tables import conform_purchases, read_purchases

BACKTEST_CUTOFF = dt.date(2025, 1, 1)
CATEGORIES = ("A", "B", "C")
# Smoothing strength: the purchase count at which a merchant or city has the same weight as its parent level.
MERCHANT_PRIOR_WEIGHT = 4
CITY_PRIOR_WEIGHT = 50

_OUTPUT_COLUMNS = ("merchant_id", "city_id", "purchase_amount", "purchase_date")


def predict_missing_categories(
    purchases: DataFrame, cutoff: dt.date, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Predict the most likely category for each purchase without one, with its probability as ``confidence``.

    The model is trained on purchases before ``cutoff`` that have one of the ``categories``. Labeled purchases from the
    cutoff on are also scored and returned for validation.
    """
    purchases = conform_purchases(purchases)
    category_names = lit(list(categories))
    is_labeled = col("category").isin(*categories)
    before_cutoff = col("purchase_date") < start_of_day(cutoff)
    predictions = classify_purchases(
        purchases.filter(is_labeled & before_cutoff).withColumn(
            "label", array_position(category_names, col("category")) - 1
        ),
        purchases.filter(isnull("category") | (is_labeled & ~before_cutoff)),
        len(categories),
        {**_build_amount_features(), "on_credit": in_installments()},
    )
    confidence = array_max("chances")
    category = element_at(
        category_names, array_position("chances", confidence).cast("int")
    )
    return predictions.select(
        *_OUTPUT_COLUMNS,
        "category",
        category.alias("predicted_category"),
        confidence.alias("confidence"),
    )


def predict_installment_propensity(
    purchases: DataFrame, cutoff: dt.date, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Train on purchases before ``cutoff`` and return the installment probability and outcome of those from then on."""
    purchases = conform_purchases(purchases).withColumn(
        "with_installments", in_installments()
    )
    before_cutoff = col("purchase_date") < start_of_day(cutoff)
    category_features = {
        f"category_{index}": col("category").eqNullSafe(name)
        for index, name in enumerate(categories)
    }
    predictions = classify_purchases(
        purchases.filter(before_cutoff).withColumn(
            "label", col("with_installments").cast("int")
        ),
        purchases.filter(~before_cutoff),
        2,
        {**_build_amount_features(), **category_features},
    )
    return predictions.select(
        *_OUTPUT_COLUMNS, "with_installments", col("chances")[1].alias("probability")
    )


def classify_purchases(
    labeled_df: DataFrame,
    scoring_df: DataFrame,
    num_classes: int,
    features: Mapping[str, Column],
) -> DataFrame:
    """Fit a model for ``label`` on ``labeled_df`` and add class probabilities to ``scoring_df`` as ``chances``."""
    quantized = [
        quantize_feature(feature).alias(name) for name, feature in features.items()
    ]
    examples = materialize(
        labeled_df.groupBy("merchant_id", "city_id", "label", *quantized).agg(
            F.count("*").alias("weight")
        )
    )
    encoder = _TargetEncoder(examples, num_classes)
    # Use leave-one-out encoding to prevent target leakage, which would make the model overweight the encoded features.
    training_df = encoder.attach(examples, leave_out=col("label"))
    model = LogisticModel.fit(training_df, [*encoder.features, *features], num_classes)
    return model.predict(
        encoder.attach(scoring_df, leave_out=lit(None)).withColumns(dict(features))
    )


class _TargetEncoder:
    """Hierarchical target encoder based on class frequencies at the merchant, city and market levels."""

    def __init__(self, examples: DataFrame, num_classes: int):
        self.features = [f"record_{label}" for label in range(num_classes)]
        weights_by_class = [
            when(col("label") == label, col("weight")).otherwise(0)
            for label in range(num_classes)
        ]
        counts = array(*(zeroifnull(F.sum(weight)) for weight in weights_by_class))
        self._merchants = materialize(
            examples.groupBy("merchant_id").agg(counts.alias("merchant_counts"))
        )
        self._cities = materialize(
            examples.groupBy("city_id").agg(counts.alias("city_counts"))
        )
        market_counts = [count + 1 for count in examples.agg(counts).first()[0]]
        self._market_shares = [count / sum(market_counts) for count in market_counts]

    def attach(self, df: DataFrame, leave_out: Column) -> DataFrame:
        """Add the log of each class's smoothed share, excluding one example of class ``leave_out``."""
        df = (
            join_lookup(df, self._merchants, "merchant_id")
            .join(broadcast_if_small(self._cities), "city_id", "left")
            .withColumns(
                {
                    name: lit(share)
                    for name, share in zip(self.features, self._market_shares)
                }
            )
        )
        for counts_column, prior_weight in (
            ("city_counts", CITY_PRIOR_WEIGHT),
            ("merchant_counts", MERCHANT_PRIOR_WEIGHT),
        ):
            counts = {
                name: coalesce(
                    col(counts_column)[label] - leave_out.eqNullSafe(label).cast("int"),
                    lit(0),
                )
                for label, name in enumerate(self.features)
            }
            smoothed = {
                name: (count + prior_weight * col(name)) / col("_total")
                for name, count in counts.items()
            }
            df = df.withColumn(
                "_total", sum(counts.values()) + prior_weight
            ).withColumns(smoothed)
        return df.withColumns({name: log(name) for name in self.features})


def _build_amount_features() -> dict[str, Column]:
    log_amount = log(F.abs("purchase_amount"))
    return {
        "log_amount": coalesce(log_amount, lit(0.0)),
        "no_amount": log_amount.isNull(),
    }


def query_unknown_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing categories, and backtest the model on purchases from 2025 on."""
    return predict_missing_categories(read_purchases(spark, data_dir), BACKTEST_CUTOFF)


def query_installment_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which of the purchases from 2025 on are paid in installments."""
    return predict_installment_propensity(
        read_purchases(spark, data_dir), BACKTEST_CUTOFF
    )
