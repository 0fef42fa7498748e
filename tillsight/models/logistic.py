"""Logistic regression that scans its training data once.

The optimizer makes dozens of passes over its input. Quantizing the features aggregates any number of rows into a
bounded number of weighted bins, and the optimizer iterates over those instead.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, exp, lit, rint

from tillsight.sources.scratch import materialize

# Quantization step, suitable for binary or log-scaled features.
GRID_STEP = 0.25
REGULARIZATION_STRENGTH = 1e-3


def quantize_feature(feature: Column) -> Column:
    """Round a feature to the nearest multiple of ``GRID_STEP``."""
    return rint(feature.cast("double") / GRID_STEP) * GRID_STEP


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model: for each class, an intercept and a coefficient for each of the ``features``."""

    features: Sequence[str]
    intercepts: Sequence[float]
    coefficients: Sequence[Sequence[float]]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], num_classes: int
    ) -> "LogisticModel":
        """Fit a model for ``label`` (0 to ``num_classes - 1``) on non-null features, weighting rows by ``weight``."""
        bins = df.groupBy(
            "label", *(quantize_feature(col(name)).alias(name) for name in features)
        )
        bins = bins.agg(F.sum("weight").alias("weight"))
        # One example per class with all-zero features keeps the model defined if a class is absent or df is empty.
        pseudo_examples = (
            df.sparkSession.range(num_classes, numPartitions=1)
            .toDF("label")
            .withColumn("weight", lit(1))
        )
        training_df = materialize(
            bins.unionByName(pseudo_examples, allowMissingColumns=True).fillna(0.0)
        )
        assembled_df = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(training_df)
        estimator = LogisticRegression(
            family="multinomial", weightCol="weight", regParam=REGULARIZATION_STRENGTH
        )
        model = estimator.fit(assembled_df.sortWithinPartitions("label", *features))
        return cls(
            features,
            model.interceptVector.toArray().tolist(),
            model.coefficientMatrix.toArray().tolist(),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``chances``, an array with the probability of each class."""
        logits = [
            sum(
                (
                    col(name).cast("double") * weight
                    for name, weight in zip(self.features, weights)
                ),
                lit(intercept),
            )
            for intercept, weights in zip(self.intercepts, self.coefficients)
        ]
        class_scores = [col("chances")[index] for index in range(len(logits))]
        return (
            df.withColumn("chances", array(*logits))
            .withColumn(
                "chances",
                array(*(exp(logit - array_max("chances")) for logit in class_scores)),
            )
            .withColumn(
                "chances", array(*(score / sum(class_scores) for score in class_scores))
            )
        )
