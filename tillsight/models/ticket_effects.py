"""Estimate the drivers of ticket size using a regression with merchant fixed effects.

Least squares with one intercept per merchant is equivalent to least squares on data demeaned by merchant. The demeaned
cross products can be derived from per-merchant sums, so a single pass reduces any number of purchases and merchants
to five normal equations.
"""

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log

from tillsight.functions.dates import is_holiday_season, is_weekend
from tillsight.operators.summaries import from_pandas
from tillsight.plans.cleaning.purchases import prepare_purchases
from tillsight.sources.tables import read_purchases

_TARGET = "log_amount"


def ticket_effects(purchases: DataFrame) -> DataFrame:
    """Return the transaction count and the ``coefficient`` on log amount for each regression ``term``.

    A coefficient of 0.1 means tickets about 10% larger. The baseline is a weekday purchase in category A, outside the
    holiday season and without installments. Only positive amounts in categories A, B and C are included.
    """
    terms = {
        "category_b": col("category") == "B",
        "category_c": col("category") == "C",
        "installments": col("in_installments"),
        "weekend": is_weekend("sales_day"),
        "holiday_season": is_holiday_season("sales_day"),
    }
    observations = (
        prepare_purchases(purchases, "merchant_id", "purchase_date")
        .filter((col("purchase_amount") > 0) & col("category").isin("A", "B", "C"))
        .select(
            "merchant_id",
            *(
                indicator.cast("bigint").alias(name)
                for name, indicator in terms.items()
            ),
            log("purchase_amount").alias(_TARGET),
        )
    )
    variables = [*terms, _TARGET]
    pairs = {
        f"{a}_by_{b}": (a, b) for a, b in combinations_with_replacement(variables, 2)
    }
    merchant_sums = observations.groupBy("merchant_id").agg(
        count("*").alias("n"),
        *(F.sum(name).alias(name) for name in variables),
        *(F.sum(col(a) * col(b)).alias(name) for name, (a, b) in pairs.items()),
    )
    totals = (
        merchant_sums.agg(
            *(F.sum(name).alias(name) for name in terms),
            *(
                F.sum(col(name) - col(a) / col("n") * col(b)).alias(name)
                for name, (a, b) in pairs.items()
            ),
        )
        .fillna(0)
        .first()
    )

    cross_products = pd.DataFrame(0.0, index=variables, columns=variables)
    for name, (a, b) in pairs.items():
        cross_products.loc[a, b] = cross_products.loc[b, a] = totals[name]
    names = list(terms)
    coefficients, *_ = np.linalg.lstsq(
        cross_products.loc[names, names],
        cross_products.loc[names, _TARGET],
        rcond=1e-12,
    )
    counts = [totals[name] for name in names]
    estimates = pd.DataFrame(
        {"term": names, "transactions": counts, "coefficient": coefficients}
    )
    return from_pandas(
        purchases.sparkSession,
        estimates,
        "term string, transactions bigint, coefficient double",
    )


def query_ticket_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the within-merchant effects of category, installments, weekend and season on ticket size."""
    return ticket_effects(read_purchases(spark, data_dir))
