"""Ticket size distribution: percentiles and outliers."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, row_number, when

from tillsight.operators.joins import broadcast_if_small
from tillsight.operators.percentiles import compute_exact_percentiles
from tillsight.operators.summaries import collect_scalar
from tillsight.plans.cleaning.purchases import prepare_purchases
from tillsight.sources.scratch import materialize
from tillsight.sources.tables import read_purchases

_QUARTILES = {"lower_quartile": 25, "upper_quartile": 75}


def compute_ticket_percentiles(
    purchases: DataFrame, percents: tuple[int, ...] = (25, 50, 75, 99)
) -> DataFrame:
    """Compute exact purchase amount percentiles by month and category, without interpolation."""
    amounts = prepare_purchases(purchases, "purchase_date")
    percentile_cols = {f"p{percent}": percent for percent in percents}
    percentiles = compute_exact_percentiles(
        amounts, ["month_start", "category"], "purchase_amount", percentile_cols
    )
    return percentiles.withColumnRenamed("n", "transactions")


def ticket_outliers(
    purchases: DataFrame, iqr_multiplier: int = 3, min_purchases: int = 20
) -> DataFrame:
    """Return purchases more than ``iqr_multiplier`` interquartile ranges outside their merchant's quartiles.

    Merchants with fewer than ``min_purchases`` non-null amounts have no reliable baseline and are excluded.

    Most merchants' rows are shuffled once, then ranked and checked within one window partition. Skewed merchants, whose
    row count exceeds a small multiple of the square root of the total, are handled without shuffling their rows. This
    bounds both the window partition size and the number of skewed merchants.
    """
    amounts = prepare_purchases(purchases, "merchant_id", "purchase_amount")
    amounts = amounts.select("merchant_id", "purchase_date", "purchase_amount")
    merchant_counts = materialize(amounts.groupBy("merchant_id").count())
    is_skewed = col("count") > 4 * math.isqrt(
        collect_scalar(merchant_counts, F.sum("count")) or 0
    )
    skewed_ids = broadcast_if_small(
        materialize(merchant_counts.filter(is_skewed).select("merchant_id"))
    )
    with_quartiles = _add_quartiles_by_window(
        amounts.join(skewed_ids, "merchant_id", "anti"), min_purchases
    ).unionByName(
        _add_quartiles_by_buckets(
            materialize(amounts.join(skewed_ids, "merchant_id", "semi")), min_purchases
        )
    )
    amount = col("purchase_amount")
    q1 = col("lower_quartile")
    q3 = col("upper_quartile")
    tolerance = (q3 - q1) * iqr_multiplier
    outlier_side = when(amount > q3 + tolerance, "high").when(
        amount < q1 - tolerance, "low"
    )
    return with_quartiles.withColumn("side", outlier_side).filter(isnotnull("side"))


def _add_quartiles_by_window(amounts: DataFrame, min_purchases: int) -> DataFrame:
    merchant_window = Window.partitionBy("merchant_id")
    position = row_number().over(merchant_window.orderBy("purchase_amount"))
    ranked = amounts.withColumn("position", position).withColumn(
        "n", count("*").over(merchant_window)
    )
    quartiles = [
        F.min(
            when(col("position") * 100.0 >= col("n") * percent, col("purchase_amount"))
        ).over(merchant_window)
        for percent in _QUARTILES.values()
    ]
    with_quartiles = ranked.filter(col("n") >= min_purchases).withColumns(
        dict(zip(_QUARTILES, quartiles))
    )
    return with_quartiles.drop("position", "n")


def _add_quartiles_by_buckets(amounts: DataFrame, min_purchases: int) -> DataFrame:
    quartiles = compute_exact_percentiles(
        amounts, ["merchant_id"], "purchase_amount", _QUARTILES, min_purchases
    )
    return amounts.join(broadcast_if_small(quartiles.drop("n")), "merchant_id")


def query_ticket_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact quartiles and 99th percentile of ticket size by month and category."""
    return compute_ticket_percentiles(read_purchases(spark, data_dir))


def query_ticket_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List purchases whose amount is an outlier for their merchant."""
    return ticket_outliers(read_purchases(spark, data_dir))
