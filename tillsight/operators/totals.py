"""Additive sales aggregates that can be rolled up.

A *totals* DataFrame has any key columns and three additive measures: ``revenue`` (null if all amounts are null),
``transactions`` (row count) and ``priced`` (count of non-null amounts, the denominator of the mean). Totals roll up
to any coarser grain, and partial aggregation before the shuffle reduces a hot key to one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillsight.functions import ColumnOrName
from tillsight.functions.numbers import to_money, ratio
from tillsight.schemas import MONEY


def aggregate_sales(purchases: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Aggregate purchases into totals grouped by ``keys``. Null keys are kept."""
    return purchases.groupBy(*keys).agg(
        F.sum("purchase_amount").alias("revenue"),
        count("*").alias("transactions"),
        count("purchase_amount").alias("priced"),
    )


def as_totals(purchases: DataFrame) -> DataFrame:
    """Add the additive measures to each purchase, so functions that expect totals also accept unaggregated rows."""
    amount = col("purchase_amount")
    return purchases.withColumns(
        {
            "revenue": amount,
            "transactions": lit(1),
            "priced": amount.isNotNull().cast("int"),
        }
    )


def merge_totals(
    totals: DataFrame, *keys: ColumnOrName, also: Sequence[Column] = ()
) -> DataFrame:
    """Roll up totals to the grain of ``keys``, computing any extra aggregates in ``also`` in the same pass."""
    revenue = F.sum("revenue")
    if totals.schema["revenue"].dataType == MONEY:
        # Each sum adds ten digits of decimal precision, which would reduce the scale of later divisions.
        revenue = to_money(revenue)
    return totals.groupBy(*keys).agg(
        revenue.alias("revenue"),
        F.sum("transactions").alias("transactions"),
        F.sum("priced").alias("priced"),
        *also,
    )


def average_ticket() -> Column:
    """Return the mean purchase amount for a row of totals, as a double."""
    return ratio("revenue", "priced")


def compute_sales_kpis(purchases: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Compute ``revenue``, ``transactions`` and ``avg_ticket`` grouped by ``keys``."""
    return (
        aggregate_sales(purchases, *keys)
        .withColumn("avg_ticket", average_ticket())
        .drop("priced")
    )


def count_transactions(purchases: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Count rows as ``transactions``, grouped by ``keys``."""
    return purchases.groupBy(*keys).agg(count("*").alias("transactions"))
