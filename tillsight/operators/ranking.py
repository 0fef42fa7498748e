"""Deterministic rankings that are independent of input partitioning and row order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, first

from tillsight.functions import ColumnOrName
from tillsight.operators.totals import merge_totals


def build_ranking_order(
    measure: ColumnOrName, *tie_breakers: ColumnOrName
) -> list[Column]:
    """Return sort keys for ``measure`` descending, then ``tie_breakers`` ascending, all with nulls last."""
    return [desc_nulls_last(measure), *(asc_nulls_last(key) for key in tie_breakers)]


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``. Each task keeps only its local top ``k``, avoiding a full sort."""
    return df.orderBy(*order_by).limit(k)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in the column ``rank``. Ties never add rows.

    For ``n`` up to 1,000, Spark rewrites the filter as a window group limit before and after the shuffle, so each task
    shuffles at most ``n`` rows even for a skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(col(rank) <= n)


def best_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the top-ranked row of each group."""
    return top_n_per_group(df, group_cols, order_by, 1, rank="_rank").drop("_rank")


def get_most_frequent_value(
    totals: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return the value of ``column`` with the most transactions in each group, together with that value's totals.

    Unlike ``mode``, this counts null as a value. Ties are broken by ascending value, nulls last.
    """
    return best_per_group(
        merge_totals(totals, *keys, column),
        keys,
        build_ranking_order("transactions", column),
    )


def with_most_frequent_value(
    totals: DataFrame, key: str, column: str, alias: str
) -> DataFrame:
    """Add each group's most frequent value of ``column`` as ``alias``, and its count as ``<alias>_transactions``.

    Nulls and ties are handled as in ``get_most_frequent_value``. Each group is processed by a single task, so the
    totals must have a bounded number of rows per group.
    """
    count_col = f"{alias}_transactions"
    counts = totals.repartition(key).withColumn(
        count_col, F.sum("transactions").over(Window.partitionBy(key, column))
    )
    frequency_window = Window.partitionBy(key).orderBy(
        *build_ranking_order(count_col, column)
    )
    return counts.withColumns(
        {
            alias: first(column).over(frequency_window),
            count_col: first(count_col).over(frequency_window),
        }
    )
