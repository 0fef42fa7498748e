"""Sessionization of purchases by inactivity gap.

A *partial session* is a row of totals with a ``session_start`` and a ``session_end``. Complete sessions have the same
schema, so new purchases can be merged incrementally into stored sessions without reprocessing old purchases.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lead, lit, when, zeroifnull

from tillsight.functions.dates import time_slot
from tillsight.functions.numbers import to_money


def build_partial_sessions(
    purchases: DataFrame, keys: Sequence[str], max_gap: dt.timedelta
) -> DataFrame:
    """Pre-aggregate timestamped purchases into one partial session per key and time bucket of length ``max_gap``.

    No gap within a bucket can exceed ``max_gap``, so session boundaries are preserved. The number of rows per key is
    bounded by the number of time buckets.
    """
    return (
        purchases.groupBy(*keys, time_slot("purchase_date", max_gap).alias("slot"))
        .agg(
            F.min("purchase_date").alias("session_start"),
            F.max("purchase_date").alias("session_end"),
            count("*").alias("transactions"),
            to_money(F.sum("purchase_amount")).alias("revenue"),
        )
        .drop("slot")
    )


def merge_partial_sessions(
    partial_sessions: DataFrame, keys: Sequence[str], max_gap: dt.timedelta
) -> DataFrame:
    """Merge each key's partial sessions that overlap or are at most ``max_gap`` apart.

    The last row of each session is kept with the key's running totals, and subtracting the previous session's running
    totals gives the session totals. This needs a single sort and no in-memory table of all sessions.
    """
    key_window = Window.partitionBy(*keys).orderBy("session_start")
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = partial_sessions.select(
        *keys,
        "session_start",
        F.min("session_start").over(running_window).alias("first_start"),
        lead("session_start").over(key_window).alias("next_start"),
        lead(lit(False), default=True).over(key_window).alias("is_last"),
        F.max("session_end").over(running_window).alias("reached"),
        F.sum("transactions").over(running_window).alias("transactions_so_far"),
        F.sum("revenue").over(running_window).alias("revenue_so_far"),
        count("revenue").over(running_window).alias("priced_so_far"),
    )

    def compute_delta(total_col: str) -> Column:
        return col(total_col) - zeroifnull(lag(total_col).over(key_window))

    return running_totals.filter(
        col("is_last") | (col("next_start") - col("reached") > lit(max_gap))
    ).select(
        *keys,
        coalesce(lag("next_start").over(key_window), "first_start").alias(
            "session_start"
        ),
        col("reached").alias("session_end"),
        compute_delta("transactions_so_far").alias("transactions"),
        when(
            compute_delta("priced_so_far") > 0,
            to_money(compute_delta("revenue_so_far")),
        ).alias("revenue"),
    )
