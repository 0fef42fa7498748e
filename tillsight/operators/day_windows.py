"""Windows of consecutive hours of the day, which may wrap around midnight."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    col,
    collect_list,
    concat,
    inline,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillsight.functions.dates import HOURS_PER_DAY
from tillsight.functions.numbers import to_money_or_zero
from tillsight.operators.gaps import fill_hours
from tillsight.operators.ranking import build_ranking_order, best_per_group


def find_top_revenue_windows(
    hourly: DataFrame, group_cols: Sequence[str], lengths: Sequence[int]
) -> DataFrame:
    """Find the ``open_hour`` of the window with the highest ``revenue`` for each group and length (``hours_open``).

    ``hourly`` has one ``revenue`` row per group and ``hour``. Missing hours count as zero, ties are broken by the
    earliest opening hour, and ``day_revenue`` is the group's revenue across all hours.
    """
    if not all(1 <= length <= HOURS_PER_DAY for length in lengths):
        raise ValueError(
            f"window lengths must lie between 1 and {HOURS_PER_DAY}, not {list(lengths)}"
        )
    window_spec = Window.partitionBy(*group_cols).orderBy("hour")

    def sum_window_revenue(hours: int) -> Column:
        return to_money_or_zero(
            F.sum("revenue").over(window_spec.rowsBetween(0, hours - 1))
        )

    windows = [
        struct(lit(n).alias("hours_open"), sum_window_revenue(n).alias("revenue"))
        for n in lengths
    ]
    candidates = (
        fill_hours(hourly.select(*group_cols, "hour", "revenue"), group_cols, days=2)
        .withColumns(
            {
                "windows": array(*windows),
                "day_revenue": sum_window_revenue(HOURS_PER_DAY),
            }
        )
        .filter(col("hour") < HOURS_PER_DAY)
        .select(
            *group_cols,
            col("hour").alias("open_hour"),
            inline("windows"),
            "day_revenue",
        )
    )
    return best_per_group(
        candidates,
        [*group_cols, "hours_open"],
        build_ranking_order("revenue", "open_hour"),
    )


def find_shortest_windows(
    hourly: DataFrame, group_cols: Sequence[str], percent: int
) -> DataFrame:
    """Find the shortest window that covers ``percent`` of each group's ``transactions``.

    ``hourly`` has one row per group and ``hour`` with transactions. Ties on length are broken by the highest
    ``covered`` count, then by the earliest ``open_hour``.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"percent must lie above 0 and up to 100, not {percent}")

    # The shortest window starts and ends on hours with sales, so evaluate only those, within a single row per group.
    def build_window(start: Column, index: Column) -> Column:
        def extend_window(window: Column, entry: Column) -> Column:
            extended = struct(
                (pmod(entry.hour - start.hour, HOURS_PER_DAY) + 1).alias("hours_open"),
                (window.missed - entry.transactions).alias("missed"),
                window.open_hour.alias("open_hour"),
            )
            return when(
                window.missed * 100 > col("transactions") * (100 - percent), extended
            ).otherwise(window)

        empty_window = struct(
            lit(0).alias("hours_open"),
            col("transactions").alias("missed"),
            start.hour.alias("open_hour"),
        )
        return aggregate(
            F.slice(concat("hours", "hours"), index + 1, size("hours")),
            empty_window,
            extend_window,
        )

    grouped = hourly.groupBy(*group_cols).agg(
        sort_array(collect_list(struct("hour", "transactions"))).alias("hours"),
        F.sum("transactions").alias("transactions"),
    )
    shortest_window = array_min(transform("hours", build_window))
    return (
        grouped.select(*group_cols, "transactions", inline(array(shortest_window)))
        .withColumn("covered", col("transactions") - col("missed"))
        .select(*group_cols, "transactions", "open_hour", "hours_open", "covered")
    )
