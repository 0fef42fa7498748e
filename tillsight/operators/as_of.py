"""As-of join that attributes sales totals to the value in effect at the time of sale."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    asc_nulls_last,
    coalesce,
    col,
    inline,
    isnotnull,
    last,
    lit,
    struct,
    when,
)

from tillsight.functions.dates import hour_start, month_start
from tillsight.operators.key_filter import BloomFilter
from tillsight.operators.totals import merge_totals


def coarsen_timestamps(
    df: DataFrame, changes: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Truncate ``time_col`` as far as possible without crossing a change to the row's key or shuffling ``df``.

    The timestamp becomes null if the key never changes, or else the start of a month or hour with no changes. Most
    rows can then be pre-aggregated before ``join_totals_as_of`` sorts them.
    """
    periods = [lit(None), month_start(time_col), hour_start(time_col)]
    starts = [period.cast("timestamp_ntz") for period in periods]
    levels = [
        struct(lit(level).alias("level"), start.alias("start"))
        for level, start in enumerate(starts)
    ]
    typed_key = col(key).try_cast(df.schema[key].dataType)
    change_filter = BloomFilter(
        changes.filter(isnotnull(time_col)).select(typed_key, inline(array(*levels)))
    )

    flagged, coarsest = df, col(time_col)
    for level, start in reversed(list(enumerate(starts))):
        flagged = change_filter.mark(
            flagged, [key, lit(level), start], f"_changes_{level}"
        )
        coarsest = when(col(f"_changes_{level}"), coarsest).otherwise(start)
    return flagged.withColumn(time_col, coarsest).select(*df.columns)


def join_totals_as_of(
    totals: DataFrame, changes: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Join totals to ``value_col`` from their key's latest change at or before ``time_col``, or null if there is none.

    Both inputs must have at most one row per key and time, and change values must be non-null. Null times sort first,
    so a change with a null time sets the initial value. Returns totals by key, hour and value.

    Sales and changes are unioned into one sorted timeline instead of being joined, and partitioned by key and hour to
    spread hot keys across tasks. Sales before an hour's first change are forward-filled from the closing values of
    earlier hours, which requires at most two rows per key and hour.
    """
    hour_window = Window.partitionBy(key, "hour").orderBy(
        time_col, asc_nulls_last(value_col)
    )
    latest = last(value_col, ignorenulls=True)
    timeline = (
        totals.unionByName(changes, allowMissingColumns=True)
        .withColumn("hour", hour_start(time_col))
        .withColumn(
            "closing",
            latest.over(
                hour_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        )
        .withColumn(
            value_col,
            latest.over(
                hour_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        )
    )

    # Values superseded within the hour are never forward-filled, so keep their rows out of the key's main partition.
    superseded_value = when(col(value_col) != col("closing"), col(value_col))
    fill_window = Window.partitionBy(key, superseded_value).orderBy(
        "hour", asc_nulls_first(value_col)
    )
    previous_closing = last("closing", ignorenulls=True).over(
        fill_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        merge_totals(timeline, key, "hour", value_col, "closing")
        .withColumn(value_col, coalesce(value_col, previous_closing))
        .filter(isnotnull("transactions"))
        .drop("closing")
    )
