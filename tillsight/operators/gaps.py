"""Gap filling for months, hours and dimension combinations with no sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_element_at,
)

from tillsight.functions.dates import HOURS_PER_DAY, month_sequence
from tillsight.operators.summaries import collect_scalar
from tillsight.sources.scratch import materialize


def fill_months(monthly: DataFrame, key: str) -> DataFrame:
    """Add missing ``month_start`` rows for each key, from its first month through the last month of any key.

    The other columns are null in the added rows.
    """
    monthly = materialize(monthly)
    last_month = lit(collect_scalar(monthly, F.max("month_start"))).cast("date")
    date_spine = (
        monthly.groupBy(key)
        .agg(F.min("month_start").alias("first_month"))
        .select(
            key, explode(month_sequence("first_month", last_month)).alias("month_start")
        )
    )
    return date_spine.join(monthly, [key, "month_start"], "left")


def fill_hours(
    hourly: DataFrame, group_cols: Sequence[str], days: int = 1
) -> DataFrame:
    """Expand each group, with at most one row per ``hour``, to 24 rows. Measures are null in the added rows.

    If ``days`` exceeds 1, the day repeats and ``hour`` continues past 23, so that a window frame can span midnight.
    """
    measures = [name for name in hourly.columns if name not in {*group_cols, "hour"}]
    measures_by_hour = map_from_entries(collect_list(struct("hour", struct(*measures))))
    return (
        hourly.groupBy(*group_cols)
        .agg(measures_by_hour.alias("_by_hour"))
        .withColumn("hour", explode(sequence(lit(0), lit(days * HOURS_PER_DAY - 1))))
        .withColumn(
            "_measures", try_element_at("_by_hour", col("hour") % HOURS_PER_DAY)
        )
        .select(*group_cols, "hour", "_measures.*")
    )


def fill_grid(
    df: DataFrame, row_dim: DataFrame, column_dim: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Expand ``df`` to one row per combination of ``row_dim`` and ``column_dim``, for results that must be dense.

    This is a Cartesian product, so both must be dimensions that don't grow with the data. Nothing is broadcast or
    collected: ``row_dim`` is hashed into one bucket per task, and ``column_dim`` is replicated to every bucket.
    """
    num_buckets = df.sparkSession.sparkContext.defaultParallelism
    bucketed = row_dim.withColumn("_block", pmod(F.hash(*row_dim.columns), num_buckets))
    replicated = column_dim.withColumn(
        "_block", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    return (
        bucketed.join(replicated, "_block").drop("_block").join(df, list(keys), "left")
    )
