"""Data quality checks on raw purchases, before any nulls are filled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get, greatest, lit, when

from tillsight.functions.numbers import to_money, ratio
from tillsight.operators.counting import (
    ROWS_PER_TASK,
    count_by_grouping_sets,
    estimate_task_count,
)
from tillsight.operators.ranking import with_most_frequent_value
from tillsight.operators.totals import aggregate_sales
from tillsight.plans.cleaning.purchases import prepare_purchases
from tillsight.schemas import PURCHASE_COLUMNS, require_columns
from tillsight.sources.tables import read_purchases


def profile_columns(
    df: DataFrame,
    columns: Sequence[str] = PURCHASE_COLUMNS,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return one row per column with its row count, null count, exact distinct count and top value frequency.

    All columns are counted in a single pass, each in its native type. Dates and amounts have high cardinality, so one
    task is allocated per ``rows_per_task`` rows to hold their distinct values.
    """
    counts = count_by_grouping_sets(
        df, [[column] for column in columns], estimate_task_count(df, rows_per_task)
    )
    is_not_null = greatest(
        lit(False), *(col("group")[column].isNotNull() for column in columns)
    )
    column_name = get(lit(list(columns)), col("grouping").cast("int"))
    value_counts = counts.select(
        column_name.alias("column_name"), "rows", is_not_null.alias("is_value")
    )
    profile = value_counts.groupBy("column_name").agg(
        F.sum("rows").alias("total_rows"),
        F.sum(when(~col("is_value"), col("rows"))).alias("null_rows"),
        count_if("is_value").alias("distinct_values"),
        F.max(when(col("is_value"), col("rows"))).alias("top_value_rows"),
    )
    column_names = df.sparkSession.tvf.explode(lit(list(columns))).toDF("column_name")
    return column_names.join(profile, "column_name", "left").fillna(0)


def repeated_purchases(purchases: DataFrame) -> DataFrame:
    """Return duplicate purchases, ignoring ``received_at``, with the excess revenue from the extra copies."""
    return (
        require_columns(purchases, [*PURCHASE_COLUMNS, "received_at"], "purchases")
        .groupBy(*PURCHASE_COLUMNS)
        .agg(
            count("*").alias("copies"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .filter(col("copies") > 1)
        .withColumn(
            "surplus_revenue", to_money((col("copies") - 1) * col("purchase_amount"))
        )
    )


def city_state_conflicts(purchases: DataFrame) -> DataFrame:
    """Return sales totals for city-state pairs whose state differs from the city's most frequent state.

    Each such pair gives its merchants an extra row, based on a small sample, in the average-by-state report.
    """
    city_state_sales = aggregate_sales(
        prepare_purchases(purchases, "city_id", "state_id"), "city_id", "state_id"
    )
    share = ratio(
        "transactions", F.sum("transactions").over(Window.partitionBy("city_id"))
    )
    return (
        with_most_frequent_value(
            city_state_sales, "city_id", "state_id", "usual_state_id"
        )
        .select(
            "city_id",
            "state_id",
            "usual_state_id",
            "transactions",
            "revenue",
            share.alias("city_share"),
        )
        .filter(col("state_id") != col("usual_state_id"))
    )


def query_purchase_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, cardinality and skew of each purchase column."""
    return profile_columns(read_purchases(spark, data_dir))


def query_repeated_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate purchases and the excess revenue they add."""
    return repeated_purchases(read_purchases(spark, data_dir))


def query_city_state_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose state differs from their city's most frequent state."""
    return city_state_conflicts(read_purchases(spark, data_dir))
