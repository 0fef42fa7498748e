"""Sales rollups at every grain, from the grand total down to city, month and category."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, get, lit, sequence, when, zeroifnull

from tillsight.operators.counting import (
    ROWS_PER_TASK,
    count_by_grouping_sets,
    estimate_task_count,
)
from tillsight.operators.joins import join_null_safe
from tillsight.operators.totals import average_ticket, merge_totals, aggregate_sales
from tillsight.plans.cleaning.purchases import filter_not_null, prepare_purchases
from tillsight.sources.tables import read_purchases

DIMENSIONS = {
    "state": "state_id",
    "city": "city_id",
    "month": "month_start",
    "category": "category",
}
LEVELS = [
    (*geo_dims, *time_dims, *category_dims)
    for geo_dims, time_dims, category_dims in product(
        [(), ("state",), ("state", "city")], [(), ("month",)], [(), ("category",)]
    )
]


def sales_subtotals(
    purchases: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return transactions, exact distinct merchants, revenue and average ticket for 12 grouping sets.

    A dimension is null if it is rolled up or missing in the source. ``grain`` names the grouping set, which
    distinguishes the two cases.

    Native grouping sets with a distinct count would shuffle 12 copies of the data. Instead, sums are rolled up from the
    finest grain. For the distinct count, pre-aggregated rows (bounded per merchant by dimension cardinality) are
    partitioned by merchant, deduplicated per grouping set and group, then counted. One task is used for every
    ``rows_per_task`` purchases, so partition size does not grow with the input.
    """
    dimension_columns = list(DIMENSIONS.values())
    purchases = prepare_purchases(purchases)
    subtotals = merge_totals(
        _expand_grouping_sets(aggregate_sales(purchases, *dimension_columns)),
        "level",
        *dimension_columns,
    )
    num_partitions = estimate_task_count(purchases, rows_per_task)
    merchant_groups = count_by_grouping_sets(
        filter_not_null(purchases, "merchant_id"),
        [["merchant_id", *dimension_columns]],
        num_partitions,
    )
    merchant_groups = merchant_groups.select("group.*").repartition(
        num_partitions, "merchant_id"
    )
    merchant_counts = (
        _expand_grouping_sets(merchant_groups)
        .distinct()
        .groupBy("level", *dimension_columns)
        .count()
    )
    return join_null_safe(
        subtotals, merchant_counts, ["level", *dimension_columns], "left"
    ).select(
        get(lit([",".join(level) or "total" for level in LEVELS]), "level").alias(
            "grain"
        ),
        *dimension_columns,
        "transactions",
        zeroifnull("count").alias("merchants"),
        "revenue",
        average_ticket().alias("avg_ticket"),
    )


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    """Replicate each row per grouping set (``level``), setting dimensions outside that set to null."""

    def has_dimension(name: str) -> Column:
        return col("level").isin(
            [index for index, level in enumerate(LEVELS) if name in level]
        )

    expanded = df.withColumn("level", explode(sequence(lit(0), lit(len(LEVELS) - 1))))
    return expanded.withColumns(
        {
            column: when(has_dimension(name), col(column))
            for name, column in DIMENSIONS.items()
        }
    )


def query_sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales subtotals by state, city, month and category for drill-down analysis."""
    return sales_subtotals(read_purchases(spark, data_dir))
