"""High-cardinality group counts must be exact, and the number of tasks must scale with the row count."""

import re
from collections import Counter

import pytest

from tests.comparison import assert_same_rows, collect_rows
from tillsight.operators.counting import count_by_grouping_sets
from tillsight.plans.markets.subtotals import sales_subtotals


def make_distinct_purchases(spark, num_rows: int):
    """Build purchases with unique amounts and timestamps. Rows alternate between a hot merchant key and a unique one."""
    return spark.range(num_rows, numPartitions=2).selectExpr(
        "if(id % 2 = 0, 'hot', string(id)) AS merchant_id",
        "int(id % 4) AS city_id",
        "1 AS state_id",
        "string(null) AS category",
        "cast(id AS decimal(18, 2)) AS purchase_amount",
        "timestampadd(SECOND, id, timestamp_ntz '2024-01-01') AS purchase_date",
        "1 AS installments",
    )


def get_shuffle_partition_counts(df, column: str) -> set[int]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {
        int(num_partitions)
        for num_partitions in re.findall(
            rf"Exchange hashpartitioning\({column}#[^)]*, (\d+)\)", plan
        )
    }


def test_sums_counts_across_chunks_for_each_grouping_set(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rows = [(("a", "A", "", None)[i % 4], i % 3 or None) for i in range(100)]
    df = spark.createDataFrame(rows, "group string, rows int").coalesce(2)
    counts_df = count_by_grouping_sets(
        df, [["rows"], ["group", "rows"]], tasks=3, chunk_bytes=100
    )
    expected = Counter(
        [(0, None, number) for _, number in rows] + [(1, *row) for row in rows]
    )
    actual = collect_rows(
        counts_df.selectExpr("grouping", "group.group", "group.rows AS number", "rows")
    )
    assert_same_rows(actual, [(*group, count) for group, count in expected.items()])


@pytest.mark.parametrize("tasks_per_core", [2, 4])
def test_subtotals_shuffle_partitions_scale_with_row_count(spark, tasks_per_core):
    num_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    result_df = sales_subtotals(
        make_distinct_purchases(spark, 100 * num_tasks), rows_per_task=100
    )
    merchant_counts = {
        row.city_id: row.merchants
        for row in result_df.collect()
        if row.grain in ("total", "state,city")
    }
    assert merchant_counts == {
        None: 50 * num_tasks + 1,
        0: 1,
        1: 25 * num_tasks,
        2: 1,
        3: 25 * num_tasks,
    }
    assert (
        get_shuffle_partition_counts(result_df, "grouping")
        == get_shuffle_partition_counts(result_df, "merchant_id")
        == {num_tasks}
    )
