import pytest

from tests.test_counting import get_shuffle_partition_counts, make_distinct_purchases
from tillsight.plans.quality.raw_purchases import profile_columns


@pytest.mark.parametrize("tasks_per_core", [2, 4])
def test_shuffle_partitions_scale_with_row_count(spark, tasks_per_core):
    num_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    num_rows = 100 * num_tasks
    profile_df = profile_columns(
        make_distinct_purchases(spark, num_rows), rows_per_task=100
    )
    column_stats = {row[0]: row[1:] for row in profile_df.collect()}
    assert (
        column_stats["purchase_date"]
        == column_stats["purchase_amount"]
        == (num_rows, 0, num_rows, 1)
    )
    assert column_stats["merchant_id"] == (
        num_rows,
        0,
        num_rows // 2 + 1,
        num_rows // 2,
    )
    assert column_stats["category"] == (num_rows, num_rows, 0, 0)
    assert get_shuffle_partition_counts(profile_df, "grouping") == {num_tasks}


def test_value_equality_matches_spark_grouping_semantics(spark):
    nan = float("nan")
    rows = [
        (0.0, [1], (1,)),
        (-0.0, [1], (1,)),
        (nan, [], (None,)),
        (-nan, None, None),
        (nan, [None], (2,)),
    ]
    df = spark.createDataFrame(
        rows, "share double, tags array<int>, place struct<id: int>"
    ).coalesce(1)
    column_stats = {
        row[0]: row[1:] for row in profile_columns(df, df.columns).collect()
    }
    assert column_stats == {
        "share": (5, 0, 2, 3),
        "tags": (5, 1, 3, 2),
        "place": (5, 1, 3, 2),
    }
