"""Results that depend on files or row numbers must not change when Spark recomputes lost shuffle output."""

import pytest

from tests.comparison import assert_same_rows, collect_rows
from tests.test_recovery import simulate_shuffle_loss
from tillsight.queries import discover_queries


@pytest.mark.parametrize("name", ["archived_pages", "exact_repeats"])
def test_results_are_unchanged_after_shuffle_loss(spark, small_dir, configure, name):
    query = discover_queries(["tillsight.llm"])[name]
    baseline_rows = collect_rows(query(spark, small_dir))
    configure(
        {"spark.sql.shuffle.partitions": str(2 * spark.sparkContext.defaultParallelism)}
    )
    with simulate_shuffle_loss(spark) as retried_stages:
        recovered_rows = collect_rows(query(spark, small_dir))
    assert retried_stages
    assert_same_rows(recovered_rows, baseline_rows)
