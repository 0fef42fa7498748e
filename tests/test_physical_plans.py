"""Tests for query plan properties that determine cost at scale and can regress after a seemingly harmless edit."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tillsight.plans.cleaning.directory import merchant_names
from tillsight.plans.cleaning.purchases import as_sales
from tillsight.plans.reports import figures
from tillsight.queries import discover_queries
from tillsight.sources.merchant_csv import parse_merchants
from tillsight.sources.tables import read_merchant_lines, read_merchants, read_purchases


@pytest.fixture
def final_plan(configure, as_on_large_data):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def get_final_plan(df) -> str:
        df.collect()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )

    return get_final_plan


def test_report_uses_column_pruning_and_predicate_pushdown(
    spark, small_dir, final_plan
):
    plan = final_plan(figures.city_summary(as_sales(read_purchases(spark, small_dir))))
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<city_id:int,category:string,purchase_amount:decimal(18,2)>"
    ]
    assert "PushedFilters: [IsNotNull(city_id)]" in plan


def test_top_merchants_applies_limit_before_shuffle_and_does_not_broadcast_names(
    spark, small_dir, final_plan
):
    sales = as_sales(read_purchases(spark, small_dir))
    plan = final_plan(figures.top_merchants(sales, read_merchants(spark, small_dir)))
    assert re.search(r"WindowGroupLimit .*, 5, Partial", plan)
    assert "Broadcast" not in plan


def test_merchant_lines_are_parsed_once_when_filtered(spark, small_dir):
    names = merchant_names(parse_merchants(read_merchant_lines(spark, small_dir)))
    header_and_record_parse_count = 2
    plan = names._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == header_and_record_parse_count


@pytest.mark.parametrize(
    "name, scans, shuffles",
    [
        ("city_competition", 1, 3),
        ("top_merchants_run_diff", 1, 3),
        ("installment_cash_schedule", 1, 2),
        ("merchant_habits", 1, 3),
        ("sales_subtotals", 2, 7),
        ("purchase_column_profile", 1, 3),
    ],
)
def test_plan_branches_reuse_scans_and_shuffles(
    spark, small_dir, final_plan, name, scans, shuffles
):
    plan = final_plan(discover_queries()[name](spark, small_dir))
    assert plan.count("FileScan") == scans
    assert len(re.findall(r"- Exchange ", plan)) <= shuffles


@pytest.fixture
def shuffles_of(spark, medium_dir, as_on_large_data, monkeypatch):
    """Run a query on 50,000 purchases and return each shuffle's row and column counts, including materialized steps."""
    shuffles = []
    write_parquet = DataFrameWriter.parquet

    def visit(node) -> None:
        if node.nodeName() == "Exchange":
            shuffles.append(
                (
                    node.metrics().apply("shuffleRecordsWritten").value(),
                    node.output().size(),
                )
            )
        if node.nodeName() == "AdaptiveSparkPlan":
            visit(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            visit(node.plan())
        for index in range(node.children().size()):
            visit(node.children().apply(index))

    def measure_shuffles(df) -> None:
        df._jdf.queryExecution().toRdd().count()
        visit(df._jdf.queryExecution().executedPlan())

    def measure_and_write(writer, *args, **kwargs) -> None:
        measure_shuffles(writer._df)
        write_parquet(writer, *args, **kwargs)

    def get_shuffle_sizes(name: str) -> list[tuple[int, int]]:
        monkeypatch.setattr(DataFrameWriter, "parquet", measure_and_write)
        measure_shuffles(discover_queries()[name](spark, medium_dir))
        return sorted(shuffles, reverse=True)

    return get_shuffle_sizes


def test_stratified_sample_full_shuffle_contains_only_hashes(shuffles_of):
    (_, column_count), (second_largest_row_count, _), *_ = shuffles_of(
        "stratified_purchase_sample"
    )
    assert column_count <= 3 and second_largest_row_count < 25_000


def test_outliers_shuffle_amounts_once_excluding_hot_merchant(shuffles_of):
    (largest_row_count, _), (second_largest_row_count, _), *_ = shuffles_of(
        "ticket_outliers"
    )
    assert largest_row_count < 44_000 and second_largest_row_count < 5000


def test_most_purchases_are_aggregated_before_name_lookup(shuffles_of):
    assert shuffles_of("revenue_by_name_at_purchase")[0][0] < 15_000
