"""Tests for the nine standard reports and their runner, using hand-computed results for eight synthetic purchases."""

import datetime as dt
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, upper

from tests.builders import purchase, table
from tests.comparison import assert_same_rows, collect_rows
from tillsight.functions.profit import ProfitModel
from tillsight.plans.advice.findings import compute_operating_hours_coverage
from tillsight.plans.cleaning.purchases import as_sales, enrich_purchases
from tillsight.plans.reports import figures
from tillsight.plans.reports.catalog import ReportSettings, build_standard_reports
from tillsight.plans.reports.run import query_report_run, run_reports
from tillsight.schemas import MissingColumnsError
from tillsight.sources.report_csv import describe_reports, read_report
from tillsight.sources.tables import read_purchases

RUN_TIME = dt.datetime(2025, 3, 1, 6, 0, 0)
PURCHASES = [
    purchase(
        "m1",
        "1000.50",
        "2017-01-05 08:00:00",
        city=1,
        state=10,
        category="A",
        installments=0,
    ),
    purchase(
        "m1",
        "234.00",
        "2017-01-06 08:59:59",
        city=1,
        state=10,
        category="A",
        installments=1,
    ),
    purchase(
        "m1",
        "400.00",
        "2017-04-01 13:00:00",
        city=2,
        state=10,
        category="B",
        installments=2,
    ),
    purchase(
        "m2",
        "600.00",
        "2017-01-31 23:59:59",
        city=1,
        state=10,
        category="B",
        installments=3,
    ),
    purchase(
        "m3",
        "50.00",
        "2017-04-02 00:00:00",
        city=2,
        state=20,
        category=None,
        installments=None,
    ),
    purchase(
        "m4",
        None,
        "2017-04-03 13:30:00",
        city=2,
        state=20,
        category="B",
        installments=-1,
    ),
    purchase(
        None,
        "100.00",
        "2018-01-01 00:00:00",
        city=1,
        state=10,
        category="A",
        installments=0,
    ),
    purchase(
        "m5",
        "15.50",
        "2017-04-04 13:45:00",
        city=2,
        state=20,
        category="C",
        installments=1,
    ),
]
MERCHANTS = [
    ("m1", "Acme Ltd"),
    ("m1", "Acme"),
    ("m2", "Acme"),
    ("m3", None),
    ("m5", "Eve"),
    ("m9", "Unused"),
]
EXPECTED = {
    "q1_top_merchants": """Month,City,Merchant,Total_Sales,No_of_sales
        Apr 2017,2,Acme,400,1
        Apr 2017,2,m3,50,1
        Apr 2017,2,Eve,16,1
        Apr 2017,2,m4,,1
        Jan 2017,1,Acme,"1,234",2
        Jan 2017,1,Acme,600,1
        Jan 2018,1,,100,1""",
    "q2_avg_by_state": """Merchant,State_ID,Average_Amount
        Acme,10,559
        ,10,100
        m3,20,50
        Eve,20,16
        m4,20,""",
    "q3_top_hours": """Product_Category,Hour
        A,0800
        A,0000
        B,2300
        B,1300
        C,1300
        Unknown category,0000""",
    "q4_correlation_analysis": "merchant_id,total_sales,top_city,top_city_sales,merchant_top_category,"
    """merchant_category_sales,city_dominant_category,city_category_sales,correlation
        m1,3,1,2,A,2,A,3,YES - Same category
        m2,1,1,1,B,1,A,3,NO - Different category
        m3,1,2,1,Unknown category,1,B,2,NO - Different category
        m4,1,2,1,B,1,B,2,YES - Same category
        m5,1,2,1,C,1,B,2,NO - Different category""",
    "q5_cities_analysis": "City,Revenue,Transactions,Avg_Ticket,"
    """Top_Category,Top_Category_Transactions,Top_Category_Revenue
        1,"1,934",4,484,A,3,"1,334"
        2,466,4,155,B,2,400""",
    "q5_recommended_categories": """Category,Revenue,Transactions,Avg_Ticket
        A,"1,334",3,445
        B,"1,000",3,500
        Unknown category,50,1,50
        C,16,1,16""",
    "q5_seasonality": """Month,Revenue,Transactions,Avg_Ticket
        Apr 2017,466,4,155
        Jan 2017,"1,834",3,612
        Jan 2018,100,1,100""",
    "q5_recommended_hours": """Hour,Revenue,Transactions,Avg_Ticket
        0,150,2,75
        8,"1,234",2,617
        13,416,3,208
        23,600,1,600""",
    "q5_installment_analysis": "Installment_Type,Transactions,Total_Revenue,Avg_Ticket,"
    """Gross_Profit,Default_Loss,Net_Profit,Profit_Margin_%
        Without Installments,6,"1,400",280,350,0,350,25.0
        With Installments,2,"1,000",500,250,29,221,22.1""",
}
EXPECTED_FILES = {
    name: [[line.strip() for line in text.splitlines()]]
    for name, text in EXPECTED.items()
}
SQL_NAMES_BY_REPORT = {
    "q1_top_merchants": "top_merchants",
    "q2_avg_by_state": "average_by_state",
    "q3_top_hours": "top_hours",
    "q4_correlation_analysis": "category_fit",
    "q5_cities_analysis": "city_summary",
    "q5_recommended_categories": "category_summary",
    "q5_seasonality": "month_summary",
    "q5_recommended_hours": "hour_summary",
    "q5_installment_analysis": "installment_summary",
}


@pytest.fixture
def inputs(spark):
    return table(spark, "purchases", PURCHASES), table(spark, "merchants", MERCHANTS)


def read_report_files(folder: str) -> dict[str, list[list[str]]]:
    """Return the lines of each CSV file, grouped by report name."""
    return {
        report.name: [path.read_text().splitlines() for path in report.rglob("*.csv")]
        for report in Path(folder).iterdir()
    }


def test_run_overwrites_only_its_own_folders(inputs, tmp_path):
    stale_file = tmp_path / "run_20250301_060000/q3_top_hours/old.csv"
    other_run_file = tmp_path / "run_20250101_000000/kept.csv"
    for path in (stale_file, other_run_file):
        path.parent.mkdir(parents=True)
        path.write_text("earlier")

    run = run_reports(*inputs, str(tmp_path), RUN_TIME)
    assert (run.folder, run.records_loaded) == (str(stale_file.parents[1]), 8)
    assert read_report_files(run.folder) == EXPECTED_FILES
    assert other_run_file.read_text() == "earlier"


def test_resume_completes_failed_run_and_rewrites_corrupt_reports(inputs, tmp_path):
    def fail_during_write(result, layout, path):
        Path(path, "_temporary").mkdir(parents=True)
        Path(path, "_temporary", "part-00000.csv").write_text("City,Rev")
        Path(path, "part-00001.csv").write_text("City,Rev")
        raise OSError("lost the file system")

    reports = build_standard_reports()
    reports["q5_cities_analysis"] = replace(
        reports["q5_cities_analysis"], write=fail_during_write
    )
    with pytest.raises(OSError, match="lost the file system"):
        run_reports(*inputs, str(tmp_path), RUN_TIME, reports=reports)
    (folder,) = tmp_path.iterdir()
    next(folder.glob("q3_top_hours/*.csv")).write_text("Product_Cat")
    (folder / "q5_seasonality" / "part-doubled.csv").write_text("Month")

    resumed = run_reports(*inputs, str(tmp_path), RUN_TIME, resume=True)
    assert resumed.written == ("q3_top_hours", "q5_cities_analysis", "q5_seasonality")
    rerun = run_reports(*inputs, str(tmp_path), RUN_TIME, resume=True)
    assert (rerun.written, rerun.records_loaded) == ((), 8)
    assert read_report_files(resumed.folder) == EXPECTED_FILES


def test_resume_rewrites_reports_affected_by_changed_inputs_or_settings(
    inputs, tmp_path
):
    names = ("q2_avg_by_state", "q3_top_hours")

    def resume(purchases, merchants, **settings):
        reports = {
            name: build_standard_reports(ReportSettings(**settings))[name]
            for name in names
        }
        return run_reports(
            purchases, merchants, str(tmp_path), RUN_TIME, resume=True, reports=reports
        ).written

    purchases, merchants = inputs
    renamed = merchants.withColumn("merchant_name", upper("merchant_name"))
    assert resume(purchases, merchants) == names
    assert resume(purchases.repartition(3), renamed) == ("q2_avg_by_state",)
    assert resume(purchases, renamed, top_hours=1) == ("q3_top_hours",)
    assert resume(purchases.replace(20, 21, "state_id"), renamed, top_hours=1) == names


@pytest.mark.parametrize("column", ["state_id", "merchant_name"])
def test_missing_column_fails_run_before_writing(inputs, tmp_path, column):
    with pytest.raises(MissingColumnsError, match=column):
        run_reports(*(df.drop(column) for df in inputs), str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_reports_apply_custom_settings(inputs, tmp_path):
    settings = ReportSettings(
        top_merchants=1,
        top_hours=1,
        pool_namesakes=False,
        chronological=True,
        rates=ProfitModel(0.5, 0.2, 1.0),
    )
    run = run_reports(*inputs, str(tmp_path), reports=build_standard_reports(settings))
    rows = {name: lines[1:] for name, (lines,) in read_report_files(run.folder).items()}
    assert rows["q1_top_merchants"] == [
        'Jan 2017,1,Acme,"1,234",2',
        "Apr 2017,2,Acme,400,1",
        "Jan 2018,1,,100,1",
    ]
    assert rows["q2_avg_by_state"][:2] == ["Acme,10,600", "Acme,10,545"]
    assert rows["q3_top_hours"] == [
        "A,0800",
        "B,2300",
        "C,1300",
        "Unknown category,0000",
    ]
    assert [row[:8] for row in rows["q5_seasonality"]] == [
        "Jan 2017",
        "Apr 2017",
        "Jan 2018",
    ]
    assert (
        rows["q5_installment_analysis"][1]
        == 'With Installments,2,"1,000",500,500,100,400,40.0'
    )


def test_null_merchant_id_counts_toward_top_n_unless_disabled(spark):
    sales = as_sales(
        table(
            spark,
            "purchases",
            [purchase(merchant) for merchant in (None, None, "a", "b")],
        )
    )
    assert {row.merchant_id for row in figures.category_fit(sales, 2).collect()} == {
        "a"
    }
    assert {
        row.merchant_id
        for row in figures.category_fit(sales, 2, rank_missing_id=False).collect()
    } == {"a", "b"}


def test_double_amounts_and_string_dates_produce_same_reports(inputs, tmp_path):
    purchases, merchants = inputs
    loosely_typed = purchases.withColumns(
        {
            name: col(name).cast(dtype)
            for name, dtype in (
                ("purchase_amount", "double"),
                ("purchase_date", "string"),
            )
        }
    )
    assert (
        read_report_files(run_reports(loosely_typed, merchants, str(tmp_path)).folder)
        == EXPECTED_FILES
    )


def test_numeric_merchant_ids_join_to_string_lookup_keys(spark):
    purchases = table(spark, "purchases", [purchase("7", 20), purchase("8", 10)])
    purchases = purchases.withColumn("merchant_id", col("merchant_id").cast("int"))
    merchants = table(
        spark, "merchants", [("7", "Seven"), ("007", "Agent"), ("n/a", "Nobody")]
    )
    assert sorted(
        row.merchant_name for row in enrich_purchases(purchases, merchants).collect()
    ) == ["8", "Agent"]
    top_merchants = figures.top_merchants(as_sales(purchases), merchants).select(
        "revenue_rank", "merchant_name"
    )
    assert_same_rows(collect_rows(top_merchants), [(1, "Agent"), (2, "8")])


def test_enrichment_passes_extra_columns_through(inputs):
    purchases, merchants = inputs
    extended = purchases.withColumn("till.no", lit(4))
    lookup = merchants.toDF("MERCHANT_ID", "Merchant_Name").withColumn(
        "city_id", lit(9)
    )
    enriched = enrich_purchases(extended, lookup)
    assert enriched.columns == [
        *extended.columns,
        "merchant_name",
        "month_year",
        "hour",
    ]
    assert sorted(row.city_id for row in enriched.collect()) == [1] * 4 + [2] * 4


def test_operating_hours_can_span_midnight(inputs):
    coverage = compute_operating_hours_coverage(inputs[0], [(22, 2), (0, 24), (2, 8)])
    expected = [
        (22, 2, 4, 750, 31.3, 187.5),
        (0, 24, 24, 2400, 100.0, 100.0),
        (2, 8, 6, 0, 0.0, 0.0),
    ]
    assert_same_rows(collect_rows(coverage), expected)
