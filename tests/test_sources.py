"""Tests for file readers and writers. All merchant names and malformed lines are synthetic."""

import csv
import logging
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, explode, lit

from tests.builders import to_datetime, make_df, purchase, table
from tests.comparison import assert_same_rows, collect_rows
from tillsight.operators.layout import Layout
from tillsight.schemas import MissingColumnsError
from tillsight.sources import merchant_csv, report_csv, scratch
from tillsight.sources.files import Folder
from tillsight.sources.tables import conform_purchases

TEXT_LAYOUT = Layout(headers={"n": "No", "text": "Text"}, order={"n": asc})


def make_merchant_lines(spark, **files):
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return table(spark, "merchant_lines", rows)


class TestPurchases:
    def test_error_lists_all_missing_columns(self, spark):
        with pytest.raises(
            MissingColumnsError, match="purchases: .* city_id, installments"
        ):
            conform_purchases(
                table(spark, "purchases", []).drop("installments", "city_id")
            )

    def test_matches_columns_case_insensitively_and_casts_strings(self, spark):
        base_schema = "MERCHANT_ID string, City_Id int, state_id int, category string, purchase_amount string"
        rows = [
            ("m", 1, 1, "A", "1.5", "2024-03-10 02:30:00", "2"),
            ("m", 1, 1, "A", "n/a", "soon", ""),
        ]
        conformed = conform_purchases(
            make_df(
                spark, f"{base_schema}, Purchase_Date string, installments string", rows
            )
        )
        assert conformed.columns == table(spark, "purchases", [purchase()]).columns[:-1]
        assert [row[4:] for row in collect_rows(conformed)] == [
            (1.5, to_datetime("2024-03-10 02:30"), 2),
            (None, None, None),
        ]

    def test_casts_string_amounts_to_decimal_without_nan(self, spark):
        amounts = explode(lit(["0.1", "0.2", "NaN", "Infinity"]))
        conformed = conform_purchases(
            table(spark, "purchases", [purchase()]).withColumn(
                "purchase_amount", amounts
            )
        )
        assert conformed.agg(F.sum("purchase_amount")).first()[0] == Decimal("0.30")


class TestMerchantFiles:
    def test_parses_each_file_with_its_own_header(self, spark, tmp_path):
        (tmp_path / "a.csv").write_bytes(
            "﻿merchant_id,merchant_name\r\nm1,Café\r\n\r\nm2\r\n".encode()
        )
        (tmp_path / "b b.csv").write_text(
            'city,MERCHANT_NAME,Merchant_Id\n1,"x, \\"y\\"",m3\n2,"cut'
        )
        numbered = merchant_csv.parse_merchants(
            merchant_csv.scan_lines(spark, str(tmp_path))
        ).drop("file_name")
        expected = [
            (2, "m1", "Café", True),
            (4, "m2", None, False),
            (2, "m3", 'x, "y"', True),
            (3, None, "cut", False),
        ]
        assert_same_rows(collect_rows(numbered), expected)
        unnumbered = merchant_csv.scan_merchants(spark, str(tmp_path)).drop("file_name")
        assert_same_rows(collect_rows(unnumbered), [row[1:] for row in expected])

    def test_header_applies_to_all_file_splits(
        self, spark, tmp_path, configure, as_on_large_data
    ):
        configure(
            {
                "spark.sql.files.maxPartitionBytes": "500",
                "spark.sql.files.openCostInBytes": "1",
            }
        )
        rows = [(f"name {number}", f"m{number}") for number in range(200)]
        (tmp_path / "a.csv").write_text(
            "\n".join(map(",".join, [("merchant_name", "merchant_id"), *rows]))
        )
        merchants = merchant_csv.scan_merchants(spark, str(tmp_path))
        assert_same_rows(
            collect_rows(merchants.select("merchant_name", "merchant_id")), rows
        )

    def test_line_numbers_continue_across_file_splits(self, spark, tmp_path, configure):
        configure(
            {
                "spark.sql.files.maxPartitionBytes": "500",
                "spark.sql.files.openCostInBytes": "1",
            }
        )
        for name in "ab":
            (tmp_path / name).write_text("\n".join(map(str, range(1, 701))))
        numbered = merchant_csv.scan_lines(spark, str(tmp_path)).select(
            "line_no", "line"
        )
        assert_same_rows(
            collect_rows(numbered),
            [(line_no, str(line_no)) for line_no in range(1, 701)] * 2,
        )

    def test_file_missing_name_column_loads_with_warning(self, spark, caplog):
        lines = make_merchant_lines(
            spark,
            full=["merchant_id,merchant_name", "m1,Acme"],
            bare=["merchant_id", "m2"],
        )
        with caplog.at_level(logging.WARNING):
            merchants = merchant_csv.load_merchants(lines).select(
                "merchant_id", "merchant_name"
            )
        assert caplog.messages == [
            "1 of 2 merchant files lack merchant_name, such as bare"
        ]
        assert_same_rows(collect_rows(merchants), [("m1", "Acme"), ("m2", None)])

    def test_raises_when_column_is_missing_from_all_files(self, spark):
        with pytest.raises(MissingColumnsError, match="merchant_name"):
            merchant_csv.load_merchants(
                make_merchant_lines(spark, bare=["merchant_id,name", "m2,Acme"])
            )

    def test_raises_on_empty_export(self, spark, tmp_path):
        (tmp_path / "empty.csv").touch()
        with pytest.raises(MissingColumnsError, match="merchant_id, merchant_name"):
            merchant_csv.scan_merchants(spark, str(tmp_path))

    def test_single_incompatible_value_widens_inferred_type(self, spark):
        columns = {
            "int": ["-2147483648", '"+007"'],
            "bigint": ["1", "2147483648"],
            "double": ["1", "9223372036854775808"],
            "double_exponent": ["1.5", "2E-3"],
            "date": ["2024-02-29", ""],
            "boolean": ["True", "FALSE"],
            "string_padded": ["1", " 2"],
            "string_no_such_day": ["2024-02-29", "2023-02-29"],
            "string_mixed": ["1", "true"],
            "string_empty": ["", '""'],
        }
        lines = make_merchant_lines(
            spark, only=[",".join(row) for row in [columns, *zip(*columns.values())]]
        )
        inferred = dict(
            merchant_csv.infer_column_types(lines)
            .select("column_name", "inferred_type")
            .collect()
        )
        assert inferred == {name: name.split("_")[0] for name in columns}

    def test_typed_export_merges_schemas_across_files(self, spark):
        lines = make_merchant_lines(
            spark,
            a=["id,Tills,web.shop", "m1,2,TRUE", "m2,many"],
            b=["since,ID", "2024-02-29,007"],
        )
        typed = merchant_csv.parse_typed_merchants(lines)
        assert typed.dtypes == [
            ("id", "string"),
            ("since", "date"),
            ("tills", "int"),
            ("web.shop", "boolean"),
        ]
        expected = [
            ("m1", None, 2, True),
            ("m2", None, None, None),
            ("007", to_datetime("2024-02-29").date(), None, None),
        ]
        assert_same_rows(collect_rows(typed), expected)

    def test_typed_export_supports_wide_schemas(self, spark):
        numbers = [f"{number:04}" for number in range(1001)]
        typed = merchant_csv.parse_typed_merchants(
            make_merchant_lines(
                spark, wide=["c" + ",c".join(numbers), ",".join(numbers)]
            )
        )
        assert len(typed.columns) == 1001 and collect_rows(
            typed.select("c0000", "c1000")
        ) == [(0, 1000)]


class TestReportFiles:
    @settings(
        max_examples=5,
        deadline=None,
        database=None,
        derandomize=True,
        suppress_health_check=list(HealthCheck),
    )
    @given(
        st.lists(
            st.none() | st.text(' ,"\\\n\r\t#aé\U0001f600', max_size=6),
            min_size=100,
            max_size=200,
        )
    )
    @example([None, "", " ", "NULL", "0800", '""', "a\r\nb", "x" * 10_000, "\ufdd0"])
    def test_arbitrary_text_round_trips(self, spark, tmp_path, texts):
        df = make_df(spark, "n int, text string", enumerate(texts))
        report_csv.write_single_file(df, TEXT_LAYOUT, str(tmp_path))
        assert [
            row.Text for row in report_csv.read_report(spark, str(tmp_path)).collect()
        ] == texts

    @pytest.mark.parametrize(
        "write", [report_csv.write_concatenated_file, report_csv.write_ordered_files]
    )
    def test_write_preserves_sort_order_across_partitions(
        self, spark, tmp_path, as_on_large_data, write
    ):
        (tmp_path / "stale.csv").write_text("left over")
        df = spark.range(500).select(
            (499 - col("id")).alias("n"), lit('a "b", c').alias("text")
        )
        write(df, TEXT_LAYOUT, str(tmp_path))

        files = [
            list(csv.reader(path.read_text().splitlines()))
            for path in sorted(tmp_path.glob("*.csv"))
        ]
        assert len(files) == (1 if write is report_csv.write_concatenated_file else 8)
        assert all(
            records[0] == ["No", "Text"] for records in files
        ) and report_csv.is_complete(spark, str(tmp_path))
        assert [record for records in files for record in records[1:]] == [
            [str(n), 'a "b", c'] for n in range(500)
        ]

    @pytest.mark.parametrize(
        "text, in_parallel", [('a\r"b",', True), ("two\nlines", False)]
    )
    def test_large_file_is_read_in_parallel_when_splittable(
        self, spark, tmp_path, configure, text, in_parallel
    ):
        rows = list(enumerate([None, "", " ", "#", text] * 100))
        report_csv.write_concatenated_file(
            make_df(spark, "n int, text string", rows), TEXT_LAYOUT, str(tmp_path)
        )
        configure({"spark.sql.files.maxPartitionBytes": "1000"})
        result = report_csv.read_large_report(
            spark, str(tmp_path), "No int, Text string"
        )
        assert (result.rdd.getNumPartitions() > 1) == in_parallel
        assert_same_rows(collect_rows(result), rows)

    @pytest.mark.parametrize(
        "text",
        ['a\r"b",', 'two\n"lines"', "long\n\n" * 400],
        ids=["line", "lines", "splits"],
    )
    def test_large_file_rows_are_counted_in_parallel(
        self, spark, tmp_path, configure, text
    ):
        rows = list(enumerate(([None, "", " ", "#"] * 50 + [text]) * 10))
        report_csv.write_concatenated_file(
            make_df(spark, "n int, text string", rows),
            TEXT_LAYOUT,
            str(tmp_path / "texts"),
        )
        configure({"spark.sql.files.maxPartitionBytes": "500"})
        context = spark.sparkContext
        tracker = spark.sparkContext.statusTracker()
        context.setLocalProperty("spark.jobGroup.id", str(tmp_path))
        try:
            (summary,) = report_csv.describe_reports(spark, str(tmp_path)).collect()
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(tmp_path)))
        stages = filter(
            None,
            (
                tracker.getStageInfo(stage_id)
                for job in jobs
                for stage_id in job.stageIds
            ),
        )
        (file_size,) = report_csv.data_files(spark, str(tmp_path / "texts")).values()
        assert summary.row_count == len(rows)
        assert max(stage.numTasks for stage in stages) >= file_size // 500


class TestScratch:
    def test_scratch_paths_are_unique_and_under_configured_folder(self, spark):
        assert scratch.create_scratch_path(spark, "test").startswith(
            scratch.get_shared_dir(spark).rstrip("/")
        )
        assert scratch.create_scratch_path(
            spark, "test"
        ) != scratch.create_scratch_path(spark, "test")

    def test_cluster_requires_shared_checkpoint_dir(self):
        def make_fake_session(conf: dict):
            context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
            return SimpleNamespace(conf=conf, sparkContext=context)

        assert (
            scratch.get_shared_dir(
                make_fake_session({"spark.checkpoint.dir": "/shared"})
            )
            == "/shared"
        )
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.get_shared_dir(make_fake_session({}))

    def test_existing_folder_is_never_marked_for_deletion(self, spark, tmp_path):
        with pytest.raises(FileExistsError):
            Folder(spark, str(tmp_path)).create_for_this_application()

    def test_published_file_is_never_overwritten(self, spark, tmp_path: Path):
        folder = Folder(spark, str(tmp_path))
        folder.publish_text("note", "first")
        with pytest.raises(FileExistsError):
            folder.publish_text("note", "second")
        assert folder.read_text("note") == "first"
