"""Test stored tables with interrupted loads, replays and late data. All rows, even malformed ones, are synthetic."""

import datetime as dt
from pathlib import Path

import pytest

from tests.builders import to_datetime, make_feed_row, purchase, table
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tillsight.definitions import read_sql_definition
from tillsight.maintenance.merchant_directory import MerchantDirectory
from tillsight.maintenance.monthly_purchases import MonthlyPurchases
from tillsight.maintenance.purchase_feed import FeedRecords, TypedFeed
from tillsight.maintenance.sales_rollup import SalesRollup
from tillsight.plans.cleaning.directory import write_merchant_lookup
from tillsight.plans.reports import figures, layouts
from tillsight.schemas import MissingColumnsError
from tillsight.sources import stored_table
from tillsight.sources.files import Folder
from tillsight.sources.stored_table import LoadId
from tillsight.sources.tables import read_merchants, read_purchases

JANUARY = dt.date(2024, 1, 1)
FEBRUARY = dt.date(2024, 2, 1)


def interrupt_before_commit(load_fn) -> None:
    """Run a load and make it fail after writing its data but before committing."""

    def fail_commit(*_):
        raise OSError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "publish_text", fail_commit)
        load_fn()


def test_write_merchant_lookup_overwrites_existing_table(spark, tmp_path):
    write_merchant_lookup(table(spark, "merchants", [("old", "Old")]), str(tmp_path))
    lookup_df = write_merchant_lookup(
        table(spark, "merchants", [("m", "b"), ("m", ""), ("m", None)]), str(tmp_path)
    )
    assert collect_rows(lookup_df) == [("m", "", 3, 2)]


class TestFeed:
    def test_malformed_rows_are_retained_and_quarantined_with_raw_text(
        self, spark, tmp_path
    ):
        rows = [
            make_feed_row(1, 1),
            make_feed_row(2, 1, "n/a"),
            make_feed_row(3, 1, time=""),
            make_feed_row(4, 1, None, None),
        ]
        feed = TypedFeed(spark, str(tmp_path))
        for load_id, batch in (
            ("sound", rows[:1]),
            ("mixed", rows[1:]),
            ("mixed", rows[1:]),
        ):
            feed.load(load_id, table(spark, "purchase_feed", batch))
        quarantine_df = feed.quarantine.rows().select(
            "record_id", "amount_text", "date_text"
        )
        assert feed.purchases.rows().count() == 4
        assert_same_rows(
            collect_rows(quarantine_df), [(2, "n/a", "2025-03-01"), (3, "10", "")]
        )

    def test_missing_column_fails_load_before_writing(self, spark, tmp_path):
        with pytest.raises(MissingColumnsError, match="batch_no"):
            TypedFeed(spark, str(tmp_path)).load(
                "first", table(spark, "purchase_feed", []).drop("batch_no")
            )
        assert not list(tmp_path.iterdir())

    @pytest.mark.parametrize("max_layers", [1, 2, 9])
    def test_upsert_preserves_corrections_after_failure_and_replay(
        self, spark, tmp_path, max_layers
    ):
        early_batch = table(
            spark,
            "purchase_feed",
            [
                make_feed_row(1, 1, "1"),
                make_feed_row(1, 1, "1"),
                make_feed_row(-(2**60), 2, "2"),
            ],
        )
        late_batch = table(
            spark,
            "purchase_feed",
            [make_feed_row(1, 7, "n/a"), make_feed_row(3, 6, "3")],
        )
        records = FeedRecords(spark, str(tmp_path), max_layers=max_layers)

        def read_stored_rows():
            return collect_rows(
                records.read().select(
                    "record_id", "first_batch", "last_batch", "purchase_amount"
                )
            )

        assert read_stored_rows() == []
        records.upsert(LoadId("early"), early_batch)
        interrupt_before_commit(lambda: records.upsert(LoadId("late"), late_batch))
        assert_same_rows(read_stored_rows(), [(1, 1, 1, 1), (-(2**60), 2, 2, 2)])
        assert records.upsert(LoadId("late"), late_batch)
        assert records.upsert(LoadId("early, sent again"), early_batch)
        assert_same_rows(
            read_stored_rows(), [(1, 1, 7, None), (-(2**60), 2, 2, 2), (3, 6, 6, 3)]
        )


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0, 1)])
def test_directory_state_is_independent_of_load_order(spark, tmp_path, order):
    old_ts = to_datetime("2024-01-01")
    new_ts = to_datetime("2024-06-01")
    batches = [
        [
            (1, "gone", "x", True, new_ts),
            (2, "renamed", None, False, new_ts),
            (3, "tied", "first", False, new_ts),
            (4, "back", "x", True, old_ts),
        ],
        [
            (5, "gone", "x", False, old_ts),
            (6, "renamed", "x", False, old_ts),
            (7, "tied", "added", False, new_ts),
            (8, "back", "y", False, new_ts),
        ],
    ]
    directory = MerchantDirectory(spark, str(tmp_path), buckets=2)
    snapshot_rows = [
        ("kept", "b"),
        ("kept", "a"),
        ("gone", "g"),
        ("renamed", "r"),
        (None, "n"),
    ]
    directory.start_from(table(spark, "merchants", snapshot_rows))
    for load_number, batch_index in enumerate(order):
        updates = table(
            spark,
            "merchant_updates",
            [*batches[batch_index], (9, None, "x", False, new_ts)],
        )
        directory.apply_updates(LoadId("log", load_number), updates)
    expected = [
        ("kept", "a", None, None),
        ("renamed", None, 2, new_ts),
        ("tied", "added", 7, new_ts),
        ("back", "y", 8, new_ts),
    ]
    assert_same_rows(collect_rows(directory.current()), expected)


def test_updates_write_only_changed_rows_and_preserve_snapshot_files(spark, tmp_path):
    directory = MerchantDirectory(spark, str(tmp_path))
    directory.start_from(
        table(spark, "merchants", [(f"m{n}", "old") for n in range(1000)])
    )
    snapshot_files = set(directory.read().inputFiles())
    updates = [
        (n, f"m{n}", "new", False, to_datetime("2024-01-01")) for n in range(100)
    ]
    directory.apply_updates(LoadId("log"), table(spark, "merchant_updates", updates))
    current_files = set(directory.read().inputFiles())
    assert (
        snapshot_files < current_files
        and spark.read.parquet(*current_files - snapshot_files).count() == 100
    )
    assert dict(directory.current().groupBy("merchant_name").count().collect()) == {
        "old": 900,
        "new": 100,
    }


class TestRollup:
    def test_commit_size_is_bounded_and_old_loads_are_still_deduplicated(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(stored_table, "RECENT_SOURCES", 1)
        rollup = SalesRollup(spark, str(tmp_path))
        purchases = table(spark, "purchases", [purchase()])
        load_ids = [
            LoadId("a/1"),
            LoadId("b"),
            LoadId("a/1"),
            LoadId("a/1", 1),
            LoadId("b"),
        ]
        assert [rollup.add_delivery(load_id, purchases) for load_id in load_ids] == [
            True,
            True,
            False,
            True,
            False,
        ]
        assert sorted(rollup.applied_loads()) == [LoadId("a/1", 1), LoadId("b")]
        assert '"b"' not in max(tmp_path.glob("commits/*.json")).read_text()

    def test_loads_are_idempotent_and_preserve_unaffected_partitions(
        self, spark, tmp_path
    ):
        first_batch = table(
            spark,
            "purchases",
            [purchase(None, None, None, city=None), purchase(time="2024-01-02")],
        )
        second_batch = table(
            spark, "purchases", [purchase(None, 5, None, city=None)] * 2
        )
        rollup = SalesRollup(spark, str(tmp_path), max_layers=1)
        rollup.add_delivery(LoadId("first"), first_batch)
        before_df = rollup.read()
        interrupt_before_commit(
            lambda: rollup.add_delivery(LoadId("second"), second_batch)
        )

        rollup = SalesRollup(spark, str(tmp_path), max_layers=1)
        applied = [
            rollup.add_delivery(LoadId(name), second_batch)
            for name in ("second", "second", "first")
        ]
        assert applied == [True, False, False]
        assert rollup.applied_loads() == [LoadId("first"), LoadId("second")]
        expected = [
            (None, None, None, 1, "A", 3, 2, 10),
            ("m1", JANUARY, 1, 1, "A", 1, 1, 10),
        ]
        assert_same_rows(collect_rows(rollup.read()), expected)
        assert [row.transactions for row in before_df.collect()] == [1, 1]
        (unchanged_file,) = set(before_df.inputFiles()) & set(
            rollup.read().inputFiles()
        )
        assert "2024-01-01" in unchanged_file
        assert [Path(folder).name for folder in rollup.unused_folders()] == [
            "part=none"
        ] * 2

    def test_reports_built_from_rollup_match_sql_definitions(
        self, spark, tmp_path, awkward_dir
    ):
        rollup = SalesRollup(spark, str(tmp_path))
        merchants = read_merchants(spark, awkward_dir)
        for load_number, predicate in enumerate(
            ["< '2024-05-10'", ">= '2024-05-10'", "IS NULL"]
        ):
            rollup.add_delivery(
                LoadId("daily", load_number),
                read_purchases(spark, awkward_dir).filter(f"received_at {predicate}"),
            )
        reports = {
            "top_merchants": layouts.TOP_MERCHANTS.present(
                figures.top_merchants(rollup.read(), merchants)
            ),
            "average_by_state": layouts.AVERAGE_BY_STATE.present(
                figures.average_by_state(rollup.read(), merchants)
            ),
            "category_fit": layouts.CATEGORY_FIT.present(
                figures.category_fit(rollup.read())
            ),
            "city_summary": layouts.CITY_SUMMARY.present(
                figures.city_summary(rollup.read())
            ),
        }
        for name, report in reports.items():
            assert_matches_sql(report, read_sql_definition(name), awkward_dir)


def test_monthly_refresh_writes_only_partitions_with_new_rows(spark, tmp_path):
    def get_file_mtimes() -> dict[Path, int]:
        return {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")}

    merchants = table(spark, "merchants", [("m1", "Acme"), ("m2", "Acme")])
    late_batch = table(
        spark,
        "purchases",
        [purchase("m2", time="2024-01-31 23:59"), *[purchase(None, None, None)] * 2],
    )
    monthly_table = MonthlyPurchases(spark, str(tmp_path))
    monthly_table.refresh(
        "007",
        table(spark, "purchases", [purchase(), purchase(time="2024-02-01")]),
        merchants,
    )
    mtimes_before = get_file_mtimes()

    interrupt_before_commit(
        lambda: monthly_table.refresh("late/1", late_batch, merchants)
    )
    assert monthly_table.read().count() == 2
    assert monthly_table.refresh("late/1", late_batch, merchants)
    mtimes_after = get_file_mtimes()
    assert not monthly_table.refresh("late/1", late_batch, merchants)
    assert (
        get_file_mtimes() == mtimes_after
        and mtimes_before.items() <= mtimes_after.items()
    )
    changed_partitions = {
        path.parents[1].name for path in mtimes_after.keys() - mtimes_before.keys()
    }
    assert changed_partitions == {
        "month_start=2024-01-01",
        "month_start=__HIVE_DEFAULT_PARTITION__",
    }
    expected = [
        (JANUARY, 1, 1, 20, 1, True),
        (FEBRUARY, 1, 0, 10, 1, False),
        (None, 0, 2, None, 0, True),
    ]
    assert_same_rows(collect_rows(monthly_table.load_summary("late/1")), expected)
