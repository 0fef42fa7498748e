"""Streaming job tests. Each job reads one file per micro-batch, fails midway through the second, and is restarted."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from tests.builders import to_datetime, make_feed_row, purchase, table, write_rows
from tests.comparison import assert_same_rows, collect_rows
from tillsight.maintenance import purchase_feed
from tillsight.sources.files import Folder
from tillsight.sources.stored_table import LoadId
from tillsight.streaming import leaders, sessions
from tillsight.streaming.enrichment import PurchaseEnrichmentJob
from tillsight.streaming.exposure import InstallmentExposureJob
from tillsight.streaming.feed_totals import DailyCategoryTotalsJob
from tillsight.streaming.hourly_kpis import CityHourlyKpisJob
from tillsight.streaming.leaders import TopMerchantsJob


@pytest.fixture
def run_with_stop(spark, tmp_path):
    """Run a job over files, fail its second batch after ``commits_before_stop`` commits in that batch, and restart."""

    def run_job(
        job_class, files, *job_args, commits_before_stop=0, table_name="purchases"
    ):
        landing_dir = tmp_path / "landing"
        original_publish = Folder.publish_text
        call_counter = count()

        def create_job():
            return job_class(spark, f"{tmp_path}/job", *job_args)

        def publish_or_fail(*args):
            if next(call_counter) == commits_before_stop:
                raise OSError("stopped")
            original_publish(*args)

        write_rows(landing_dir / "0.parquet", table_name, files[0])
        create_job().catch_up(str(landing_dir))
        for index, rows in enumerate(files[1:], 1):
            write_rows(landing_dir / f"{index}.parquet", table_name, rows)
            # Files copied into the landing directory can retain an old modification time.
            os.utime(landing_dir / f"{index}.parquet", (index, index))
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(Folder, "publish_text", publish_or_fail)
            create_job().catch_up(str(landing_dir), max_files_per_batch=1)
        job = create_job()
        job.catch_up(str(landing_dir), max_files_per_batch=1)
        return job

    return run_job


def test_enriched_purchases_are_written_exactly_once(spark, run_with_stop):
    matched_row = purchase(category=None)
    null_row = purchase(None, None, None)
    merchants = table(spark, "merchants", [("m1", "Acme")] * 2)
    job = run_with_stop(
        PurchaseEnrichmentJob, [[matched_row], [matched_row, null_row], []], merchants
    )
    enriched_row = (*purchase(category="Unknown category"), "Acme", "Jan 2024", 12)
    assert_same_rows(
        collect_rows(job.result()),
        [enriched_row, enriched_row, (*null_row, None, None, None)],
    )


@pytest.mark.parametrize(
    "repeats, listed, reads",
    [(100, 10, 2), (1000, 10, 3), (100, 50_000, 3)],
    ids=["few hot rows", "many hot rows", "directory larger than the batch"],
)
def test_join_scans_batch_once_unless_that_needs_more_memory(
    spark, as_on_large_data, tmp_path, repeats, listed, reads
):
    ids = [f"m{i}" for i in range(2000)] + ["m1", "unlisted", None] * repeats
    write_rows(tmp_path / "landing" / "0.parquet", "purchases", map(purchase, ids))
    merchants = spark.range(listed).selectExpr(
        "'m' || id AS merchant_id", "'Shop ' || id AS merchant_name"
    )
    job = PurchaseEnrichmentJob(spark, f"{tmp_path}/job", merchants)
    query = job.start(f"{tmp_path}/landing")
    query.awaitTermination()
    names_by_id = dict(collect_rows(merchants))
    actual = collect_rows(job.result().select("merchant_id", "merchant_name"))
    assert Counter(actual) == Counter(
        (merchant_id, names_by_id.get(merchant_id, merchant_id)) for merchant_id in ids
    )
    assert sum(
        progress.numInputRows for progress in query.recentProgress
    ) == reads * len(ids)


def test_hourly_kpis_track_late_purchases_separately(run_with_stop):
    hour = "2024-03-10 02:"
    on_time = purchase(amount=4, time=hour + "30", received="2024-03-11 02:30")
    late = purchase(amount=99, time=hour + "30", received="2024-03-11 02:31")
    late_city_2 = purchase(time=hour + "00", received="2024-05-01", city=2)
    files = [
        [on_time, purchase(city=None)],
        [late, late_city_2, on_time],
        [purchase(amount=None, time=hour + "59")],
    ]
    job = run_with_stop(CityHourlyKpisJob, files, commits_before_stop=1)
    hour_start = to_datetime(hour + "00")
    assert_same_rows(
        collect_rows(job.result()),
        [(1, hour_start, 3, 8, 4.0, 1), (2, hour_start, 0, None, None, 1)],
    )
    assert_same_rows(collect_rows(job.late_purchases.rows()), [late, late_city_2])


def test_refund_promotes_previously_unranked_merchant(spark, run_with_stop):
    files = [
        [
            purchase("a", 30),
            purchase("b", 20),
            purchase("c", 10),
            purchase("a", None, "2024-02-01"),
        ],
        [purchase("a", -25), purchase(None, 99)],
    ]
    job = run_with_stop(
        TopMerchantsJob,
        files,
        table(spark, "merchants", [("b", "Bee")]),
        2,
        commits_before_stop=1,
    )
    january = dt.date(2024, 1, 1)
    february = dt.date(2024, 2, 1)
    expected = [
        (january, 1, 1, "b", "Bee", 20, 1),
        (january, 1, 2, "c", "c", 10, 1),
        (february, 1, 1, "a", "a", None, 1),
    ]
    assert_same_rows(collect_rows(job.result()), expected)


def capture_inputs(monkeypatch, target, name: str) -> list:
    """Spy on a function and return a list that records the first argument of each subsequent call."""
    inputs, original = [], getattr(target, name)
    monkeypatch.setattr(
        target,
        name,
        lambda arg, *args, **kw: inputs.append(arg) or original(arg, *args, **kw),
    )
    return inputs


def test_late_purchase_reranks_only_its_month_and_city(spark, tmp_path, monkeypatch):
    job = TopMerchantsJob(spark, str(tmp_path), table(spark, "merchants", []))
    rows = [
        purchase("a", time=f"2024-0{month}-01", city=city)
        for month in (1, 2)
        for city in (1, 2, 3)
    ]
    job.apply(LoadId("stream", 0), table(spark, "purchases", rows))
    ranking_inputs = capture_inputs(monkeypatch, leaders, "monthly_leaders")
    job.apply(
        LoadId("stream", 1), table(spark, "purchases", [purchase("b", 99, city=2)])
    )
    assert {
        (row.month_start.month, row.city_id) for row in ranking_inputs[0].collect()
    } == {(1, 2)}
    ranks = sorted(
        (row.revenue_rank, row.merchant_id) for row in job.result().collect()
    )
    assert ranks == [(1, "a")] * 5 + [(1, "b"), (2, "a")]


def test_resent_record_deduplicates_only_its_own_versions(spark, tmp_path, monkeypatch):
    dedup_inputs = capture_inputs(monkeypatch, purchase_feed, "latest_versions")
    job = DailyCategoryTotalsJob(spark, str(tmp_path))
    for batch_id, ids in enumerate([range(50), range(50, 100), [7]]):
        dedup_inputs.clear()
        job.apply(
            LoadId("stream", batch_id),
            table(spark, "purchase_feed", [make_feed_row(n, batch_id) for n in ids]),
        )
    assert [df.count() for df in dedup_inputs] == [1, 1]
    assert job.result().first().transactions == 100


@pytest.mark.parametrize("commits_before_stop", [0, 1])
def test_corrections_retract_earlier_versions_from_feed_totals(
    run_with_stop, commits_before_stop
):
    files = [
        [
            make_feed_row(1, 1, "5"),
            make_feed_row(2, 9, "7", "soon"),
            make_feed_row(3, 1, "1", "2025-02-01", None),
        ],
        [
            make_feed_row(1, 2, "n/a"),
            make_feed_row(1, 2, "n/a"),
            make_feed_row(2, 3, "100"),
            make_feed_row(3, 4, "2.5", "2025-03-02", "B"),
        ],
        [make_feed_row(1, 1, "5")],
    ]
    job = run_with_stop(
        DailyCategoryTotalsJob,
        files,
        commits_before_stop=commits_before_stop,
        table_name="purchase_feed",
    )
    expected = [
        (dt.date(2025, 3, 1), "A", 1, None),
        (None, "A", 1, 7),
        (dt.date(2025, 3, 2), "B", 1, Decimal("2.5")),
    ]
    assert_same_rows(collect_rows(job.result()), expected)


@pytest.mark.parametrize("layers", [2, 16])
def test_late_purchase_merges_sessions_across_month_boundary(
    run_with_stop, monkeypatch, layers
):
    monkeypatch.setattr(sessions, "STREAM_LAYERS", layers)
    times = [
        "2024-01-31 21:00",
        "2024-02-01 01:00",
        "2024-02-01 05:00",
        "2024-02-01 09:00:01",
    ]
    evening, night, morning = (purchase(time=time) for time in times[:3])
    files = [[evening, morning], [purchase(amount=None, time=times[3])], [night]]
    job = run_with_stop(sessions.MerchantSessionsJob, files)
    expected = [
        ("m1", 1, to_datetime(times[0]), to_datetime(times[2]), 3, 30),
        ("m1", 1, to_datetime(times[3]), to_datetime(times[3]), 1, None),
    ]
    assert_same_rows(collect_rows(job.result()), expected)


def test_sessions_from_multiple_batches_are_read_with_one_scan_and_one_shuffle(
    spark, tmp_path
):
    job = sessions.MerchantSessionsJob(spark, str(tmp_path))
    times = ["2024-01-15 12:00", "2024-01-15 16:00", "2024-03-01"]
    incomplete = [purchase(None), purchase(city=None), purchase(time=None)]
    noon = purchase(time=times[0])
    afternoon = purchase(time=times[1])
    null_amount = purchase(amount=None, time=times[2])
    assert job.result().isEmpty()
    for batch_id, rows in enumerate(
        [[noon, null_amount, *incomplete], [], [noon, afternoon]]
    ):
        job.apply(LoadId("stream", batch_id), table(spark, "purchases", rows))
    expected = [
        ("m1", 1, to_datetime(times[0]), to_datetime(times[1]), 3, 30),
        ("m1", 1, to_datetime(times[2]), to_datetime(times[2]), 1, None),
    ]
    assert_same_rows(collect_rows(job.result()), expected)
    plan = job.result()._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_merged_sessions_are_written_without_extra_shuffle(
    spark, tmp_path, monkeypatch
):
    writers = capture_inputs(monkeypatch, DataFrameWriter, "parquet")
    sessions.MerchantSessionsJob(spark, str(tmp_path)).apply(
        LoadId("stream"), table(spark, "purchases", [purchase()] * 2)
    )
    plan = writers[0]._df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2
    assert "Aggregate" not in plan.partition("Exchange")[0]


def test_installment_sale_falls_in_four_sliding_windows_starting_monday(run_with_stop):
    sunday = purchase("m1", 100, "2024-01-28 23:59:59", installments=2)
    monday = purchase("m1", 300, "2024-01-29", installments=9)
    job = run_with_stop(InstallmentExposureJob, [[monday, purchase()], [sunday]])
    totals = {1: (1, 100), 8: (2, 400), 15: (2, 400), 22: (2, 400), 29: (1, 300)}
    expected = [
        ("m1", dt.date(2024, 1, day), n, revenue, revenue * 0.028625)
        for day, (n, revenue) in totals.items()
    ]
    assert_same_rows(collect_rows(job.result()), expected)


def test_running_job_processes_files_as_they_arrive(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    job = CityHourlyKpisJob(spark, f"{tmp_path}/job")
    landing_dir.mkdir()
    query = job.start(str(landing_dir), every="100 milliseconds")
    try:
        for expected_count in (1, 2):
            table(spark, "purchases", [purchase()]).write.parquet(
                str(landing_dir), mode="append"
            )
            # The first call can return after a directory listing that started before the file was written.
            query.processAllAvailable()
            query.processAllAvailable()
            assert job.result().first().transactions == expected_count
    finally:
        query.stop()


def test_rejects_existing_tables_without_checkpoint(spark, tmp_path):
    (tmp_path / "totals").mkdir()
    with pytest.raises(FileNotFoundError, match="no checkpoint"):
        CityHourlyKpisJob(spark, str(tmp_path)).start(f"{tmp_path}/landing")
