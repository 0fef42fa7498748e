"""Tests that queries relying on partition IDs or read order return the same results after stage retries."""

import threading
from contextlib import contextmanager

import pytest

from tests.comparison import assert_same_rows, collect_rows
from tillsight.queries import discover_queries


@contextmanager
def simulate_shuffle_loss(spark):
    """Notify the scheduler once per job that the worker holding all shuffle output was lost.

    Yields the set of retried stage IDs.
    """
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    scheduler = jvm_context.dagScheduler()
    host = jvm_context.env().blockManager().blockManagerId().host()
    stop_event = threading.Event()
    seen_jobs = set()
    retried_stages = set()

    def inject_worker_loss():
        while not stop_event.wait(0.002):
            if new_jobs := set(tracker.getActiveJobsIds()) - seen_jobs:
                seen_jobs.update(new_jobs)
                scheduler.workerRemoved("worker", host, "loss made up for the test")
            stages = map(tracker.getStageInfo, tracker.getActiveStageIds())
            retried_stages.update(
                stage.stageId for stage in stages if stage and stage.currentAttemptId
            )

    thread = threading.Thread(target=inject_worker_loss)
    thread.start()
    try:
        yield retried_stages
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "name", ["merchant_revenue_pareto", "stratified_purchase_sample", "revenue_list"]
)
def test_results_are_unchanged_after_shuffle_loss(
    spark, small_dir, as_on_large_data, configure, name
):
    # Use more tasks than cores so that the loss occurs while a stage is only partially complete.
    configure(
        {"spark.sql.shuffle.partitions": str(4 * spark.sparkContext.defaultParallelism)}
    )
    query = discover_queries()[name]
    expected = collect_rows(query(spark, small_dir))
    with simulate_shuffle_loss(spark) as retried_stages:
        actual = collect_rows(query(spark, small_dir))
    assert retried_stages
    assert_same_rows(actual, expected)
