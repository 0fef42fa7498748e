"""Job that writes all nine standard reports to ``<output root>/run_YYYYMMDD_HHMMSS/<report>/``."""

import datetime as dt
import logging
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, isnull, lit, shiftright, xxhash64, zeroifnull

from tillsight.operators.totals import merge_totals
from tillsight.plans.cleaning.purchases import as_sales
from tillsight.plans.reports.catalog import TIME_GRAIN, Report, build_standard_reports
from tillsight.schemas import MERCHANT_COLUMNS, PURCHASE_COLUMNS, require_columns
from tillsight.sources import merchant_csv, report_csv
from tillsight.sources.files import Folder
from tillsight.sources.scratch import materialize, create_scratch_path
from tillsight.sources.tables import (
    read_merchant_lines,
    read_merchants,
    read_purchases,
    scan_purchases,
)

log = logging.getLogger(__name__)

RUN_ID_FORMAT = "run_%Y%m%d_%H%M%S"

# Metadata file in each report folder that stores a fingerprint of the report's inputs and settings.
_ORIGIN = "_ORIGIN"


@dataclass(frozen=True)
class RunResult:
    """Result of a run: the output folder, the purchase count, and the reports written by this attempt."""

    folder: str
    records_loaded: int
    written: tuple[str, ...]


def run_reports(
    purchases: DataFrame,
    merchants: DataFrame,
    output_root: str,
    run_time: dt.datetime | None = None,
    *,
    resume: bool = False,
    reports: Mapping[str, Report] | None = None,
) -> RunResult:
    """Write ``reports`` (default: the standard reports) to the run folder for ``run_time`` (default: now).

    A missing input column fails the run before anything is written. Each report overwrites its own folder.
    With ``resume``, reports completed by an earlier attempt of the same run are skipped if their input rows
    and settings are unchanged. All others are recomputed.

    Reports with the same grain share a materialized rollup, so the nine standard reports scan the purchases three
    times. Reports are submitted concurrently so that their short final stages don't leave the cluster idle.
    """
    spark = purchases.sparkSession
    sales, merchants = as_sales(purchases), require_columns(
        merchants, MERCHANT_COLUMNS, "merchants"
    )
    run_folder = (
        f"{output_root}/{(run_time or dt.datetime.now()).strftime(RUN_ID_FORMAT)}"
    )
    reports = build_standard_reports() if reports is None else reports
    log.info("writing reports to %s", run_folder)

    # The smallest rollup also provides the purchase row count and checksums.
    reports_per_grain = Counter(report.grain for report in reports.values())
    shared_rollups = {
        grain: merge_totals(sales, *grain)
        for grain, count in reports_per_grain.items()
        if count > 1
    }
    shared_rollups[TIME_GRAIN] = merge_totals(
        sales, *TIME_GRAIN, also=_build_checksum_aggregates(PURCHASE_COLUMNS)
    )
    with ThreadPoolExecutor(len(shared_rollups) + len(reports) + 2) as pool:

        def submit(task: Callable, *args) -> Future:
            return pool.submit(inheritable_thread_target(spark)(task), *args)

        def build_fingerprint(report: Report) -> str:
            return repr(
                (
                    report.settings(),
                    purchase_checksums.result(),
                    report.shows_names and merchant_checksums.result(),
                )
            )

        def is_up_to_date(name: str, report: Report) -> bool:
            report_folder = Folder(spark, f"{run_folder}/{name}")
            is_complete = report_csv.is_complete(
                spark, report_folder.path
            ) and report_folder.has(_ORIGIN)
            return is_complete and report_folder.read_text(
                _ORIGIN
            ) == build_fingerprint(report)

        def write_report(name: str, report: Report) -> None:
            source = (
                rollup_futures[report.grain].result()
                if report.grain in rollup_futures
                else sales
            )
            report.write(
                report.compute(source, merchants), report.layout, f"{run_folder}/{name}"
            )
            Folder(spark, f"{run_folder}/{name}").publish_text(
                _ORIGIN, build_fingerprint(report)
            )

        rollup_futures = {
            TIME_GRAIN: submit(materialize, shared_rollups.pop(TIME_GRAIN))
        }
        purchase_checksums = submit(
            lambda: _merge_checksums(rollup_futures[TIME_GRAIN].result())
        )
        merchant_checksums = submit(
            merchants.agg(
                F.count("*"), *_build_checksum_aggregates(MERCHANT_COLUMNS)
            ).first
        )
        pending = {
            name: report
            for name, report in reports.items()
            if not (resume and is_up_to_date(name, report))
        }
        for grain in shared_rollups.keys() & {
            report.grain for report in pending.values()
        }:
            rollup_futures[grain] = submit(materialize, shared_rollups[grain])
        for future in [
            submit(write_report, name, report) for name, report in pending.items()
        ]:
            future.result()
    log.info("loaded %s purchases", f"{purchase_checksums.result().rows:,}")
    return RunResult(run_folder, purchase_checksums.result().rows, tuple(pending))


def _build_checksum_aggregates(columns: Sequence[str]) -> list[Column]:
    """Build order-independent checksums of ``columns``. The sum detects duplicate row pairs, which cancel in XOR."""
    row_hash = xxhash64(*columns, *map(isnull, columns))
    return [
        bit_xor(row_hash).alias("hash_xor"),
        F.sum(shiftright(row_hash, 44)).alias("hash_sum"),
    ]


def _merge_checksums(rollup: DataFrame) -> Row:
    row_count = zeroifnull(F.sum("transactions")).alias("rows")
    return rollup.agg(
        row_count,
        bit_xor("hash_xor").alias("hash_xor"),
        F.sum("hash_sum").alias("hash_sum"),
    ).first()


def run_reports_on_files(
    spark: SparkSession,
    purchases_path: str,
    merchants_path: str,
    output_root: str,
    run_time: dt.datetime | None = None,
    *,
    resume: bool = False,
    reports: Mapping[str, Report] | None = None,
) -> RunResult:
    """Call ``run_reports`` on purchases in Parquet and a merchant directory in CSV files with header rows."""
    purchases = scan_purchases(spark, purchases_path)
    merchants = merchant_csv.scan_merchants(spark, merchants_path)
    return run_reports(
        purchases, merchants, output_root, run_time, resume=resume, reports=reports
    )


def query_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the reports on the purchases and merchant CSV export in ``data_dir``, and describe the output files."""
    merchants = merchant_csv.load_merchants(read_merchant_lines(spark, data_dir))
    run = run_reports(
        read_purchases(spark, data_dir),
        merchants,
        create_scratch_path(spark, "reports"),
    )
    records_loaded = lit(run.records_loaded).cast("bigint").alias("records_loaded")
    return report_csv.describe_reports(spark, run.folder).select(
        "report", "header", "row_count", records_loaded
    )


def query_report_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the reports on the purchase and merchant tables in ``data_dir``, and return each report's row count."""
    run = run_reports(
        read_purchases(spark, data_dir),
        read_merchants(spark, data_dir),
        create_scratch_path(spark, "reports"),
    )
    return report_csv.describe_reports(spark, run.folder).select("report", "row_count")
