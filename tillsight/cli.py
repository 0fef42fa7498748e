"""Command-line interface for running reports, individual queries, batch loads and streaming jobs."""

import argparse
import datetime as dt
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.profit import DEFAULT_PROFIT_MODEL, ProfitModel
from tillsight.maintenance.merchant_directory import MerchantDirectory
from tillsight.maintenance.monthly_purchases import MonthlyPurchases
from tillsight.maintenance.purchase_feed import FeedRecords, TypedFeed
from tillsight.maintenance.sales_rollup import SalesRollup
from tillsight.plans.reports.catalog import (
    STANDARD_SETTINGS,
    ReportSettings,
    build_standard_reports,
)
from tillsight.plans.reports.run import RUN_ID_FORMAT, run_reports_on_files
from tillsight.queries import discover_queries
from tillsight.schemas import MissingColumnsError
from tillsight.session import build_session
from tillsight.sources.merchant_csv import (
    check_files,
    infer_column_types,
    scan_lines,
    scan_merchants,
    parse_typed_merchants,
)
from tillsight.sources.stored_table import LoadId
from tillsight.streaming.enrichment import PurchaseEnrichmentJob
from tillsight.streaming.exposure import InstallmentExposureJob
from tillsight.streaming.feed_totals import DailyCategoryTotalsJob
from tillsight.streaming.hourly_kpis import CityHourlyKpisJob
from tillsight.streaming.leaders import TopMerchantsJob
from tillsight.streaming.sessions import MerchantSessionsJob

STREAMING_JOBS = {
    "enriched-purchases": PurchaseEnrichmentJob,
    "top-merchants": TopMerchantsJob,
    "city-hourly-kpis": CityHourlyKpisJob,
    "trading-sessions": MerchantSessionsJob,
    "installment-exposure": InstallmentExposureJob,
    "feed-totals": DailyCategoryTotalsJob,
}
LOADS = (
    "typed-feed",
    "feed-records",
    "merchant-directory",
    "sales-rollup",
    "monthly-purchases",
)
MERCHANT_VIEWS = {
    "files": check_files,
    "types": infer_column_types,
    "rows": parse_typed_merchants,
}

_MERCHANTS_HELP = "CSV file or folder with the merchant directory"


class UsageError(ValueError):
    """Raised when arguments parse individually but do not form a valid command."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillsight").setLevel(logging.INFO)
    try:
        options.command(options)
    except (MissingColumnsError, UsageError, FileNotFoundError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 2
    return 0


def _run_reports(options: argparse.Namespace) -> None:
    if options.resume and not options.run_time:
        raise UsageError("--resume needs the --run-id of the run to finish")
    settings = ReportSettings(
        top_merchants=options.top_merchants,
        top_hours=options.top_hours,
        busiest_merchants=options.busiest_merchants,
        rank_missing_id=not options.skip_missing_id,
        pool_namesakes=not options.separate_namesakes,
        chronological=options.chronological,
        rates=ProfitModel(options.margin, options.default_rate, options.unpaid_share),
    )
    run = run_reports_on_files(
        build_session(options.master),
        options.purchases,
        options.merchants,
        options.output,
        options.run_time,
        resume=options.resume,
        reports=build_standard_reports(settings),
    )
    print(
        f"{run.records_loaded:,} purchases; {len(run.written)} reports written to {run.folder}"
    )


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in sorted(discover_queries().items()):
        print(f"{name:30}{query.__doc__.splitlines()[0]}")


def _run_query(options: argparse.Namespace) -> None:
    query = discover_queries().get(options.name)
    if query is None:
        raise UsageError(
            f"there is no query {options.name}; the list command shows them all"
        )
    _write_or_show(query(build_session(options.master), options.data), options.output)


def _inspect_merchants(options: argparse.Namespace) -> None:
    lines = scan_lines(build_session(options.master), options.merchants)
    _write_or_show(MERCHANT_VIEWS[options.view](lines), options.output)


def _run_load(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    batch_df = spark.read.parquet(options.input)
    table_path = options.table
    load_id = options.load_id
    match options.kind:
        case "typed-feed":
            applied = TypedFeed(spark, table_path).load(load_id, batch_df)
        case "feed-records":
            applied = FeedRecords(spark, table_path).upsert(LoadId(load_id), batch_df)
        case "merchant-directory":
            directory = MerchantDirectory(spark, table_path)
            if options.merchants:
                directory.start_from(_merchants(spark, options))
            applied = directory.apply_updates(LoadId(load_id), batch_df)
        case "sales-rollup":
            applied = SalesRollup(spark, table_path).add_delivery(
                LoadId(load_id), batch_df
            )
        case _:
            applied = MonthlyPurchases(spark, table_path).refresh(
                load_id, batch_df, _merchants(spark, options)
            )
    print(f"load {load_id} {'applied' if applied else 'was applied before'}")


def _run_stream(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    job_class = STREAMING_JOBS[options.job]
    job_args = (
        [_merchants(spark, options)]
        if job_class in (PurchaseEnrichmentJob, TopMerchantsJob)
        else []
    )
    job = job_class(spark, options.state, *job_args)
    job.start(options.landing, options.every).awaitTermination()
    _write_or_show(job.result(), options.output)


def _merchants(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if not options.merchants:
        raise UsageError("this job shows merchant names and needs --merchants")
    return scan_merchants(spark, options.merchants)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _parse_run_id(run_id: str) -> dt.datetime:
    try:
        return dt.datetime.strptime(run_id, RUN_ID_FORMAT)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{run_id} is not of the form run_YYYYMMDD_HHMMSS"
        ) from None


def _parse_fraction(text: str) -> float:
    if not 0 <= float(text) <= 1:
        raise argparse.ArgumentTypeError(f"{text} is not a share between 0 and 1")
    return float(text)


def _parse_count(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text} is not a positive number")
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillsight", description="Merchant purchase analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    output_help = (
        "new folder for the result as Parquet; without it, the first rows are printed"
    )

    reports = commands.add_parser("reports", help="write the nine standard reports")
    reports.set_defaults(command=_run_reports)
    reports.add_argument("--purchases", required=True, help="Parquet file or folder")
    reports.add_argument("--merchants", required=True, help=_MERCHANTS_HELP)
    reports.add_argument(
        "--output",
        required=True,
        help="folder in which each run gets a folder of its own",
    )
    reports.add_argument(
        "--run-id",
        dest="run_time",
        type=_parse_run_id,
        help="like run_20250301_060000; default: now",
    )
    reports.add_argument(
        "--resume",
        action="store_true",
        help="keep the reports that this run has already finished",
    )
    _add_report_settings(reports)

    commands.add_parser("list", help="list the queries").set_defaults(
        command=_list_queries
    )

    query = commands.add_parser("query", help="compute one result")
    query.set_defaults(command=_run_query)
    query.add_argument("name")
    query.add_argument(
        "--data",
        required=True,
        help="folder that holds the input tables as <table>.parquet",
    )
    query.add_argument("--output", help=output_help)

    inspect = commands.add_parser(
        "inspect",
        help="show the files, column types or typed rows of a merchant export",
    )
    inspect.set_defaults(command=_inspect_merchants)
    inspect.add_argument("view", choices=MERCHANT_VIEWS)
    inspect.add_argument("--merchants", required=True, help=_MERCHANTS_HELP)
    inspect.add_argument("--output", help=output_help)

    load = commands.add_parser("load", help="take one delivery into a stored table")
    load.set_defaults(command=_run_load)
    load.add_argument("kind", choices=LOADS)
    load.add_argument(
        "--input", required=True, help="Parquet file or folder with the delivery"
    )
    load.add_argument("--table", required=True, help="folder of the stored table")
    load.add_argument(
        "--load-id",
        required=True,
        help="name of the delivery; giving it again adds nothing twice",
    )
    load.add_argument("--merchants", help=_MERCHANTS_HELP)

    stream = commands.add_parser("stream", help="run a streaming job")
    stream.set_defaults(command=_run_stream)
    stream.add_argument("job", choices=STREAMING_JOBS)
    stream.add_argument(
        "--landing", required=True, help="folder in which Parquet files arrive"
    )
    stream.add_argument(
        "--state", required=True, help="folder for the job's tables and checkpoint"
    )
    stream.add_argument(
        "--every",
        help="keep running and look for files at this interval, like '5 minutes'",
    )
    stream.add_argument("--merchants", help=_MERCHANTS_HELP)
    stream.add_argument("--output", help=output_help)
    return parser


def _add_report_settings(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument_group("settings").add_argument
    numeric_options = {
        "--top-merchants": (
            STANDARD_SETTINGS.top_merchants,
            "merchants per month and city",
        ),
        "--top-hours": (STANDARD_SETTINGS.top_hours, "hours per category"),
        "--busiest-merchants": (
            STANDARD_SETTINGS.busiest_merchants,
            "merchants compared with their main city",
        ),
        "--margin": (DEFAULT_PROFIT_MODEL.margin, "gross profit as a share of revenue"),
        "--default-rate": (
            DEFAULT_PROFIT_MODEL.default_rate,
            "share of installment plans that default",
        ),
        "--unpaid-share": (
            DEFAULT_PROFIT_MODEL.unpaid_share,
            "share of a plan that is unpaid at its default",
        ),
    }
    for flag, (default, description) in numeric_options.items():
        arg_type = _parse_fraction if isinstance(default, float) else _parse_count
        add(
            flag,
            type=arg_type,
            default=default,
            metavar="N",
            help=f"{description}; default: {default}",
        )
    add(
        "--skip-missing-id",
        action="store_true",
        help="don't rank the purchases without an id as a busy merchant",
    )
    add(
        "--separate-namesakes",
        action="store_true",
        help="give merchants that share a name their own averages",
    )
    add(
        "--chronological",
        action="store_true",
        help="sort months by time instead of alphabetically",
    )
