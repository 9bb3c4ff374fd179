"""Command-line interface. Commands exit with code 1 on a fatal data quality error."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from barlytics import schemas
from barlytics.errors import DataQualityError
from barlytics.operators import dimensions, quality, reports
from barlytics.operators.ingest import LOOKBACK_DAYS
from barlytics.plans.extract import run_extract
from barlytics.plans.load import run_load
from barlytics.plans.publish import Dashboard, publish_reports
from barlytics.plans.readjust import run_readjust
from barlytics.plans.refresh import refresh_days, refresh_tables
from barlytics.plans.transform import run_file_transform, run_transform
from barlytics.queries.catalog import all_queries
from barlytics.session import build_session
from barlytics.sources.bar_files import list_csv_files
from barlytics.sources.csv_files import scan_csv
from barlytics.sources.inputs import InputTables
from barlytics.sources.warehouse import REPORT_SCHEMAS, Warehouse
from barlytics.streaming.landing import backfill
from barlytics.streaming.quotes import (
    FeedHealthJob,
    LatestSignalsJob,
    UpsertBarsJob,
    LatestExtractsJob,
)
from barlytics.streaming.uploads import LatestValidFilesJob

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

STREAM_JOBS = {
    "bars": UpsertBarsJob,
    "signals": LatestSignalsJob,
    "files": LatestValidFilesJob,
}
TRACKED_TICKER_STREAM_JOBS = {"extracts": LatestExtractsJob, "health": FeedHealthJob}

_PATH_OPTIONS = {
    "data": "folder of the input tables",
    "warehouse": "folder of the price, metadata and audit tables",
    "output": "folder to write to; the command's earlier output there is replaced",
    "features": "the feature CSV, a file or a folder",
    "landing": "folder in which Parquet files arrive",
    "state": "folder for the stream's progress and tables",
}
_SPLIT_FILES_HELP = (
    "read a large CSV file with many tasks; its quotes must hold no line breaks"
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(all_queries().items()):
            print(f"{name:26}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(args.master), args)
    except DataQualityError as error:
        log.error("%s stopped. %s", args.command, error)
        return 1
    return 0


def _extract(spark: SparkSession, args: Arguments) -> None:
    """Extract a year of clean bars from landed quotes and write per-ticker and combined CSVs."""
    inputs = InputTables(spark, args.data)
    as_of = args.as_of or args.run_time.date()
    result = run_extract(
        inputs.quotes(),
        inputs.universe(),
        args.output,
        as_of,
        args.run_time,
        args.lookback_days,
    )
    _show_results(args, result.status.orderBy("status", "ticker"))


def _transform(spark: SparkSession, args: Arguments) -> None:
    """Compute indicators from the archive or CSV input and write the feature CSV."""
    inputs = InputTables(spark, args.data)
    if args.uploads:
        files = list_csv_files(spark, args.uploads)
        result = run_file_transform(
            files, inputs.universe(), args.output, args.run_time
        )
    else:
        multiline = not args.split_files
        csv_bars = args.bars and scan_csv(spark, args.bars, schemas.BARS, multiline)
        bars = csv_bars or inputs.bars_as_stored()
        result = run_transform(bars, inputs.universe(), args.output, args.run_time)
    _show_results(
        args,
        reports.preview_rows(result.features),
        reports.feature_summary(result.features),
    )


def _load(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the price and metadata tables from a feature CSV."""
    universe = InputTables(spark, args.data).universe()
    warehouse = Warehouse(spark, args.warehouse, args.database)
    options = {
        "allow_renames": not args.refuse_renames,
        "multiline": not args.split_files,
    }
    run = run_load(warehouse, args.features, universe, args.run_time, **options)
    print(json.dumps(run.report, indent=2))


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Extract, transform and load in one audited run. Schedule this to run every morning."""
    inputs = InputTables(spark, args.data)
    warehouse = Warehouse(spark, args.warehouse, args.database)
    as_of = args.as_of or args.run_time.date()
    refresh_tables(
        warehouse,
        inputs.quotes(),
        inputs.universe(),
        as_of,
        args.run_time,
        args.lookback_days,
    )


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill the daily refresh over a date range, continuing past failed days."""
    inputs = InputTables(spark, args.data)
    warehouse = Warehouse(spark, args.warehouse, args.database)
    days = [
        args.first + timedelta(days=n) for n in range((args.last - args.first).days + 1)
    ]
    _show_results(
        args, refresh_days(warehouse, inputs.quotes(), inputs.universe(), days)
    )
    last_run = warehouse.status.last()
    if last_run["status"] == schemas.FAILED:
        raise DataQualityError(last_run["notes"])


def _readjust(spark: SparkSession, args: Arguments) -> None:
    """Back-adjust the archive for later splits and dividends and write it to a separate table."""
    inputs = InputTables(spark, args.data)
    _show_results(args, run_readjust(inputs.bars(), inputs.quotes(), args.output))


def _run_report(spark: SparkSession, args: Arguments) -> None:
    """Show a report from a refresh or load run. Defaults to the latest run with that report."""
    reports_df = Warehouse(spark, args.warehouse).reports(args.kind)
    run_id = args.run_id or reports_df.agg({"run_id": "max"}).first()[0]
    _show_results(
        args,
        reports_df.filter(reports_df.run_id == run_id).orderBy(*reports_df.columns),
    )


def _status(spark: SparkSession, args: Arguments) -> None:
    """Print the status of the last run."""
    record = Warehouse(spark, args.warehouse).status.last()
    print(json.dumps(record, indent=2) if record else "No run is on record.")


def _describe(spark: SparkSession, args: Arguments) -> None:
    """Summarize the published tables: coverage, signals, RSI zones and tickers."""
    snapshot = Warehouse(spark, args.warehouse).published()
    _show_results(
        args,
        quality.compute_ticker_coverage(snapshot.prices),
        reports.signal_distribution(snapshot.prices),
        reports.rsi_zone_distribution(snapshot.prices),
        dimensions.metadata_listing(snapshot.metadata),
    )


def _reports(spark: SparkSession, args: Arguments) -> None:
    """Write the thirteen standard reports from the published tables."""
    _show_results(
        args,
        publish_reports(Warehouse(spark, args.warehouse).register_views(), args.output),
    )


def _dashboard(spark: SparkSession, args: Arguments) -> None:
    """Publish the dashboard's data model from the published tables."""
    _show_results(
        args,
        Dashboard(spark, args.output).publish(
            Warehouse(spark, args.warehouse).published()
        ),
    )


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run a SQL statement on stock_prices, stock_metadata and etl_audit_log."""
    Warehouse(spark, args.warehouse).register_views()
    _show_results(args, spark.sql(args.statement))


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Ingest files that have landed since the last run, or monitor the directory continuously."""
    inputs = InputTables(spark, args.data)
    if args.job in STREAM_JOBS:
        job = STREAM_JOBS[args.job](spark, args.landing, args.state)
    else:
        job_class = TRACKED_TICKER_STREAM_JOBS[args.job]
        job = job_class(spark, args.landing, args.state, inputs.universe())
    if args.backfill:
        archive = (
            inputs.bar_files()
            if isinstance(job, LatestValidFilesJob)
            else inputs.quotes()
        )
        backfill(job, archive, args.backfill)
    if args.every:
        job.follow(args.every, args.files_per_batch).awaitTermination()
    else:
        job.catch_up(args.files_per_batch)
        if args.compact:
            job.compact()
        _show_results(args, job.read())


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query on the input tables. Use `list` to see the available queries."""
    result_df = all_queries()[args.name](spark, args.data)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        _show_results(args, result_df)


def _show_results(args: Arguments, *results: DataFrame) -> None:
    if args.show:
        for df in results:
            df.show(args.show, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barlytics", description="Daily price bars on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print; 0 skips previews"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name the ready-made queries.")

    def add_command(
        name: str, handler: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in path_options:
            subparser.add_argument(
                f"--{option}", required=True, help=_PATH_OPTIONS[option]
            )
        return subparser

    extract = add_command("extract", _extract, "data", "output")
    transform = add_command("transform", _transform, "data", "output")
    source_group = transform.add_mutually_exclusive_group()
    source_group.add_argument(
        "--bars", help="CSV of bars with one header, such as extract's 'combined'"
    )
    source_group.add_argument(
        "--uploads", help="folder of raw CSV files, each with its own header"
    )
    load = add_command("load", _load, "data", "features", "warehouse")
    load.add_argument(
        "--refuse-renames", action="store_true", help="fail on a second company name"
    )
    refresh = add_command("refresh", _refresh, "data", "warehouse")
    catch_up = add_command("catch-up", _backfill, "data", "warehouse")
    catch_up.add_argument("first", type=date.fromisoformat)
    catch_up.add_argument("last", type=date.fromisoformat)

    now = datetime.now().replace(microsecond=0)
    for command in (extract, transform, load, refresh):
        command.add_argument(
            "--run-time", type=datetime.fromisoformat, default=now, help="default: now"
        )
    for command in (transform, load):
        command.add_argument(
            "--split-files", action="store_true", help=_SPLIT_FILES_HELP
        )
    for command in (extract, refresh):
        command.add_argument(
            "--as-of", type=date.fromisoformat, help="first day left out of the bars"
        )
        command.add_argument("--lookback-days", type=int, default=LOOKBACK_DAYS)
    for command in (load, refresh, catch_up):
        command.add_argument(
            "--database", help="catalog database to keep pointing at the tables"
        )

    add_command("readjust", _readjust, "data", "output")
    add_command("status", _status, "warehouse")
    run_report = add_command("run-report", _run_report, "warehouse")
    run_report.add_argument("kind", choices=REPORT_SCHEMAS)
    run_report.add_argument("--run-id", type=int)
    add_command("describe", _describe, "warehouse")
    add_command("reports", _reports, "warehouse", "output")
    add_command("dashboard", _dashboard, "warehouse", "output")
    add_command("sql", _sql, "warehouse").add_argument("statement")

    stream = add_command("stream", _stream, "data", "landing", "state")
    stream.add_argument("job", choices=[*TRACKED_TICKER_STREAM_JOBS, *STREAM_JOBS])
    stream.add_argument(
        "--every", help="keep running, with a batch every '5 minutes', say"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--compact", action="store_true", help="then fold the tables' layers"
    )
    stream.add_argument(
        "--backfill",
        type=int,
        metavar="N",
        help="first feed in the input table, in N deliveries",
    )

    query = add_command("query", _query, "data")
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("--save", help="new folder for the whole result, as Parquet")
    return parser
