"""Command-line interface. Exits with 1 if the latest load was rejected or a check failed."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.catalog import discover_queries
from stayline.functions.times import DAY, HOUR
from stayline.ingest.loader import load_sources, loaded_sources
from stayline.ingest.records import DEFAULT_FORMAT, CsvFormat
from stayline.plans.mart import MART_TABLE
from stayline.plans.views import deploy_views
from stayline.publishing.delivery import process_delivery
from stayline.publishing.refresh import refresh_mart
from stayline.quality.checks import audit_table, scan_table
from stayline.quality.mart_checks import FAILING_ROWS, audit_checks, quality_checks
from stayline.rules import DEFAULT_RULES, Rules
from stayline.session import session_builder
from stayline.sources.inputs import Sources, read_sources
from stayline.sources.tables import MAX_ROWS_PER_FILE, Warehouse, by_month

MAX_DISPLAY_ROWS = 50


def _rules(options: argparse.Namespace) -> Rules:
    horizon = timedelta(options.horizon_days)
    lookback = timedelta(hours=options.lookback_hours)
    return Rules(tuple(options.exclude), horizon, lookback)


def _format(options: argparse.Namespace) -> CsvFormat:
    return CsvFormat(
        options.delimiter, options.quote, options.header_lines, tuple(options.nulls)
    )


def _load_sources(options: argparse.Namespace, warehouse: Warehouse) -> Sources:
    if options.data is None:
        return loaded_sources(warehouse)
    return read_sources(warehouse.spark, options.data)


def _print_load_report(report: DataFrame) -> bool:
    """Print a load report and return whether every table's latest load was accepted."""
    report.orderBy(F.desc("load_no"), "source_table").show(MAX_DISPLAY_ROWS)
    latest = report.groupBy("source_table").agg(
        F.max_by("accepted", "load_no").alias("accepted")
    )
    return latest.filter("NOT accepted").isEmpty()


def deploy(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Create any missing source tables and deploy the model's views to the namespace."""
    deploy_views(warehouse, _rules(options), options.data)
    return True


def load(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Load a landing folder of CSV files into the typed source tables."""
    return _print_load_report(
        load_sources(options.landing, warehouse, csv_format=_format(options))
    )


def refresh(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Rebuild and publish the mart. Safe to schedule and to retry after a failure."""
    refresh_mart(
        _load_sources(options, warehouse), warehouse, options.at, _rules(options)
    )
    return warehouse.namespace is None or deploy(warehouse, options)


def audit(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Validate a stored mart's keys, grain and value ranges, and store the failing rows."""
    checks = audit_checks(_load_sources(options, warehouse).encounters)
    failures = warehouse.table(FAILING_ROWS)
    result = audit_table(warehouse.table(options.mart), checks, failures)
    result.report.show(truncate=False)
    if not result.passed:
        print(f"The failing rows are stored in {failures.path}")
        failures.read().show(MAX_DISPLAY_ROWS)
    return result.passed


def check(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Check a stored mart for freshness, missing keys and implausible values, then audit it."""
    checks = quality_checks(_load_sources(options, warehouse).encounters)
    result = scan_table(warehouse.table(options.mart), checks, options.at)
    result.report.show(truncate=False)
    return audit(warehouse, options) and result.passed


def deliver(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Load the sources, refresh the mart and run data quality checks in one job."""
    delivery = process_delivery(
        options.landing, warehouse, options.at, _rules(options), _format(options)
    )
    loads_accepted = _print_load_report(delivery.load_report)
    delivery.check_report.show(truncate=False)
    return loads_accepted and delivery.checks_passed


def compact(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Compact a stored table into fewer files without changing its data."""
    partitioning = options.by_month and by_month(
        f"{options.by_month}_month", options.by_month
    )
    warehouse.table(options.table, partitioning).compact(options.max_rows)
    return True


def superseded(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Print the paths that a table's latest versions no longer use, so they can be deleted."""
    for path in warehouse.table(options.table).retain(options.keep):
        print(path)
    return True


def run(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a built-in query and show its result or write it as Parquet."""
    query = discover_queries()[options.query]
    use_warehouse = (
        options.warehouse and "warehouse" in inspect.signature(query).parameters
    )
    kwargs = {"warehouse": Warehouse(spark, options.warehouse)} if use_warehouse else {}
    result = query(spark, options.data, **kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(MAX_DISPLAY_ROWS)
    return True


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stayline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")
    warehouse_jobs = (deploy, load, refresh, audit, check, deliver, compact, superseded)
    commands = {}
    for job in (*warehouse_jobs, run):
        commands[job] = subparsers.add_parser(job.__name__, help=job.__doc__)
        commands[job].set_defaults(job=job)

    for job in warehouse_jobs:
        add = commands[job].add_argument
        add("--warehouse", required=True, help="folder of stored tables")
        add("--namespace", required=job is deploy, help="catalog database for views")
    for job in (load, deliver):
        add = commands[job].add_argument
        add("--landing", required=True, help="CSV files and their manifest")
        add("--delimiter", default=DEFAULT_FORMAT.delimiter)
        add("--quote", default=DEFAULT_FORMAT.quote)
        add("--header-lines", type=int, default=DEFAULT_FORMAT.header_lines)
        add(
            "--nulls",
            nargs="*",
            default=DEFAULT_FORMAT.null_tokens,
            help="texts that mean null",
        )
    for job in (deploy, refresh, audit, check):
        commands[job].add_argument(
            "--data", help="input tables; default: the loaded sources"
        )
    for job in (audit, check):
        commands[job].add_argument(
            "--mart", default=MART_TABLE, help="a table of the warehouse"
        )
    for job in (refresh, check, deliver):
        commands[job].add_argument(
            "--at", type=datetime.fromisoformat, help="UTC; default: now"
        )
    for job in (deploy, refresh, deliver):
        add = commands[job].add_argument
        add(
            "--exclude",
            nargs="*",
            default=DEFAULT_RULES.excluded_types,
            help="admission types",
        )
        add("--horizon-days", type=float, default=DEFAULT_RULES.horizon / DAY)
        add("--lookback-hours", type=float, default=DEFAULT_RULES.lookback / HOUR)
    for job in (compact, superseded):
        commands[job].add_argument("table", help="a table of the warehouse")
    commands[compact].add_argument(
        "--by-month", metavar="COLUMN", help="partition by its months"
    )
    commands[compact].add_argument("--max-rows", type=int, default=MAX_ROWS_PER_FILE)
    commands[superseded].add_argument(
        "--keep", type=int, default=2, help="states to keep"
    )

    add = commands[run].add_argument
    add(
        "query",
        choices=discover_queries(),
        metavar="QUERY",
        help="a name from the list command",
    )
    add("--data", required=True, help="folder of input tables")
    add(
        "--warehouse",
        help="where a job that stores tables keeps them; default: scratch space",
    )
    add("--output", help="a new folder for the result")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command in the active Spark session, or a new one, and return its exit code."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:32}{inspect.getdoc(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stayline").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    target = (
        spark
        if options.job is run
        else Warehouse(spark, options.warehouse, options.namespace)
    )
    return 0 if options.job(target, options) else 1
