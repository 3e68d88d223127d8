"""CLI to refresh, maintain and validate a warehouse, and to run reports and streaming jobs."""

import argparse
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession

from starload import jobs
from starload.errors import StarloadError
from starload.functions.text import TextMode
from starload.plans.entities import apply_change_feeds
from starload.plans.loads import Run
from starload.plans.refresh import RefreshFailed, refresh, report_frame
from starload.plans.rules import DEFAULT_RULES, Rules
from starload.plans.star import STAR_TABLES, Warehouse
from starload.quality.differences import compare_stars
from starload.quality.integrity import check_integrity
from starload.quality.payments import source_warehouse_reconciliation
from starload.session import build_session
from starload.sources.jdbc import Database
from starload.sources.operational import Source
from starload.sources.outputs import publish
from starload.sources.scratch import cached
from starload.streaming.runner import StreamJob

log = logging.getLogger(__name__)

LOCATION_HELP = "a folder, catalog:DATABASE, or a jdbc: URL"


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a CLI command. Return exit code 1 if the command or a warehouse check fails."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starload").setLevel(logging.INFO)
    try:
        options.command(spark or build_session(), options)
    except StarloadError:
        log.exception("%s failed", options.command_name)
        return 1
    return 0


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    try:
        report = refresh(
            _open_source(spark, options),
            _open_warehouse(spark, options),
            _build_rules(options),
        )
    except RefreshFailed as exc:
        report_frame(spark, exc.report).show(truncate=False)
        raise
    report_frame(spark, report).show(truncate=False)


def _run_maintenance(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse.in_folder(spark, options.warehouse)
    run = Run(
        _open_source(spark, options),
        warehouse,
        warehouse.next_run(),
        _build_rules(options),
    )
    jobs.MAINTENANCE_JOBS[options.job](run)


def _run_compaction(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse.in_folder(spark, options.warehouse)
    for table_spec in STAR_TABLES:
        table = warehouse.open(table_spec)
        log.info("%s: merged %d small files", table_spec.name, table.compact())
        if options.list_unused:
            for path in table.unused_files():
                print(path)


def _run_check(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = _open_warehouse(spark, options)
    with cached(check_integrity(warehouse)) as checks:
        checks.show(checks.count(), truncate=False)
        if not checks.filter("violations > 0").isEmpty():
            raise StarloadError("the warehouse breaks its constraints")
    source = _open_source(spark, options)
    rules = _build_rules(options)
    reconciliation = source_warehouse_reconciliation(spark, source, warehouse, rules)
    reconciliation.orderBy("payment_month", ascending=False).show(truncate=False)


def _run_diff(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouses = _open_warehouse(spark, options), _open_warehouse(
        spark, options, options.against
    )
    differences = publish(compare_stars(spark, *warehouses), options.output)
    differences.groupBy("table_name", "difference", "changed_columns").count().show(
        truncate=False
    )
    if not differences.isEmpty():
        raise StarloadError("the warehouses differ")


def _run_report(spark: SparkSession, options: argparse.Namespace) -> None:
    source = _open_source(spark, options)
    rules = _build_rules(options)
    jobs.run_report(options.job, source, rules, options.output, options.set).show()


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = _open_warehouse(spark, options) if options.warehouse else None
    job = StreamJob(spark, options.state, options.interval)
    query = jobs.start_stream(
        options.job, job, options.landing, warehouse, _build_rules(options)
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _database(url: str, settings_file: Path | None) -> Database:
    return Database(
        url, **(json.loads(settings_file.read_text()) if settings_file else {})
    )


def _open_source(spark: SparkSession, options: argparse.Namespace) -> Source:
    scheme, _, database_name = options.source.partition(":")
    if scheme == "jdbc":
        queries = (
            json.loads(options.source_queries.read_text())
            if options.source_queries
            else None
        )
        database = _database(options.source, options.source_settings)
        source = Source.from_database(spark, database, queries)
    elif scheme == "catalog":
        source = Source.from_catalog(spark, database_name)
    else:
        source = Source.from_parquet(spark, options.source)
    source = source.as_of(options.as_of)
    return apply_change_feeds(source) if options.apply_edits else source


def _open_warehouse(
    spark: SparkSession, options: argparse.Namespace, override: str = ""
) -> Warehouse:
    location = override or options.warehouse
    scheme, _, database_name = location.partition(":")
    if scheme == "jdbc":
        return Warehouse.in_database(
            spark,
            _database(location, options.warehouse_settings),
            fills_columns="columns" in options.database_fills,
            generates_keys="keys" in options.database_fills,
        )
    if scheme == "catalog":
        return Warehouse.in_catalog(spark, database_name)
    return Warehouse.in_folder(spark, location)


def _build_rules(options: argparse.Namespace) -> Rules:
    return Rules(
        excluded_distributors=tuple(options.exclude),
        officer_role=options.officer_role,
        paid_status=options.paid_status,
        text_mode=TextMode(options.text_mode),
    )


def _add_job_argument(
    parser: argparse.ArgumentParser, choices: Mapping[str, Callable]
) -> None:
    """Add the positional ``job`` argument and list each job's summary in the help text."""
    parser.add_argument(
        "job", choices=choices, metavar="job", help="one of the jobs below"
    )
    summaries = [
        f"  {name}\n      {job.__doc__.splitlines()[0]}"
        for name, job in choices.items()
    ]
    parser.epilog = "\n".join(["jobs:", *summaries]).replace("``", "")
    parser.formatter_class = argparse.RawDescriptionHelpFormatter


def _build_parser() -> argparse.ArgumentParser:
    source, database, folder, rules = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    settings_help = (
        "JSON file with a database's options, connections and other settings"
    )
    source.add_argument("--source", required=True, help=LOCATION_HELP)
    source.add_argument("--source-settings", type=Path, help=settings_help)
    source.add_argument(
        "--source-queries", type=Path, help="JSON file with a SELECT per table"
    )
    source.add_argument(
        "--as-of", type=datetime.fromisoformat, help="see only earlier arrivals"
    )
    source.add_argument(
        "--apply-edits", action="store_true", help="apply the change feeds first"
    )
    database.add_argument("--warehouse-settings", type=Path, help=settings_help)
    database.add_argument(
        "--database-fills",
        nargs="+",
        default=(),
        choices=["keys", "columns"],
        help="a relational warehouse generates its surrogate keys, or has further columns",
    )
    warehouse = argparse.ArgumentParser(add_help=False, parents=[database])
    warehouse.add_argument("--warehouse", required=True, help=LOCATION_HELP)
    folder.add_argument("--warehouse", required=True, help="the warehouse's folder")
    rules.add_argument(
        "--exclude",
        nargs="*",
        default=DEFAULT_RULES.excluded_distributors,
        metavar="PATTERN",
        help="LIKE patterns for the distributors to leave out",
    )
    rules.add_argument("--officer-role", type=int, default=DEFAULT_RULES.officer_role)
    rules.add_argument("--paid-status", default=DEFAULT_RULES.paid_status)
    modes = [mode.value for mode in TextMode]
    rules.add_argument(
        "--text-mode", choices=modes, default=DEFAULT_RULES.text_mode.value
    )

    parser = argparse.ArgumentParser(prog="starload", description=__doc__)
    subparsers = parser.add_subparsers(dest="command_name", required=True)

    def add_command(
        name: str, handler: Callable, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command(
        "refresh",
        _run_refresh,
        "load what the warehouse lacks",
        source,
        warehouse,
        rules,
    )
    add_command(
        "check",
        _run_check,
        "check keys and reconcile payments",
        source,
        warehouse,
        rules,
    )

    diff = add_command(
        "diff", _run_diff, "compare two warehouses row by row", warehouse
    )
    diff.add_argument(
        "--against", required=True, help=f"the new warehouse: {LOCATION_HELP}"
    )
    diff.add_argument("--output", help="folder to publish the differences in")

    maintain = add_command(
        "maintain", _run_maintenance, "update stored rows", source, folder, rules
    )
    _add_job_argument(maintain, jobs.MAINTENANCE_JOBS)

    compact = add_command(
        "compact", _run_compaction, "merge the warehouse's small files", folder
    )
    compact.add_argument(
        "--list-unused", action="store_true", help="print files no longer read"
    )

    report = add_command(
        "report", _run_report, "run a report, audit or model", source, rules
    )
    _add_job_argument(report, jobs.REPORTS)
    report.add_argument(
        "--output", help="folder to publish the result in, as plain Parquet"
    )
    report.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )

    stream = add_command("stream", _stream, "follow arriving files", database, rules)
    _add_job_argument(
        stream, {name: start_fn for name, (_, start_fn) in jobs.STREAMS.items()}
    )
    stream.add_argument(
        "--landing", required=True, help="folder with a subfolder per table"
    )
    stream.add_argument(
        "--state", required=True, help="folder for checkpoints and result tables"
    )
    stream.add_argument("--warehouse", help=LOCATION_HELP)
    stream.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and stop"
    )
    return parser
