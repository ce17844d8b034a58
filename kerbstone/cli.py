"""The command line. The exit status is 1 if a data-quality check failed."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbstone.models.marts import MARTS
from kerbstone.models.reports import YearRange
from kerbstone.models.staging import register_temp_views, stage_all
from kerbstone.plans import build, dashboard, export, incremental, ingest, refresh
from kerbstone.plans.mart_refresh import update_with_marts
from kerbstone.plans.reconcile import audit_marts
from kerbstone.session import create_session
from kerbstone.sources.tables import SCHEMAS, read_table
from kerbstone.sources.warehouse import Warehouse
from kerbstone.streaming import ingestion, marts, monitors
from kerbstone.streaming.runner import run_available_now, read_inbox

_QUERY_PACKAGES = (
    "sources releases models quality plans streaming analysis learning".split()
)

# Each streaming job, the tables that it streams, and its other arguments.
_STREAMS = {
    "land-downloads": (ingestion.land_downloads, ["portal_downloads"], ["landing"]),
    "merge-crashes": (ingestion.merge_crashes, ["release_lines"], ["release_files"]),
    "merge-units": (ingestion.merge_units, ["release_lines"], ["release_files"]),
    "stage-units": (ingestion.stage_units, ["raw_units"], ["raw_crash"]),
    "severity-trends": (marts.severity_trends, ["raw_crash"], []),
    "casualty-demographics": (
        marts.casualty_demographics,
        ["raw_casualty", "raw_crash"],
        [],
    ),
    "council-windows": (monitors.council_windows, ["raw_crash"], []),
    "release-conflicts": (monitors.release_conflicts, ["raw_crash"], []),
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every function of a session and a data folder that the `queries` modules offer."""
    modules = (
        importlib.import_module(f"kerbstone.{name}.queries") for name in _QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _show_result(
    rows: DataFrame, options: argparse.Namespace, passed: bool = True
) -> int:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.rows, truncate=60)
    return 0 if passed else 1


def _ingest(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load the landing folder's releases into the raw tables."""
    places = (options.landing, options.warehouse)
    chosen = {
        name: getattr(options, name)
        for name in ("strict_keys", "multiline", "whole_rows")
    }
    if not options.portal:
        return _show_result(ingest.ingest_releases(spark, *places, **chosen), options)
    portal = (
        read_table(spark, options.portal, f"portal_{n}") for n in ("pages", "downloads")
    )
    return _show_result(ingest.ingest_from_portal(*portal, *places, **chosen), options)


def _update(spark: SparkSession, options: argparse.Namespace) -> int:
    """Apply newly landed releases to the raw tables, writing only what changed."""
    reading = ingest.LoadOptions(
        multiline=options.multiline, whole_rows=options.whole_rows
    )
    plan = reading.plan(spark, options.landing)
    warehouse = Warehouse(spark, options.warehouse)
    if options.marts:
        return _show_result(update_with_marts(plan, warehouse), options)
    changes = incremental.apply_new_releases(plan, warehouse)
    if options.severity_mart:
        incremental.refresh_severity_mart(plan, warehouse)
    return _show_result(changes, options)


def _build(spark: SparkSession, options: argparse.Namespace) -> int:
    """Stage and check the raw tables, and replace the marts."""
    arguments = (spark, options.warehouse, options.fill_missing)
    if options.bad_data == "quarantine":
        return _show_result(build.build_with_quarantine(*arguments), options)
    if options.bad_data == "ignore":
        return _show_result(build.rebuild_marts(*arguments), options)
    result = build.build_warehouse(*arguments)
    return _show_result(build.build_results(spark, result), options, result.passed)


def _audit(spark: SparkSession, options: argparse.Namespace) -> int:
    """Account for every raw row in the stored marts, changing nothing."""
    audit = audit_marts(spark, options.warehouse)
    return _show_result(audit.rows, options, audit.balanced)


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> int:
    """Replace the six reports from the stored marts."""
    years = YearRange(*options.years) if options.years else None
    reports = dashboard.publish_dashboard(spark, options.warehouse, years)
    return _show_result(dashboard.combine_report_metrics(reports), options)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    """Ingest, build and report in one go."""
    result = refresh.refresh_warehouse(spark, options.landing, options.warehouse)
    return _show_result(result.objects, options, result.build.passed)


def _export(spark: SparkSession, options: argparse.Namespace) -> int:
    """Write the stored marts to a new folder, each in its published order."""
    warehouse = Warehouse(spark, options.warehouse)
    stored = {name: warehouse.read(name) for name in MARTS}
    return _show_result(export.export_marts(spark, stored, options.folder), options)


def _sql(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run Spark SQL over the warehouse's tables and the staging views."""
    warehouse = Warehouse(spark, options.warehouse)
    register_temp_views({name: warehouse.read(name) for name in warehouse.tables()})
    register_temp_views(stage_all(build.read_raw(warehouse, fill_missing=True)))
    return _show_result(spark.sql(options.statement), options)


def _stream(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a streaming job on the Parquet files that arrive in INBOX/<table>."""
    job, streamed, others = _STREAMS[options.job]
    warehouse = Warehouse(spark, options.warehouse)
    fixed = {
        "landing": lambda: options.landing or f"{warehouse.location}/_landing",
        "release_files": lambda: spark.read.parquet(f"{options.inbox}/release_files"),
        "raw_crash": lambda: warehouse.read("raw_crash"),
    }
    streams = [
        read_inbox(spark, f"{options.inbox}/{name}", SCHEMAS[name]) for name in streamed
    ]
    writer = job(*streams, *(fixed[name]() for name in others), warehouse)
    if options.follow:
        writer.start().awaitTermination()
    else:
        run_available_now(writer)
    return 0


def _query(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a named query on the input tables of a data folder."""
    return _show_result(
        discover_queries()[options.name](spark, options.data_dir), options
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kerbstone", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if not run through spark-submit"
    )
    parser.add_argument(
        "--rows", type=int, default=60, help="how many result rows to print"
    )
    parser.add_argument(
        "--output", help="write the result to this new Parquet folder instead"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *positionals: str) -> argparse.ArgumentParser:
        own = commands.add_parser(run.__name__.lstrip("_"), help=run.__doc__)
        own.description = run.__doc__
        own.set_defaults(run=run)
        for name in positionals:
            own.add_argument(name)
        return own

    load = command(_ingest, "landing", "warehouse")
    load.add_argument(
        "--portal", help="first land new files from this folder's portal tables"
    )
    load.add_argument(
        "--strict-keys", action="store_true", help="refuse files that lack a key"
    )
    update = command(_update, "landing", "warehouse")
    update.add_argument(
        "--severity-mart", action="store_true", help="refresh its changed years"
    )
    update.add_argument(
        "--marts", action="store_true", help="refresh all marts from the changes"
    )
    for reader in (load, update):
        reader.add_argument(
            "--multiline", action="store_true", help="allow line breaks in quotes"
        )
        reader.add_argument(
            "--whole-rows", action="store_true", help="without keys, compare rows"
        )
    command(_audit, "warehouse")
    model = command(_build, "warehouse")
    model.add_argument(
        "--bad-data", choices=("block", "quarantine", "ignore"), default="block"
    )
    model.add_argument(
        "--fill-missing", action="store_true", help="read lacking columns as null"
    )
    command(_dashboard, "warehouse").add_argument(
        "--years", type=int, nargs=2, metavar=("FIRST", "LAST")
    )
    command(_refresh, "landing", "warehouse")
    command(_export, "warehouse", "folder")
    command(_sql, "warehouse", "statement")
    stream = command(_stream, "inbox", "warehouse")
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--landing", help="where downloads land; by default WAREHOUSE/_landing"
    )
    stream.add_argument(
        "--follow", action="store_true", help="keep running when caught up"
    )

    queries = discover_queries()
    query = command(_query, "data_dir")
    query.add_argument("name", choices=queries, metavar="name")
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name:30}{function.__doc__}" for name, function in queries.items()
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("kerbstone").setLevel(logging.INFO)
    return options.run(create_session(options.master), options)
