"""Modelling: build staging views and persisted marts from a warehouse's raw tables.

Invalid data can be handled in three ways: `build_warehouse` skips the affected marts,
`build_with_quarantine` quarantines the invalid rows, and `rebuild_marts` skips validation.
"""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.measures import row_count
from kerbstone.models.marts import MARTS, build_marts
from kerbstone.models.staging import (
    find_missing_columns,
    register_temp_views,
    stage_all,
    with_standard_columns,
)
from kerbstone.operators.rows import union_all, union_labelled
from kerbstone.quality.checks import unreadable_cells
from kerbstone.quality.screening import REASON_COLUMN, screen_children, screen_crashes
from kerbstone.quality.suite import CHECKS, CheckReport, run_checks
from kerbstone.schema import CHILD_TYPES, CRASH, TABLE_TYPES, TableType
from kerbstone.session import create_local_df, run_concurrently
from kerbstone.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BUILD_RESULTS = "build_results"
UNREADABLE_CELLS = "unreadable_cells"

_MODELS = (*(kind.staged_table for kind in TABLE_TYPES), *MARTS)


def get_skipped_marts(report: CheckReport) -> list[str]:
    """Return the names of the marts skipped because of a failed check."""
    return [name for name in MARTS if name not in report.row_counts]


def build_results(spark: SparkSession, report: CheckReport) -> DataFrame:
    """Return one row per model with its row count, and one per check with its failure count."""
    counts = report.row_counts
    models = [
        (m, "model", "built" if m in counts else "skipped", counts.get(m))
        for m in _MODELS
    ]
    checks = [
        (c.name, "check", report.status(c), report.failures.get(c)) for c in CHECKS
    ]
    schema = "node string, kind string, status string, row_count long"
    return create_local_df(spark, models + checks, schema)


def read_raw(warehouse: Warehouse, fill_missing: bool = False) -> dict[str, DataFrame]:
    """Read the raw tables, keyed by name.

    A missing table or standard column raises an error unless `fill_missing` is set.
    """
    raw = {}
    for kind in TABLE_TYPES:
        if fill_missing and not warehouse.exists(kind.raw_table):
            df = create_local_df(warehouse.spark, [], kind.raw_schema)
        else:
            df = warehouse.read(kind.raw_table)
        if not fill_missing and (missing_cols := find_missing_columns(df, kind)):
            raise ValueError(
                f"{kind.raw_table} lacks the columns {', '.join(missing_cols)}"
            )
        raw[kind.raw_table] = with_standard_columns(df, kind)
    return raw


def build_warehouse(
    spark: SparkSession, warehouse: str, fill_missing: bool = False
) -> CheckReport:
    """Stage and validate the raw tables, then rebuild and validate the marts whose inputs passed.

    A failed check blocks every mart that depends on its table, and blocked marts keep their data.
    The report is persisted and returned; its `passed` flag shows whether all checks passed.
    """
    store = Warehouse(spark, warehouse)
    raw = read_raw(store, fill_missing)
    staged = stage_all(raw)
    register_temp_views(staged)
    input_report, _ = run_concurrently(
        spark,
        [
            partial(run_checks, spark, raw | staged),
            partial(_report_unreadable, raw, store),
        ],
    )

    raw_to_staged = {kind.raw_table: kind.staged_table for kind in TABLE_TYPES}
    failed_tables = {
        raw_to_staged.get(check.table, check.table) for check in input_report.failed
    }
    marts_to_build = [
        name for name, mart in MARTS.items() if failed_tables.isdisjoint(mart.inputs)
    ]
    store.replace_all(build_marts(staged, marts_to_build))

    report = input_report | run_checks(
        spark, {name: store.read(name) for name in marts_to_build}
    )
    store.replace(BUILD_RESULTS, build_results(spark, report).coalesce(1))
    for name in get_skipped_marts(report):
        log.warning("%s was not rebuilt, because a check on its input failed", name)
    return report


def _report_unreadable(raw: Mapping[str, DataFrame], warehouse: Warehouse) -> None:
    warehouse.replace(UNREADABLE_CELLS, unreadable_cells(raw))
    if count := warehouse.read(UNREADABLE_CELLS).count():
        log.warning(
            "%d different cells are no numbers; see %s", count, UNREADABLE_CELLS
        )


def store_marts(warehouse: Warehouse, raw: Mapping[str, DataFrame]) -> None:
    """Register the staging views over the raw tables and overwrite all marts."""
    staged = stage_all(raw)
    register_temp_views(staged)
    warehouse.replace_all(build_marts(staged))


def rebuild_marts(
    spark: SparkSession, warehouse: str, fill_missing: bool = False
) -> DataFrame:
    """Rebuild all marts without quality checks and return each mart's row count and totals."""
    store = Warehouse(spark, warehouse)
    store_marts(store, read_raw(store, fill_missing))
    totals = {
        name: store.read(name).selectExpr(
            "count(*) AS row_count",
            f"coalesce(sum({mart.volume}), 0) AS volume",
            "coalesce(sum(total_casualties), 0) AS casualties",
        )
        for name, mart in MARTS.items()
    }
    return union_labelled(totals, "mart")


def valid_table_name(kind: TableType) -> str:
    """Return the name of the table holding the raw rows that passed validation."""
    return f"{kind.raw_table}_kept"


def quarantine_table_name(kind: TableType) -> str:
    """Return the name of the table holding rejected raw rows and their rejection reasons."""
    return f"{kind.raw_table}_quarantine"


def build_with_quarantine(
    spark: SparkSession, warehouse: str, fill_missing: bool = False
) -> DataFrame:
    """Quarantine rows that would fail a check and rebuild all marts from the valid rows.

    The raw tables are not modified. Returns the stored row counts per table and outcome.
    """
    store = Warehouse(spark, warehouse)
    raw = read_raw(store, fill_missing)
    _store_screened(store, CRASH, screen_crashes(raw[CRASH.raw_table]))
    valid_crashes = store.read(valid_table_name(CRASH))

    def screen_child(kind: TableType) -> None:
        _store_screened(
            store, kind, screen_children(raw[kind.raw_table], kind, valid_crashes)
        )

    run_concurrently(spark, [partial(screen_child, kind) for kind in CHILD_TYPES])
    valid_dfs = {
        kind.raw_table: store.read(valid_table_name(kind)) for kind in TABLE_TYPES
    }
    store_marts(store, valid_dfs)

    outcomes = {
        kind.raw_table: union_all(
            [
                valid_dfs[kind.raw_table].selectExpr("'kept' AS outcome"),
                store.read(quarantine_table_name(kind)).selectExpr(
                    f"{REASON_COLUMN} AS outcome"
                ),
            ]
        )
        for kind in TABLE_TYPES
    }
    grouped = union_labelled(outcomes, "table_name").groupBy("table_name", "outcome")
    return grouped.agg(row_count("row_count"))


def _store_screened(warehouse: Warehouse, kind: TableType, df: DataFrame) -> None:
    valid_table = valid_table_name(kind)
    quarantine_table = quarantine_table_name(kind)
    target_table = F.when(F.col(REASON_COLUMN).isNull(), valid_table).otherwise(
        quarantine_table
    )
    columns = {
        valid_table: df.drop(REASON_COLUMN).columns,
        quarantine_table: df.columns,
    }
    for name, version in warehouse.write_routed(df, target_table, columns).items():
        warehouse.publish(name, version)
