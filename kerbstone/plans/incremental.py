"""Incrementally update stored tables from new releases, rewriting only what changed."""

import logging
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.models.marts import SEVERITY_TRENDS_INPUTS, mart_crash_severity_trends
from kerbstone.models.staging import get_raw_columns, stage_columns
from kerbstone.operators.rows import union_all
from kerbstone.plans import ingest
from kerbstone.plans.ingest import SOURCE_FILE
from kerbstone.releases.lines import cell_select_exprs
from kerbstone.releases.merge import (
    ReadingPlan,
    drop_orphan_lines,
    merge_lines,
    natural_key,
)
from kerbstone.releases.store import StoredPlan, store_lines
from kerbstone.schema import CRASH, TABLE_TYPES, TableType
from kerbstone.session import create_local_df, materialize, run_concurrently
from kerbstone.sources.landing import ReleaseSource
from kerbstone.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SEVERITY_MART = "mart_crash_severity_trends"


class ChangeSet(NamedTuple):
    """All rows of the reports changed by an update, with `get_raw_state` before and after it.

    Each raw table maps to a DataFrame with each row's `change` type and `old` and `new` values.
    'unchanged' rows are included because a change to a crash also affects its units and casualties.
    """

    before: list[str]
    after: list[str]
    tables: Mapping[str, DataFrame]

    def raw(self, side: str) -> dict[str, DataFrame]:
        """Return the 'old' or 'new' raw rows of the changed reports, keyed by table name."""
        return {
            name: df.where(f"{side} IS NOT NULL").select(f"{side}.*")
            for name, df in self.tables.items()
        }


def get_raw_state(warehouse: Warehouse, plan: ReadingPlan | None = None) -> list[str]:
    """Return each raw table's current lineage, or its expected lineage after applying `plan`."""
    return [
        str(
            plan.inputs(kind)
            if plan and plan.of(kind).releases
            else _get_table_lineage(warehouse, kind)
        )
        for kind in TABLE_TYPES
    ]


def _get_table_lineage(warehouse: Warehouse, kind: TableType) -> object:
    version = warehouse.exists(kind.raw_table) and warehouse.version(kind.raw_table)
    return version and (
        version.inputs or [version.external_path, *version.folders.values()]
    )


def apply_new_releases(
    source: ReleaseSource | ReadingPlan,
    warehouse: Warehouse,
    on_changes: Callable[[ChangeSet], None] | None = None,
) -> DataFrame:
    """Insert, update and delete raw rows so the tables match a full load of the source.

    Only files new to the warehouse are parsed, only reports affected by new, superseded or
    re-ranked files are re-merged, and only changed partitions are rewritten. `on_changes` is
    called before any raw table is modified, so it misses no changes if the job is interrupted.
    Returns the change counts per table.
    """
    plan = store_lines(_resolve_plan(source), warehouse)
    stale_inputs = {
        kind: warehouse.inputs(kind.raw_table)
        for kind in TABLE_TYPES
        if plan.of(kind).releases
        and warehouse.inputs(kind.raw_table) != plan.inputs(kind)
    }
    counts, *_ = run_concurrently(
        plan.spark,
        [
            partial(_update_tables, plan, stale_inputs, on_changes),
            partial(ingest.store_malformed, plan),
            partial(ingest.store_catalog, plan, warehouse),
        ],
    )
    names = [kind.raw_table for kind in TABLE_TYPES]
    row_counts = Counter(warehouse.row_counts(list(filter(warehouse.exists, names))))
    audit_rows = []
    for name in names:
        inserted, updated, deleted = (
            counts[name, c] for c in ("inserted", "updated", "deleted")
        )
        unchanged = row_counts[name] - inserted - updated
        audit_rows.append(
            (name, inserted, updated, deleted, unchanged, row_counts[name])
        )
    return create_local_df(
        plan.spark,
        audit_rows,
        """table_name string, inserted long, updated long, deleted long, unchanged long,
        rows_after long""",
    )


def _resolve_plan(source: ReleaseSource | ReadingPlan) -> ReadingPlan:
    return source if isinstance(source, ReadingPlan) else ReadingPlan.resolve(source)


def _update_tables(
    plan: StoredPlan,
    stale_inputs: Mapping[TableType, Sequence[str] | None],
    on_changes: Callable[[ChangeSet], None] | None,
) -> Counter:
    if not stale_inputs:
        return Counter()
    spark = plan.spark
    pruned_plan = plan.narrowed(stale_inputs)
    stale_kinds = stale_inputs.keys()
    diff_kinds = TABLE_TYPES if on_changes else stale_kinds
    diff_jobs = [
        partial(_diff_rows, pruned_plan, kind, on_changes is not None)
        for kind in diff_kinds
    ]
    changes = dict(zip(diff_kinds, run_concurrently(spark, diff_jobs), strict=True))
    if on_changes:
        states = get_raw_state(plan.warehouse), get_raw_state(plan.warehouse, plan)
        on_changes(ChangeSet(*states, _filter_changed_reports(changes)))
    write_jobs = [
        partial(_apply_changes, pruned_plan, kind, changes[kind])
        for kind in stale_kinds
    ]
    return sum(run_concurrently(spark, write_jobs), Counter())


def _diff_rows(plan: StoredPlan, kind: TableType, keep_unchanged: bool) -> DataFrame:
    """Compare the pruned plan's stored and newly merged rows by key and classify each change.

    A 'moved' row differs only in its source file or non-standard columns.
    """
    name = kind.raw_table
    columns = plan.of(kind).columns()
    stored_df = create_local_df(plan.spark, [], kind.raw_schema)
    if plan.warehouse.exists(name):
        stored_df = plan.own_rows(plan.warehouse.read(name))
    old_df = _to_keyed_structs(stored_df, plan, kind, "old")
    if not plan.of(kind).releases:
        return old_df.selectExpr("*", "old AS new", "'unchanged' AS change")
    if (
        plan.warehouse.exists(name)
        and plan.warehouse.version(name).partition_by != SOURCE_FILE
    ):
        raise ValueError(f"{name} was not written by ingestion; run a full load first.")

    new_df = _to_keyed_structs(
        ingest.to_raw_rows(merge_lines(plan, kind, columns), columns), plan, kind, "new"
    )
    values_match = " AND ".join(
        f"old.`{column}` <=> new.`{column}`" for column in kind.columns
    )
    diff_df = old_df.join(new_df, "key", "full").selectExpr(
        "*",
        f"""CASE WHEN old IS NULL THEN 'inserted'
                 WHEN new IS NULL THEN 'deleted'
                 WHEN old = new THEN 'unchanged'
                 WHEN {values_match} THEN 'moved'
                 ELSE 'updated' END AS change""",
    )
    return materialize(
        diff_df if keep_unchanged else diff_df.where("change != 'unchanged'")
    )


def _to_keyed_structs(
    df: DataFrame, plan: ReadingPlan, kind: TableType, alias: str
) -> DataFrame:
    """Return each row's `key` and a struct named `alias` of its planned and standard columns."""
    input_cols = df.columns

    def column_or_null(column: str) -> str:
        return f"`{column}`" if column in input_cols else "string(NULL)"

    whole_row = plan.whole_row(
        kind, [column for column in input_cols if column != SOURCE_FILE]
    )
    key = natural_key(kind, lambda column: F.expr(column_or_null(column)), whole_row)
    columns = dict.fromkeys([*plan.of(kind).columns(), SOURCE_FILE, *kind.columns])
    fields = ", ".join(f"{column_or_null(column)} AS `{column}`" for column in columns)
    return df.select(
        F.array(*key.values()).alias("key"), F.expr(f"struct({fields}) AS {alias}")
    )


def _filter_changed_reports(
    changes: Mapping[TableType, DataFrame],
) -> dict[str, DataFrame]:
    report_id_expr = "if(new IS NULL, old.report_id, new.report_id) AS report_id"
    tables = {
        kind.raw_table: df.selectExpr("*", report_id_expr)
        for kind, df in changes.items()
    }
    data_changes = (
        df.where("change NOT IN ('unchanged', 'moved')") for df in tables.values()
    )
    changed_ids = materialize(
        union_all(df.select("report_id") for df in data_changes).distinct()
    )
    jobs = [
        partial(materialize, drop_orphan_lines(df, changed_ids))
        for df in tables.values()
    ]
    return dict(
        zip(tables, run_concurrently(changed_ids.sparkSession, jobs), strict=True)
    )


def _apply_changes(plan: StoredPlan, kind: TableType, diff_df: DataFrame) -> Counter:
    warehouse = plan.warehouse
    name = kind.raw_table
    inputs = plan.inputs(kind)
    changes = diff_df.where("change != 'unchanged'")
    file_cols = (F.col(side)[SOURCE_FILE] for side in ("old", "new"))
    counts, changed_partitions = Counter(), set()
    for change, *source_files, count in (
        changes.groupBy("change", *file_cols).count().collect()
    ):
        counts[name, change] += count
        changed_partitions.update(filter(None, source_files))

    df = changes.where("new IS NOT NULL").select("new")
    select_exprs = [
        f"new.`{column}`" for column in (*plan.of(kind).columns(), SOURCE_FILE)
    ]
    if warehouse.exists(name):
        stored_parts = plan.sift(warehouse.read(name, changed_partitions))
        candidates, unaffected = (
            _to_keyed_structs(part, plan, kind, "new") for part in stored_parts
        )
        df = df.union(
            candidates.join(changes, "key", "left_anti").union(unaffected).select("new")
        )
        warehouse.replace_partitions(
            name, df.selectExpr(*select_exprs), changed_partitions, inputs
        )
    else:
        warehouse.replace(
            name, df.selectExpr(*select_exprs), SOURCE_FILE, inputs=inputs
        )
    log.info(
        "%s: %d rows changed in %d partitions",
        name,
        counts.total(),
        len(changed_partitions),
    )
    return counts


def refresh_severity_mart(
    source: ReleaseSource | ReadingPlan, warehouse: Warehouse
) -> list[int]:
    """Incrementally refresh the severity mart from the releases and return the years rewritten.

    Only crash files new to the warehouse are parsed, and only the years they may affect are
    re-merged.
    """
    plan = _resolve_plan(source).of(CRASH)
    columns = get_raw_columns(CRASH, SEVERITY_TRENDS_INPUTS)
    previous_inputs = warehouse.inputs(SEVERITY_MART)
    inputs = plan.inputs(CRASH)
    if previous_inputs == inputs:
        return []
    plan = store_lines(plan, warehouse)

    def build_mart(stored_plan: StoredPlan) -> DataFrame:
        merged = merge_lines(stored_plan, CRASH, columns).selectExpr(
            *cell_select_exprs(columns)
        )
        return mart_crash_severity_trends(
            stage_columns(merged, CRASH, SEVERITY_TRENDS_INPUTS)
        )

    if previous_inputs is None or not warehouse.version(SEVERITY_MART).partition_by:
        warehouse.replace(
            SEVERITY_MART, build_mart(plan), partition_by="crash_year", inputs=inputs
        )
        return sorted(map(int, warehouse.version(SEVERITY_MART).folders))

    candidate_years = plan.affected_years(previous_inputs)
    is_candidate_year = F.col("crash_year").isin(list(map(int, candidate_years)))
    mart_df = materialize(
        build_mart(plan.of_years(candidate_years)).where(is_candidate_year)
    )
    combined_df = union_all([mart_df, warehouse.read(SEVERITY_MART, candidate_years)])
    diff_df = combined_df.groupBy(combined_df.columns).count().where("count = 1")
    years = sorted(
        row.crash_year for row in diff_df.select("crash_year").distinct().collect()
    )
    changed_df = mart_df.where(F.col("crash_year").isin(years))
    warehouse.replace_partitions(SEVERITY_MART, changed_df, years, inputs)
    log.info("%s: rewrote the years %s", SEVERITY_MART, years)
    return years
