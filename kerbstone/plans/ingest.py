"""Ingestion: load a folder of overlapping CSV releases into three deduplicated raw tables."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kerbstone.operators.rows import union_all
from kerbstone.plans.fetch import land_resources
from kerbstone.releases.catalog import build_release_catalog
from kerbstone.releases.lines import cell_select_exprs
from kerbstone.releases.merge import WHOLE_ROW_TYPES, ReadingPlan, merge_lines
from kerbstone.releases.store import StoredPlan, store_lines
from kerbstone.schema import CHILD_TYPES, CRASH, TABLE_TYPES, TableType
from kerbstone.session import create_local_df, run_concurrently
from kerbstone.sources.landing import LandingFolder
from kerbstone.sources.warehouse import Version, Warehouse

log = logging.getLogger(__name__)

FILE_CATALOG = "file_catalog"
MALFORMED_LINES = "malformed_lines"

# Raw tables are partitioned by this lineage column. No normalised CSV header can collide with it.
SOURCE_FILE = "source-file"


@dataclass(frozen=True)
class LoadOptions:
    """Options for reading and merging release files.

    Attributes:
        strict_keys: Raise an error instead of a warning when a release is missing a key column.
        multiline: Allow line breaks in quoted fields.
        whole_rows: Deduplicate crashes and casualties on the full row when they have no key
            columns at all. Units are always deduplicated this way in that case.
    """

    strict_keys: bool = False
    multiline: bool = False
    whole_rows: bool = False

    def plan(self, spark: SparkSession, landing: str) -> ReadingPlan:
        """Resolve which releases to read from a landing folder."""
        source = LandingFolder(spark, landing, self.multiline)
        return ReadingPlan.resolve(
            source, TABLE_TYPES if self.whole_rows else WHOLE_ROW_TYPES
        )


def ingest_releases(
    spark: SparkSession, landing: str, warehouse: str, **options: bool
) -> DataFrame:
    """Overwrite the raw tables with the landing folder's releases and return the load audit.

    See `LoadOptions` for the supported options.
    """
    load_options = LoadOptions(**options)
    plan = load_options.plan(spark, landing)
    return load_releases(plan, Warehouse(spark, warehouse), load_options.strict_keys)


def ingest_from_portal(
    pages: DataFrame,
    downloads: DataFrame,
    landing: str,
    warehouse: str,
    **options: bool,
) -> DataFrame:
    """Land new portal files, load the whole folder and return the loaded row count per file."""
    spark = pages.sparkSession
    load_options = LoadOptions(**options)
    store = Warehouse(spark, warehouse)
    land_resources(
        pages, downloads, LandingFolder(spark, landing).files, landing, store
    )

    plan = load_options.plan(spark, landing)
    tables = [
        r.table_name
        for r in load_releases(plan, store, load_options.strict_keys).collect()
    ]
    lineage_dfs = [store.read(name).select(SOURCE_FILE) for name in tables]
    counts = (
        dict(union_all(lineage_dfs).groupBy(SOURCE_FILE).count().collect())
        if tables
        else {}
    )
    return create_local_df(
        spark,
        [
            (r.table_type, r.file_path, r.span, counts.get(r.file_path, 0))
            for r in plan.releases
        ],
        "table_type string, file_path string, span string, rows_loaded long",
    )


def load_releases(
    plan: ReadingPlan,
    warehouse: Warehouse,
    strict_keys: bool = False,
    on_loaded: Callable[[str], None] = partial(log.info, "Replaced %s"),
) -> DataFrame:
    """Overwrite each raw table that has releases in the plan and return one audit row per table.

    Other tables are unchanged. Each table is replaced atomically before `on_loaded` is called with
    its name, so an interrupted load can be completed by rerunning it. Crashes are replaced first,
    and the new crash table is used to filter casualties and units. With `strict_keys`, a release
    that is missing a key column raises an error instead of a warning.
    """
    _validate_plan(plan, strict_keys)
    store_catalog(plan, warehouse)
    stored_plan = StoredPlan(
        plan.source, plan.releases, plan.whole_row_types, warehouse=warehouse
    )
    results = _replace_tables(plan, stored_plan, [CRASH], on_loaded)
    if "report_id" in plan.of(CRASH).columns():
        # Spark underestimates a column selected from a wide table, causing an oversized broadcast.
        id_subset = results[0].version.subset(["report_id"], results[0].version.folders)
        stored_plan = replace(stored_plan, stored_crash_ids=warehouse.scan(id_subset))
    results += _replace_tables(plan, stored_plan, CHILD_TYPES, on_loaded)
    store_malformed(stored_plan)

    row_counts = warehouse.row_counts([result.table for result in results])
    audit_rows = [
        (
            result.table,
            result.files,
            result.columns,
            result.lines,
            count,
            result.lines - count,
        )
        for result, count in zip(results, row_counts.values(), strict=True)
    ]
    return create_local_df(
        plan.spark,
        audit_rows,
        """table_name string, files_used long, column_count long, rows_before long,
        rows_after long, duplicates_removed long""",
    )


def to_raw_rows(merged_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project merged lines onto the raw table schema."""
    return merged_df.selectExpr(
        *cell_select_exprs(columns), f"file_path AS `{SOURCE_FILE}`"
    )


def store_catalog(plan: ReadingPlan, warehouse: Warehouse) -> None:
    """Write the file catalog, recording which files are used and why the others are skipped."""
    warehouse.replace(
        FILE_CATALOG, build_release_catalog(plan.source.files, plan.frame())
    )
    for status, count in (
        warehouse.read(FILE_CATALOG).groupBy("status").count().collect()
    ):
        level = logging.WARNING if status == "unparseable" else logging.INFO
        log.log(level, "%d files are %s; see %s", count, status, FILE_CATALOG)


def store_malformed(plan: StoredPlan) -> None:
    """Write the malformed lines from the selected files to the warehouse."""
    dfs = (plan.malformed(t).select("file_path", "line_text") for t in TABLE_TYPES)
    plan.warehouse.replace(MALFORMED_LINES, union_all(dfs))
    if count := plan.warehouse.read(MALFORMED_LINES).count():
        log.warning("%d lines are malformed; see %s", count, MALFORMED_LINES)


def _validate_plan(plan: ReadingPlan, strict_keys: bool) -> None:
    for table_type in TABLE_TYPES:
        releases = plan.of(table_type).releases
        if not releases:
            log.warning(
                "No usable %s files; %s stays as it is",
                table_type.name,
                table_type.raw_table,
            )
        for release in releases:
            log.info("Taking %s from %s", release.span, release.file_path)
            if missing_keys := [
                name for name in table_type.key if name not in release.names
            ]:
                message = f"{release.file_path} lacks the key columns {', '.join(missing_keys)}"
                if strict_keys:
                    raise ValueError(message)
                log.warning("%s, so different rows may be merged", message)


class _LoadResult(NamedTuple):
    """A written table version with its input file, column and line counts."""

    table: str
    version: Version
    files: int
    columns: int
    lines: int


def _replace_tables(
    plan: ReadingPlan,
    stored_plan: StoredPlan,
    table_types: Sequence[TableType],
    on_loaded: Callable[[str], None],
) -> list[_LoadResult]:
    """Concurrently parse and merge the table types that have releases, then publish them."""

    def parse_and_write(table_type: TableType) -> _LoadResult:
        store_lines(plan.of(table_type), stored_plan.warehouse, afresh=True)
        return _write_raw_table(stored_plan, table_type)

    tasks = [partial(parse_and_write, t) for t in table_types if plan.of(t).releases]
    results = run_concurrently(plan.spark, tasks)
    for result in results:
        stored_plan.warehouse.publish(result.table, result.version)
        on_loaded(result.table)
    return results


def _write_raw_table(plan: StoredPlan, table_type: TableType) -> _LoadResult:
    file_count = len(plan.of(table_type).releases)
    columns = plan.of(table_type).columns()
    metrics = Observation()
    df = merge_lines(plan, table_type, columns).observe(
        metrics, F.expr("sum(copies) AS lines")
    )
    written = plan.warehouse.write(
        table_type.raw_table, to_raw_rows(df, columns), SOURCE_FILE
    )
    line_count = metrics.get["lines"] if written.folders else 0
    version = written._replace(inputs=plan.inputs(table_type))
    return _LoadResult(
        table_type.raw_table, version, file_count, len(columns), line_count
    )
