"""Streaming ingestion jobs that land, merge and stage incoming data."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kerbstone.models.staging import FIELDS, stage, staged_column
from kerbstone.operators.joins import lookup, salted_lookup
from kerbstone.operators.rows import dedup_first, union_all, union_labelled
from kerbstone.quality.screening import REASON_COLUMN, first_reason
from kerbstone.releases.lines import name_array, cell_select_exprs
from kerbstone.releases.merge import (
    PRECEDENCE_COLUMNS,
    ReadingPlan,
    read_candidate_lines,
    drop_orphan_lines,
    merge_lines,
    owns_year,
)
from kerbstone.schema import CRASH, UNITS, TableType
from kerbstone.session import materialize
from kerbstone.sources.archives import land_files, list_contents, staging_folder
from kerbstone.sources.landing import ReleaseTables
from kerbstone.sources.warehouse import Warehouse
from kerbstone.streaming.runner import build_idempotent_writer

LANDED_FILES = "live_landed_files"
LANDING_PROBLEMS = "live_landing_problems"
MERGED_CRASHES = "live_merged_crashes"
MALFORMED_LINES = "live_malformed_lines"
MERGED_UNITS = "live_merged_units"
WAITING_UNITS = "live_waiting_units"
MALFORMED_UNIT_LINES = "live_malformed_unit_lines"
STAGED_UNITS = "live_staged_units"
UNIT_QUARANTINE = "live_unit_quarantine"

_ID_AND_YEAR = ("report_id", "year")


def land_downloads(
    downloads: DataFrame, landing: str, warehouse: Warehouse
) -> DataStreamWriter:
    """Land the latest copy of each downloaded or extracted file and update the file registry.

    The latest copy is the one with the highest download id, regardless of arrival order.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with staging_folder(warehouse.spark) as staging:
            contents = materialize(list_contents(batch, staging))
            registry_updates = materialize(
                _build_file_registry_updates(contents, warehouse)
            )
            latest_keys = registry_updates.selectExpr(
                "file_path AS member_path", "download_id"
            )
            latest_files = contents.join(latest_keys, latest_keys.columns, "left_semi")
            corrupt = contents.where("corrupt").selectExpr(
                "download_id", "'corrupt' AS problem"
            )
            errors = union_all([land_files(latest_files, staging, landing), corrupt])
            warehouse.append(LANDING_PROBLEMS, errors, batch_id)
        warehouse.upsert(LANDED_FILES, registry_updates, batch_id, key=["file_path"])

    return build_idempotent_writer(
        downloads.drop("fetched_at"), warehouse, LANDED_FILES, process_batch
    )


def _build_file_registry_updates(
    contents: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Return the updated registry row for each file path in a batch."""
    file_versions = contents.where("NOT corrupt").selectExpr(
        "member_path AS file_path",
        "download_id",
        "size_bytes",
        "sha256",
        "1L AS deliveries",
    )
    if warehouse.exists(LANDED_FILES):
        existing = warehouse.read(LANDED_FILES).join(
            file_versions, "file_path", "left_semi"
        )
        file_versions = union_all([file_versions, existing])
    return (
        file_versions.groupBy("file_path")
        .agg(
            F.expr("max(struct(download_id, size_bytes, sha256)) AS newest"),
            F.expr("sum(deliveries) AS deliveries"),
        )
        .select("file_path", "newest.*", "deliveries")
    )


def merge_crashes(
    lines: DataFrame, files: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert crash lines from a fixed set of files into the merged crash table.

    Key conflicts are resolved by source file and line position, not by arrival time.
    """
    plan = ReadingPlan.resolve(ReleaseTables(files, lines)).of(CRASH)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_plan = replace(plan, source=ReleaseTables(files, batch))
        warehouse.append(MALFORMED_LINES, batch_plan.malformed(CRASH), batch_id)
        merged = merge_lines(batch_plan, CRASH, CRASH.columns)
        updates = merged.selectExpr(
            *cell_select_exprs(CRASH.columns), "file_path", *PRECEDENCE_COLUMNS
        )
        warehouse.upsert(
            MERGED_CRASHES, updates, batch_id, CRASH.key, PRECEDENCE_COLUMNS
        )

    return build_idempotent_writer(
        plan.lines(), warehouse, MERGED_CRASHES, process_batch
    )


def merge_units(
    lines: DataFrame, files: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert unit lines from a fixed set of files once their parent crash has arrived.

    The streaming state holds a crash line count and a unit line count per report. Units that
    arrive before their crash are buffered in a table, which is read only when a batch contains
    the first crash line of a report with buffered units.
    """
    plan = ReadingPlan.resolve(ReleaseTables(files, lines))
    key = [f"key_{name}" for name in plan.key(UNITS)]
    columns = list(
        dict.fromkeys([*_ID_AND_YEAR, *UNITS.columns, *plan.whole_row(UNITS)])
    )
    # Each stream branch rescans the batch. One emits the lines and the other updates the state.
    branches = {"lines": _parse_incoming_lines(plan, columns)}
    if plan.of(CRASH).releases:
        counts = (
            F.expr(f"count_if(kind = '{kind}') AS {kind}_lines")
            for kind in ("crash", "unit")
        )
        branches["reports"] = (
            _parse_incoming_lines(plan, _ID_AND_YEAR).groupBy("report_id").agg(*counts)
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        batch_plan = _ParsedReadPlan(
            plan.source, plan.releases, parsed=batch, names=columns
        )
        warehouse.append(MALFORMED_UNIT_LINES, batch_plan.malformed(UNITS), batch_id)
        candidates = read_candidate_lines(batch_plan, UNITS, UNITS.columns)
        if "reports" in branches:
            candidates = _buffer_orphan_units(candidates, batch, warehouse, batch_id)
        updates = dedup_first(
            candidates, plan.key(UNITS), PRECEDENCE_COLUMNS
        ).selectExpr(
            *(
                f"{name} AS {alias}"
                for name, alias in zip(plan.key(UNITS), key, strict=True)
            ),
            *(*PRECEDENCE_COLUMNS, "file_path", *cell_select_exprs(UNITS.columns)),
        )
        warehouse.upsert(MERGED_UNITS, updates, batch_id, key, PRECEDENCE_COLUMNS)

    changes = union_labelled(branches, "branch")
    return build_idempotent_writer(
        changes, warehouse, MERGED_UNITS, process_batch, "update"
    )


def _parse_incoming_lines(plan: ReadingPlan, columns: Sequence[str]) -> DataFrame:
    """Parse lines of `kind` 'unit', 'malformed' (unit files only) and 'crash' (owned years only).

    Unit lines are parsed into `columns`, which must start with the report id and the year.
    Only those two columns are parsed from crash lines.
    """
    combined_plan = replace(
        plan, releases=plan.of(CRASH).releases + plan.of(UNITS).releases
    )
    is_unit = F.col("table_type") == UNITS.name
    status = F.col("status")
    kind = (
        F.when(is_unit & (status == "ok"), "unit")
        .when(is_unit & (status == "malformed"), "malformed")
        .when((status == "ok") & owns_year(F.expr("cells[1]")), "crash")
    )
    return (
        combined_plan.parse(
            F.when(is_unit, name_array(columns)).otherwise(name_array(_ID_AND_YEAR))
        )
        .withColumn("kind", kind)
        .where("kind IS NOT NULL")
        .selectExpr(
            *("kind", "table_type", "status", "file_path", *PRECEDENCE_COLUMNS),
            "cells[0] AS report_id",
            "if(kind = 'unit', cells, NULL) AS cells",
            "if(kind = 'malformed', line_text, NULL) AS line_text",
        )
    )


@dataclass(frozen=True, kw_only=True)
class _ParsedReadPlan(ReadingPlan):
    """A read plan over already `parsed` lines, where `names` gives each cell's column name."""

    parsed: DataFrame
    names: Sequence[str]

    def cells(self, table_type: TableType, names: Sequence[str]) -> DataFrame:
        cell_exprs = ", ".join(f"cells[{self.names.index(name)}]" for name in names)
        table_lines = self.parsed.where(F.col("table_type") == table_type.name)
        return table_lines.withColumn("cells", F.expr(f"array({cell_exprs})"))


def _buffer_orphan_units(
    units: DataFrame, batch: DataFrame, warehouse: Warehouse, batch_id: int
) -> DataFrame:
    """Buffer units with no parent crash. Return the rest, plus newly matched buffered units."""
    reports = materialize(
        batch.groupBy("report_id").agg(
            F.expr("max(crash_lines) > 0 AS has_crash"),
            F.expr("max(crash_lines) > count_if(kind = 'crash') AS had_crash"),
            F.expr("max(unit_lines) > count_if(kind = 'unit') AS had_units"),
        )
    )
    parents = reports.where("has_crash")
    warehouse.append(
        WAITING_UNITS, lookup(units, parents, ["report_id"], "left_anti"), batch_id
    )
    matched = drop_orphan_lines(units, parents)
    late_parents = parents.where("had_units AND NOT had_crash")
    if late_parents.isEmpty():
        return matched
    return union_all(
        [matched, drop_orphan_lines(warehouse.read(WAITING_UNITS), late_parents)]
    )


def stage_units(
    raw_units: DataFrame, raw_crash: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Stage and append valid units with their crash year, and quarantine invalid ones unchanged.

    `raw_crash` is a static table, aggregated to one year per report when the job starts.
    """
    crash_years = materialize(
        stage(raw_crash, CRASH)
        .groupBy("report_id")
        .agg(F.max("crash_year").alias("crash_year"), F.lit(True).alias("has_crash"))
    )
    reason = first_reason(
        null_id=F.col("report_id").isNull(),
        bad_unit_number=staged_column(UNITS, "unit_number").isNull(),
        orphan=F.col("has_crash").isNull(),
    )
    staged = [staged_column(UNITS, name) for name in FIELDS[UNITS]]
    route = F.when(F.col(REASON_COLUMN).isNull(), STAGED_UNITS).otherwise(
        UNIT_QUARANTINE
    )
    rejected = F.when(
        F.col(REASON_COLUMN).isNotNull(), F.struct(*raw_units.columns)
    ).alias("rejected")
    columns = {
        STAGED_UNITS: [*FIELDS[UNITS], "crash_year"],
        UNIT_QUARANTINE: ["rejected", REASON_COLUMN],
    }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        joined = salted_lookup(batch, crash_years, ["report_id"])
        validated = joined.withColumn(REASON_COLUMN, reason).select(
            *staged, "crash_year", rejected, REASON_COLUMN
        )
        written = warehouse.write_routed(validated, route, columns)
        quarantined = warehouse.scan(written[UNIT_QUARANTINE]).select(
            "rejected.*", REASON_COLUMN
        )
        warehouse.append(UNIT_QUARANTINE, quarantined, batch_id)
        warehouse.extend(STAGED_UNITS, written[STAGED_UNITS], batch_id)

    return build_idempotent_writer(raw_units, warehouse, STAGED_UNITS, process_batch)
