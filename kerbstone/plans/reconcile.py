"""Reconcile the stored marts with raw rows, each counted once, counted repeatedly or dropped."""

import logging
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.measures import sums_or_zero
from kerbstone.models.marts import MARTS
from kerbstone.models.staging import staged_column
from kerbstone.operators.rows import union_all, union_labelled
from kerbstone.plans.build import read_raw
from kerbstone.schema import CASUALTY, CRASH, TABLE_TYPES, UNITS, TableType
from kerbstone.session import create_local_df, run_concurrently
from kerbstone.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class _AuditRule(NamedTuple):
    """A mart's source table, required columns and SQL expression for a complete row's fan-out."""

    source: TableType
    required: tuple[str, ...]
    times: str = "1"


# Deliberately defined separately from the mart code so that the audit is an independent check.
_AUDIT_RULES = {
    "mart_crash_severity_trends": _AuditRule(CRASH, ("crash_year", "csef_severity")),
    "mart_high_risk_locations": _AuditRule(CRASH, ("suburb", "lga_name")),
    "mart_conditions_analysis": _AuditRule(
        CRASH, ("weather_condition", "road_surface")
    ),
    "mart_casualty_demographics": _AuditRule(
        CASUALTY, ("sex", "casualty_type"), "greatest(raw_crash, 1)"
    ),
    "mart_vehicle_analysis": _AuditRule(UNITS, ("unit_type",), "dated_crashes"),
}
_AUDIT_SCHEMA = """mart string, source_rows long, null_id_rows long, missing_value_rows long,
    no_crash_rows long, counted_rows long, extra_counts long, volume long, balanced boolean"""


class MartAudit(NamedTuple):
    """Audit results: one row per mart, and whether all marts reconcile."""

    rows: DataFrame
    balanced: bool


def audit_marts(spark: SparkSession, warehouse: str) -> MartAudit:
    """Compare each mart's volume with the count expected from the raw tables. Nothing is written.

    Dropped rows are attributed to the first reason that applies: null id, missing required value,
    or no matching crash with a year. A mart that has not been written has a volume of 0.
    """
    store = Warehouse(spark, warehouse)
    raw_tables = read_raw(store, fill_missing=True)
    outcomes, volumes = run_concurrently(
        spark,
        [_count_row_outcomes(raw_tables).first, partial(_collect_mart_volumes, store)],
    )
    rows = []
    for name in _AUDIT_RULES:
        *_, counted, extra = outcomes[name]
        volume = volumes.get(name, 0)
        rows.append((name, *outcomes[name], volume, volume == counted + extra))
        if volume != counted + extra:
            log.warning(
                "%s counts %d rows, but should count %d", name, volume, counted + extra
            )
    return MartAudit(
        create_local_df(spark, rows, _AUDIT_SCHEMA), all(row[-1] for row in rows)
    )


def _count_row_outcomes(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row with each mart's six counts, using one scan per table and one shuffle."""

    def flag_rows(table_type: TableType) -> DataFrame:
        required = {
            name: rule.required
            for name, rule in _AUDIT_RULES.items()
            if rule.source is table_type
        }
        required |= {"dated_crashes": ("crash_year",)} if table_type is CRASH else {}
        is_complete = {
            name: F.least(
                F.lit(True),
                *(staged_column(table_type, c).isNotNull() for c in columns),
            )
            for name, columns in required.items()
        }
        flags = (flag.cast("int").alias(name) for name, flag in is_complete.items())
        return raw_tables[table_type.raw_table].select(
            "report_id", F.lit(1).alias(table_type.raw_table), *flags
        )

    def build_counts_expr(name: str, rule: _AuditRule) -> str:
        source_rows = rule.source.raw_table
        complete_rows = f"if(report_id IS NULL, 0, {name})"
        count_exprs = [
            source_rows,
            f"if(report_id IS NULL, {source_rows}, 0)",
            f"if(report_id IS NULL, 0, {source_rows} - {name})",
            f"if({rule.times} = 0, {complete_rows}, 0)",
            f"if({rule.times} > 0, {complete_rows}, 0)",
            f"greatest({rule.times} - 1, 0) * {complete_rows}",
        ]
        return f"array({', '.join(f'zeroifnull(sum({expr}))' for expr in count_exprs)}) AS {name}"

    flagged_df = union_all(map(flag_rows, TABLE_TYPES))
    report_counts_df = flagged_df.groupBy("report_id").agg(
        *sums_or_zero(*flagged_df.columns[1:])
    )
    return report_counts_df.selectExpr(
        *(build_counts_expr(*item) for item in _AUDIT_RULES.items())
    )


def _collect_mart_volumes(warehouse: Warehouse) -> dict[str, int]:
    volume_dfs = {
        name: warehouse.read(name).selectExpr(
            f"zeroifnull(sum({mart.volume})) AS volume"
        )
        for name, mart in MARTS.items()
        if warehouse.exists(name)
    }
    return dict(union_labelled(volume_dfs, "mart").collect()) if volume_dfs else {}
