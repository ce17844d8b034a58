"""Data quality checks that run on every build, and their results."""

import logging
from collections import ChainMap, Counter
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.bands import AGE_BANDS, UNKNOWN
from kerbstone.functions.measures import row_count
from kerbstone.operators.rows import count_rows
from kerbstone.quality import checks
from kerbstone.schema import CHILD_TYPES, SEVERITIES, TABLE_TYPES
from kerbstone.session import create_local_df, run_concurrently

log = logging.getLogger(__name__)

# The columns that must not be null.
REQUIRED_COLUMNS = {
    "stg_crash": (
        "report_id",
        "crash_year",
        "csef_severity",
        "dui_involved",
        "drugs_involved",
        "total_fatalities",
        "total_casualties",
    ),
    "stg_casualty": ("report_id", "casualty_type", "hospitalised", "thrown_out"),
    "stg_units": ("report_id", "unit_type", "rolled_over", "caught_fire"),
    "mart_crash_severity_trends": (
        "crash_year",
        "csef_severity",
        "total_crashes",
        "total_fatalities",
    ),
    "mart_high_risk_locations": ("suburb", "lga_name", "total_crashes"),
    "mart_conditions_analysis": ("weather_condition", "road_surface", "total_crashes"),
    "mart_casualty_demographics": ("crash_year", "age_group", "total_casualties"),
    "mart_vehicle_analysis": ("crash_year", "unit_type", "total_units_involved"),
}

# The allowed values of categorical columns.
ACCEPTED_VALUES = {
    "stg_crash": {"csef_severity": SEVERITIES, "day_or_night": ("Daylight", "Night")},
    "stg_casualty": {"casualty_type": ("Driver", "Passenger", "Pedestrian", "Rider")},
    "mart_casualty_demographics": {"age_group": (*AGE_BANDS, UNKNOWN)},
}

# The columns that uniquely identify a row in each staging table.
UNIQUE_KEYS = {
    "stg_crash": ("report_id",),
    "stg_casualty": ("report_id", "unit_number", "casualty_number"),
    "stg_units": ("report_id", "unit_number"),
}

# The published data always has a few units without a type.
WARN_ONLY_CHECKS = frozenset({"stg_units.not_null.unit_type"})


class Check(NamedTuple):
    """A data quality rule applied to a table or one of its columns."""

    table: str
    rule: str
    column: str | None = None

    @property
    def name(self) -> str:
        return ".".join(part for part in self if part)

    @property
    def severity(self) -> str:
        return "warn" if self.name in WARN_ONLY_CHECKS else "error"


def _key_check(table: str) -> Check:
    key = UNIQUE_KEYS[table]
    return Check(table, "unique", *key) if len(key) == 1 else Check(table, "unique_key")


_UNITS_PER_CRASH_CHECK = Check("stg_units", "units_per_crash")
_SINGLE_RELEASE_CHECK = Check("raw_crash", "single_release")

CHECKS = (
    *(
        Check(table, "not_null", name)
        for table in REQUIRED_COLUMNS
        for name in REQUIRED_COLUMNS[table]
    ),
    *(
        Check(table, "accepted_values", name)
        for table in ACCEPTED_VALUES
        for name in ACCEPTED_VALUES[table]
    ),
    *map(_key_check, UNIQUE_KEYS),
    *(Check(kind.staged_table, "relationships", "report_id") for kind in CHILD_TYPES),
    *(Check(kind.staged_table, "count_reconciles") for kind in TABLE_TYPES),
    _UNITS_PER_CRASH_CHECK,
    _SINGLE_RELEASE_CHECK,
)


@dataclass(frozen=True)
class CheckReport:
    """Failure counts for the checks that ran, and row counts for the checked tables."""

    failures: dict[Check, int]
    row_counts: dict[str, int]

    def __or__(self, other: "CheckReport") -> "CheckReport":
        return CheckReport(
            self.failures | other.failures, self.row_counts | other.row_counts
        )

    def status(self, check: Check) -> str:
        """Return the check's status: 'pass', 'warn', 'fail' or 'skipped'."""
        if check not in self.failures:
            return "skipped"
        if self.failures[check] == 0:
            return "pass"
        return "warn" if check.severity == "warn" else "fail"

    @property
    def failed(self) -> list[Check]:
        """The checks that failed, excluding warnings."""
        return [check for check in self.failures if self.status(check) == "fail"]

    @property
    def passed(self) -> bool:
        """True if no check failed."""
        return not self.failed

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per check that ran."""
        rows = [
            (c.name, c.severity, count, self.status(c))
            for c, count in self.failures.items()
        ]
        return create_local_df(
            spark,
            rows,
            "check_name string, severity string, failures long, status string",
        )


def run_checks(spark: SparkSession, tables: Mapping[str, DataFrame]) -> CheckReport:
    """Run all checks on the given tables without stopping at a failed check.

    `tables` may include any marts, but must include either all six raw and staging tables or none.
    """
    actions = [
        partial(_run_column_checks, name, tables)
        for name in REQUIRED_COLUMNS
        if name in tables
    ]
    has_sources = "stg_crash" in tables
    if has_sources:
        actions += _build_source_check_actions(tables)
    metrics = dict(ChainMap(*run_concurrently(spark, actions)))
    if has_sources:
        metrics |= _evaluate_row_count_checks(metrics)

    report = CheckReport(
        failures={
            check: metrics[check.name] for check in CHECKS if check.table in tables
        },
        row_counts={name: metrics[name] for name in tables},
    )
    log.info("Checks: %s", dict(Counter(map(report.status, report.failures))))
    for check, failures in report.failures.items():
        if failures:
            log.warning("%s: %s (%d)", check.name, report.status(check), failures)
    return report


def _run_column_checks(table: str, tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count a table's rows and column check failures in a single scan."""
    null_counts = [
        F.expr(f"count_if({name} IS NULL) AS `{Check(table, 'not_null', name).name}`")
        for name in REQUIRED_COLUMNS[table]
    ]
    invalid_value_counts = [
        F.count_distinct(F.when(~F.col(name).isin(*accepted), F.col(name))).alias(
            Check(table, "accepted_values", name).name
        )
        for name, accepted in ACCEPTED_VALUES.get(table, {}).items()
    ]
    return (
        tables[table]
        .agg(row_count(table), *null_counts, *invalid_value_counts)
        .first()
        .asDict()
    )


def _build_source_check_actions(
    tables: Mapping[str, DataFrame],
) -> Collection[Callable[[], dict]]:
    def run_key_checks() -> dict[str, int]:
        violations = checks.count_key_violations(
            tables, UNIQUE_KEYS, "stg_crash"
        ).first()
        fk_checks = (
            Check(kind.staged_table, "relationships", "report_id")
            for kind in CHILD_TYPES
        )
        duplicates = {
            _key_check(table).name: violations[table].repeated_keys
            for table in UNIQUE_KEYS
        }
        return duplicates | {
            check.name: violations[check.table].orphan_rows for check in fk_checks
        }

    def run_single_release_check() -> dict[str, int]:
        conflicts = checks.find_multi_release_fingerprints(tables["raw_crash"])
        return {_SINGLE_RELEASE_CHECK.name: conflicts.count()}

    raw_tables = {kind.raw_table: tables[kind.raw_table] for kind in TABLE_TYPES}
    return [run_key_checks, run_single_release_check, partial(count_rows, raw_tables)]


def _evaluate_row_count_checks(row_counts: Mapping[str, int]) -> dict[str, int]:
    min_ratio, max_ratio = checks.UNITS_PER_CRASH_RANGE
    crash_count = row_counts["stg_crash"]
    in_range = (
        crash_count == 0
        or min_ratio <= row_counts["stg_units"] / crash_count <= max_ratio
    )
    failures = {_UNITS_PER_CRASH_CHECK.name: int(not in_range)}
    for kind in TABLE_TYPES:
        counts_differ = row_counts[kind.staged_table] != row_counts[kind.raw_table]
        failures[Check(kind.staged_table, "count_reconciles").name] = int(counts_differ)
    return failures
