"""Validate raw rows and assign a quarantine reason to those that would fail the checks.

Cross-row violations are computed on the key columns alone, so full rows are joined only once.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.models.staging import staged_column
from kerbstone.operators.joins import salted_lookup
from kerbstone.quality.checks import find_multi_release_fingerprints
from kerbstone.quality.suite import (
    ACCEPTED_VALUES,
    UNIQUE_KEYS,
    REQUIRED_COLUMNS,
    Check,
)
from kerbstone.schema import CRASH, FINGERPRINT_COLUMNS, TableType
from kerbstone.session import materialize

REASON_COLUMN = "quarantine_reason"


def first_reason(**conditions: Column) -> Column:
    """Return the name of the first condition that is true, or null if none is."""
    return F.coalesce(
        *(F.when(condition, reason) for reason, condition in conditions.items())
    )


def _column_failure_conditions(table_type: TableType) -> dict[str, Column]:
    """Express the suite's blocking column checks as failure conditions on raw rows."""
    table = table_type.staged_table
    null_checks = [
        staged_column(table_type, name).isNull()
        for name in REQUIRED_COLUMNS[table]
        if Check(table, "not_null", name).severity == "error"
    ]
    value_checks = [
        ~staged_column(table_type, name).isin(*values)
        for name, values in ACCEPTED_VALUES.get(table, {}).items()
    ]
    return {
        "missing_value": reduce(or_, null_checks),
        "bad_value": reduce(or_, value_checks, F.lit(False)),
    }


def screen_crashes(raw_crash: DataFrame) -> DataFrame:
    """Add a quarantine reason column to raw crashes. All rows with a duplicate id are rejected."""
    fingerprints_df = raw_crash.select("report_id", *FINGERPRINT_COLUMNS)
    violations_df = (
        salted_lookup(
            fingerprints_df,
            find_multi_release_fingerprints(raw_crash),
            FINGERPRINT_COLUMNS,
        )
        .groupBy("report_id")
        .agg(
            F.expr("count(*) > 1 AS is_repeated"),
            F.expr("count(release_count) > 0 AS conflicts"),
        )
        .where("is_repeated OR conflicts")
    )
    reason = first_reason(
        null_id=F.col("report_id").isNull(),
        repeated_key=F.col("is_repeated"),
        multi_release=F.col("conflicts"),
        **_column_failure_conditions(CRASH),
    )
    joined_df = salted_lookup(raw_crash, materialize(violations_df), ["report_id"])
    return joined_df.select(*raw_crash.columns, reason.alias(REASON_COLUMN))


def screen_children(
    raw_df: DataFrame, table_type: TableType, valid_crash_df: DataFrame
) -> DataFrame:
    """Add a quarantine reason column to raw units or casualties.

    Child rows of a rejected crash are also rejected.
    """
    key_columns = {
        f"staged_{name}": staged_column(table_type, name)
        for name in UNIQUE_KEYS[table_type.staged_table]
    }
    keyed_df = raw_df.withColumns(key_columns)
    parent_keys_df = valid_crash_df.selectExpr(
        "report_id AS staged_report_id", "true AS has_crash"
    )
    violations_df = (
        salted_lookup(
            keyed_df.select(*key_columns), parent_keys_df, ["staged_report_id"]
        )
        .groupBy(*key_columns)
        .agg(
            F.expr("count(*) > 1 AS is_repeated"),
            F.expr("count(has_crash) = 0 AS is_orphan"),
        )
        .where("is_repeated OR is_orphan")
    )
    reason = first_reason(
        null_id=F.col("report_id").isNull(),
        repeated_key=F.col("is_repeated"),
        **_column_failure_conditions(table_type),
        orphan=F.col("is_orphan"),
    )
    joined_df = salted_lookup(keyed_df, materialize(violations_df), list(key_columns))
    return joined_df.select(*raw_df.columns, reason.alias(REASON_COLUMN))
