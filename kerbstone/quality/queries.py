"""Data-quality reports on the raw tables in a data folder and the models built from them."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from kerbstone.models.marts import MARTS, build_marts
from kerbstone.models.staging import read_staged, stage_all
from kerbstone.operators.rows import union_labelled
from kerbstone.quality import checks
from kerbstone.quality.profile import profile_columns
from kerbstone.quality.suite import (
    ACCEPTED_VALUES,
    UNIQUE_KEYS,
    REQUIRED_COLUMNS,
    run_checks,
)
from kerbstone.schema import CASUALTY, CHILD_TYPES, CRASH, TABLE_TYPES, UNITS
from kerbstone.sources.tables import read_raw_tables, read_table


def _load_tables(
    spark: SparkSession, data_dir: str, mart_names: Collection[str] = ()
) -> dict[str, DataFrame]:
    raw_tables = read_raw_tables(spark, data_dir)
    staged_tables = stage_all(raw_tables)
    return raw_tables | staged_tables | build_marts(staged_tables, mart_names)


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 45 checks and return a pass, warn or fail status for each."""
    return run_checks(spark, _load_tables(spark, data_dir, MARTS)).to_frame(spark)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required column of the staging views and marts."""
    tables = _load_tables(spark, data_dir, MARTS)
    counts = {
        name: checks.count_nulls(tables[name], columns)
        for name, columns in REQUIRED_COLUMNS.items()
    }
    return union_labelled(counts, "table_name")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values outside the accepted lists, with counts."""
    tables = _load_tables(spark, data_dir, MARTS.keys() & ACCEPTED_VALUES.keys())
    violations = {
        name: checks.find_unaccepted_values(tables[name], accepted)
        for name, accepted in ACCEPTED_VALUES.items()
    }
    return union_labelled(violations, "table_name")


def check_unique_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate report ids in the crash table."""
    return checks.repeated_keys(
        read_staged(spark, data_dir, CRASH), UNIQUE_KEYS["stg_crash"]
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys in the unit and casualty tables."""
    children = {t.staged_table: read_staged(spark, data_dir, t) for t in CHILD_TYPES}
    duplicates = {
        name: checks.repeated_keys(df, UNIQUE_KEYS[name])
        for name, df in children.items()
    }
    return union_labelled(duplicates, "table_name")


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report ids referenced by units or casualties but missing from the crash table."""
    children = {t.staged_table: read_staged(spark, data_dir, t) for t in CHILD_TYPES}
    return checks.find_orphan_keys(
        children, read_staged(spark, data_dir, CRASH), "report_id"
    )


def check_casualty_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unit keys referenced by casualties but missing from the unit table."""
    children = {CASUALTY.staged_table: read_staged(spark, data_dir, CASUALTY)}
    units_df = read_staged(spark, data_dir, UNITS)
    return checks.find_orphan_keys(
        children, units_df, *UNIQUE_KEYS[UNITS.staged_table]
    ).drop("table_name")


def check_month_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed month and crash count for each month spelling."""
    return checks.profile_month_spellings(read_table(spark, data_dir, "raw_crash"))


def check_counts_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each staging view has the same row count as its raw table."""
    tables = _load_tables(spark, data_dir)
    counts = {
        table_type.staged_table: checks.reconcile_row_counts(
            tables[table_type.staged_table], tables[table_type.raw_table]
        )
        for table_type in TABLE_TYPES
    }
    return union_labelled(counts, "table_name")


def check_units_per_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the units-per-crash ratio is within the expected range."""
    crash_df = read_staged(spark, data_dir, CRASH)
    return checks.units_per_crash(read_staged(spark, data_dir, UNITS), crash_df)


def check_single_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fingerprints of crashes loaded from more than one release."""
    return checks.find_multi_release_fingerprints(
        read_table(spark, data_dir, "raw_crash")
    )


def check_strict_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw values in strict numeric columns that cannot be parsed."""
    return checks.unreadable_cells(read_raw_tables(spark, data_dir))


def check_crash_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crashes whose reported totals do not match their unit and casualty rows."""
    tables = _load_tables(spark, data_dir)
    return checks.find_total_mismatches(
        tables["stg_crash"], tables["stg_units"], tables["stg_casualty"]
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null, distinct and numeric counts, max length and mode of every raw column."""
    raw_tables = read_raw_tables(spark, data_dir)
    profiles = {
        name: profile_columns(df, df.columns) for name, df in raw_tables.items()
    }
    return union_labelled(profiles, "table_name")
