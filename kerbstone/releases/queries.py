"""Queries that resolve, merge and audit the releases in a data folder's landing archive."""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.releases import audit, catalog, history, lines
from kerbstone.releases.merge import merge_releases
from kerbstone.schema import CASUALTY, CRASH, UNITS
from kerbstone.sources.landing import read_releases
from kerbstone.sources.tables import read_table


def release_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each landed file as used, superseded, unparseable or ignored."""
    return catalog.build_release_catalog(read_table(spark, data_dir, "release_files"))


def year_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest release for each table type and year."""
    return catalog.resolve_year_owners(read_table(spark, data_dir, "release_files"))


def release_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files to load, their load order and the years to read from each."""
    return catalog.release_plan(read_table(spark, data_dir, "release_files"))


def superseded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the releases that a load skips and the newer releases that supersede them."""
    return audit.find_superseded_files(read_releases(spark, data_dir))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each header field with its normalised column name and whether that name is usable."""
    return lines.normalize_headers(read_table(spark, data_dir, "release_files"))


def read_release_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each landed line into cells, or flag it as empty or malformed."""
    source = read_releases(spark, data_dir)
    return lines.read_release_csv(source.files, source.lines)


def union_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all casualty releases by column name, allowing for schema differences."""
    return history.union_releases(read_releases(spark, data_dir))


def merge_crash_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per crash report, reading each year from the release that owns it."""
    return merge_releases(read_releases(spark, data_dir), CRASH)


def merge_unit_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per unit in the merged crashes."""
    return merge_releases(read_releases(spark, data_dir), UNITS)


def merge_casualty_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per casualty in the merged crashes."""
    return merge_releases(read_releases(spark, data_dir), CASUALTY)


def release_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's loaded lines, and its dropped lines by reason."""
    return audit.audit_release_lines(read_releases(spark, data_dir))


def dedup_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's rows before and after deduplicating it on its available key columns."""
    return audit.audit_dedup_fallback(read_releases(spark, data_dir))


def release_overlap_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much a naive union of the releases inflates each table's row count."""
    return audit.measure_overlap_inflation(read_releases(spark, data_dir))


def release_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each release's present, missing and extra columns, with their non-null counts."""
    return audit.detect_schema_drift(read_releases(spark, data_dir))


def release_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crashes that a release added, removed or changed relative to the one it superseded."""
    return history.find_release_revisions(read_releases(spark, data_dir))


def crash_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crash's classification history across all releases."""
    return history.crash_version_history(read_releases(spark, data_dir))
