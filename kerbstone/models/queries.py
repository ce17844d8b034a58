"""Staging, mart and report queries computed directly from the raw tables in a data directory."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbstone.models import context, marts, reports
from kerbstone.models.staging import register_temp_views, read_staged
from kerbstone.operators.rows import drop_null_rows
from kerbstone.schema import CASUALTY, CRASH, UNITS, TableType
from kerbstone.session import run_concurrently


def _create_staging_view(
    spark: SparkSession, data_dir: str, table_type: TableType
) -> DataFrame:
    staged = read_staged(spark, data_dir, table_type)
    register_temp_views({table_type.staged_table: staged})
    return staged


def stg_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crashes with standard column names and types, and register the stg_crash view."""
    return _create_staging_view(spark, data_dir, CRASH)


def stg_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units with standard column names and types, and register the stg_units view."""
    return _create_staging_view(spark, data_dir, UNITS)


def stg_casualty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return casualties with standard column names and types, and register the stg_casualty view."""
    return _create_staging_view(spark, data_dir, CASUALTY)


def casualty_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich casualties with an age band and the crash year, severity and type."""
    crash = read_staged(spark, data_dir, CRASH)
    return context.enrich_casualties(read_staged(spark, data_dir, CASUALTY), crash)


def unit_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich units with a vehicle age band and the crash year, severity, type and substance flags."""
    crash = read_staged(spark, data_dir, CRASH)
    return context.enrich_units(read_staged(spark, data_dir, UNITS), crash)


def mart_crash_severity_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate crash outcomes and substance involvement by year and severity."""
    return marts.mart_crash_severity_trends(read_staged(spark, data_dir, CRASH))


def mart_high_risk_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the crash count, severity breakdown, rates and centroid for each location."""
    return marts.mart_high_risk_locations(read_staged(spark, data_dir, CRASH))


def mart_conditions_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate crash outcomes by weather, road surface, moisture, day/night and speed limit."""
    return marts.mart_conditions_analysis(read_staged(spark, data_dir, CRASH))


def mart_casualty_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate casualties by year, age band, sex, casualty type, injury and crash severity."""
    crash = read_staged(spark, data_dir, CRASH)
    return marts.mart_casualty_demographics(
        read_staged(spark, data_dir, CASUALTY), crash
    )


def mart_vehicle_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units, rollovers and fires by year, vehicle type, vehicle age and severity."""
    crash = read_staged(spark, data_dir, CRASH)
    return marts.mart_vehicle_analysis(read_staged(spark, data_dir, UNITS), crash)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time KPI totals and the available years."""
    return reports.kpi_summary(mart_crash_severity_trends(spark, data_dir))


def severity_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fatalities, serious injuries and minor injuries per year, in long format."""
    return reports.severity_series(mart_crash_severity_trends(spark, data_dir))


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 locations by crash count."""
    return reports.top_locations(mart_high_risk_locations(spark, data_dir))


def top_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 weather conditions by crash count."""
    return reports.top_weather(mart_conditions_analysis(spark, data_dir))


def _build_mart_with_years(
    spark: SparkSession, data_dir: str, build_mart: Callable[..., DataFrame]
) -> list:
    """Return a mart and the available year range, computing the range while the mart is planned."""
    crashes = drop_null_rows(
        read_staged(spark, data_dir, CRASH), *marts.YEAR_SEVERITY_COLUMNS
    )
    tasks = partial(build_mart, spark, data_dir), partial(reports.year_domain, crashes)
    return run_concurrently(spark, tasks)


def casualties_by_age_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count casualties by age band and casualty type across the available years."""
    return reports.casualties_by_age_type(
        *_build_mart_with_years(spark, data_dir, mart_casualty_demographics)
    )


def top_vehicle_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 unit types by crash involvement across the available years."""
    return reports.top_vehicle_types(
        *_build_mart_with_years(spark, data_dir, mart_vehicle_analysis)
    )


def unbelted_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicle occupant casualties per year whose seat belt status is not worn or unknown."""
    casualty, crash = (
        read_staged(spark, data_dir, table_type) for table_type in (CASUALTY, CRASH)
    )
    return reports.count_unbelted_casualties(casualty, crash)
