"""Road-safety queries over the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.analysis import (
    duplicates,
    locations,
    road_users,
    sketches,
    spatial,
    trends,
)
from kerbstone.models.queries import (
    mart_conditions_analysis,
    mart_crash_severity_trends,
    mart_high_risk_locations,
)
from kerbstone.models.staging import read_staged
from kerbstone.schema import CASUALTY, CRASH, UNITS
from kerbstone.sources.tables import read_table
from kerbstone.sources.warehouse import Warehouse


def _read_units_and_crashes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_staged(spark, data_dir, UNITS), read_staged(spark, data_dir, CRASH)


def severity_rolling_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return severity trends with year-on-year change and three-year rolling metrics."""
    return trends.severity_rolling_trends(mart_crash_severity_trends(spark, data_dir))


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crashes, fatalities and drink-driving crashes by weekday and hour."""
    return trends.hour_of_week_profile(read_staged(spark, data_dir, CRASH))


def conditions_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate crash outcomes over every subset of the five condition dimensions."""
    return trends.conditions_cube(mart_conditions_analysis(spark, data_dir))


def severe_condition_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find combinations of circumstances in at least 2% of severe crashes, with their lift."""
    return trends.severe_condition_patterns(read_staged(spark, data_dir, CRASH))


def location_top_crash_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's most common crash type and its crash-count rank within its council."""
    return locations.location_top_crash_type(read_staged(spark, data_dir, CRASH))


def black_spot_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find road sites with three or more injury crashes within five calendar years."""
    return locations.black_spot_sites(read_staged(spark, data_dir, CRASH))


def location_risk_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each location's share of severe crashes, adjusted for small sample sizes."""
    return locations.location_risk_estimates(mart_high_risk_locations(spark, data_dir))


def restraint_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate casualty outcomes by unit type and seat belt or helmet use."""
    casualty = read_staged(spark, data_dir, CASUALTY)
    return road_users.restraint_outcomes(casualty, read_staged(spark, data_dir, UNITS))


def vehicle_age_at_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise vehicle age at the time of the crash, by year and unit type."""
    return road_users.vehicle_age_at_crash(*_read_units_and_crashes(spark, data_dir))


def unit_type_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and fatal crashes for each pair of co-occurring unit types."""
    return road_users.unit_type_pairs(*_read_units_and_crashes(spark, data_dir))


def responsible_driver_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute driver responsibility ratios in two-unit crashes, by age band and sex."""
    return road_users.responsible_driver_rates(
        *_read_units_and_crashes(spark, data_dir)
    )


def secondary_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crashes within one hour and 500 metres of an earlier crash."""
    return spatial.secondary_crashes(read_staged(spark, data_dir, CRASH))


def hotspot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent 100-metre grid cells with high crash density into zones."""
    return spatial.hotspot_zones(read_staged(spark, data_dir, CRASH))


def injury_crash_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 12 k-means centroids of injury crashes, for siting response crews."""
    return spatial.injury_crash_centres(read_staged(spark, data_dir, CRASH))


def duplicate_crash_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster report ids that refer to the same crash across releases."""
    return duplicates.duplicate_crash_clusters(read_table(spark, data_dir, "raw_crash"))


def approx_distinct_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct crash site counts from stored, mergeable HyperLogLog sketches."""
    crash = read_staged(spark, data_dir, CRASH)
    site_sketches = sketches.merge_site_sketches(crash, Warehouse.scratch(spark))
    return sketches.approx_distinct_sites(site_sketches)


def approx_driver_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate driver age quantiles by unit type and sex."""
    return sketches.approx_driver_age_quantiles(read_staged(spark, data_dir, UNITS))


def approx_busiest_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find road sites that account for at least 0.1% of all crashes."""
    return sketches.approx_busiest_sites(read_staged(spark, data_dir, CRASH))
