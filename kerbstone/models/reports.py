"""Dashboard datasets, each a small re-aggregation of one mart."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.measures import rate_pct, row_count, sums_or_zero
from kerbstone.models.marts import LOCATION_COLUMNS, is_unbelted


class YearRange(NamedTuple):
    """An inclusive year range. An empty mart produces None bounds, which match no year."""

    first: int | None
    last: int | None


def year_domain(severity_trends: DataFrame) -> YearRange:
    """Return the earliest and latest crash year, the default range for reports."""
    return YearRange(
        *severity_trends.selectExpr("min(crash_year)", "max(crash_year)").first()
    )


def filter_years(mart: DataFrame, years: YearRange) -> DataFrame:
    """Filter a mart to the year range. Rows with a null year are always excluded."""
    return mart.where(F.col("crash_year").between(*years))


def _top_k(
    df: DataFrame, measure: str, tie_breakers: tuple[str, ...], k: int
) -> DataFrame:
    return df.orderBy(F.desc(measure), *map(F.asc_nulls_last, tie_breakers)).limit(k)


def kpi_summary(severity_trends: DataFrame) -> DataFrame:
    """Return a single row with the all-time totals and the years available for filtering."""
    return severity_trends.agg(
        F.expr("min(crash_year) AS year_min"),
        F.expr("max(crash_year) AS year_max"),
        F.expr("array_join(sort_array(collect_set(crash_year)), ',') AS years"),
        *sums_or_zero(
            "total_crashes",
            "total_fatalities",
            "total_serious_injuries",
            "total_casualties",
        ),
    )


def severity_series(
    severity_trends: DataFrame, years: YearRange | None = None
) -> DataFrame:
    """Return yearly fatalities, serious and minor injuries in long format (default: all years)."""
    measures = ["total_fatalities", "total_serious_injuries", "total_minor_injuries"]
    filtered = (
        severity_trends if years is None else filter_years(severity_trends, years)
    )
    yearly_totals = filtered.groupBy("crash_year").agg(*sums_or_zero(*measures))
    return yearly_totals.unpivot("crash_year", measures, "severity_type", "count")


def top_locations(locations: DataFrame, k: int = 20) -> DataFrame:
    """Return the top `k` locations by all-time crash count."""
    return _top_k(locations, "total_crashes", LOCATION_COLUMNS, k)


def top_weather(conditions: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` weather conditions by all-time crash count."""
    totals = conditions.groupBy("weather_condition").agg(
        *sums_or_zero("total_crashes", "total_fatalities", "total_serious_injuries")
    )
    return _top_k(totals, "total_crashes", ("weather_condition",), k)


def casualties_by_age_type(demographics: DataFrame, years: YearRange) -> DataFrame:
    """Count casualties by age band and casualty type within the year range."""
    filtered = filter_years(demographics, years)
    return filtered.groupBy("age_group", "casualty_type").agg(
        *sums_or_zero("total_casualties")
    )


def top_vehicle_types(vehicles: DataFrame, years: YearRange, k: int = 10) -> DataFrame:
    """Return the top `k` unit types by crash involvement within the year range."""
    measures = (
        "total_units_involved",
        "total_casualties",
        "rollover_count",
        "fire_count",
    )
    totals = (
        filter_years(vehicles, years).groupBy("unit_type").agg(*sums_or_zero(*measures))
    )
    return _top_k(totals, "total_units_involved", ("unit_type",), k)


def count_unbelted_casualties(casualty: DataFrame, crash: DataFrame) -> DataFrame:
    """Count driver and passenger casualties per year, and those with a belt not worn or unknown.

    Uses the staged tables because the casualty mart drops rows with a null sex and can count others
    more than once. Each casualty is counted once, under the latest crash year for its report id, or
    under a null year if there is none.
    """
    occupant_counts = (
        casualty.where("casualty_type IN ('Driver', 'Passenger')")
        .groupBy("report_id")
        .agg(
            row_count("total_casualties"),
            F.count_if(is_unbelted(F.col("seat_belt"))).alias("no_seatbelt_count"),
        )
    )
    latest_years = crash.groupBy("report_id").agg(
        F.max("crash_year").alias("crash_year")
    )
    return (
        occupant_counts.join(latest_years, "report_id", "left")
        .groupBy("crash_year")
        .agg(*sums_or_zero("total_casualties", "no_seatbelt_count"))
        .withColumn(
            "no_seatbelt_rate_pct", rate_pct("no_seatbelt_count", "total_casualties", 2)
        )
    )


class ReportSpec(NamedTuple):
    """A report's label columns and the measure to chart."""

    labels: tuple[str, ...]
    measure: str


REPORTS = {
    "kpi_summary": ReportSpec((), "total_crashes"),
    "severity_series": ReportSpec(("crash_year", "severity_type"), "count"),
    "top_locations": ReportSpec(LOCATION_COLUMNS, "total_crashes"),
    "top_weather": ReportSpec(("weather_condition",), "total_crashes"),
    "casualties_by_age_type": ReportSpec(
        ("age_group", "casualty_type"), "total_casualties"
    ),
    "top_vehicle_types": ReportSpec(("unit_type",), "total_units_involved"),
}


def build_reports(
    marts: Mapping[str, DataFrame], years: YearRange | None = None
) -> dict[str, DataFrame]:
    """Build all six reports, keyed by name. `years` filters the severity, casualty and vehicle reports."""
    trends = marts["mart_crash_severity_trends"]
    years = years or year_domain(trends)
    demographics = marts["mart_casualty_demographics"]
    return {
        "kpi_summary": kpi_summary(trends),
        "severity_series": severity_series(trends, years),
        "top_locations": top_locations(marts["mart_high_risk_locations"]),
        "top_weather": top_weather(marts["mart_conditions_analysis"]),
        "casualties_by_age_type": casualties_by_age_type(demographics, years),
        "top_vehicle_types": top_vehicle_types(marts["mart_vehicle_analysis"], years),
    }
