"""Crash rankings and risk estimates for suburbs and road sites."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.functions.measures import weighted_mode, row_count
from kerbstone.models.marts import LOCATION_COLUMNS, filter_with_location
from kerbstone.operators.rows import drop_null_rows
from kerbstone.schema import INJURY_SEVERITIES
from kerbstone.session import materialize


def location_top_crash_type(crash: DataFrame) -> DataFrame:
    """Return each location's most common crash type and its crash-count rank within its council."""
    rank_window = Window.partitionBy("lga_name").orderBy(F.desc("total_crashes"))
    return (
        filter_with_location(crash)
        .groupBy(*LOCATION_COLUMNS, "crash_type")
        .agg(row_count("n"))
        .groupBy(*LOCATION_COLUMNS)
        .agg(
            F.expr("sum(n) AS total_crashes"),
            weighted_mode("crash_type", "n").alias("top"),
        )
        .select(
            *LOCATION_COLUMNS,
            "total_crashes",
            F.expr("top.value AS top_crash_type"),
            F.expr("coalesce(-top.rank, 0) AS top_type_crashes"),
            F.rank().over(rank_window).alias("rank_in_lga"),
        )
    )


def black_spot_sites(
    crash: DataFrame, min_crashes: int = 3, span_years: int = 5
) -> DataFrame:
    """Find sites whose peak injury crash count in `span_years` calendar years is >= `min_crashes`."""
    rolling_window = (
        Window.partitionBy("unique_loc")
        .orderBy(F.col("crash_year").cast("long"))
        .rangeBetween(1 - span_years, 0)
    )
    return (
        drop_null_rows(crash, "unique_loc", "crash_year")
        .where(F.col("csef_severity").isin(*INJURY_SEVERITIES))
        .groupBy("unique_loc", "crash_year")
        .agg(F.expr("count(DISTINCT report_id) AS crashes"))
        .withColumn("in_span", F.sum("crashes").over(rolling_window))
        .groupBy("unique_loc")
        .agg(
            F.expr("max(in_span) AS peak_crashes"),
            F.expr("max_by(crash_year, struct(in_span, crash_year)) AS peak_end_year"),
            F.expr("sum(crashes) AS injury_crashes"),
            F.expr("max(crash_year) AS last_year"),
        )
        .where(F.col("peak_crashes") >= min_crashes)
    )


def location_risk_estimates(locations: DataFrame) -> DataFrame:
    """Estimate each location's share of severe crashes, with shrinkage towards the overall share.

    Uses Marshall's (1991) empirical Bayes estimator. The weight of a location's observed share
    increases with its crash count and with the between-location variance.
    """
    counts = materialize(
        locations.selectExpr(
            *LOCATION_COLUMNS,
            "total_crashes",
            "fatal_crashes + serious_injury_crashes AS severe_crashes",
        )
    )
    location_count, crash_count, severe_count, weighted_sum_squares = counts.selectExpr(
        "count(*)",
        "sum(total_crashes)",
        "sum(severe_crashes)",
        "sum(severe_crashes * (severe_crashes / total_crashes))",
    ).first()
    overall_share, weight = 0.0, F.lit(0.0)
    if location_count:
        overall_share = severe_count / crash_count
        within_var = overall_share * (1 - overall_share)
        between_var = (
            weighted_sum_squares
            - severe_count * overall_share
            - location_count * within_var
        ) / crash_count
        if between_var > 0:
            weight = between_var / (between_var + within_var / F.col("total_crashes"))
    observed_share = F.expr("severe_crashes / total_crashes")
    return counts.withColumns(
        {
            "weight": weight,
            "estimated_share": overall_share
            + weight * (observed_share - overall_share),
        }
    )
