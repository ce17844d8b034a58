"""Crash trends over time and by condition."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.functions.measures import (
    conditional_counts,
    rate_pct,
    row_count,
    sums_or_zero,
)
from kerbstone.functions.times import clock_time
from kerbstone.models.marts import CONDITION_COLUMNS
from kerbstone.operators.iceberg import iceberg_cube
from kerbstone.schema import SEVERE_SEVERITIES
from kerbstone.session import materialize

CIRCUMSTANCE_COLUMNS = (
    "crash_type",
    "speed_limit",
    "weather_condition",
    "position_type",
    "traffic_controls",
    "stats_area",
    "day_or_night",
    "road_surface",
    "moisture_condition",
)
SUBSTANCE_FLAGS = ("dui_involved", "drugs_involved")


def severity_rolling_trends(
    severity_trends: DataFrame, span_years: int = 3
) -> DataFrame:
    """Compute year-on-year change and rolling metrics. Range frames account for missing years."""
    year_window = Window.partitionBy("csef_severity").orderBy(
        F.col("crash_year").cast("long")
    )
    rolling_window = year_window.rangeBetween(1 - span_years, 0)
    return severity_trends.select(
        "crash_year",
        "csef_severity",
        "total_crashes",
        F.max("total_crashes")
        .over(year_window.rangeBetween(-1, -1))
        .alias("previous_crashes"),
        F.expr(
            "100D * (total_crashes - previous_crashes) / previous_crashes AS change_pct"
        ),
        F.count("*").over(rolling_window).cast("int").alias("rolling_years"),
        F.avg("total_crashes").over(rolling_window).alias("rolling_avg_crashes"),
        F.coalesce(F.sum("total_fatalities").over(rolling_window), F.lit(0)).alias(
            "rolling_fatalities"
        ),
    )


def hour_of_week_profile(crash: DataFrame) -> DataFrame:
    """Aggregate crashes by weekday (Monday = 1) and hour. Invalid times are grouped under null."""
    return (
        crash.withColumn("crash_at", clock_time(F.col("crash_date_time")))
        .groupBy(
            F.expr("weekday(crash_at) + 1 AS weekday"),
            F.expr("hour(crash_at) AS hour_of_day"),
        )
        .agg(
            row_count("total_crashes"),
            *conditional_counts(dui_crashes="dui_involved"),
            *sums_or_zero("total_fatalities"),
        )
    )


def conditions_cube(conditions: DataFrame) -> DataFrame:
    """Aggregate the conditions mart over every subset of its dimensions.

    `rolled_up` is a bitmask of omitted dimensions, with the first as the most significant bit.
    """
    measures = ("total_crashes", "total_fatalities", "total_serious_injuries")
    return (
        conditions.cube(*CONDITION_COLUMNS)
        .agg(F.grouping_id().cast("int").alias("rolled_up"), *sums_or_zero(*measures))
        .select(
            "rolled_up",
            *CONDITION_COLUMNS,
            *measures,
            rate_pct("total_fatalities", "total_crashes").alias("fatality_rate_pct"),
        )
    )


def severe_condition_patterns(
    crash: DataFrame, min_support: Fraction = Fraction(2, 100)
) -> DataFrame:
    """Mine frequent itemsets of circumstances that meet `min_support` in serious and fatal crashes.

    Lift is the severe crash rate for the pattern divided by the overall severe crash rate.
    """
    item_columns = (*CIRCUMSTANCE_COLUMNS, *SUBSTANCE_FLAGS)
    is_severe = F.col("csef_severity").isin(*SEVERE_SEVERITIES)
    true_flags = [
        F.expr(f"nullif({flag}, false) AS {flag}") for flag in SUBSTANCE_FLAGS
    ]
    circumstance_counts = materialize(
        crash.groupBy(*CIRCUMSTANCE_COLUMNS, *true_flags).agg(
            *conditional_counts(severe_crashes=is_severe), row_count("all_crashes")
        )
    )
    severe_count, crash_count = circumstance_counts.agg(
        *sums_or_zero("severe_crashes", "all_crashes")
    ).first()
    min_severe_count = max(math.ceil(min_support * severe_count), 1)
    labels_sql = ", ".join(f"'{name}=' || {name}" for name in item_columns)
    return (
        iceberg_cube(
            circumstance_counts, item_columns, "severe_crashes", min_severe_count
        )
        .withColumn("items", F.expr(f"sort_array(array_compact(array({labels_sql})))"))
        .where("size(items) > 0")
        .selectExpr(
            "array_join(items, ' & ') AS pattern",
            "size(items) AS item_count",
            "severe_crashes",
            "all_crashes",
            f"try_divide(severe_crashes / all_crashes, try_divide({severe_count}, {crash_count})) AS lift",
        )
    )
