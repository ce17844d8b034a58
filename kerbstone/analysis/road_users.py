"""Crash involvement and outcomes by road user and vehicle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.bands import age_band
from kerbstone.functions.measures import (
    conditional_counts,
    rate_pct,
    row_count,
    safe_ratio,
    sums,
)
from kerbstone.functions.numbers import lenient_int
from kerbstone.functions.text import normalise_label
from kerbstone.operators.joins import join_counts, salted_lookup
from kerbstone.operators.rows import drop_null_rows, union_all
from kerbstone.schema import FATAL

SAFETY_DEVICES = ("seat_belt", "helmet")
DEVICE_USAGE_STATUSES = ("worn", "not worn", "unknown")


def restraint_outcomes(casualty: DataFrame, units: DataFrame) -> DataFrame:
    """Aggregate casualty outcomes by unit type and seat belt or helmet use."""
    join_keys = ["report_id", "unit_number"]
    count_columns = [
        "casualties",
        "hospitalised_count",
        "thrown_out_count",
        "severe_count",
    ]
    usage_columns = [
        F.when(label.isin(*DEVICE_USAGE_STATUSES), label)
        .when(label.isNotNull(), "other")
        .alias(device)
        for device, label in (
            (device, normalise_label(F.col(device))) for device in SAFETY_DEVICES
        )
    ]
    casualty_counts = (
        casualty.where("seat_belt IS NOT NULL OR helmet IS NOT NULL")
        .groupBy(*join_keys, *usage_columns)
        .agg(
            row_count("casualties"),
            *conditional_counts(
                hospitalised_count="hospitalised",
                thrown_out_count="thrown_out",
                severe_count=F.expr("injury_extent IN ('Serious', 'Fatal')"),
            ),
        )
    )
    unit_types = units.groupBy(*join_keys).agg(F.min("unit_type").alias("unit_type"))
    return (
        casualty_counts.join(unit_types, join_keys, "left")
        .unpivot(
            ["unit_type", *count_columns], list(SAFETY_DEVICES), "device", "wearing"
        )
        .where("wearing IS NOT NULL")
        .groupBy("unit_type", "device", "wearing")
        .agg(*sums(*count_columns))
        .withColumn("severe_rate_pct", rate_pct("severe_count", "casualties"))
    )


def vehicle_age_at_crash(units: DataFrame, crash: DataFrame) -> DataFrame:
    """Summarise vehicle age at the time of the crash, by year and unit type.

    The median is exact. It is computed from an age histogram, which stays small for any input size.
    """
    vehicles = drop_null_rows(units, "unit_type").selectExpr(
        "report_id", "unit_type", "vehicle_year", "1 AS unit_rows"
    )
    crash_years = drop_null_rows(crash, "crash_year").selectExpr(
        "report_id", "crash_year", "1 AS crash_rows"
    )
    return (
        join_counts(vehicles, crash_years, ["report_id"], ["unit_rows", "crash_rows"])
        .groupBy(
            "crash_year",
            "unit_type",
            F.expr("bigint(crash_year) - vehicle_year AS age"),
        )
        .agg(F.expr("sum(unit_rows * crash_rows) AS n"))
        .groupBy("crash_year", "unit_type")
        .agg(
            F.expr("sum(n) AS units"),
            F.expr("sum(if(age IS NULL, 0, n)) AS aged_units"),
            F.expr(
                "try_divide(sum(double(age) * n), sum(if(age IS NULL, 0, n))) AS mean_age"
            ),
            F.expr("percentile(age, 0.5, n) AS median_age"),
            F.expr("sum(if(age > 20, n, 0)) AS over_20_units"),
        )
    )


def unit_type_pairs(units: DataFrame, crash: DataFrame) -> DataFrame:
    """Count total and fatal crashes for each pair of co-occurring unit types.

    Pair counts are derived from each report's unit count per type, without enumerating unit pairs.
    """
    typed_units = drop_null_rows(units, "unit_type").select("report_id", "unit_type")
    # After the union, a row with a null unit type marks its report as fatal.
    fatal_markers = crash.where(F.col("csef_severity") == FATAL).select("report_id")
    type_counts = (
        union_all([typed_units, fatal_markers])
        .groupBy("report_id", "unit_type")
        .agg(row_count("n"))
        .groupBy("report_id")
        .agg(
            F.expr(
                "collect_list(if(unit_type IS NULL, NULL, struct(unit_type, n))) AS mix"
            ),
            F.expr("bool_or(unit_type IS NULL) AS fatal"),
        )
    )
    return (
        type_counts.selectExpr("fatal", "mix", "posexplode(mix) AS (i, a)")
        .selectExpr(
            "fatal", "a", "posexplode(slice(mix, i + 1, size(mix))) AS (step, b)"
        )
        .withColumn("pairs", F.expr("if(step = 0, a.n * (a.n - 1) DIV 2, a.n * b.n)"))
        .where("pairs > 0")
        .groupBy(
            F.expr("least(a.unit_type, b.unit_type) AS type_a"),
            F.expr("greatest(a.unit_type, b.unit_type) AS type_b"),
        )
        .agg(
            F.expr("sum(pairs) AS unit_pairs"),
            row_count("crashes"),
            *conditional_counts(fatal_crashes="fatal"),
        )
    )


def responsible_driver_rates(units: DataFrame, crash: DataFrame) -> DataFrame:
    """Compute driver responsibility ratios in two-unit crashes, by age band and sex.

    Not-at-fault drivers are a proxy for overall traffic, so the ratio adjusts for exposure.
    """
    responsible_units = (
        crash.withColumn("culprit", lenient_int(F.col("responsible_unit")))
        .where("total_units = 2 AND culprit IN (1, 2)")
        .groupBy("report_id")
        .agg(F.min("culprit").alias("culprit"))
    )
    drivers = units.where("unit_number IN (1, 2) AND driver_age IS NOT NULL").select(
        "report_id",
        "unit_number",
        age_band(F.col("driver_age")).alias("age_group"),
        "driver_sex",
    )
    return (
        salted_lookup(drivers, responsible_units, ["report_id"], "inner")
        .groupBy("age_group", "driver_sex")
        .agg(
            F.expr("count_if(unit_number = culprit) AS responsible"),
            F.expr("count_if(unit_number != culprit) AS not_responsible"),
        )
        .withColumn(
            "responsibility_ratio", safe_ratio("responsible", "not_responsible")
        )
    )
