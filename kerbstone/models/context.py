"""Enrich casualties and units with attributes of their crash.

Report ids are not assumed to be unique: each child row joins to every crash row with the same id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.bands import (
    VEHICLE_AGE_REFERENCE_YEAR,
    age_band,
    vehicle_age_band,
)
from kerbstone.operators.joins import salted_join

_CRASH_CONTEXT_COLUMNS = ("report_id", "crash_year", "csef_severity", "crash_type")


def enrich_casualties(casualty: DataFrame, crash: DataFrame) -> DataFrame:
    """Add an age band to each casualty and left join the crash year, severity and type."""
    casualty_details = casualty.select(
        "report_id",
        "unit_number",
        "casualty_number",
        "casualty_type",
        "sex",
        "age",
        age_band(F.col("age")).alias("age_group"),
        "injury_extent",
        "hospitalised",
        "thrown_out",
    )
    return salted_join(
        casualty_details, crash.select(*_CRASH_CONTEXT_COLUMNS), ["report_id"], "left"
    )


def enrich_units(
    units: DataFrame, crash: DataFrame, as_of: int | Column = VEHICLE_AGE_REFERENCE_YEAR
) -> DataFrame:
    """Add a vehicle age band and left join the crash year, severity, type and substance flags.

    `as_of` is the reference year for vehicle age; pass `col("crash_year")` for age at the crash.
    """
    unit_columns = ("report_id", "unit_number", "unit_type", "vehicle_year")
    outcome_columns = ("casualties_in_unit", "is_towing", "rolled_over", "caught_fire")
    crash_context = crash.select(
        *_CRASH_CONTEXT_COLUMNS, "dui_involved", "drugs_involved"
    )
    return salted_join(
        units.select(*unit_columns, *outcome_columns),
        crash_context,
        ["report_id"],
        "left",
    ).select(
        *unit_columns,
        vehicle_age_band(F.col("vehicle_year"), as_of).alias("vehicle_age_group"),
        *outcome_columns,
        *crash_context.columns[1:],
    )
