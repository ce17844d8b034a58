"""Definitions of the five data marts.

The casualty and vehicle marts count the rows of a child-to-crash join on report id. Both sides are
expressed as counts that are multiplied after the join, so a report with millions of rows on each
side can be pre-aggregated to a few rows before joining.

Each mart is built in two steps: aggregate the totals, which can be added and subtracted, then
derive the rates.
"""

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.bands import (
    VEHICLE_AGE_REFERENCE_YEAR,
    age_band,
    vehicle_age_band,
)
from kerbstone.functions.measures import (
    conditional_counts,
    non_null_counts,
    rate_pct,
    row_count,
    sums,
)
from kerbstone.functions.text import normalise_label
from kerbstone.operators.joins import join_counts
from kerbstone.operators.rows import drop_null_rows
from kerbstone.schema import FATAL, MINOR_INJURY, PROPERTY_DAMAGE, SERIOUS_INJURY
from kerbstone.session import run_concurrently

LOCATION_COLUMNS = ("suburb", "lga_name", "postcode")
CONDITION_COLUMNS = (
    "weather_condition",
    "road_surface",
    "moisture_condition",
    "day_or_night",
    "speed_limit",
)
YEAR_SEVERITY_COLUMNS = ("crash_year", "csef_severity")
CASUALTY_PROFILE_COLUMNS = ("age_group", "sex", "casualty_type", "injury_extent")
_CASUALTY_KEY = ("crash_year", *CASUALTY_PROFILE_COLUMNS, "csef_severity")
_VEHICLE_KEY = ("crash_year", "unit_type", "vehicle_age_group", "csef_severity")
_COORDINATE_COLUMNS = ("longitude", "latitude")

# SQL expressions for a single row's contribution to each count.
CRASH_COUNTS = {
    "crash_rows": "1",
    "dui_crashes": "dui_involved",
    "drug_crashes": "drugs_involved",
}
CASUALTY_COUNTS = {
    "total_casualties": "1",
    "hospitalised_count": "hospitalised",
    "no_seatbelt_count": "0",
    "thrown_out_count": "thrown_out",
}
_UNIT_COUNTS = {
    "units": "1",
    "casualties": "casualties_in_unit",
    "known_casualties": "casualties_in_unit IS NOT NULL",
    "rollovers": "rolled_over",
    "fires": "caught_fire",
    "towing": "is_towing",
}

_CASUALTY_TOTAL_COLUMNS = (
    "total_fatalities",
    "total_serious_injuries",
    "total_minor_injuries",
    "total_casualties",
)
SEVERITY_TRENDS_INPUTS = (
    "report_id",
    *YEAR_SEVERITY_COLUMNS,
    "dui_involved",
    "drugs_involved",
    *_CASUALTY_TOTAL_COLUMNS,
)
_SEVERITY_BY_COUNT_COLUMN = {
    "fatal_crashes": FATAL,
    "serious_injury_crashes": SERIOUS_INJURY,
    "minor_injury_crashes": MINOR_INJURY,
    "pdo_crashes": PROPERTY_DAMAGE,
}
_SEVERE_COUNT_COLUMNS = ("fatal_crashes", "serious_injury_crashes")


def outcome_aggregates() -> list[Column]:
    """Return aggregate expressions for the crash count and the casualty totals."""
    return [row_count("total_crashes"), *sums(*_CASUALTY_TOTAL_COLUMNS)]


def _coordinate_aggregates() -> Iterator[Column]:
    """Sum whole metres, fractional parts and outliers separately to avoid precision loss."""
    for axis in _COORDINATE_COLUMNS:
        in_range, outlier = (
            f"if(abs({axis}) {op} 1e9, {axis}, NULL)" for op in ("<", ">=")
        )
        yield F.expr(f"sum(rint({in_range})) AS whole_{axis}")
        yield F.expr(f"sum({in_range} - rint({in_range})) AS fraction_{axis}")
        yield F.expr(f"sum({outlier}) AS absurd_{axis}")
        yield F.expr(f"count({outlier}) AS known_absurd_{axis}")
    yield from non_null_counts(*_COORDINATE_COLUMNS)


def centroid() -> Iterator[Column]:
    """Yield a group's mean coordinates from its totals, ignoring nulls separately per axis."""
    for axis in _COORDINATE_COLUMNS:
        total = " + ".join(
            f"zeroifnull({part}_{axis})" for part in ("whole", "fraction", "absurd")
        )
        yield F.expr(f"round(try_divide({total}, known_{axis}), 6) AS avg_{axis}")


def is_unbelted(seat_belt: Column) -> Column:
    """Return whether the seat belt value is "not worn" or "unknown", ignoring case and padding."""
    return normalise_label(seat_belt).isin("not worn", "unknown").eqNullSafe(True)


def _severity_counts(*names: str) -> list[Column]:
    severity = F.col("csef_severity")
    return conditional_counts(
        **{name: severity == _SEVERITY_BY_COUNT_COLUMN[name] for name in names}
    )


def _substance_counts() -> list[Column]:
    return conditional_counts(dui_crashes="dui_involved", drug_crashes="drugs_involved")


def _build_count_exprs(counts: Mapping[str, str]) -> list[str]:
    return [f"int({expr}) AS {name}" for name, expr in counts.items()]


def filter_with_location(crash: DataFrame) -> DataFrame:
    """Return crashes with a non-null suburb and local government area."""
    return drop_null_rows(crash, "suburb", "lga_name")


def _aggregate_crashes(
    crash: DataFrame, key: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    common_aggs = (
        *outcome_aggregates(),
        *non_null_counts(*_CASUALTY_TOTAL_COLUMNS),
        *_substance_counts(),
    )
    return crash.groupBy(*key).agg(*common_aggs, *extra_aggs)


def mart_crash_severity_trends(crash: DataFrame) -> DataFrame:
    """Aggregate crash outcomes and substance involvement by year and severity."""
    return _compute_severity_rates(_aggregate_by_severity(crash))


def _aggregate_by_severity(crash: DataFrame) -> DataFrame:
    return _aggregate_crashes(
        drop_null_rows(crash, *YEAR_SEVERITY_COLUMNS), YEAR_SEVERITY_COLUMNS
    )


def _compute_severity_rates(totals: DataFrame) -> DataFrame:
    return totals.select(
        *YEAR_SEVERITY_COLUMNS,
        "total_crashes",
        *_CASUALTY_TOTAL_COLUMNS,
        "dui_crashes",
        "drug_crashes",
        rate_pct("dui_crashes", "total_crashes", 2).alias("dui_rate_pct"),
        rate_pct("drug_crashes", "total_crashes", 2).alias("drug_rate_pct"),
    )


def mart_high_risk_locations(crash: DataFrame) -> DataFrame:
    """Compute the crash count, severity breakdown, rates and centroid for each location.

    The fatality rate is fatalities per 100 crashes, so it can exceed 100.
    """
    return _compute_location_rates(_aggregate_by_location(crash))


def _aggregate_by_location(crash: DataFrame) -> DataFrame:
    severity_aggs = _severity_counts(*_SEVERITY_BY_COUNT_COLUMN)
    return _aggregate_crashes(
        filter_with_location(crash),
        LOCATION_COLUMNS,
        *severity_aggs,
        *_coordinate_aggregates(),
    )


def _compute_location_rates(totals: DataFrame) -> DataFrame:
    return totals.select(
        *LOCATION_COLUMNS,
        "total_crashes",
        *_CASUALTY_TOTAL_COLUMNS,
        *_SEVERITY_BY_COUNT_COLUMN,
        rate_pct("total_fatalities", "total_crashes", 3).alias("fatality_rate_pct"),
        rate_pct("dui_crashes", "total_crashes", 2).alias("dui_rate_pct"),
        *centroid(),
    )


def mart_conditions_analysis(crash: DataFrame) -> DataFrame:
    """Aggregate crash outcomes by weather, road surface, moisture, day/night and speed limit."""
    return _compute_condition_rates(_aggregate_by_conditions(crash))


def _aggregate_by_conditions(crash: DataFrame) -> DataFrame:
    with_conditions = drop_null_rows(crash, "weather_condition", "road_surface")
    return _aggregate_crashes(
        with_conditions, CONDITION_COLUMNS, *_severity_counts(*_SEVERE_COUNT_COLUMNS)
    )


def _compute_condition_rates(totals: DataFrame) -> DataFrame:
    return totals.select(
        *CONDITION_COLUMNS,
        "total_crashes",
        *_CASUALTY_TOTAL_COLUMNS,
        *_SEVERE_COUNT_COLUMNS,
        rate_pct("total_fatalities", "total_crashes", 3).alias("fatality_rate_pct"),
        rate_pct("total_serious_injuries", "total_crashes", 3).alias(
            "serious_injury_rate_pct"
        ),
        "dui_crashes",
        "drug_crashes",
    )


def select_crash_counts(crash: DataFrame) -> DataFrame:
    """Select the report id, year, severity and per-row counts for each crash."""
    return crash.selectExpr(
        "report_id", *YEAR_SEVERITY_COLUMNS, *_build_count_exprs(CRASH_COUNTS)
    )


def select_casualty_counts(
    casualty: DataFrame, count_unbelted: bool = False
) -> DataFrame:
    """Select the report id, profile and per-row counts for casualties with a sex and type."""
    counts = CASUALTY_COUNTS
    if count_unbelted:
        casualty = casualty.withColumn("unbelted", is_unbelted(F.col("seat_belt")))
        counts = counts | {"no_seatbelt_count": "unbelted"}
    return (
        drop_null_rows(casualty, "sex", "casualty_type")
        .withColumn("age_group", age_band(F.col("age")))
        .selectExpr("report_id", *CASUALTY_PROFILE_COLUMNS, *_build_count_exprs(counts))
    )


def sum_casualty_counts(counts: DataFrame) -> DataFrame:
    """Sum counts by crash year, casualty profile and severity, weighting each row by `weight`."""
    weighted_sums = [
        F.expr(f"sum({name} * weight) AS {name}") for name in CASUALTY_COUNTS
    ]
    return counts.groupBy(*_CASUALTY_KEY).agg(*weighted_sums)


def casualty_rates(totals: DataFrame) -> DataFrame:
    """Derive the hospitalisation rate from the totals and select the casualty mart's columns."""
    return totals.select(
        *_CASUALTY_KEY,
        "total_casualties",
        "hospitalised_count",
        rate_pct("hospitalised_count", "total_casualties", 2).alias(
            "hospitalisation_rate_pct"
        ),
        "no_seatbelt_count",
        "thrown_out_count",
    )


def mart_casualty_demographics(
    casualty: DataFrame, crash: DataFrame, count_unbelted: bool = False
) -> DataFrame:
    """Count casualties and hospitalisations by year, age band, sex, type, injury and severity.

    Casualties with no matching crash are kept with a null year. `no_seatbelt_count` is always 0 in
    the published mart; set `count_unbelted` to count seat belts recorded as not worn or unknown.
    """
    return casualty_rates(_aggregate_casualties(casualty, crash, count_unbelted))


def _aggregate_casualties(
    casualty: DataFrame, crash: DataFrame, count_unbelted: bool = False
) -> DataFrame:
    casualty_counts = select_casualty_counts(casualty, count_unbelted)
    count_columns = [*CASUALTY_COUNTS, *CRASH_COUNTS]
    joined = join_counts(
        casualty_counts,
        select_crash_counts(crash),
        ["report_id"],
        count_columns,
        "left",
    )
    return sum_casualty_counts(
        joined.withColumn("weight", F.expr("coalesce(crash_rows, 1)"))
    )


def mart_vehicle_analysis(
    units: DataFrame, crash: DataFrame, as_of: int = VEHICLE_AGE_REFERENCE_YEAR
) -> DataFrame:
    """Aggregate units, rollovers and fires by year, vehicle type, vehicle age and severity.

    Units with no matching crash are dropped. Substance flags are recorded per crash, so they apply
    to every unit in that crash.
    """
    return _compute_vehicle_rates(_aggregate_vehicles(units, crash, as_of))


def _aggregate_vehicles(
    units: DataFrame, crash: DataFrame, as_of: int = VEHICLE_AGE_REFERENCE_YEAR
) -> DataFrame:
    unit_counts = (
        drop_null_rows(units, "unit_type")
        .withColumn("vehicle_age_group", vehicle_age_band(F.col("vehicle_year"), as_of))
        .selectExpr(
            "report_id",
            "unit_type",
            "vehicle_age_group",
            *_build_count_exprs(_UNIT_COUNTS),
        )
    )
    crash_counts = select_crash_counts(drop_null_rows(crash, "crash_year"))
    return (
        join_counts(
            unit_counts, crash_counts, ["report_id"], [*_UNIT_COUNTS, *CRASH_COUNTS]
        )
        .groupBy(*_VEHICLE_KEY)
        .agg(
            F.expr("sum(units * crash_rows) AS total_units_involved"),
            F.expr("sum(casualties * crash_rows) AS total_casualties"),
            F.expr("sum(known_casualties * crash_rows) AS known_total_casualties"),
            F.expr("sum(rollovers * crash_rows) AS rollover_count"),
            F.expr("sum(fires * crash_rows) AS fire_count"),
            F.expr("sum(units * dui_crashes) AS dui_involved_units"),
            F.expr("sum(units * drug_crashes) AS drug_involved_units"),
            F.expr("sum(towing * crash_rows) AS towing_count"),
        )
    )


def _compute_vehicle_rates(totals: DataFrame) -> DataFrame:
    return totals.select(
        *_VEHICLE_KEY,
        "total_units_involved",
        "total_casualties",
        "rollover_count",
        "fire_count",
        rate_pct("rollover_count", "total_units_involved", 3).alias(
            "rollover_rate_pct"
        ),
        rate_pct("fire_count", "total_units_involved", 3).alias("fire_rate_pct"),
        "dui_involved_units",
        "drug_involved_units",
        "towing_count",
    )


class Mart(NamedTuple):
    """A mart definition: build steps, grouping key, staged inputs, volume column and sort order."""

    totals: Callable[..., DataFrame]
    rates: Callable[[DataFrame], DataFrame]
    key: tuple[str, ...]
    inputs: tuple[str, ...]
    volume: str
    order: dict[str, Callable[[str], Column]]

    def build(self, *staged: DataFrame) -> DataFrame:
        """Build the mart from the staged tables listed in `inputs`."""
        return self.rates(self.totals(*staged))


_FATALITIES_DESC_ORDER = {
    "total_fatalities": F.desc_nulls_last,
    "total_crashes": F.desc_nulls_last,
}

MARTS = {
    "mart_crash_severity_trends": Mart(
        _aggregate_by_severity,
        _compute_severity_rates,
        key=YEAR_SEVERITY_COLUMNS,
        inputs=("stg_crash",),
        volume="total_crashes",
        order={"crash_year": F.asc_nulls_last, "csef_severity": F.asc_nulls_last},
    ),
    "mart_high_risk_locations": Mart(
        _aggregate_by_location,
        _compute_location_rates,
        key=LOCATION_COLUMNS,
        inputs=("stg_crash",),
        volume="total_crashes",
        order=_FATALITIES_DESC_ORDER,
    ),
    "mart_conditions_analysis": Mart(
        _aggregate_by_conditions,
        _compute_condition_rates,
        key=CONDITION_COLUMNS,
        inputs=("stg_crash",),
        volume="total_crashes",
        order=_FATALITIES_DESC_ORDER,
    ),
    "mart_casualty_demographics": Mart(
        _aggregate_casualties,
        casualty_rates,
        key=_CASUALTY_KEY,
        inputs=("stg_casualty", "stg_crash"),
        volume="total_casualties",
        order={"crash_year": F.asc_nulls_last, "total_casualties": F.desc_nulls_last},
    ),
    "mart_vehicle_analysis": Mart(
        _aggregate_vehicles,
        _compute_vehicle_rates,
        key=_VEHICLE_KEY,
        inputs=("stg_units", "stg_crash"),
        volume="total_units_involved",
        order={
            "crash_year": F.asc_nulls_last,
            "total_units_involved": F.desc_nulls_last,
        },
    ),
}


def build_marts(
    staged: Mapping[str, DataFrame], names: Collection[str] = tuple(MARTS)
) -> dict[str, DataFrame]:
    """Build the requested marts from staged tables. Input and output are keyed by table name."""
    builders = [
        partial(MARTS[name].build, *map(staged.get, MARTS[name].inputs))
        for name in names
    ]
    marts = run_concurrently(staged["stg_crash"].sparkSession, builders)
    return dict(zip(names, marts, strict=True))


def order_mart(name: str, mart: DataFrame) -> DataFrame:
    """Sort a mart in its published order, with nulls last."""
    return mart.orderBy(
        *(direction(column) for column, direction in MARTS[name].order.items())
    )
