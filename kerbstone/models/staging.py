"""Staging layer: non-materialised views that standardise raw column names and types."""

from collections.abc import Callable, Iterable, Mapping
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.numbers import lenient_double, lenient_int, strict_cast
from kerbstone.functions.text import has_text, stripped_or_null, yes_flag
from kerbstone.functions.times import month_number
from kerbstone.operators.rows import drop_null_rows
from kerbstone.schema import CASUALTY, CRASH, TABLE_TYPES, UNITS, TableType
from kerbstone.sources.tables import read_table


class Field(NamedTuple):
    """The source column and parser for a staged column. Strict fields must be numeric or null."""

    source: str
    read: Callable[[Column], Column] = lambda column: column
    strict: bool = False


def _passthrough_fields(*names: str) -> dict[str, Field]:
    return {name: Field(name) for name in names}


FIELDS: dict[TableType, dict[str, Field]] = {
    CRASH: {
        **_passthrough_fields(
            "report_id", "stats_area", "suburb", "postcode", "lga_name"
        ),
        # Despite their published names, these are projected coordinates in metres.
        "longitude": Field("accloc_x", lenient_double, strict=True),
        "latitude": Field("accloc_y", lenient_double, strict=True),
        **_passthrough_fields("position_type", "unique_loc"),
        "crash_year": Field("year", lenient_int, strict=True),
        "crash_month": Field("month", month_number),
        "crash_month_name": Field("month"),
        "crash_day": Field("day", lenient_int, strict=True),
        "crash_time": Field("time"),
        **_passthrough_fields("crash_date_time", "csef_severity", "crash_type"),
        "day_or_night": Field("daynight"),
        "responsible_unit": Field("unit_resp"),
        "speed_limit": Field("area_speed", lenient_int),
        **_passthrough_fields("road_surface"),
        "moisture_condition": Field("moisture_cond"),
        "weather_condition": Field("weather_cond"),
        **_passthrough_fields("horizontal_align", "vertical_align"),
        "other_feature": Field("other_feat"),
        "traffic_controls": Field("traffic_ctrls"),
        "dui_involved": Field("dui_involved", yes_flag),
        "drugs_involved": Field("drugs_involved", yes_flag),
        "total_units": Field("total_units", lenient_int, strict=True),
        "total_casualties": Field("total_cas", lenient_int, strict=True),
        "total_fatalities": Field("total_fats", lenient_int, strict=True),
        "total_serious_injuries": Field("total_si", lenient_int, strict=True),
        "total_minor_injuries": Field("total_mi", lenient_int, strict=True),
        **_passthrough_fields("entity_code"),
    },
    CASUALTY: {
        **_passthrough_fields("report_id"),
        "unit_number": Field("und_unit_number", lenient_int, strict=True),
        "casualty_number": Field("casualty_number", lenient_int, strict=True),
        **_passthrough_fields("casualty_type", "sex"),
        "age": Field("age", lenient_int),
        **_passthrough_fields("injury_extent"),
        "position_in_vehicle": Field("position_in_veh"),
        **_passthrough_fields("seat_belt", "helmet"),
        "thrown_out": Field("thrown_out", yes_flag),
        # A redacted hospital name still counts as hospitalised.
        "hospitalised": Field("hospital", has_text),
        "hospital_name": Field("hospital", stripped_or_null),
    },
    UNITS: {
        **_passthrough_fields("report_id"),
        "unit_number": Field("unit_no", lenient_int, strict=True),
        **_passthrough_fields("unit_type"),
        "vehicle_year": Field("veh_year", lenient_int),
        "vehicle_reg_state": Field("veh_reg_state"),
        "driver_postcode": Field("postcode"),
        "driver_sex": Field("sex"),
        "driver_age": Field("age", lenient_int),
        "licence_state": Field("lic_state"),
        **_passthrough_fields(
            "licence_class", "licence_type", "direction_of_travel", "unit_movement"
        ),
        "number_occupants": Field("number_occupants", lenient_int, strict=True),
        "casualties_in_unit": Field("no_of_cas", lenient_int, strict=True),
        "is_towing": Field("towing", yes_flag),
        "rolled_over": Field("rollover", yes_flag),
        "caught_fire": Field("fire", yes_flag),
    },
}


@cache
def staged_column(table_type: TableType, name: str, strict: bool = False) -> Column:
    """Build a staged column's expression over the raw table. Cached, as most jobs reuse these."""
    field = FIELDS[table_type][name]
    raw_column = F.col(field.source)
    if strict and field.strict:
        return strict_cast(
            raw_column, field.read, f"{table_type.raw_table}.{field.source}"
        ).alias(name)
    return field.read(raw_column).alias(name)


def stage(raw_df: DataFrame, table_type: TableType, strict: bool = False) -> DataFrame:
    """Stage a batch or streaming DataFrame, dropping null report ids and keeping duplicates.

    Unparseable numbers become null. With `strict`, those in strict fields fail the query instead.
    """
    columns = [staged_column(table_type, name, strict) for name in FIELDS[table_type]]
    return drop_null_rows(raw_df, "report_id").select(columns)


def stage_all(
    raw_tables: Mapping[str, DataFrame], strict: bool = False
) -> dict[str, DataFrame]:
    """Stage all three raw tables. Input and output are keyed by table name."""
    return {
        table_type.staged_table: stage(
            raw_tables[table_type.raw_table], table_type, strict
        )
        for table_type in TABLE_TYPES
    }


def read_staged(spark: SparkSession, data_dir: str, table_type: TableType) -> DataFrame:
    """Read the raw table of the given type from `data_dir` and stage it."""
    return stage(read_table(spark, data_dir, table_type.raw_table), table_type)


def register_temp_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view under its table name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def get_raw_columns(table_type: TableType, staged_names: Iterable[str]) -> list[str]:
    """Return the distinct raw source columns for the given staged columns."""
    return list(dict.fromkeys(FIELDS[table_type][name].source for name in staged_names))


def stage_columns(
    raw_df: DataFrame, table_type: TableType, names: Iterable[str]
) -> DataFrame:
    """Stage only the given columns. The input needs just their source columns and `report_id`."""
    return drop_null_rows(raw_df, "report_id").select(
        [staged_column(table_type, n) for n in names]
    )


def find_missing_columns(raw_df: DataFrame, table_type: TableType) -> list[str]:
    """Return the standard columns missing from a raw table."""
    existing_columns = set(raw_df.columns)
    return [name for name in table_type.columns if name not in existing_columns]


def with_standard_columns(raw_df: DataFrame, table_type: TableType) -> DataFrame:
    """Add any missing standard columns as null string columns."""
    missing = find_missing_columns(raw_df, table_type)
    return (
        raw_df.withColumns(dict.fromkeys(missing, F.lit(None).cast("string")))
        if missing
        else raw_df
    )
