"""Tests for builds, data quality checks, reports and exports on small synthetic raw tables."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from kerbstone.models import context, marts, reports
from kerbstone.models.staging import read_staged, stage, stage_all
from kerbstone.plans import build, dashboard, export
from kerbstone.quality.suite import CHECKS, run_checks
from kerbstone.schema import CRASH, TABLE_TYPES
from kerbstone.sources.tables import read_raw_tables, table_path
from tests.samples import casualty, make_clean_tables, crash, unit
from tests.support import assert_rows, get_data_dir, write_tables

ALL_MARTS = list(marts.MARTS)
CASUALTY_MART = "mart_casualty_demographics"
VEHICLE_MART = "mart_vehicle_analysis"


@pytest.fixture
def load(tmp_path_factory, warehouse):
    """Return a function that attaches clean raw tables, plus any extra rows, to the warehouse."""

    def attach_raw_tables(**extra_rows):
        tables = {
            name: rows + extra_rows.get(name, [])
            for name, rows in make_clean_tables().items()
        }
        data_dir = write_tables(tmp_path_factory.mktemp("raw"), tables)
        for name in tables:
            warehouse.attach(name, table_path(data_dir, name))
        return read_raw_tables(warehouse.spark, data_dir)

    return attach_raw_tables


def test_warning_does_not_block_build(spark, warehouse, load):
    load(raw_units=[unit("a-R1", "3", unit_type=None, no_of_cas="two")])
    result = build.build_warehouse(spark, warehouse.location)
    assert result.passed
    status_counts_df = warehouse.read(build.BUILD_RESULTS).groupBy("status").count()
    assert dict(status_counts_df.collect()) == {"built": 8, "pass": 44, "warn": 1}
    assert_rows(
        warehouse.read(build.UNREADABLE_CELLS), [("raw_units", "no_of_cas", "two", 1)]
    )
    assert spark.sql("SELECT max(unit_number) FROM stg_units").first()[0] == 3


@pytest.mark.parametrize(
    ("table", "row", "failing", "blocked"),
    [
        (
            "raw_crash",
            crash("e-R1", year="20X9"),
            "stg_crash.not_null.crash_year",
            ALL_MARTS,
        ),
        ("raw_crash", crash("a-R1"), "stg_crash.unique.report_id", ALL_MARTS),
        (
            "raw_crash",
            crash("b-R1") | {"report_id": "b-R2"},
            "raw_crash.single_release",
            ALL_MARTS,
        ),
        ("raw_units", unit("a-R1", "01"), "stg_units.unique_key", [VEHICLE_MART]),
        ("raw_units", unit(None, "1"), "stg_units.count_reconciles", [VEHICLE_MART]),
        (
            "raw_casualty",
            casualty("a-R2"),
            "stg_casualty.relationships.report_id",
            [CASUALTY_MART],
        ),
        (
            "raw_crash",
            crash("e-R1", daynight="Dusk"),
            "stg_crash.accepted_values.day_or_night",
            ALL_MARTS,
        ),
    ],
)
def test_invalid_row_fails_check_and_blocks_downstream_marts(
    spark, warehouse, load, table, row, failing, blocked
):
    load(**{table: [row]})
    warehouse.replace(blocked[0], spark.range(1).toDF("old"))
    result = build.build_warehouse(spark, warehouse.location)
    assert [check.name for check in result.failed] == [failing]
    assert (result.passed, build.get_skipped_marts(result)) == (False, blocked)
    assert warehouse.read(blocked[0]).columns == ["old"]
    assert all(warehouse.exists(name) for name in ALL_MARTS if name not in blocked)
    assert {c.table for c in CHECKS if result.status(c) == "skipped"} == set(blocked)


@pytest.mark.parametrize(
    ("more_units", "failing"), [(4, []), (5, ["stg_units.units_per_crash"])]
)
def test_units_per_crash_upper_bound_is_inclusive(spark, load, more_units, failing):
    raw = load(raw_units=[unit("a-R1", str(3 + n)) for n in range(more_units)])
    assert [
        check.name for check in run_checks(spark, raw | stage_all(raw)).failed
    ] == failing


def test_build_rejects_raw_table_with_missing_column(spark, warehouse, load):
    warehouse.replace("raw_units", load()["raw_units"].drop("fire"))
    with pytest.raises(ValueError, match="raw_units lacks the columns fire"):
        build.build_warehouse(spark, warehouse.location)


def test_quarantine_separates_invalid_rows_without_data_loss(spark, warehouse):
    for table_type in TABLE_TYPES:
        warehouse.attach(
            table_type.raw_table,
            table_path(get_data_dir("sf0.01"), table_type.raw_table),
        )
    build.build_with_quarantine(spark, warehouse.location)
    valid = {
        table_type.raw_table: warehouse.read(build.valid_table_name(table_type))
        for table_type in TABLE_TYPES
    }
    for table_type in TABLE_TYPES:
        rejected_df = warehouse.read(build.quarantine_table_name(table_type)).select(
            *table_type.columns
        )
        assert_rows(
            valid[table_type.raw_table].union(rejected_df),
            warehouse.read(table_type.raw_table).collect(),
        )
    stored_marts = {name: warehouse.read(name) for name in ALL_MARTS}
    assert run_checks(spark, valid | stage_all(valid) | stored_marts).failed == []


def test_reports_read_stored_marts_and_apply_year_range(spark, warehouse, load):
    load(raw_crash=[crash("e-R1", year="1990")])
    build.rebuild_marts(spark, warehouse.location)
    load()
    build.rebuild_marts(spark, warehouse.location)
    load(raw_crash=[crash("not yet in the marts")])
    versions = [warehouse.version(name) for name in ALL_MARTS]

    published = dashboard.publish_dashboard(
        spark, warehouse.location, reports.YearRange(2020, 2020)
    )
    assert_rows(published["kpi_summary"], [(2019, 2020, "2019,2020", 4, 0, 0, 4)])
    assert_rows(published["top_weather"], [("Clear", 4, 0, 0)])
    assert_rows(published["casualties_by_age_type"], [("26–39", "Rider", 3)])
    assert_rows(published["top_vehicle_types"], [("Car", 6, 0, 0, 0)])
    assert_rows(published["severity_series"].drop("severity_type"), [(2020, 0)] * 3)
    assert [warehouse.version(name) for name in ALL_MARTS] == versions


def test_export_is_globally_sorted_across_part_files(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    name = "mart_high_risk_locations"
    mart_df = marts.mart_high_risk_locations(
        read_staged(spark, get_data_dir("sf0.01"), CRASH)
    )
    index_df = export.export_marts(spark, {name: mart_df}, tmp_path)

    files = sorted((tmp_path / name).glob("part-*"))
    rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    sort_keys = [(row["total_fatalities"], row["total_crashes"]) for row in rows]
    assert len(files) > 1 and list(rows[0]) == mart_df.columns
    assert sort_keys == sorted(
        sort_keys, key=lambda key: (key[0] is None, -(key[0] or 0), -key[1])
    )
    assert_rows(
        index_df.selectExpr("bigint(sort1)", "bigint(sort2)", "first_row", "last_row"),
        [
            (*k, sort_keys.index(k) + 1, sort_keys.index(k) + sort_keys.count(k))
            for k in set(sort_keys)
        ],
    )


def test_fatality_rate_counts_fatalities_not_fatal_crashes(load):
    staged = stage_all(
        load(raw_crash=[crash("e", csef_severity="4: Fatal", total_fats="2")])
    )
    locations_df = marts.mart_high_risk_locations(staged["stg_crash"])
    top_location = marts.order_mart("mart_high_risk_locations", locations_df).first()
    assert (top_location.fatal_crashes, top_location.fatality_rate_pct) == (1, 200.0)


@pytest.mark.parametrize(("count_unbelted", "expected"), [(False, 0), (True, 2)])
def test_unbelted_casualties_are_counted_only_when_enabled(
    load, count_unbelted, expected
):
    casualties = [
        casualty("a-R1", seat_belt=belt) for belt in ("Not Worn", "UNKNOWN", "Worn")
    ]
    staged = stage_all(load(raw_casualty=casualties))
    mart_df = marts.mart_casualty_demographics(
        staged["stg_casualty"], staged["stg_crash"], count_unbelted
    )
    assert mart_df.agg(F.sum("no_seatbelt_count")).first()[0] == expected


def test_vehicle_age_supports_fixed_year_or_crash_year(load):
    staged = stage_all(load(raw_units=[unit("a-R1", "3", veh_year="2018")]))
    units_df = staged["stg_units"].where("unit_number = 3")
    for as_of, age_group in ((2024, "6–10 years"), (F.col("crash_year"), "0–2 years")):
        enriched_df = context.enrich_units(units_df, staged["stg_crash"], as_of)
        assert enriched_df.first().vehicle_age_group == age_group


def test_strict_staging_fails_only_on_strict_columns(load):
    raw_df = load(raw_crash=[crash("e", area_speed="XXX"), crash("f", total_si="?")])[
        "raw_crash"
    ]
    assert (
        len(stage(raw_df.where("report_id != 'f'"), CRASH, strict=True).collect()) == 5
    )
    with pytest.raises(PySparkException, match="raw_crash.total_si must be a number"):
        stage(raw_df, CRASH, strict=True).collect()
