"""Tests for mart refresh, reconciliation and history, using synthetic releases and rows."""

from datetime import UTC, datetime

import pytest

from kerbstone.models import queries as models
from kerbstone.models.marts import build_marts
from kerbstone.models.staging import stage_all
from kerbstone.plans import build, incremental, ingest, mart_refresh, queries
from kerbstone.plans.reconcile import audit_marts
from kerbstone.sources.landing import LandingFolder
from kerbstone.sources.tables import read_raw_tables
from kerbstone.sources.warehouse import Warehouse
from tests.samples import casualty, make_clean_tables, crash, unit
from tests.support import (
    assert_rows,
    get_data_dir,
    read_all_files,
    run_sql,
    write_tables,
)
from tests.test_ingest import put

CRASH_HEADER = "REPORT_ID,Year,Suburb,LGA Name,CSEF Severity,Total Fats,ACCLOC_X\n"
FIRST = {
    "2019-2020_DATA_SA_Crash.csv": (
        f"{CRASH_HEADER}a,2019,North,Hills,2: MI,,10.25\nb,2020,North,Hills,2: MI,1,{10**30}\n"
        "c,2020,South,Hills,1: PDO,0,5\n"
    ),
    "2019-2020_DATA_SA_Units.csv": "REPORT_ID,Unit No.,Unit Type\na,1,Car\nb,1,Bus\nc,1,Van\n",
}
SECOND_RELEASE = {
    "2020-2021_DATA_SA_Crash.csv": f"{CRASH_HEADER}b,2020,East,Hills,4: Fatal,2,\n"
}


@pytest.fixture
def revised(spark, tmp_path, warehouse):
    """Return a landing folder with a release not yet loaded into the warehouse or its marts."""
    ingest.ingest_releases(spark, put(tmp_path / "landing", FIRST), warehouse.location)
    mart_refresh.store_marts_with_totals(warehouse)
    return LandingFolder(spark, put(tmp_path / "landing", SECOND_RELEASE))


def assert_matches_full_rebuild(warehouse):
    for name, mart in build_marts(
        stage_all(build.read_raw(warehouse, fill_missing=True))
    ).items():
        assert warehouse.read(name).dtypes == mart.dtypes
        assert_rows(warehouse.read(name), mart.collect())


def test_incremental_refresh_is_idempotent_and_matches_full_rebuild(revised, warehouse):
    change_sets = []
    incremental.apply_new_releases(revised, warehouse, change_sets.append)
    (changes,) = change_sets
    report_ids = {
        row.report_id for df in changes.tables.values() for row in df.collect()
    }
    assert report_ids == {"b", "c"}
    for _ in range(2):
        mart_refresh.refresh_marts(changes, warehouse)
    assert_matches_full_rebuild(warehouse)
    locations_df = warehouse.read("mart_high_risk_locations")
    expected = [("North", None, 10.25), ("East", 2, None)]
    assert_rows(
        locations_df.select("suburb", "total_fatalities", "avg_longitude"), expected
    )
    vehicles_df = warehouse.read("mart_vehicle_analysis").select(
        "unit_type", "csef_severity"
    )
    assert_rows(vehicles_df, [("Car", "2: MI"), ("Bus", "4: Fatal")])


@pytest.mark.parametrize("table", ["mart_vehicle_analysis", "raw_units"])
def test_interrupted_refresh_resumes_without_rebuild(
    revised, warehouse, monkeypatch, table
):
    original_publish, rebuilt = Warehouse.publish, []

    def fail_on_target_table(self, name, version):
        if name == table:
            raise ConnectionError
        original_publish(self, name, version)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Warehouse, "publish", fail_on_target_table)
        mart_refresh.update_with_marts(revised, warehouse)
    monkeypatch.setattr(
        mart_refresh, "store_marts_with_totals", lambda _, names: rebuilt.extend(names)
    )
    mart_refresh.update_with_marts(revised, warehouse)
    assert rebuilt == []
    assert_matches_full_rebuild(warehouse)


def test_audit_reconciles_row_counts_and_detects_stale_mart(spark, tmp_path, warehouse):
    tables = make_clean_tables()
    tables["raw_crash"] += [crash("a-R1"), crash("undated", year=None)]
    tables["raw_units"] += [
        unit(None, "1"),
        unit("x", "1", unit_type=None),
        unit("undated", "1"),
    ]
    warehouse.replace_all(
        read_raw_tables(spark, write_tables(tmp_path / "data", tables))
    )
    build.rebuild_marts(spark, warehouse.location)
    files_before = read_all_files(tmp_path / "warehouse")
    audit = audit_marts(spark, warehouse.location)
    assert audit.balanced and read_all_files(tmp_path / "warehouse") == files_before
    assert audit.rows.collect()[-1] == (
        "mart_vehicle_analysis",
        11,
        1,
        1,
        1,
        8,
        2,
        10,
        True,
    )

    warehouse.replace(
        "raw_casualty", warehouse.read("raw_casualty").where("report_id > 'b'")
    )
    audit = audit_marts(spark, warehouse.location)
    assert not audit.balanced
    assert_rows(
        audit.rows.where("NOT balanced").select("mart"),
        [("mart_casualty_demographics",)],
    )


def test_unbelted_occupants_are_counted_once_regardless_of_other_columns(
    spark, tmp_path
):
    occupants = [
        casualty("a", casualty_type="Driver", sex=None, seat_belt="Not Worn"),
        casualty("a", casualty_type="Passenger", seat_belt=" UNKNOWN "),
        casualty("a", casualty_type="Passenger", seat_belt="Worn"),
        casualty("a", casualty_type="Rider", seat_belt="Not Worn"),
        casualty("no crash", casualty_type="Driver"),
    ]
    tables = {
        "raw_casualty": occupants,
        "raw_crash": [crash("a"), crash("a", year="2019")],
    }
    result_df = models.unbelted_casualties(spark, write_tables(tmp_path, tables))
    assert_rows(result_df, [(2020, 3, 2, 66.67), (None, 1, 0, 0.0)])


def test_history_closes_version_when_yearly_totals_change_or_are_removed(
    spark, tmp_path
):
    ids_by_release = {
        "2020": "ab",
        "2020-2021": "ab",
        "2020-2022": "",
        "2020-2023": "ab",
    }
    ids_by_release["2020-2024"] = "abc"
    tables = {"release_files": [], "release_lines": []}
    for day, (years, ids) in enumerate(ids_by_release.items(), 1):
        file = {"file_path": f"{years}_DATA_SA_Crash.csv"}
        metadata = {
            "landed_at": datetime(2025, 1, day, tzinfo=UTC),
            "header_line": CRASH_HEADER.strip(),
        }
        tables["release_files"].append(file | metadata)
        lines = enumerate((f"{report_id},2020,,,2: MI" for report_id in ids), 10 * day)
        tables["release_lines"] += [
            file | {"line_id": n, "line_text": text} for n, text in lines
        ]
    history_df = queries.yearly_totals_history(spark, write_tables(tmp_path, tables))
    versions_df = history_df.selectExpr(
        "day(valid_from)", "day(valid_until)", "total_crashes"
    )
    assert_rows(versions_df, [(1, 3, 2), (4, 5, 2), (5, None, 3)])


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_history_matches_point_in_time_load_for_each_release(spark, awkward_data, data):
    data_dir = get_data_dir("sf0.001") if data == "sample" else awkward_data
    history_df = queries.yearly_totals_history(spark, data_dir).selectExpr(
        "unix_micros(valid_from)",
        "coalesce(unix_micros(valid_until), 1L << 62)",
        "* EXCEPT (valid_from, valid_until)",
    )
    versions = history_df.collect()
    release_times_sql = """SELECT DISTINCT epoch_us(landed_at)
        FROM release_files JOIN {{release_ranges}} USING (file_path) WHERE table_type = 'Crash'"""
    totals_sql = """WITH release_files AS (FROM release_files WHERE epoch_us(landed_at) <= %d),
            raw_crash AS {{merge_crash_releases}}
        SELECT crash_year, sum(total_crashes), coalesce(sum(total_fatalities), 0),
            coalesce(sum(total_serious_injuries), 0), coalesce(sum(total_casualties), 0)
        FROM {{mart_crash_severity_trends}} GROUP BY 1"""
    for (as_of,) in run_sql(data_dir, release_times_sql):
        active_rows = [row[2:] for row in versions if row[0] <= as_of < row[1]]
        assert_rows(active_rows, run_sql(data_dir, totals_sql % as_of))
