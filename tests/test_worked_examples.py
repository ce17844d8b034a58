"""Tests for queries on small synthetic datasets with hand-calculated expected results."""

import pytest

from kerbstone.analysis import queries as analysis
from kerbstone.releases import queries as releases
from tests.samples import casualty, crash, unit
from tests.support import assert_rows, write_tables

OLD, MIDDLE, NEW = (f"2020{end}_DATA_SA_Crash.csv" for end in ("", "-2021", "-2022"))


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, tables))


@pytest.fixture
def three_releases():
    files = {
        OLD: ["a-R1,2020,North", "b-R1,2020,North", "c-R1,2020,West"],
        MIDDLE: [
            "a-R2,2020,South",
            "a-R2,2020,ignored",
            "c-R2,2020,West",
            "e-R2,2020,East",
        ],
        NEW: ["a-R3,2020.0,North", "b-R3,2020,North", "e-R3,2020,East"],
    }
    lines = [
        {"file_path": name, "line_text": line} for name in files for line in files[name]
    ]
    return {
        "release_files": [
            {"file_path": n, "header_line": "REPORT_ID,Year,Suburb"} for n in files
        ],
        "release_lines": [
            line | {"line_id": line_id} for line_id, line in enumerate(lines)
        ],
    }


def test_rolling_trends_treat_missing_year_as_gap(run):
    years = ["2018"] * 2 + ["2019"] * 3 + ["2021"]
    rows = [crash(str(n), year=year, total_fats="1") for n, year in enumerate(years)]
    assert_rows(
        run(analysis.severity_rolling_trends, raw_crash=rows).drop("csef_severity"),
        [
            (2018, 2, None, None, 1, 2.0, 2),
            (2019, 3, 2, 50.0, 2, 2.5, 5),
            (2021, 1, None, None, 2, 2.0, 4),
        ],
    )


def test_black_spot_requires_three_distinct_injury_crashes_within_five_years(run):
    sites = {
        "spot": [2012, 2014, 2016, 2018, 2024],
        "spread": [2012, 2014, 2017],
        "two": [1, 1, 2],
    }
    rows = [
        crash(str(y), unique_loc=site, year=str(y))
        for site in sites
        for y in sites[site]
    ]
    rows.append(crash("unhurt", unique_loc="two", year="2", csef_severity="1: PDO"))
    assert_rows(
        run(analysis.black_spot_sites, raw_crash=rows), [("spot", 3, 2018, 5, 2024)]
    )


def test_restraint_outcomes_count_per_device_without_fan_out_from_duplicate_units(run):
    casualties = [
        casualty("a", seat_belt=" NOT worn ", injury_extent="Fatal", thrown_out="Y"),
        casualty("a", seat_belt="Not Worn", helmet="?", hospital="General"),
        casualty("a", und_unit_number=None, helmet="Worn", injury_extent="Serious"),
        casualty("a"),
    ]
    units = [unit("a", "1"), unit("a", "01", unit_type="Bus"), unit("a", None)]
    assert_rows(
        run(analysis.restraint_outcomes, raw_casualty=casualties, raw_units=units),
        [
            ("Bus", "seat_belt", "not worn", 2, 1, 1, 1, 50.0),
            ("Bus", "helmet", "other", 1, 1, 0, 0, 0.0),
            (None, "helmet", "worn", 1, 0, 0, 1, 100.0),
        ],
    )


def test_revisions_compare_two_highest_priority_releases(run, three_releases):
    changes = [("a", "changed", "suburb"), ("b", "added", ""), ("c", "removed", "")]
    expected = [(2020, stem, MIDDLE, NEW, *change) for stem, *change in changes]
    assert_rows(run(releases.release_revisions, **three_releases), expected)


def test_history_adds_version_for_reverted_value_but_not_for_release_gap(
    run, three_releases
):
    history_df = run(releases.crash_version_history, **three_releases).where(
        "stem < 'c'"
    )
    assert_rows(
        history_df.select(
            "stem", "version", "suburb", "from_file", "until_file", "sightings"
        ),
        [
            ("a", 1, "North", OLD, MIDDLE, 1),
            ("a", 2, "South", MIDDLE, NEW, 1),
            ("a", 3, "North", NEW, None, 1),
            ("b", 1, "North", OLD, None, 2),
        ],
    )
