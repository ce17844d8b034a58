"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from kerbstone.cli import discover_queries
from kerbstone.models.staging import stage_all
from kerbstone.quality.checks import count_key_violations
from kerbstone.quality.suite import UNIQUE_KEYS
from kerbstone.sources.tables import read_raw_tables
from tests.support import get_data_dir, get_executed_plan

QUERIES = discover_queries()
RELATIONAL_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in ("releases", "models", "quality")
]


@pytest.fixture
def plan_of(spark, settings):
    settings(
        {
            "spark.sql.maxMetadataStringLength": 10_000,
            "spark.sql.debug.maxToStringFields": 999,
        }
    )
    return lambda name: get_executed_plan(QUERIES[name](spark, get_data_dir("sf0.001")))


@pytest.mark.parametrize("name", RELATIONAL_QUERIES)
def test_plan_has_no_python_udfs_or_cross_joins(plan_of, name):
    assert not re.search("EvalPython|MapIn|Cartesian|NestedLoop", plan_of(name))


def test_report_uses_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("top_weather")
    columns = re.findall(r"(\w+):string", re.search("ReadSchema: .*", plan)[0])
    mart_keys = [
        "daynight",
        "area_speed",
        "road_surface",
        "moisture_cond",
        "weather_cond",
    ]
    assert columns == ["report_id", *mart_keys, "total_fats", "total_si"]
    assert "IsNotNull(weather_cond)" in plan


def test_merge_parses_each_line_once_and_shuffles_once(plan_of):
    plan = plan_of("merge_crash_releases")
    assert plan.count("regexp_extract_all") == plan.count("ENSURE_REQUIREMENTS") == 1
    assert "partial_min_by" in plan


@pytest.mark.parametrize(
    "name", ["read_release_csv", "union_releases", "crash_version_history"]
)
def test_lines_are_not_shuffled_by_file_path(plan_of, settings, name):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert not re.search(r"hashpartitioning\(file_path#\d+, \d+\)", plan_of(name))


def test_key_and_orphan_checks_scan_and_shuffle_rows_once(spark):
    staged_tables = stage_all(read_raw_tables(spark, get_data_dir("sf0.001")))
    plan = get_executed_plan(
        count_key_violations(staged_tables, UNIQUE_KEYS, "stg_crash")
    )
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (3, 2)


def test_superseded_files_are_excluded_by_predicate_pushdown(plan_of):
    filters = re.search("PushedFilters: .*", plan_of("merge_crash_releases"))[0]
    assert (
        "2023-2025_DATA_SA_Crash.csv" in filters
        and "2022_DATA_SA_Crash.csv" not in filters
    )
