"""Test that per-key data quality checks scale their shuffle partitions with input size."""

import re

import pytest
from pyspark.sql import functions as F

from kerbstone.functions.measures import sums
from kerbstone.operators import grouping
from kerbstone.quality import checks
from kerbstone.session import materialize
from tests.support import assert_rows, get_executed_plan


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(grouping, "_TASK_ROWS", 100)


def get_min_shuffle_partitions(df):
    return min(
        map(int, re.findall(r"hashpartitioning\(.*, (\d+)\), ", get_executed_plan(df)))
    )


def test_hot_key_is_preaggregated_before_shuffle(spark):
    df = spark.range(20_000).selectExpr(
        "if(id < 10000, NULL, id % 2) AS report",
        "if(id < 10000, NULL, int(id)) AS number",
    )
    assert grouping._collapse_hot_rows(df).count() == 10_001
    key_aggs = [F.expr("sum(copies) AS total"), F.expr("1 AS keys")]
    counts = grouping.aggregate_nested(
        df, ["report"], ["number"], key_aggs, sums("total", "keys")
    )
    assert_rows(counts, [(None, 10_000, 1), (0, 5_000, 5_000), (1, 5_000, 5_000)])


def test_key_violation_check_scales_shuffle_partitions(spark, small_tasks):
    tables = {
        "crash": spark.range(500).selectExpr("id % 498 AS report"),
        "unit": spark.range(1_500).selectExpr(
            "if(id < 7, -1, 0) AS report", "int(id % 1490) AS n"
        ),
    }
    violations = checks.count_key_violations(
        tables, {"crash": ["report"], "unit": ["report", "n"]}, "crash"
    )
    assert get_min_shuffle_partitions(violations) >= 20
    assert_rows(violations, [((2, 0), (3, 7))])


def test_fingerprint_check_scales_shuffle_partitions(spark, small_tasks):
    raw_crashes = spark.range(2_000).selectExpr(
        "if(id = 1999, NULL, concat(id, '-R', id div 1998)) AS report_id",
        *("'2020' AS year", "'May' AS month", "'5' AS day"),
        "string(id % 1997) AS time",
        "string(NULL) AS suburb",
    )
    conflicts = checks.find_multi_release_fingerprints(materialize(raw_crashes))
    assert get_min_shuffle_partitions(conflicts) >= 20
    assert_rows(conflicts, [("2020", "May", "5", "1", None, 2)])


def test_crash_total_check_scales_shuffle_partitions(spark, small_tasks):
    crashes = spark.range(2).selectExpr(
        "id AS report_id",
        "1000 AS total_units",
        "0 AS total_casualties",
        "0 AS total_fatalities",
    )
    units = spark.range(1_000).selectExpr(
        "0L AS report_id", "nullif(int(id), 0) AS unit_number"
    )
    casualties = units.selectExpr(
        "*",
        "int(NULL) AS casualty_number",
        "if(unit_number > 899, 'Fatal', NULL) AS injury_extent",
    )
    mismatches = checks.find_total_mismatches(crashes, units.union(units), casualties)
    assert get_min_shuffle_partitions(mismatches) >= 30
    expected = [
        (0, "casualties", 0, 1_000),
        (0, "fatalities", 0, 100),
        (1, "units", 1_000, 0),
    ]
    assert_rows(mismatches, expected)
