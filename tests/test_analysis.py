"""Tests for iterative and approximate analyses against brute force, and for skew handling."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from kerbstone.analysis import duplicates, queries, road_users, sketches, spatial
from kerbstone.models.staging import read_staged
from kerbstone.operators import proximity
from kerbstone.schema import CRASH
from kerbstone.session import create_local_df
from tests.support import assert_rows, run_sql


def test_kmeans_centres_match_twenty_lloyd_iterations(spark, any_data):
    rows = run_sql(
        any_data,
        """SELECT lga_name, longitude AS x, latitude AS y FROM {{stg_crash}}
        WHERE csef_severity IN ('2: MI', '3: SI', '4: Fatal')
            AND x BETWEEN 1 AND 1e8 AND y BETWEEN 1 AND 1e8""",
    )
    councils = [row[0] for row in rows]
    points = np.array([row[1:] for row in rows])
    top_councils = sorted(
        set(councils) - {None}, key=lambda name: (-councils.count(name), name)
    )[:12]
    centres = [points[np.array(councils) == name].mean(axis=0) for name in top_councils]

    def assign_clusters():
        nearest = np.argmin(
            [((points - centre) ** 2).sum(axis=1) for centre in centres], axis=0
        )
        return [(centre, points[nearest == n]) for n, centre in enumerate(centres)]

    for _ in range(20):
        centres = [
            cluster.mean(axis=0) if len(cluster) else centre
            for centre, cluster in assign_clusters()
        ]
    expected = [
        (
            n,
            *centre.tolist(),
            len(cluster),
            float(np.hypot(*(cluster - centre).T).mean()),
        )
        for n, (centre, cluster) in enumerate(assign_clusters(), 1)
    ]
    assert_rows(queries.injury_crash_centres(spark, any_data), expected)


def test_kmeans_assigns_ties_to_first_centre_and_keeps_empty_cluster(spark):
    crashes_df = create_local_df(
        spark,
        [(council, "2: MI", 5.0, 7.0) for council in "BA"],
        "lga_name string, csef_severity string, longitude double, latitude double",
    )
    expected = [(1, 5.0, 7.0, 2, 0.0), (2, 5.0, 7.0, 0, None)]
    assert_rows(spatial.injury_crash_centres(crashes_df), expected)
    assert spatial.injury_crash_centres(crashes_df.limit(0)).isEmpty()


def test_merged_site_sketches_are_accurate_within_five_percent(
    spark, any_data, warehouse
):
    crashes_df = read_staged(spark, any_data, CRASH)
    sketches.merge_site_sketches(crashes_df.where("dui_involved"), warehouse)
    merged_sketches = sketches.merge_site_sketches(
        crashes_df.where("NOT dui_involved"), warehouse
    )
    exact_counts = run_sql(
        any_data,
        """SELECT lga_name, crash_year, count(*), count(DISTINCT unique_loc) FROM {{stg_crash}}
        WHERE COLUMNS('lga_name|crash_year|unique_loc') IS NOT NULL GROUP BY CUBE (1, 2)""",
    )
    for estimates_df in (
        sketches.approx_distinct_sites(merged_sketches),
        queries.approx_distinct_sites(spark, any_data),
    ):
        actual = {row[:2]: row for row in estimates_df.collect()}
        assert len(actual) == len(exact_counts)
        for council, year, crash_count, site_count in exact_counts:
            assert actual[council, year].crashes == crash_count
            assert actual[council, year].approx_sites == pytest.approx(
                site_count, rel=0.05, abs=2
            )


def test_age_quantile_rank_error_is_within_one_percent(spark, any_data):
    groups = run_sql(
        any_data,
        """SELECT unit_type, driver_sex, list(driver_age ORDER BY driver_age) FROM {{stg_units}}
        WHERE unit_type IS NOT NULL AND driver_age IS NOT NULL GROUP BY ALL""",
    )
    actual = {
        r[:2]: r[2:]
        for r in queries.approx_driver_age_quantiles(spark, any_data).collect()
    }
    assert len(actual) == len(groups)
    for unit_type, sex, ages in groups:
        n, *estimates = actual[unit_type, sex]
        assert n == len(ages) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates, strict=True):
            min_rank = math.floor((quantile - 0.01) * n)
            max_rank = math.ceil((quantile + 0.01) * n)
            assert estimate in ages[max(min_rank, 1) - 1 : max_rank]


def test_busiest_sites_match_exact_heavy_hitters(spark, any_data):
    expected = run_sql(
        any_data,
        """SELECT unique_loc, count(*) AS n, (sum(count(*)) OVER ())::BIGINT AS total
        FROM {{stg_crash}} WHERE unique_loc IS NOT NULL GROUP BY 1 QUALIFY 1000 * n >= total""",
    )
    assert_rows(queries.approx_busiest_sites(spark, any_data), expected)


@pytest.mark.parametrize("busy", ["id < 100", "id % 1000 = 0", "id >= 99900"])
def test_finds_site_at_frequency_threshold_regardless_of_row_order(spark, busy):
    crashes_df = spark.range(100_000).selectExpr(
        f"if({busy}, 'busy', string(id)) AS unique_loc"
    )
    assert_rows(sketches.approx_busiest_sites(crashes_df), [("busy", 100, 100_000)])


def test_counts_ten_billion_colocated_pairs_without_materialising_them(spark):
    crashes_df = spark.range(200_000).selectExpr(
        "string(id) AS report_id",
        "9D AS longitude",
        "9D AS latitude",
        "'2020-01-01 10:00:0' || (id % 2) AS crash_date_time",
    )
    secondary_df = spatial.secondary_crashes(crashes_df).drop("report_id")
    assert_rows(
        secondary_df.groupBy(secondary_df.columns).count(), [("0", 1, 100_000, 100_000)]
    )


def make_sightings_df(spark, events):
    start = datetime(2019, 12, 31, 23)
    rows = [
        (report_id, str(start + timedelta(seconds=t)), x, y)
        for report_id, t, x, y in events
    ]
    schema = (
        "report_id string, crash_date_time string, longitude double, latitude double"
    )
    return create_local_df(spark, rows, schema)


def brute_force_followed_sightings(events, report_ids):
    ids, t, x, y = map(np.array, zip(*events, strict=True))
    for report_id in report_ids:
        gaps, dx, dy = (axis[ids == report_id, None] - axis for axis in (t, x, y))
        in_range = (
            (ids != report_id)
            & (gaps > 0)
            & (gaps <= 3_600)
            & (dx * dx + dy * dy <= 500**2)
        )
        if in_range.any():
            min_gap = int(gaps[in_range].min())
            primary_id = min(ids[(in_range & (gaps == min_gap)).any(axis=0)].tolist())
            yield report_id, primary_id, min_gap, len(set(ids[in_range.any(axis=0)]))


@pytest.mark.parametrize("slice_points", [150, 16_384])
def test_secondary_crashes_at_time_and_distance_boundaries(
    spark, monkeypatch, slice_points
):
    monkeypatch.setattr(proximity, "_SLICE_POINTS", slice_points)
    rng = random.Random(1)
    metres = [1500.0, 1700.0, 1999.5, 2000.0, 2100.0, 2300.0, 2400.0, 2500.1]
    report_ids = [
        *map(str, range(400)),
        *map(str, rng.choices(range(100), k=150)),
        *["hot"] * 200,
    ]
    seconds = [0, 1, 1_800, 3_600, 3_601, 5_400, 7_201, 20_000]
    events = [
        (report_id, rng.choice(seconds), *rng.choices(metres, k=2))
        for report_id in report_ids
    ]
    expected = brute_force_followed_sightings(events, set(report_ids))
    assert_rows(spatial.secondary_crashes(make_sightings_df(spark, events)), expected)


@pytest.mark.parametrize("side", [300, 1_200])
def test_counts_dense_distinct_points_without_materialising_pairs(spark, side):
    rng = random.Random(side)
    points = ([2_100 + side * rng.random() for _ in "xy"] for _ in range(50_000))
    events = [(str(n), rng.randrange(3_600), *point) for n, point in enumerate(points)]
    actual_df = spatial.secondary_crashes(make_sightings_df(spark, events)).where(
        "int(report_id) < 50"
    )
    assert_rows(actual_df, brute_force_followed_sightings(events, map(str, range(50))))


def test_counts_unit_pairs_in_skewed_report_without_materialising_them(spark):
    units_df = spark.range(10**6).selectExpr(
        "'a' AS report_id", "if(id = 0, 'Bus', 'Car') AS unit_type"
    )
    crashes_df = spark.range(10**6).selectExpr(
        "'a' AS report_id", "'4: Fatal' AS csef_severity"
    )
    expected = [
        ("Bus", "Car", 999_999, 1, 1),
        ("Car", "Car", math.comb(999_999, 2), 1, 1),
    ]
    assert_rows(road_users.unit_type_pairs(units_df, crashes_df), expected)


def test_identical_fingerprints_form_one_cluster(spark):
    fingerprint = [
        f"'x' AS {name}" for name in ("year", "month", "day", "time", "suburb")
    ]
    crashes_df = spark.range(100_000).selectExpr(
        "id || '-R' || (id % 2) AS report_id", *fingerprint
    )
    clusters = duplicates.duplicate_crash_clusters(crashes_df).groupBy(
        "cluster_id", "cluster_size"
    )
    assert_rows(clusters.count(), [("0-R0", 100_000, 100_000)])


def test_diagonally_adjacent_cells_form_one_zone(spark):
    zigzag = [(x, 5 + x % 2) for x in range(1, 201)]
    cells = [*zigzag, (500, 5)] * 6 + [(x, 50) for x in range(1, 1_000)]
    rows = [(str(n), 100.0 * x, 100.0 * y + 99) for n, (x, y) in enumerate(cells)]
    crashes_df = create_local_df(
        spark, rows, "report_id string, longitude double, latitude double"
    )
    zones_df = (
        spatial.hotspot_zones(crashes_df).drop("cell_x", "cell_y", "crashes").distinct()
    )
    assert_rows(zones_df, [(1, 6, 200, 1_200), (500, 5, 1, 6)])
