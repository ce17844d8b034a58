"""Evaluate models on held-out data or on synthetic data with known ground truth."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbstone.learning import forecast, injury_risk, linkage, queries, typology
from kerbstone.models.staging import read_staged
from kerbstone.operators import bit_kmeans
from kerbstone.schema import CASUALTY, CRASH, UNITS
from kerbstone.session import create_local_df, materialize
from tests.samples import casualty, crash, unit
from tests.support import assert_rows, get_data_dir, run_sql, write_tables


def test_injury_risk_outperforms_crash_type_baseline_on_holdout_years(spark, tmp_path):
    data_dir = get_data_dir("sf0.01")
    result = injury_risk.backtest(
        read_staged(spark, data_dir, CRASH), str(tmp_path / "model")
    )
    ((holdout_count, baseline_loss),) = run_sql(
        data_dir,
        """WITH rated AS (
            SELECT crash_year > 2022 AS later, csef_severity <> '1: PDO' AS injured,
                (count(*) FILTER (injured AND NOT later) OVER kind + 1)
                    / (count(*) FILTER (NOT later) OVER kind + 2) AS rate
            FROM {{stg_crash}} WHERE csef_severity IN ('1: PDO', '2: MI', '3: SI', '4: Fatal')
            WINDOW kind AS (PARTITION BY crash_type)
        ) SELECT count(*), -avg(ln(if(injured, rate, 1 - rate))) FROM rated WHERE later""",
    )
    rows = result.predictions.collect()
    log_loss = -np.mean(
        [math.log(r.probability if r.injured else 1 - r.probability) for r in rows]
    )
    assert (len(rows), *result[1:]) == pytest.approx(
        (holdout_count, log_loss, baseline_loss)
    )
    assert log_loss < baseline_loss


def test_injury_scores_avoid_label_leakage_and_handle_edge_cases(
    spark, awkward_data, tmp_path
):
    crashes = read_staged(spark, awkward_data, CRASH)
    relabel_expr = (
        "if(crash_year > 2022 AND csef_severity = '1: PDO', '3: SI', csef_severity)"
    )
    relabelled = crashes.withColumn("csef_severity", F.expr(relabel_expr))
    original_scores, relabelled_scores = (
        injury_risk.backtest(df, str(tmp_path / name))
        .predictions.drop("injured")
        .collect()
        for name, df in (("first", crashes), ("second", relabelled))
    )
    assert_rows(original_scores, relabelled_scores)
    assert original_scores and all(0 < row.probability < 1 for row in original_scores)


def test_injury_risk_fit_warns_when_not_converged(spark, tmp_path, caplog):
    crashes = read_staged(spark, get_data_dir("sf0.001"), CRASH)
    profiles = crashes.selectExpr(
        "*", "csef_severity <=> '2: MI' AS injured", "1L AS crashes"
    )
    injury_risk.fit(profiles, str(tmp_path / "whole"))
    assert "not converged" not in caplog.text
    injury_risk.fit(profiles, str(tmp_path / "short"), max_iterations=2)
    assert "not converged" in caplog.text


def test_penalised_loss_gradient_is_zero_at_fitted_coefficients(spark, any_data):
    rows = run_sql(
        any_data,
        """SELECT true, casualty_type = 'Passenger', casualty_type = 'Pedestrian',
            casualty_type = 'Rider', sex = 'Male', age < 18, age > 74, thrown_out,
            trim(seat_belt, ' ') ILIKE 'not worn', trim(helmet, ' ') ILIKE 'not worn', hospitalised
        FROM {{stg_casualty}}""",
    )
    matrix = np.array([[bool(value) for value in row] for row in rows], dtype=float)
    features, labels = matrix[:, :-1], matrix[:, -1]
    actual = queries.hospitalisation_odds(spark, any_data).collect()
    coefficients = np.log([row.odds_ratio for row in actual])
    gradient = (
        features.T @ (1 / (1 + np.exp(-features @ coefficients)) - labels)
        + coefficients
    )
    assert np.abs(gradient).max() < 1e-8
    assert [row.casualties for row in actual] == features.sum(axis=0).tolist()


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_seasonal_naive_baseline(spark, size):
    result = forecast.backtest(read_staged(spark, get_data_dir(size), CRASH))
    actual, last_year, predicted = np.array(
        [row[2:] for row in result.predictions.collect()]
    ).T
    squared_errors = [
        ((estimate - actual) ** 2).sum() for estimate in (predicted, last_year)
    ]
    assert result[1:] == pytest.approx(squared_errors)
    assert result.model_error < 0.75 * result.baseline_error


def test_forecast_covers_every_month_without_holdout_leakage(spark, any_data):
    crashes = read_staged(spark, any_data, CRASH)
    predictions = forecast.backtest(crashes).predictions
    expected_counts = run_sql(
        any_data,
        """SELECT lga_name, month, count(*) FILTER (crash_year = 2025 AND crash_month = month),
            count(*) FILTER (crash_year = 2024 AND crash_month = month)
        FROM {{stg_crash}}, range(1, 13) AS months(month)
        WHERE lga_name IS NOT NULL AND crash_month BETWEEN 1 AND 12
        GROUP BY ALL HAVING min(crash_year) < 2025""",
    )
    assert_rows(predictions.drop("forecast_crashes"), expected_counts)
    train_only = forecast.backtest(crashes.where("crash_year < 2025")).predictions.drop(
        "actual_crashes"
    )
    assert_rows(predictions.drop("actual_crashes"), train_only.collect())
    assert all(0 <= row.forecast_crashes < math.inf for row in train_only.collect())


def test_forecast_has_no_lookback_limit(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"raw_crash": [crash(name, year="1950") for name in "abc"]}
    )
    forecasts = queries.monthly_crash_forecast(spark, data_dir).collect()
    assert sum(row.forecast_crashes for row in forecasts) == pytest.approx(3)


def test_typology_recovers_clusters_using_features_from_all_three_tables(
    spark, tmp_path
):
    rng = random.Random(3)
    tables = {"raw_crash": [], "raw_units": [], "raw_casualty": []}
    for cluster, size in (("town", 90), ("country", 60), ("walker", 30)):
        for report_id in (f"{cluster}-{n}" for n in range(size)):
            area = (
                {"stats_area": "Country", "area_speed": "110"}
                if cluster == "country"
                else {}
            )
            moisture = "Wet" if rng.random() < 0.1 else "Dry"
            tables["raw_crash"].append(crash(report_id, moisture_cond=moisture, **area))
            tables["raw_units"].append(unit(report_id, "1"))
            if cluster == "walker":
                tables["raw_units"].append(unit(report_id, "2", unit_type="On foot"))
                tables["raw_casualty"].append(
                    casualty(report_id, casualty_type="Pedestrian")
                )
    data_dir = write_tables(tmp_path, tables)
    staged = (read_staged(spark, data_dir, table) for table in (CRASH, UNITS, CASUALTY))
    result = typology.learn_typology(*staged, k=3)
    actual = Counter(
        (r.report_id.split("-")[0], r.kind_id) for r in result.assignments.collect()
    )
    assert actual == {("town", 1): 90, ("country", 2): 60, ("walker", 3): 30}
    pedestrian = result.kinds.where(
        "kind_id = 3 AND trait = 'casualty_type=Pedestrian'"
    ).first()
    assert (pedestrian.kind_share, pedestrian.overall_share) == pytest.approx(
        (1, 1 / 6)
    )
    assert "unit_type=On foot" in pedestrian.description


def test_typology_finds_cluster_distinguished_only_by_rarest_category(spark, tmp_path):
    common = [
        unit(str(n), str(k), unit_type=f"type {k}")
        for n in range(20)
        for k in range(90)
    ]
    rare = [unit(str(n), "99", unit_type="zebra") for n in range(3)]
    tables = {
        "raw_crash": [crash(str(n)) for n in range(20)],
        "raw_units": common + rare,
    }
    cluster = queries.crash_typology(spark, write_tables(tmp_path, tables)).where(
        "kind_id = 2"
    )
    assert_rows(
        cluster.drop("kind_id"), [(str(n), "unit_type=zebra", 0.0) for n in range(3)]
    )


def test_kmeans_finds_low_weight_cluster_and_warns_when_not_converged(spark, caplog):
    high_weight = [([n, 0], 2) for n in range(6_000)]
    low_weight = [([n, -1], 1) for n in range(1_500)]
    points = create_local_df(
        spark, high_weight + low_weight, "bits array<long>, weight long"
    ).coalesce(2)
    centroids, sizes = bit_kmeans.fit(points, width=128, k=2, seed=1)
    assert sizes.tolist() == [12_000, 1_500] and centroids[:, -1].tolist() == [0, 1]
    assert "not settled" not in caplog.text
    bit_kmeans.fit(points, width=128, k=2, seed=1, max_iterations=1)
    assert "not settled" in caplog.text


def test_typology_assigns_every_crash_report_once(spark, any_data):
    assignments = queries.crash_typology(spark, any_data).where(
        "kind_id BETWEEN 1 AND 8"
    )
    expected_ids = run_sql(any_data, "SELECT DISTINCT report_id FROM {{stg_crash}}")
    assert_rows(assignments.select("report_id"), expected_ids)


def test_linkage_matches_renumbered_crashes_with_revised_time_or_site(spark, tmp_path):
    rng = random.Random(4)

    def sample_time():
        return {"time": f"{rng.randrange(24)}:{rng.randrange(60):02}"}

    def sample_site():
        return {"unique_loc": f"L{rng.randrange(2_000)}", "suburb": "North"}

    def make_crash(report_id):
        attributes = {
            "day": str(rng.randrange(1, 29)),
            "crash_type": rng.choice("abcdef"),
        }
        road = {
            "area_speed": rng.choice(["50", "60"]),
            "lga_name": rng.choice("abcdefgh"),
        }
        return crash(report_id, **attributes, **road, **sample_time(), **sample_site())

    originals = [make_crash(f"{n}-R1") for n in range(2_000)]
    unrelated = [make_crash(f"stranger{n}-R2") for n in range(200)]
    duplicates = [
        row
        | {"report_id": f"renumbered{n}-R2" if n < 200 else f"{n}-R2"}
        | [sample_time, sample_site][n % 2]()
        for n, row in enumerate(originals[:300])
    ]
    placeholder = {"day": "31", "time": "00:00", "unique_loc": "L0"}
    hot_block = [
        make_crash(f"undated{n}-R{n % 40}") | placeholder for n in range(1_200)
    ]
    data_dir = write_tables(
        tmp_path, {"raw_crash": originals + unrelated + duplicates + hot_block}
    )
    staged = (read_staged(spark, data_dir, table) for table in (CRASH, UNITS))
    result = linkage.match_renumbered_crashes(*staged)

    matches = result.matches.where("report_id != crash_id").collect()
    actual = {(row.report_id, row.crash_id) for row in matches}
    expected = {(f"renumbered{n}-R2", f"{n}-R1") for n in range(200)}
    assert len(actual & expected) > 0.95 * max(len(actual), len(expected))
    assert result.recall > 0.95
    assert all("time" in row.agrees_on or "site" in row.agrees_on for row in matches)


@pytest.mark.parametrize("revision", ["across midnight", "time and place", "crowded"])
def test_linkage_tolerates_small_time_and_location_offsets(spark, tmp_path, revision):
    rng, tables = random.Random(5), {"raw_crash": []}

    def make_fields(minute, x, y):
        timestamp = datetime(2019, 12, 25) + timedelta(minutes=minute)
        date = {
            part: str(getattr(timestamp, part)) for part in ("year", "month", "day")
        }
        location = {
            "accloc_x": f"{x:.1f}",
            "accloc_y": f"{y:.1f}",
            "unique_loc": f"{x}/{y}",
        }
        return {"time": f"{timestamp:%H:%M}", **date, **location}

    for n in range(2_400):
        minutes, extent = (
            (600, 1_000) if revision == "crowded" else (14 * 1_440, 50_000)
        )
        point = [rng.randrange(minutes), rng.uniform(9, extent), rng.uniform(9, extent)]
        attrs = {"crash_type": rng.choice("ab"), "lga_name": rng.choice("abcdefgh")}
        shifted = [point[0] + 1, point[1] + 1, point[2]]
        if revision == "across midnight" and n < 100:
            point[0] = point[0] // 1_440 * 1_440 + 1_437
            shifted = [point[0] + 5, *point[1:]]
        tables["raw_crash"].append(
            crash(f"{n}-R{1 + n // 2_000}", **attrs, **make_fields(*point))
        )
        if n < 100:
            tables["raw_crash"].append(
                crash(f"copy{n}-R2", **attrs, **make_fields(*shifted))
            )
    matches = queries.match_renumbered_crashes(spark, write_tables(tmp_path, tables))
    actual = {row[:2] for row in matches.where("report_id != crash_id").collect()}
    expected = {(f"copy{n}-R2", f"{n}-R1") for n in range(100)}
    assert len(actual & expected) >= 0.9 * max(len(actual), len(expected))


@pytest.mark.parametrize("revision", ["place", "hour"])
def test_linkage_matches_duplicates_without_units_in_large_blocks(
    spark, tmp_path, revision
):
    rng, rows = random.Random(6), []

    def make_report(report_id, lga, minute):
        x, y = (rng.uniform(9, 50_000) if revision == "place" else 500 for _ in "xy")
        location = {
            "accloc_x": f"{x:.1f}",
            "accloc_y": f"{y:.1f}",
            "unique_loc": f"{x}/{y}",
        }
        return crash(
            report_id, lga_name=lga, time=f"{minute // 60}:{minute % 60:02}", **location
        )

    for n in range(700):
        minute = 480 + rng.randrange(30 if revision == "place" else 600)
        rows.append(make_report(f"{n}-R{1 + n // 600}", f"council {n}", minute))
        if n < 100:
            rows.append(
                make_report(
                    f"copy{n}-R2", f"council {n}", minute + 60 * (revision == "hour")
                )
            )
    tables = {"raw_crash": [row | {"day": "5"} for row in rows]}
    matches = queries.match_renumbered_crashes(spark, write_tables(tmp_path, tables))
    actual = {row[:2] for row in matches.where("report_id != crash_id").collect()}
    assert len(actual) == 100
    assert actual == {(f"copy{n}-R2", f"{n}-R1") for n in range(100)}


def test_identical_reports_generate_each_candidate_pair_once(spark, tmp_path):
    rows = [
        crash(f"{n}-R{n % 2}", day="5", time="8:00", unique_loc="L1")
        for n in range(600)
    ]
    data_dir = write_tables(tmp_path, {"raw_crash": rows})
    staged = (read_staged(spark, data_dir, table) for table in (CRASH, UNITS))
    pairs = linkage._generate_candidate_pairs(linkage._extract_report_features(*staged))
    counts = pairs.selectExpr(
        "count(*)",
        "count(DISTINCT a.report_id, b.report_id)",
        "count_if(a.report_id < b.report_id AND block_size = 600)",
    )
    assert set(counts.first()) == {math.comb(600, 2)}


@pytest.fixture(scope="module")
def months_of_reports(spark, tmp_path_factory):
    rng = random.Random(7)
    rows = [
        crash(
            f"{n}-R{n % 2}",
            month=str(rng.randrange(1, 5)),
            day=str(rng.randrange(1, 32)),
            time=f"8:{rng.randrange(60):02}",
            unique_loc=rng.choice(["L1", "L2", None]),
            accloc_x=str(rng.randrange(500, 900)),
            accloc_y="500",
        )
        for n in range(1_000)
    ]
    data_dir = write_tables(tmp_path_factory.mktemp("months"), {"raw_crash": rows})
    staged = (read_staged(spark, data_dir, table) for table in (CRASH, UNITS))
    return materialize(linkage._extract_report_features(*staged))


def test_partitioning_limits_report_replication_across_blocks(months_of_reports):
    partitioned = linkage._partition_reports(months_of_reports, 4)
    row_count, block_memberships = partitioned.selectExpr(
        "count(*)", "sum(size(blocks))"
    ).first()
    assert row_count < 1_250 and block_memberships > 10_000


@pytest.mark.parametrize("task_reports", [100, 10_000])
def test_partitioning_preserves_all_candidate_pairs(
    months_of_reports, monkeypatch, task_reports
):
    monkeypatch.setattr(linkage, "_TASK_REPORTS", task_reports)
    monkeypatch.setattr(linkage, "_SLICE_REPORTS", 16)
    blocks = defaultdict(list)
    key_exprs = [expr for expr, _ in linkage._blocking_keys()]
    for report_id, *keys in sorted(
        months_of_reports.selectExpr("report_id", *key_exprs).collect()
    ):
        for key in filter(None, keys):
            blocks[key].append(report_id)
    min_block_sizes = {
        pair: len(members)
        for members in sorted(blocks.values(), key=len, reverse=True)
        for pair in itertools.combinations(members, 2)
    }
    pairs = linkage._generate_candidate_pairs(months_of_reports)
    expected = [(*pair, size) for pair, size in min_block_sizes.items()]
    assert_rows(pairs.select("a.report_id", "b.report_id", "block_size"), expected)


def test_linkage_matches_republished_crashes_without_using_ids(spark):
    staged = (
        read_staged(spark, get_data_dir("sf0.01"), table) for table in (CRASH, UNITS)
    )
    assert linkage.match_renumbered_crashes(*staged).recall > 0.95


@pytest.mark.parametrize(
    ("query", "rows_without_crashes", "rows_for_one_crash"),
    [
        (queries.injury_risk_model, 0, 1),
        (queries.hospitalisation_odds, 10, 10),
        (queries.monthly_crash_forecast, 0, 12),
        (queries.crash_typology, 0, 1),
        (queries.match_renumbered_crashes, 0, 0),
    ],
)
def test_models_handle_empty_and_single_row_input(
    spark, tmp_path, query, rows_without_crashes, rows_for_one_crash
):
    assert (
        len(query(spark, write_tables(tmp_path / "none", {})).collect())
        == rows_without_crashes
    )
    single_crash_dir = write_tables(
        tmp_path / "one", {"raw_crash": [crash("a", year="2024")]}
    )
    assert len(query(spark, single_crash_dir).collect()) == rows_for_one_crash
