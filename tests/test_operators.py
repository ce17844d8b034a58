"""Tests that the generic operators match their naive equivalents and mitigate data skew."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kerbstone.operators import components
from kerbstone.operators.iceberg import iceberg_cube
from kerbstone.operators.joins import join_counts, lookup, salted_join, salted_lookup
from kerbstone.operators.rows import count_rows, dedup_first, spread
from kerbstone.session import create_local_df, materialize
from tests.support import assert_rows, get_executed_plan

FORCE_SHUFFLE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def compute_checksum(df):
    return df.agg(F.count("*"), F.sum(F.hash(*sorted(df.columns)))).first()


def get_max_partition_fraction(df):
    sizes = [
        n for _, n in df.select(F.spark_partition_id()).groupBy(1).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_splits_hot_keys_on_either_side(spark, settings, how):
    settings(FORCE_SHUFFLE_CONFIG | {"spark.sql.shuffle.partitions": 32})
    # The hot-key rows are exact duplicates, so hashing their column values cannot split them.
    left_df = spark.range(300_000, numPartitions=60).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 6 = 1 THEN NULL ELSE id END AS k",
        "'left' AS a",
    )
    right_df = spark.range(-1, 300_000, numPartitions=8).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 2 WHEN id % 3 = 1 THEN NULL ELSE id END AS k",
        "id AS b",
    )
    plain_df = left_df.join(right_df, "k", how)
    salted_df = salted_join(left_df, right_df, ["k"], how)
    assert salted_df.columns == plain_df.columns
    assert compute_checksum(salted_df) == compute_checksum(plain_df)
    assert (
        get_max_partition_fraction(salted_df)
        < 0.1
        < 0.24
        < get_max_partition_fraction(plain_df)
    )


@pytest.mark.parametrize("how", ["left", "left_semi"])
def test_salted_lookup_splits_hot_composite_key_containing_null(spark, settings, how):
    settings(FORCE_SHUFFLE_CONFIG | {"spark.sql.shuffle.partitions": 32})
    df = spark.range(100_000).selectExpr(
        "if(id % 3 > 0, id, NULL) AS k", "'x' AS j", "id"
    )
    lookup_df = df.groupBy("k", "j").count().where("k IS NULL OR k % 2 = 0")
    plain_df, salted_df = (
        join(df, lookup_df, ["k", "j"], how) for join in (lookup, salted_lookup)
    )
    assert salted_df.columns == plain_df.columns
    assert compute_checksum(salted_df) == compute_checksum(plain_df)
    assert (
        get_max_partition_fraction(salted_df)
        < 0.15
        < 0.33
        < get_max_partition_fraction(plain_df)
    )


def test_salted_join_rejects_unsupported_join_types(spark):
    with pytest.raises(ValueError, match="inner"):
        salted_join(spark.range(1), spark.range(1), ["id"], "full")


def test_join_counts_avoids_row_explosion_when_both_sides_are_skewed(spark):
    keys_df = spark.range(300_000).selectExpr("if(id % 3 = 0, -1, id) AS k")
    joined_df = join_counts(
        keys_df.selectExpr("k", "1 AS a"),
        keys_df.selectExpr("k", "2 AS b"),
        ["k"],
        ["a", "b"],
    )
    assert joined_df.selectExpr("count(*)", "sum(a * b)").first() == (
        200_001,
        2 * (10**10 + 200_000),
    )


def test_lookup_allows_aqe_skew_join_between_aggregations(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(100_000, numPartitions=8).selectExpr(
        "if(id % 10 > 0, -1, id) AS k", "id"
    )
    totals_df = (
        lookup(df, df.groupBy("k").count(), ["k"]).groupBy("k").sum("id", "count")
    )
    assert len(totals_df.collect()) == 10_001
    assert "skew=true" in get_executed_plan(totals_df)


def test_lookup_matches_null_keys(spark):
    df = create_local_df(spark, [(None,), ("",), ("a",)], "k string")
    lookup_df = create_local_df(spark, [(None, 1), ("a", 2)], "k string, v int")
    assert_rows(lookup(df, lookup_df, ["k"]), [(None, 1), ("", None), ("a", 2)])


@pytest.mark.parametrize("partitions", [1, 5])
def test_dedup_first_keeps_entire_first_row_per_key(spark, partitions):
    rows = [
        ("a", 2, 1, "x"),
        ("a", 1, 5, "y"),
        ("a", 1, 2, None),
        (None, 1, 9, "z"),
        (None, 3, 1, ""),
    ]
    df = create_local_df(spark, rows, "k string, rank int, line int, v string")
    deduped_df = dedup_first(df.repartition(partitions), ["k"], ["rank", "line"])
    assert_rows(deduped_df, [("a", 1, 2, None, 3), (None, 1, 9, "z", 2)])


def test_count_rows_includes_empty_dataframes(spark):
    assert count_rows({"none": spark.range(0), "some": spark.range(3)}) == {
        "none": 0,
        "some": 3,
    }


def test_spread_skips_repartition_at_default_parallelism(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert spread(df, "id") is df


def find_connected_components(edges):
    neighbours, component_by_node = {}, {}
    for a, b in edges:
        neighbours.setdefault(a, []).append(b)
        neighbours.setdefault(b, []).append(a)
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_by_node:
                component_by_node[node] = root
                stack += neighbours[node]
    return component_by_node.items()


def test_components_converge_quickly_on_chain_star_and_random_edges(
    spark, settings, monkeypatch
):
    settings(FORCE_SHUFFLE_CONFIG)
    writes = []
    monkeypatch.setattr(
        components, "materialize", lambda df: writes.append(df) or materialize(df)
    )
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(3_000)] + [
        (5_000, n) for n in range(4_000, 6_000)
    ]
    edges += [
        (rng.randrange(7_000, 9_000), rng.randrange(7_000, 9_000)) for _ in range(1_200)
    ]
    result_df = components.connected_components(
        create_local_df(spark, edges, "a long, b long")
    )
    assert_rows(result_df, find_connected_components(edges))
    assert 2 < len(writes) < 25


@pytest.mark.parametrize(
    "edges", [[], [("é", "z"), ("𝒜", "ｚ"), ("", "é"), ("x", "x")]]
)
def test_string_components_are_labelled_by_smallest_node_in_code_point_order(
    spark, edges
):
    result_df = components.connected_components(
        create_local_df(spark, edges, "a string, b string")
    )
    assert_rows(result_df, find_connected_components(edges))


def test_iceberg_cube_matches_brute_force_counts(spark):
    rng, dimensions = random.Random(2), list("abcdef")
    rows = [
        (*rng.choices([1, 1, 2, 3, None], k=6), rng.randrange(3)) for _ in range(80)
    ]
    totals = Counter()
    for *values, weight in rows:
        for pattern in itertools.product(*({value, None} for value in values)):
            totals[pattern] += weight
    df = create_local_df(
        spark, rows, ", ".join(f"{name} int" for name in [*dimensions, "n"])
    )
    expected = [(*pattern, n) for pattern, n in totals.items() if n >= 5]
    assert_rows(iceberg_cube(df, dimensions, "n", 5), expected)
