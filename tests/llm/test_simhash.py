"""Tests for SimHash fingerprints and pigeonring edges against a brute-force all-pairs search."""

import random
import re

import numpy as np
import pytest
import xxhash

from kerbstone.llm import queries
from kerbstone.llm.pigeonring import find_hamming_edges, ring_chains
from kerbstone.llm.simhash import drop_near_duplicates, near_duplicate_groups
from kerbstone.session import create_local_df, materialize
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows, get_data_dir, get_executed_plan, read_rows


def reference_simhash(text, shingle_size=4):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_size]), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    index_pairs = np.argwhere(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    )
    return [(fingerprints[i], fingerprints[j]) for i, j in index_pairs]


def brute_force_simhash_dedup(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 4)
    )
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        ids = [
            i
            for (i, _), other in zip(rows, fingerprints)
            if other in components[fingerprint] and i is not None
        ]
        yield doc_id, fingerprint, min(ids, default=None)


@pytest.mark.parametrize("distance", [0, 3, 4, 9])
def test_viable_chain_exists_within_hamming_distance(distance):
    rng = random.Random(0)
    rings = ring_chains(0xFF00, distance)
    free_bits = [bit for bit in range(64) if not 8 <= bit < 16]
    for _ in range(2000):
        diff_mask = sum(1 << bit for bit in rng.sample(free_bits, distance))
        chain_distances = [
            [(diff_mask & mask).bit_count() for mask in chains] for chains in rings
        ]
        assert any(
            all(bits <= limit for limit, bits in enumerate(distances))
            for distances in chain_distances
        )


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(4, 2048), (4, 60), (1, 8), (0, 8)]
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, distance, bucket_size
):
    rng = random.Random(distance)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centre = rng.getrandbits(64)
    random_values = [rng.getrandbits(64) for _ in range(200)]
    values = [
        flip_random_bits(centre, rng.randint(0, 7)) for _ in range(500)
    ] + random_values
    values += [
        flip_random_bits(value, distance + rng.randint(0, 1)) for value in random_values
    ]
    fingerprints = [value - 2**63 for value in values]
    df = create_local_df(spark, zip(fingerprints), "fingerprint long")
    edges = find_hamming_edges(df, distance, bucket_size).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (20, "ONE"),
        (21, "Two words"),
        (22, "two\twords\n"),
        (23, "a b c d e"),
    ]
    groups = near_duplicate_groups(documents(spark, rows)).collect()
    assert_rows(
        [(i, value % 2**64, group) for i, value, group in groups],
        brute_force_simhash_dedup(rows),
    )


def test_dedup_keeps_one_row_per_group(spark):
    long_text = generate_text(1, 3000)
    text_a = generate_text(2, 80)
    text_b = generate_text(3, 80)
    rows = [(doc_id, f"{long_text} {doc_id}") for doc_id in range(10, 40)] + [
        (None, long_text)
    ]
    rows += [
        (7, text_a),
        (7, text_a),
        (7, text_b),
        (None, "alone"),
        (2, None),
        (1, ""),
        (3, " "),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    expected = [
        (10, f"{long_text} 10"),
        (7, text_a),
        (7, text_b),
        (None, "alone"),
        (1, ""),
    ]
    assert_rows(deduped_df.select("doc_id", "text"), expected)
    assert_columns_preserved(deduped_df, docs)


def test_plan_shuffles_texts_once_and_avoids_cross_joins(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    docs = materialize(documents(spark, [(1, "a"), (2, "b")]))
    plan = get_executed_plan(drop_near_duplicates(docs))
    assert (
        plan.count("Exchange hashpartitioning(key") == 2
    ), "once for texts and once for keepers"
    edges = find_hamming_edges(docs.selectExpr("doc_id AS fingerprint"), 4)
    assert not re.search("Cartesian|NestedLoop", get_executed_plan(edges))


def test_query_matches_brute_force_on_sample_data(spark):
    data_dir = get_data_dir("sf0.01")
    rows = [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
    expected = [
        (doc_id, f"{value:016x}", group)
        for doc_id, value, group in brute_force_simhash_dedup(rows)
    ]
    assert_rows(queries.near_duplicates(spark, data_dir), expected)
