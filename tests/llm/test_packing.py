"""Tests for sequence packing invariants and agreement with a reference best-fit algorithm."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from kerbstone.llm import queries
from kerbstone.llm.packing import (
    SEQUENCE_COSTS,
    SequenceSizes,
    pack_best_fit,
    pack_documents,
)
from kerbstone.llm.tokens import count_tokens
from kerbstone.session import create_local_df
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import assert_rows, get_data_dir

COSTS = {4: 6.0, 10: 11.0, 16: 20.0}


def make_token_counts_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, n_tokens long")


def group_and_validate_sequences(chunks, costs):
    """Group chunks by sequence and assert each sequence is contiguous and uses the cheapest size that fits."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.position):
        sequences[chunk.sequence_id].append(chunk)
    for seq in sequences.values():
        *starts, total = accumulate((chunk.n_tokens for chunk in seq), initial=0)
        cheapest = min((size for size in costs if size >= total), key=costs.get)
        assert [(chunk.position, chunk.capacity) for chunk in seq] == [
            (s, cheapest) for s in starts
        ]
    return sequences


def test_packing_matches_hand_computed_example(spark):
    # 12 tokens need capacity 16, and 4 fill the rest. 7 open a size-10 sequence (cheapest per token)
    # and 3 fill it. 2 open another size-10 sequence, later resized to 4. 32 split into two full chunks.
    rows = [(1, 12), (2, 7), (3, 4), (4, 3), (5, 2), (6, 32), (7, 0), (8, None)]
    sequences = group_and_validate_sequences(
        pack_documents(make_token_counts_df(spark, rows), COSTS).collect(), COSTS
    )
    actual = [
        (seq[0].capacity, [chunk.doc_id for chunk in seq]) for seq in sequences.values()
    ]
    assert sorted(actual) == [
        (4, [5]),
        (10, [2, 4]),
        (16, [1, 3]),
        (16, [6]),
        (16, [6]),
    ]


@pytest.mark.parametrize("seed", range(5))
def test_assigns_each_chunk_to_best_fitting_open_sequence(seed):
    tokens = np.random.default_rng(seed).integers(1, 17, 300)
    sequence_ids, _, _ = pack_best_fit(tokens, SequenceSizes(COSTS))
    free_capacity = {}
    for i in np.argsort(-tokens, kind="stable"):
        if candidates := [free for free in free_capacity.values() if free >= tokens[i]]:
            assert free_capacity[sequence_ids[i]] == min(candidates)
        else:
            assert sequence_ids[i] not in free_capacity
            free_capacity[sequence_ids[i]] = 10 if tokens[i] <= 10 else 16
        free_capacity[sequence_ids[i]] -= tokens[i]


def test_packing_spreads_hot_key_across_shards_and_ignores_input_partitioning(spark):
    rng = random.Random(0)
    rows = [(doc_id, rng.randint(1, 40)) for doc_id in range(600)] + [(None, 3)] * 1001
    input_dfs = (
        make_token_counts_df(spark, rows).repartition(n_partitions)
        for n_partitions in (1, 7)
    )
    chunks, repartitioned_chunks = (
        pack_documents(df, COSTS, shard_pieces=200).collect() for df in input_dfs
    )
    assert_rows(chunks, repartitioned_chunks)
    group_and_validate_sequences(chunks, COSTS)
    expected = [
        (i, start // 16, start, min(16, size - start))
        for i, size in rows
        for start in range(0, size, 16)
    ]
    assert_rows([chunk[:4] for chunk in chunks], expected)
    assert max(Counter(chunk.sequence_id >> 32 for chunk in chunks).values()) < 300


def test_preserves_all_tokens_of_edge_case_rows(spark):
    counts = count_tokens(documents(spark, make_edge_case_rows()))
    chunks = pack_documents(counts).collect()
    group_and_validate_sequences(chunks, SEQUENCE_COSTS)
    assert sum(chunk.n_tokens for chunk in chunks) == sum(
        row.n_tokens for row in counts.collect()
    )
    assert sum(chunk.piece == 0 for chunk in chunks) == len(make_edge_case_rows())


def test_padding_overhead_is_low_on_sample_data(spark):
    chunks = queries.packed_sequences(spark, get_data_dir("sf0.01")).collect()
    capacity = sum(
        seq[0].capacity
        for seq in group_and_validate_sequences(chunks, SEQUENCE_COSTS).values()
    )
    assert sum(chunk.n_tokens for chunk in chunks) > 0.98 * capacity
