"""Tests for decontamination against a brute-force window scan, using synthetic benchmark items."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kerbstone.llm import queries
from kerbstone.llm.decontamination import (
    ItemIndex,
    Matching,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    build_item_detector,
)
from kerbstone.session import create_local_df
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows, get_data_dir, read_rows

BENCHMARK_ITEMS = [
    (item_id, generate_text(1000 + item_id, 12 + 7 * item_id)) for item_id in range(8)
]


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


def tokenize_words(text):
    return re.findall(r"[^\W_]+", text.casefold())


def compute_shingle_weights(words):
    weights = Counter()
    for i in range(len(words) - 4):
        weights[tuple(words[i : i + 5])] += len("".join(words[i : i + 5]).encode())
    return weights


def brute_force_contamination(rows, items):
    for doc_id, words in ((doc_id, tokenize_words(text)) for doc_id, text in rows):
        for item_id, item in (
            (item_id, tokenize_words(text)) for item_id, text in items
        ):
            item_weights, starts = compute_shingle_weights(item), range(
                max(len(words) - len(item), 0) + 1
            )
            window_weights = [
                compute_shingle_weights(words[i : i + len(item)]) for i in starts
            ]
            scores = [
                2 * (w & item_weights).total() / (w + item_weights).total()
                for w in window_weights
            ]
            if max(scores) >= 0.8:
                yield doc_id, item_id, max(scores), scores.index(max(scores))


@pytest.fixture(scope="module")
def edited_copies():
    rng, rows = random.Random(0), []
    for doc_id in range(120):
        words = rng.choice(BENCHMARK_ITEMS)[1].split()
        for _ in range(rng.randint(0, 3)):
            edit_pos = rng.randrange(len(words))
            words[edit_pos : edit_pos + rng.randint(0, 1)] = ["edit"] * rng.randint(
                0, 1
            )
        padding = (generate_text(rng.random(), rng.choice([0, 15])) for _ in range(2))
        rows.append((doc_id, f" {' '.join(words)} ".join(padding)))
    return rows, list(brute_force_contamination(rows, BENCHMARK_ITEMS))


@pytest.mark.parametrize("radius", [0, 1, 6, 13])
def test_index_returns_all_fingerprints_within_hamming_radius(radius):
    rng = random.Random(radius)
    items = pa.table(
        {"item_id": range(50), "text": [generate_text(seed, 20) for seed in range(50)]}
    )
    index = ItemIndex(items, Matching(radius=radius))
    bit_flips = (rng.sample(range(64), radius + rng.randint(0, 1)) for _ in range(2000))
    fingerprints = np.tile(index._prints, 40) ^ np.uint64(
        [sum(1 << b for b in bits) for bits in bit_flips]
    )
    window_indices, item_indices, _ = index.within_radius(
        fingerprints, np.full(2000, 20)
    )
    expected = np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ index._prints) <= radius
    )
    assert np.array_equal(np.column_stack([window_indices, item_indices]), expected)


def test_large_radius_matches_brute_force(spark, edited_copies):
    rows, expected = edited_copies
    config = Matching(radius=40, block_bytes=1500)
    leaks = find_leaks(
        documents(spark, rows), benchmark(spark, BENCHMARK_ITEMS), config
    )
    assert_rows(leaks.select("doc_id", "item_id", "similarity", "first_word"), expected)
    assert 40 < len(expected) < 110


def test_default_radius_finds_all_edited_copies(spark, edited_copies):
    rows, expected = edited_copies
    leaks = find_leaks(documents(spark, rows), benchmark(spark, BENCHMARK_ITEMS))
    actual = {row[:2] for row in leaks.collect()}
    assert actual == {leak[:2] for leak in expected}


@pytest.mark.parametrize("matching", [Matching(), Matching(radius=0)])
def test_finds_items_truncated_at_either_end(spark, matching):
    items = [(n, generate_text(2000 + n, 20 + n % 40)) for n in range(100)]
    rows = []
    expected = []
    for n, text in items:
        words = text.split()
        n_trimmed = len(words) * 15 // 100
        truncated_copies = [
            f"{generate_text(n, 15)} {' '.join(words[n_trimmed:])} {generate_text(n + 100, 15)}",
            f"{generate_text(n, 15)} {' '.join(words[:-n_trimmed])} {generate_text(n + 100, 15)}",
            " ".join(words[len(words) // 4 :]),
        ]
        rows += enumerate(truncated_copies, len(rows))
        expected += brute_force_contamination(rows[-3:], [(n, text)])
    leaks = find_leaks(documents(spark, rows), benchmark(spark, items), matching)
    assert leaks.count() == len(expected) > 200
    assert_rows(leaks.select("doc_id", "item_id", "similarity", "first_word"), expected)


@pytest.mark.parametrize("longer", [[], BENCHMARK_ITEMS])
def test_finds_exact_matches_of_items_shorter_than_a_shingle(spark, longer):
    short_texts = [
        "Q7",
        "q1 q2",
        "q3, q4 q5?",
        "q6 q6 q8 q9",
        "春天来了，花园里的花都开了，你看见了吗？",
    ]
    items = list(enumerate(short_texts, 100))
    rows = [
        (n, f"{generate_text(n, 9)}. {text.upper()} {generate_text(n, 9)}")
        for n, text in items
    ]
    rows += [(n + 100, text) for n, text in items]
    rows += [
        (1, "q2 q1"),
        (2, "q2 q3 q4"),
        (3, "q5 q6 q8 q9 q77"),
        (4, f"q1 q2 {BENCHMARK_ITEMS[0][1]} q7"),
    ]
    expected = [(n + offset, n, 1.0) for n, _ in items for offset in (0, 100)]
    expected += [(4, n, 1.0) for n, _ in items[:2] + longer[:1]]
    leaks = find_leaks(
        documents(spark, rows, partitions=1), benchmark(spark, items + longer)
    )
    assert leaks.count() == len(expected)
    assert_rows(leaks.select("doc_id", "item_id", "similarity"), expected)


def test_handles_edge_case_rows_and_items(spark):
    reformatted_item = "!!\n“".join(BENCHMARK_ITEMS[1][1].upper().split())
    contaminated = [
        (20, f"{generate_text(1, 90_000)} {BENCHMARK_ITEMS[0][1]}"),
        (None, reformatted_item),
        (5, BENCHMARK_ITEMS[2][1]),
    ]
    contaminated.append(contaminated[-1])
    items = benchmark(
        spark,
        [
            *BENCHMARK_ITEMS,
            BENCHMARK_ITEMS[1],
            (50, None),
            (51, ""),
            (52, "one"),
            (None, "x"),
        ],
    )
    docs = documents(spark, make_edge_case_rows() + contaminated)
    clean_rows = [row for row in make_edge_case_rows() if row != (4, "one")]
    expected = [(doc_id, False, [], 0.0) for doc_id, _ in clean_rows] + [
        (4, True, [52], 1.0)
    ]
    expected += [
        (doc_id, True, [item_id], 1.0)
        for (doc_id, _), item_id in zip(contaminated, (0, 1, 2, 2))
    ]
    assert_rows(flag_contaminated(docs, items), expected)
    clean_df = drop_contaminated(docs, items)
    assert_rows(clean_df.select("doc_id", "text"), clean_rows)
    assert_columns_preserved(clean_df, docs)
    assert drop_contaminated(docs, benchmark(spark, [])).count() == len(expected)


def test_query_flags_only_sample_documents_containing_benchmark_items(spark):
    data_dir = get_data_dir("sf0.01")
    docs, items = (
        [
            (row[key], f" {' '.join(tokenize_words(row['text']))} ")
            for row in read_rows(data_dir, table)
        ]
        for table, key in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    expected = [
        (doc_id, [i for i, item in items if item in text]) for doc_id, text in docs
    ]
    assert any(item_ids for _, item_ids in expected)
    flagged = queries.contaminated_documents(spark, data_dir)
    assert_rows(flagged.select("doc_id", "item_ids"), expected)


def test_detector_covers_all_blocks_and_handles_truncated_utf8(spark):
    contains_item = build_item_detector(
        benchmark(spark, [*BENCHMARK_ITEMS, (None, None)]), Matching(block_bytes=1500)
    )
    assert all(
        contains_item(f"ü {text} ü".encode()[1:-1]) for _, text in BENCHMARK_ITEMS
    )
    assert not any(map(contains_item, [b"", b"\xbc", generate_text(1, 200).encode()]))
    assert not build_item_detector(benchmark(spark, []))(BENCHMARK_ITEMS[0][1].encode())
