"""Tests for suffix arrays and substring deduplication against brute-force references."""

import hashlib
import io
import os
import random
import re
from collections import Counter
from contextlib import redirect_stdout

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbstone.llm import queries, substring_dedup
from kerbstone.llm.passages import PassageSearch
from kerbstone.llm.substring_dedup import find_repeats, remove_repeats
from kerbstone.llm.suffix_arrays import lcp_array, repeated_windows, suffix_array
from kerbstone.llm.texts import Texts
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    write_corpus,
)
from tests.support import assert_rows, get_data_dir, read_rows

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9]), max_size=40
).map(b"".join)


def find_duplicate_offsets(texts, width):
    windows = [
        [text[offset : offset + width] for offset in range(len(text) - width + 1)]
        for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    return [
        [offset for offset, window in enumerate(doc_windows) if counts[window] > 1]
        for doc_windows in windows
    ]


def brute_force_substring_dedup(rows, width):
    texts = [(text or "").encode() for _, text in rows]
    for (doc_id, _), text, starts in zip(
        rows, texts, find_duplicate_offsets(texts, width)
    ):
        mask = bytearray(len(text))
        for start in starts:
            mask[start : start + width] = b"x" * width
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(text, mask) if not is_duplicate
        )
        yield doc_id, len(text), [
            run.span() for run in re.finditer(b"x+", mask)
        ], deduplicated


def brute_force_passages(rows, width):
    texts = [(text or "").encode() for _, text in rows]
    for text, starts in zip(
        texts, find_duplicate_offsets([tuple(text.split()) for text in texts], width)
    ):
        words, mask = list(re.finditer(rb"\S+", text)), bytearray(len(text))
        for word_index in starts:
            start = words[word_index].start()
            stop = words[word_index + width - 1].end()
            mask[start:stop] = b"x" * (stop - start)
        yield [run.span() for run in re.finditer(b"x+", mask)]


def assert_repeats_and_passages(repeats_df, rows, width, passage_words):
    expected = zip(
        brute_force_substring_dedup(rows, width),
        brute_force_passages(rows, passage_words),
    )
    actual = [
        (
            *row[:2],
            list(map(tuple, row.spans)),
            bytes(row.kept),
            list(map(tuple, row.passages)),
        )
        for row in repeats_df.collect()
    ]
    assert_rows(actual, [(*row, passages) for row, passages in expected])


def found(repeats_df):
    return [
        (*row[:2], list(map(tuple, row.spans)), bytes(row.kept))
        for row in repeats_df.collect()
    ]


@settings(deadline=None, database=None)
@given(REPETITIVE_BYTES.filter(len))
def test_suffix_and_lcp_arrays_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data)
    assert order.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    prefix_lengths = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(order, order[1:])
    ]
    assert lcp_array(data, order).tolist() == [0, *prefix_lengths]


@settings(deadline=None, database=None)
@given(st.lists(REPETITIVE_BYTES, max_size=5), st.integers(1, 20), st.integers(5, 60))
def test_repeated_windows_are_independent_of_shard_size(texts, width, shard_bytes):
    batch = Texts.of(pa.array(texts, pa.binary()))
    starts_by_doc = zip(batch.offsets, find_duplicate_offsets(texts, width))
    expected = [offset + start for offset, starts in starts_by_doc for start in starts]
    assert (
        np.flatnonzero(repeated_windows(batch, width, shard_bytes)).tolist() == expected
    )


@settings(deadline=None, database=None)
@given(st.binary(min_size=1), st.binary(), st.binary(), st.integers(1, 40))
def test_minimizer_depends_only_on_its_window(window, prefix, suffix, anchor_length):
    def compute_minimizers(text):
        data = np.frombuffer(text, np.uint8)
        return substring_dedup._compute_minimizers(
            data, min(anchor_length, len(window)), len(window)
        )

    padded_minimizers = compute_minimizers(prefix + window + suffix)
    assert len(padded_minimizers) == len(prefix + suffix) + 1
    assert compute_minimizers(window).tolist() == [padded_minimizers[len(prefix)]]


def test_full_window_minimizers_do_not_collide_on_thue_morse_sequence():
    # The Thue-Morse sequence makes plain polynomial hashes collide.
    text = bytes(97 + i.bit_count() % 2 for i in range(20_000))
    minimizers = substring_dedup._compute_minimizers(
        np.frombuffer(text, np.uint8), 2048, 2048
    )
    assert len(set(minimizers)) == len(
        {text[offset : offset + 2048] for offset in range(len(minimizers))}
    )


def test_matches_respect_minimum_length_and_document_boundaries(spark):
    long, short, split = (generate_text(seed, 100) for seed in range(3))
    texts = [
        f"A{long[:400]}B",
        f"C{long[:400]}D",
        f"E{short[:399]}F",
        f"G{short[:399]}H",
    ]
    texts += [split[:250], split[250:500], split[:500]]
    repeats_df = find_repeats(
        documents(spark, enumerate(texts), partitions=1).orderBy("doc_id")
    )
    assert [row[2] for row in sorted(found(repeats_df))] == [[(1, 401)]] * 2 + [[]] * 5


@pytest.mark.parametrize("shard_bytes", [2_000, 1 << 18])
def test_repeats_match_brute_force_on_edge_cases(spark, shard_bytes):
    rows = make_edge_case_rows()
    rows.append((11, rows[-1][1][300_000:301_000]))
    repeats_df = find_repeats(documents(spark, rows), shard_bytes=shard_bytes)
    assert_rows(found(repeats_df), brute_force_substring_dedup(rows, 400))


def test_longer_anchors_prevent_bucket_skew_from_boilerplate(spark, monkeypatch):
    rng = random.Random(1)
    boilerplate = generate_text(0, 40)
    texts = [
        generate_text(seed, 4)
        + boilerplate[: rng.choice([30, 47, 48, 120])]
        + generate_text(-seed, 3)
        for seed in range(1, 600)
    ]
    original_merge = substring_dedup._merge
    max_bucket_sizes = {}

    def merge_spy(excerpts, level, count):
        sizes = excerpts.groupBy("route").count().collect()
        max_bucket_sizes[level.anchor_lengths[0]] = max(row["count"] for row in sizes)
        return original_merge(excerpts, level, count)

    monkeypatch.setattr(substring_dedup, "_merge", merge_spy)
    rows = list(enumerate(texts))
    assert_rows(
        found(find_repeats(documents(spark, rows), 48, 256)),
        brute_force_substring_dedup(rows, 48),
    )
    assert (
        max_bucket_sizes.keys() == {12, 44, 48} and max(max_bucket_sizes.values()) < 128
    )


def test_finds_substring_of_duplicate_document_across_shards(spark):
    duplicate = generate_text(1, 400)
    texts = [
        duplicate,
        duplicate,
        duplicate,
        generate_text(2, 300) + duplicate[700:1_101] + generate_text(3, 300),
    ]
    rows = list(enumerate(texts))
    repeats_df = find_repeats(documents(spark, rows), shard_bytes=2_000)
    assert_rows(found(repeats_df), brute_force_substring_dedup(rows, 400))


def test_excerpt_extraction_and_reporting_reuse_shuffle_exchange(spark):
    rows = [
        (n, f"{generate_text(n, 100)} {generate_text(n % 3 - 5, 100)}")
        for n in range(9)
    ]
    repeats_df = find_repeats(documents(spark, rows), shard_bytes=2_000)
    assert_rows(found(repeats_df), brute_force_substring_dedup(rows, 400))
    with redirect_stdout(io.StringIO()) as plan:
        repeats_df.explain()
    assert re.search(r"ReusedExchange \[stored.*rows#", plan.getvalue())


def test_remove_repeats_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    passage = generate_text(1, 100)
    duplicate = generate_text(2, 100)
    rows = [
        (1, f"x{passage}é tail"),
        (None, f"y{passage}è end"),
        (3, duplicate),
        (3, duplicate),
    ]
    docs_df = documents(spark, [*rows, (4, None), (5, ""), (6, "clean")])
    deduplicated_df = remove_repeats(docs_df)
    expected = [(1, "x tail"), (None, "y end"), (4, None), (5, ""), (6, "clean")]
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)
    assert_columns_preserved(deduplicated_df, docs_df)


def test_repeated_substrings_query_matches_brute_force_on_sample_data(spark):
    data_dir = get_data_dir("sf0.001")
    rows = [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_substring_dedup(rows, 400)
    ]
    expected = [
        (*row, bool(passages), sum(stop - start for start, stop in passages), passages)
        for row, passages in zip(expected, brute_force_passages(rows, 51))
    ]
    assert_rows(queries.repeated_substrings(spark, data_dir).drop("spans"), expected)


def test_query_reports_passages_over_fifty_words_below_removal_threshold(
    spark, tmp_path
):
    letters = random.Random(1).choices("abcdefgh", k=101)
    passage = " ".join(letters[:51])
    short_passage = " ".join(letters[51:])
    texts = [
        f"A {passage} B",
        passage.replace(" ", "\r\n"),
        f"C {short_passage} D",
        f"E {short_passage} F",
    ]
    texts += [passage[:50], passage[50:], f"G{passage}", None]
    docs = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    result_df = queries.repeated_substrings(
        spark, write_corpus(tmp_path, {"documents": docs})
    )
    expected = [(0, 0, True, 101, [(2, 103)]), (1, 0, True, 151, [(0, 151)])]
    assert_rows(
        result_df.select(
            "doc_id", "n_removed", "has_repeated_passage", "n_passage_bytes", "passages"
        ),
        expected + [(doc_id, 0, False, 0, []) for doc_id in range(2, 8)],
    )


@pytest.mark.parametrize("shard_bytes", [2_000, 1 << 18])
def test_passages_match_brute_force_on_edge_cases(spark, shard_bytes):
    rows = make_edge_case_rows()
    rows.append((11, rows[-1][1][300_000:301_000].replace(" ", "\t ")))
    repeats_df = find_repeats(
        documents(spark, rows), shard_bytes=shard_bytes, passage_words=51
    )
    assert_repeats_and_passages(repeats_df, rows, 400, 51)


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, generate_text(1, 20)), (2, " ")]]
)
def test_corpus_without_full_window_has_no_passages(spark, rows):
    repeats_df = find_repeats(documents(spark, rows), passage_words=51)
    assert_repeats_and_passages(repeats_df, rows, 400, 51)


def test_consecutive_word_windows_share_an_anchor():
    summary = PassageSearch(51, 1_000).summarise(
        pa.table({"text": [generate_text(1, 10_050)]})
    )
    assert (
        summary["word_windows"].sum() == 10_000 and summary["word_windows"].mean() > 15
    )


def test_finds_passages_when_boilerplate_exceeds_bucket_capacity(spark):
    rng = random.Random(1)
    boilerplate = generate_text(0, 20).split()
    texts = [
        " ".join(
            [
                generate_text(seed, 4),
                *boilerplate[: rng.choice([5, 11, 12, 20])],
                generate_text(-seed, 3),
            ]
        )
        for seed in range(1, 300)
    ]
    rows = list(
        enumerate([*texts, *(generate_text(1_000 + n % 20, 14) for n in range(30))])
    )
    repeats_df = find_repeats(documents(spark, rows), shard_bytes=400, passage_words=12)
    assert_repeats_and_passages(repeats_df, rows, 400, 12)


@given(st.text("ab \n", max_size=12), st.integers(0, 12), st.integers(0, 12))
def test_count_whole_words_excludes_partial_words(text, offset_a, offset_b):
    start, stop = sorted(min(offset, len(text)) for offset in (offset_a, offset_b))
    in_span = [
        start <= word.start() and word.end() <= stop
        for word in re.finditer(r"\S+", text)
    ]
    assert substring_dedup.count_whole_words(text.encode(), start, stop) == sum(in_span)
