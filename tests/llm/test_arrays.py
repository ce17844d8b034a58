"""Tests for the array and batch helpers against pure-Python equivalents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbstone.llm import arrays
from kerbstone.llm.batches import content_key, rebatch
from kerbstone.llm.texts import Spans, Texts, lowercase_words, is_space
from kerbstone.session import create_local_df

no_deadline = settings(deadline=None, database=None)
TEXTS = st.lists(st.none() | st.text("aB1 ,\nß é “。語\x00", max_size=60), max_size=6)


@no_deadline
@given(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300)))
def test_pack_integers_round_trips(values):
    packed = arrays.pack_integers(np.array(values, np.int64))
    assert arrays.unpack_integers(packed).tolist() == values


@no_deadline
@given(
    st.lists(st.tuples(st.integers(0, 3) | st.integers(0, 2**62), st.integers(0, 99)))
)
def test_sort_pairs_handles_small_and_large_keys(pairs):
    keys, payload = arrays.sort_pairs(*np.array(pairs, np.int64).reshape(-1, 2).T)
    assert list(zip(keys, payload)) == sorted(pairs)


@no_deadline
@given(st.lists(st.lists(st.integers(-9, 9), max_size=3)))
def test_segment_sums_allow_empty_segments(segments):
    offsets = arrays.lengths_to_offsets(np.array(list(map(len, segments)), np.int64))
    sums = arrays.segment_sums(np.array(sum(segments, []), np.int64), offsets)
    assert sums.tolist() == list(map(sum, segments))


@no_deadline
@given(TEXTS)
def test_lowercase_words_ignores_case_and_punctuation(texts):
    words = lowercase_words(pa.chunked_array([texts[:2], texts[2:]], pa.string()))
    actual = [
        words.data[a:b].tobytes().decode() for a, b in zip(words.starts, words.stops)
    ]
    expected = [re.findall(r"\w+", (text or "").casefold()) for text in texts]
    assert [actual[a:b] for a, b in zip(words.offsets, words.offsets[1:])] == expected


def test_span_hashes_depend_on_every_byte_and_ignore_context():
    distinct_words = [
        "x" * prefix_len + marker + "x" * suffix_len
        for prefix_len in range(45)
        for suffix_len in range(0, 45, 4)
        for marker in "y\x00"
    ]
    texts = Texts.of(
        pa.array([" ".join(distinct_words), "\n".join(distinct_words)]), ending=b" "
    )
    first, second = np.split(Spans.where(texts, ~is_space(texts.data)).hashes(), 2)
    assert first.tolist() == second.tolist() and len(set(first)) == len(distinct_words)


@no_deadline
@given(st.lists(TEXTS), st.integers(1, 300))
def test_rebatch_preserves_order_and_ignores_input_batch_boundaries(groups, batch_size):
    def rebatch_texts(chunks):
        batches = [
            pa.record_batch({"text": pa.array(chunk, pa.string())}) for chunk in chunks
        ]
        return [table["text"].to_pylist() for table in rebatch(batches, batch_size)]

    tables = rebatch_texts(groups)
    assert sum(tables, []) == sum(groups, []) and tables == rebatch_texts(
        [sum(groups, [])]
    )
    assert all(
        sum(len(text or "") for text in table[:-1]) < batch_size for table in tables
    )


def test_content_key_distinguishes_null_positions_and_empty_strings(spark):
    rows = [(a, b) for a in (None, "", "x") for b in (None, "", "x")]
    keys = create_local_df(spark, rows, "a string, b string").select(
        content_key("a", "b")
    )
    assert keys.distinct().count() == len(rows)
