"""Exact round-trip tests for token encoding, Re-Pair grammars and the token store."""

import os
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from kerbstone.llm import queries, tokens
from kerbstone.llm.grammar import re_pair
from kerbstone.llm.token_store import read_tokens, write_tokens
from kerbstone.llm.tokens import (
    DEFAULT_TOKENIZER,
    CachingEncoder,
    count_tokens,
    load_encoder,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import assert_rows, get_data_dir, read_rows

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
LIBRARY = Tokenizer.from_file(str(TOKENIZER_DIR / DEFAULT_TOKENIZER))
ENCODER = load_encoder()
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85  　.,!'#é語हा🙂1",
    "  ",
    "the",
    "'s",
    "ll",
    "<|endoftext|>",
]


def library_ids(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


def stored(spark, path, *bounds):
    rows = sorted(
        read_tokens(spark, path, *bounds).collect(), key=lambda row: row.start
    )
    return [
        (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_piecewise_encoding_matches_full_text_encoding(texts):
    ids, lengths = ENCODER.encode(pa.chunked_array([texts], pa.string()))
    ids_by_doc = np.split(ids, np.cumsum(lengths)[:-1])
    assert [token_ids.tolist() for token_ids in ids_by_doc] == list(
        map(library_ids, texts)
    )


def test_encoding_is_correct_after_full_cache_resets(monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_IDS", 500)
    assert isinstance(ENCODER, CachingEncoder)
    for text in (generate_text(seed, 300) for seed in (1, 2, 1)):
        assert ENCODER.encode(pa.chunked_array([[text]]))[0].tolist() == library_ids(
            text
        )


def test_other_tokenizers_fall_back_to_full_text_encoding(spark):
    path = str(TOKENIZER_DIR / "word_bpe_49k.json")
    text = "Two  Words, twice.\nTwo words"
    token_count = len(Tokenizer.from_file(path).encode(text, add_special_tokens=False))
    counts_df = count_tokens(documents(spark, [(1, text), (2, None)]), path)
    assert_rows(counts_df, [(1, token_count + 1), (2, 1)])


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(0, 2), min_size=1),
    st.integers(1, 9),
    st.integers(2, 4),
    st.data(),
)
def test_grammar_round_trips_any_range(pattern, repeats, min_uses, data):
    ids = pattern * repeats
    grammar = re_pair(np.array(ids), min_uses)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert grammar.expand(start, stop).tolist() == ids[start:stop]
    assert grammar.expand(0, len(ids)).tolist() == ids


def test_re_pair_replaces_most_frequent_pair_first_and_nests_rules():
    grammar = re_pair(np.array([1, 2, 3, 4, 1, 2, 3, 5, 2, 3, 6]), min_uses=2)
    assert list(zip(grammar.lefts, grammar.rights)) == [(2, 3), (1, 7)]
    assert grammar.expansion_lengths.tolist() == [2, 3]
    assert grammar.symbols.tolist() == [8, 4, 8, 5, 7, 6]


def test_re_pair_compresses_repetitive_input():
    assert len(re_pair(np.zeros(1 << 16, np.int32)).symbols) <= 8
    ids = np.array(library_ids(generate_text(1, 20_000)))
    symbols = re_pair(ids).symbols.tolist()
    assert len(symbols) < 0.7 * len(ids)
    assert max(Counter(zip(symbols, symbols[1:])).values()) < 12


def test_edge_case_rows_round_trip_in_order_regardless_of_partitioning(
    spark, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    paths = [str(tmp_path / name) for name in ("few", "many")]
    write_tokens(documents(spark, make_edge_case_rows(), 1), paths[0], end_id=7)
    write_tokens(
        documents(spark, make_edge_case_rows(), 5), paths[1], end_id=7, shard_bytes=500
    )
    rows = stored(spark, paths[0])
    assert rows == stored(spark, paths[1])
    doc_ids, starts, streams = zip(*rows)
    assert_rows(
        zip(doc_ids, streams),
        [(i, [*library_ids(text), 7]) for i, text in make_edge_case_rows()],
    )
    assert list(doc_ids) == [*sorted(doc_ids[:-3]), None, None, None]
    assert list(starts) == list(accumulate(map(len, streams[:-1]), initial=0))


def test_token_store_supports_range_reads_and_rejects_overwrite(
    spark, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = [generate_text(seed % 7, 40) for seed in range(60)]
    path = str(tmp_path / "store")
    write_tokens(documents(spark, enumerate(texts)), path, shard_bytes=1000)
    stream = [token for text in texts for token in (*library_ids(text), 0)]
    for start, stop in [
        (0, 1),
        (333, 3456),
        (50, 50),
        (len(stream) - 2, len(stream) + 9),
    ]:
        assert (
            sum((ids for *_, ids in stored(spark, path, start, stop)), [])
            == stream[start:stop]
        )
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(documents(spark, []), path)


def test_stored_token_digests_match_reference_on_sample_data(spark):
    data_dir = get_data_dir("sf0.01")
    expected = []
    start = 0
    for row in sorted(read_rows(data_dir, "documents"), key=lambda row: row["doc_id"]):
        ids = np.array([*library_ids(row["text"]), 0], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows(queries.stored_token_digests(spark, data_dir), expected)
