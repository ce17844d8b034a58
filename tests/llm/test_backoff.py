"""Tests for Stupid Backoff scoring against Python and SQL reference implementations."""

import math
import random
import re
from collections import Counter

import pytest

from kerbstone.llm import queries
from kerbstone.llm.backoff import StupidBackoff, score_documents
from kerbstone.statements import statement
from tests.llm.corpus import connect_corpus, documents, make_edge_case_rows
from tests.support import assert_matches_sql, assert_rows, get_data_dir


def words_of(text):
    return tuple(re.findall(r"[\w🙂]+", (text or "").casefold()))


def count_ngrams(texts, order):
    """Count n-grams of length 0 to `order`. The empty n-gram holds the total word count."""
    return Counter(
        words[stop - size : stop]
        for words in map(words_of, texts)
        for stop in range(1, len(words) + 1)
        for size in range(min(order, stop) + 1)
    )


def brute_force_backoff_scores(rows, order, corpus=None):
    counts = count_ngrams(
        [text for _, text in (rows if corpus is None else corpus)], order
    )
    for doc_id, text in rows:
        held_out = count_ngrams([text] if corpus is None else [], order)
        words = words_of(text)
        score = 0.0
        matched = [0] * (order + 1)
        for stop in range(1, len(words) + 1):
            ngram = words[max(stop - order, 0) : stop]
            backoff_factor = 1.0
            while ngram and counts[ngram] == held_out[ngram]:
                ngram = ngram[1:]
                backoff_factor = backoff_factor * 0.4
            context_count = counts[ngram[:-1]] - held_out[ngram[:-1]]
            rel_freq = (
                (counts[ngram] - held_out[ngram]) / context_count
                if ngram
                else 1 / (context_count + 1)
            )
            score += math.log10(backoff_factor * rel_freq)
            matched[len(ngram)] += 1
        yield doc_id, len(words), score, matched, (
            10 ** (-score / len(words)) if words else None
        )


def make_small_vocab_rows(seed, count):
    rng = random.Random(seed)
    return [
        (i, " ".join(rng.choices("abcdefgh", k=rng.randint(0, 25))))
        for i in range(count)
    ]


def test_score_matches_hand_computed_example(spark):
    corpus = documents(spark, [(1, "the cat sat"), (2, "the cat ran, the dog sat")])
    (row,) = score_documents(
        documents(spark, [(9, "The cat sat; the owl.")]), corpus
    ).collect()
    word_scores = [3 / 9, 2 / 3, 1 / 2, 0.4**2 * 3 / 9, 0.4**3 / 10]
    assert row.log10_score == pytest.approx(math.log10(math.prod(word_scores)))
    assert row.matched_words == [1, 2, 1, 1]


@pytest.mark.parametrize(("order", "fan_out"), [(1, 99), (3, 99), (3, 2), (5, 3)])
def test_scores_are_independent_of_sharding_partitioning_and_fan_out(
    spark, order, fan_out
):
    rows = make_small_vocab_rows(order, 80)
    model = StupidBackoff(order, shard_bytes=300, partition_words=150, fan_out=fan_out)
    assert_rows(
        score_documents(documents(spark, rows), model=model),
        brute_force_backoff_scores(rows, order),
    )


@pytest.mark.parametrize("corpus", [make_small_vocab_rows(1, 60), []])
def test_scores_against_separate_reference_corpus(spark, corpus):
    rows = make_small_vocab_rows(2, 30)
    model = StupidBackoff(shard_bytes=500, partition_words=300, fan_out=2)
    scores = score_documents(documents(spark, rows), documents(spark, corpus), model)
    assert_rows(scores, brute_force_backoff_scores(rows, 3, corpus))


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows(), make_edge_case_rows()[:3], make_edge_case_rows()[4:5]],
)
def test_handles_edge_case_rows(spark, rows):
    assert_rows(
        score_documents(documents(spark, rows)), brute_force_backoff_scores(rows, 3)
    )


def test_query_matches_reference_sql(spark):
    data_dir = get_data_dir("sf0.01")
    scores = queries.backoff_scores(spark, data_dir)
    assert_matches_sql(scores, connect_corpus(data_dir), statement("backoff_scores"))
