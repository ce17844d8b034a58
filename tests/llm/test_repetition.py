"""Tests for the repetition rules against hand-computed examples and the reference SQL."""

import random

import pytest

from kerbstone.llm import queries
from kerbstone.llm.repetition import RepetitionRules, evaluate_repetition
from kerbstone.statements import statement
from tests.llm.corpus import (
    connect_corpus,
    documents,
    make_edge_case_rows,
    generate_text,
    write_corpus,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_data_dir,
    get_executed_plan,
)


def run_repetition_checks(spark, texts, rules=RepetitionRules()):
    return sorted(
        evaluate_repetition(documents(spark, enumerate(texts), 1), rules).collect()
    )


def test_metrics_match_hand_computed_example(spark):
    rules = RepetitionRules(max_ngram_chars={2: 0.5, 4: 0.5})
    (row,) = run_repetition_checks(
        spark, ["a bé c\n\n \na bé c\n#x a bé\na bé c "], rules
    )
    assert (row.n_words, row.word_chars, row.n_symbols) == (12, 17, 1)
    assert (row.n_lines, row.n_dup_lines, row.dup_line_chars) == (4, 1, 4)
    assert (row.n_repeat_words, row.dup_2gram_chars, row.dup_4gram_chars) == (9, 15, 0)
    assert row.failed_rules == ["dup_line_chars", "dup_2gram_chars"]


def test_repeated_ngrams_are_counted_per_document(spark):
    rows = run_repetition_checks(spark, ["a b c", "a b c", "a b", "c a b c", "a a a a"])
    assert [row.n_repeat_words for row in rows] == [0, 0, 0, 0, 4]


def test_thresholds_are_inclusive(spark):
    def make_repetitive_text(n_repeated, n_words):
        words = [f"w{i:03d}" for i in range(n_words - n_repeated)]
        return " ".join(words + words[:n_repeated])

    sizes = [(0, 49), (0, 50), (10, 200), (10, 199), (25, 100), (25, 99)]
    rows = run_repetition_checks(spark, [make_repetitive_text(*size) for size in sizes])
    assert [row.base_failed for row in rows] == [True, False, False, False, False, True]
    assert [row.kept for row in rows] == [False, True, True, False, False, False]
    assert rows[3].failed_rules == ["dup_10gram_chars"]


def test_edge_case_rows_are_evaluated_independently(spark):
    filtered_df = evaluate_repetition(documents(spark, make_edge_case_rows())).where(
        "kept"
    )
    expected = [(5, 120), (5, 120), (5, 90), (None, 100), (None, 100), (2**62, 90_000)]
    assert_rows(filtered_df.select("doc_id", "n_words"), expected)


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_query_matches_reference_sql_without_shuffle(spark, tmp_path, data):
    rng = random.Random(0)
    fragments = ["a ", "b ", "é* ", "\n", "\r\n", "\x0b", generate_text(1, 12)]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(200)]
    texts += [text for _, text in make_edge_case_rows()]
    edge_case_tables = {
        "documents": [
            {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)
        ]
    }
    data_dir = (
        get_data_dir("sf0.01")
        if data == "sample"
        else write_corpus(tmp_path, edge_case_tables)
    )
    result_df = queries.repetition_verdicts(spark, data_dir)
    assert_matches_sql(
        result_df, connect_corpus(data_dir), statement("repetition_verdicts")
    )
    assert "Exchange" not in get_executed_plan(result_df)
