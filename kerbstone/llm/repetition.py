"""Quality filters based on the fraction of text in duplicate word n-grams and duplicate lines."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbstone.llm.arrays import (
    mix,
    lengths_to_offsets,
    extend_hashes,
    run_boundaries,
    segment_sums,
)
from kerbstone.llm.batches import Columns, id_and_text, map_texts
from kerbstone.llm.texts import Spans, Texts, is_in, between, is_space

SYMBOLS = b"#*$%&|<>"
# Maximum fraction of word characters in duplicate n-grams, keyed by n (Rae et al., 2021).
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}

_REPEAT_WORDS = 3
_COUNT_COLUMNS = "n_words word_chars n_symbols n_dup_lines n_repeat_words n_lines dup_line_chars".split()


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filter. A value exactly at its threshold passes."""

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_duplicate_lines: float = 0.30
    max_duplicate_line_chars: float = 0.20
    max_ngram_chars: Mapping[int, float] = field(default_factory=NGRAM_LIMITS.copy)


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Compute repetition metrics and a `kept` flag for each row, without a shuffle.

    Words are split on ASCII whitespace. All character counts are of code points within words.

    - `n_words`, `word_chars` and `n_symbols` count words, word characters and `SYMBOLS`.
    - `n_lines` counts non-blank lines, `n_dup_lines` counts those that duplicate an earlier line,
      and `dup_line_chars` counts the characters in those duplicates.
    - `n_repeat_words` counts the words in trigrams that occur more than once. `dup_5gram_chars` and
      similar columns count the characters in duplicate n-grams. Both include first and overlapping
      occurrences.
    - `base_failed` is true if there are too few words or too many repeated words. `failed_rules`
      lists the other metrics that exceed their thresholds. `kept` is true if no check fails.

    Null and empty texts have zero counts and so fail the minimum word count. Rows are evaluated
    independently, so null and duplicate ids pass through.
    """
    ngram_cols = {n: f"dup_{n}gram_chars" for n in sorted(rules.max_ngram_chars)}
    thresholds = {
        "n_dup_lines": ("n_lines", rules.max_duplicate_lines),
        "dup_line_chars": ("word_chars", rules.max_duplicate_line_chars),
        **{
            name: ("word_chars", rules.max_ngram_chars[n])
            for n, name in ngram_cols.items()
        },
    }
    failure_exprs = (
        f"if(try_divide({name}, {total_col}) > {threshold}D, '{name}', NULL)"
        for name, (total_col, threshold) in thresholds.items()
    )
    too_repetitive = f"100 * n_repeat_words > {rules.max_repeat_word_percent} * n_words"
    schema = ", ".join(
        f"{name} long" for name in (*_COUNT_COLUMNS, *ngram_cols.values())
    )
    metrics_df = map_texts(
        id_and_text(docs), lambda texts: _measure_repetition(texts, ngram_cols), schema
    )
    return metrics_df.selectExpr(
        "*",
        f"n_words < {rules.min_words} OR {too_repetitive} AS base_failed",
        f"array_compact(array({', '.join(failure_exprs)})) AS failed_rules",
    ).selectExpr("*", "NOT base_failed AND size(failed_rules) = 0 AS kept")


def _measure_repetition(
    column: pa.ChunkedArray, ngram_cols: Mapping[int, str]
) -> Columns:
    texts = Texts.of(column, ending=b"\n")
    words = Spans.where(texts, ~is_space(texts.data))
    text_idx = words.owners()
    utf8_continuations = np.flatnonzero(between(texts.data, 0x80, 0xBF))
    char_offsets = lengths_to_offsets(words.stops - words.starts)
    char_offsets[1:] -= np.searchsorted(utf8_continuations, words.stops)

    def sum_by_text(
        word_idx: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_idx[word_idx], weights, len(column)).astype(np.int64)

    lines = Spans.where(texts, texts.data != ord("\n"))
    first, stop = (
        np.searchsorted(words.starts, bounds) for bounds in (lines.starts, lines.stops)
    )
    line_chars = char_offsets[stop] - char_offsets[first]
    is_duplicate = first < stop
    is_duplicate[np.unique(_text_scoped_hashes(lines), return_index=True)[1]] = False
    metrics = {
        "n_words": words.counts(),
        "word_chars": np.diff(char_offsets[words.offsets]),
        "n_symbols": segment_sums(is_in(texts.data, SYMBOLS), texts.offsets),
        "n_lines": sum_by_text(first[first < stop]),
        "n_dup_lines": sum_by_text(first[is_duplicate]),
        "dup_line_chars": sum_by_text(first[is_duplicate], line_chars[is_duplicate]),
    }
    for n, starts in _repeated_ngrams(words, max([_REPEAT_WORDS, *ngram_cols])):
        # Truncate each n-gram at the start of the next to avoid double-counting words.
        stops = np.minimum(starts + n, np.append(starts, len(text_idx))[1:])
        if n == _REPEAT_WORDS:
            metrics["n_repeat_words"] = sum_by_text(starts, stops - starts)
        if n in ngram_cols:
            metrics[ngram_cols[n]] = sum_by_text(
                starts, char_offsets[stops] - char_offsets[starts]
            )
    return metrics


def _text_scoped_hashes(spans: Spans) -> np.ndarray:
    """Hash each span with its text index, so identical spans match only within the same text."""
    return mix(extend_hashes(spans.owners().view(np.uint64), spans.hashes()))


def _repeated_ngrams(words: Spans, max_n: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n up to `max_n` with the start indices of n-grams that repeat within their text.

    Rolling hashes are extended only for duplicate n-grams, which keeps later passes small.
    """
    word_hashes = ngram_hashes = _text_scoped_hashes(words)
    starts = np.arange(len(word_hashes))
    text_ends = np.repeat(words.offsets[1:], words.counts())
    for n in range(1, max_n + 1):
        dup_idx = _duplicate_indices(ngram_hashes)
        yield n, starts[dup_idx]
        dup_idx = dup_idx[starts[dup_idx] + n < text_ends[starts[dup_idx]]]
        starts = starts[dup_idx]
        ngram_hashes = extend_hashes(ngram_hashes[dup_idx], word_hashes[starts + n])


def _duplicate_indices(hashes: np.ndarray) -> np.ndarray:
    order = np.argsort(hashes)
    boundaries = run_boundaries(hashes[order])
    return np.sort(order[~(boundaries[:-1] & boundaries[1:])])
