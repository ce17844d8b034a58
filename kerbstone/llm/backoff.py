"""Stupid-backoff language-model scoring (Brants et al., 2007) using a join with count tables.

Documents are exploded into hashed n-grams, which are pre-aggregated per shard and joined to the
corpus count tables. The counts are shuffled back to their source shards, where word scores are
computed and summed per document.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.llm.arrays import (
    lengths_to_offsets,
    owners,
    run_boundaries,
    segment_sums,
    sort_pairs,
    window_hashes,
)
from kerbstone.llm.batches import (
    arrow_schema,
    id_and_text,
    read_shard,
    rebatch,
    store_shards,
)
from kerbstone.llm.count_tables import (
    PARTIAL_COUNTS_SCHEMA,
    Routing,
    join_counts,
    unpack_responses,
)
from kerbstone.llm.texts import lowercase_words

_SCORE_SCHEMA = (
    "doc_id long, n_words long, log10_score double, matched_words array<long>"
)


@dataclass(frozen=True)
class StupidBackoff:
    """Settings for scoring each word by its relative frequency given its longest observed context.

    Each backoff step multiplies the score by `alpha`. Out-of-vocabulary words back off once more,
    to 1 / (total words + 1). N-grams are keyed by a `key_bits`-bit hash, so n distinct n-grams have
    a collision rate of n / 2^key_bits. `shard_bytes` and `partition_words` bound task memory, and
    `fan_out` limits how many partitions a task sends to. These three do not affect the scores.
    """

    order: int = 3
    alpha: float = 0.4
    key_bits: int = 56
    shard_bytes: int = 12 << 20
    partition_words: int = 2_000_000
    fan_out: int = 4096

    def __post_init__(self):
        in_range = (
            self.order > 0,
            0 < self.alpha <= 1,
            0 < self.key_bits < 63,
            self.fan_out > 1,
        )
        if not all(in_range):
            raise ValueError(f"{self} is out of range.")


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    model: StupidBackoff = StupidBackoff(),
) -> DataFrame:
    """Score documents using n-gram counts from `corpus`, or leave-one-out counts if it is None.

    Returns each row's `doc_id`, `n_words`, `log10_score`, `matched_words` and `perplexity`.
    Entry k of `matched_words` counts the words whose longest matching n-gram has k words. Words are
    lowercased alphanumeric runs, and n-grams never cross document boundaries. Text that is null or
    has no words scores 0 with a null perplexity. Duplicate rows contribute to each other's counts.
    """
    doc_shards = _build_shards(model, docs)
    leave_one_out = corpus is None
    corpus_shards = doc_shards if leave_one_out else _build_shards(model, corpus)
    corpus_size = _total_words(corpus_shards)
    total_words = (
        corpus_size if leave_one_out else corpus_size + _total_words(doc_shards)
    )
    routing = Routing.of(
        model.key_bits, total_words // model.partition_words + 1, model.fan_out
    )
    partials = _count_ngrams(model, doc_shards, routing, asks=True, adds=leave_one_out)
    if not leave_one_out:
        partials = partials.union(
            _count_ngrams(model, corpus_shards, routing, asks=False, adds=True)
        )
    counts = join_counts(partials, routing)
    pa_schema = arrow_schema(_SCORE_SCHEMA)

    def score_shard(shard: pa.Table, responses: pa.Table) -> pa.Table:
        columns = _sum_scores(
            model, read_shard(shard), responses, corpus_size, leave_one_out
        )
        return pa.table(columns, schema=pa_schema)

    by_shard = doc_shards.select("shard", "rows").groupBy("shard")
    scores = by_shard.cogroup(counts.groupBy("sender")).applyInArrow(
        score_shard, _SCORE_SCHEMA
    )
    return scores.selectExpr(
        "*", "pow(10, try_divide(-log10_score, n_words)) AS perplexity"
    )


def _build_shards(model: StupidBackoff, docs: DataFrame) -> DataFrame:
    def count_words(table: pa.Table) -> dict:
        batches = rebatch(table.to_batches())
        return {
            "n_words": sum(
                len(lowercase_words(batch["text"]).starts) for batch in batches
            )
        }

    return store_shards(
        id_and_text(docs), model.shard_bytes, count_words, "n_words long"
    )


def _ngrams(
    model: StupidBackoff, hashes: np.ndarray, doc_idx: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash key and last-word index of each n-gram of length `n`."""
    keys = window_hashes(hashes, n)
    starts = np.flatnonzero(doc_idx[: len(keys)] == doc_idx[n - 1 :])
    return (keys[starts] >> 64 - model.key_bits).view(np.int64), starts + n - 1


def _count_ngrams(
    model: StupidBackoff, shards: DataFrame, routing: Routing, asks: bool, adds: bool
) -> DataFrame:
    """Compute partial counts of the distinct n-grams in each shard.

    `asks` requests their global counts, and `adds` contributes to those counts. Both may be set.
    """
    pa_schema = arrow_schema(PARTIAL_COUNTS_SCHEMA)

    def count_shard(shard: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        (hashes, lengths), shard_id = (
            _hash_words(read_shard(shard)),
            shard["shard"][0].as_py(),
        )
        for n in range(1, model.order + 1):
            ngrams, _ = _ngrams(model, hashes, owners(lengths), n)
            keys, counts = np.unique(ngrams, return_counts=True)
            rows = routing.cut(keys, counts * adds, sender=shard_id, size=n, asks=asks)
            yield pa.RecordBatch.from_pylist(rows, pa_schema)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield from count_shard(batch.slice(row, 1))

    return shards.select("shard", "rows").mapInArrow(
        count_partition, PARTIAL_COUNTS_SCHEMA
    )


def _sum_scores(
    model: StupidBackoff,
    docs: pa.Table,
    responses: pa.Table,
    corpus_size: int,
    leave_one_out: bool,
) -> list:
    """Score each word with n-grams of increasing order, and sum the log scores per document."""
    hashes, lengths = _hash_words(docs)
    doc_idx = owners(lengths).astype(np.int32)
    offsets = lengths_to_offsets(lengths)
    context_counts = np.repeat(corpus_size - leave_one_out * lengths, lengths)
    scores = 1 / (context_counts + 1)
    matched_order = np.zeros(len(hashes), np.int8)
    for n in range(1, model.order + 1):
        totals = unpack_responses(responses.filter(pc.equal(responses["size"], n)))
        counts = _counts_by_word(
            *_ngrams(model, hashes, doc_idx, n), doc_idx, totals, leave_one_out
        )
        np.multiply(scores, model.alpha, out=scores, where=counts == 0)
        np.divide(counts, context_counts, out=scores, where=counts > 0)
        matched_order[counts > 0] = n
        context_counts = np.maximum(np.roll(counts, 1), 1)
    match_counts = [
        segment_sums(matched_order == n, offsets) for n in range(model.order + 1)
    ]
    log_scores = segment_sums(np.log10(scores), offsets, np.float64)
    return [docs["doc_id"], lengths, log_scores, np.column_stack(match_counts).tolist()]


def _counts_by_word(
    keys: np.ndarray,
    ends: np.ndarray,
    doc_idx: np.ndarray,
    totals: np.ndarray,
    leave_one_out: bool,
) -> np.ndarray:
    """Return the count of the n-gram ending at each word, or -1 if its context is too short."""
    ends = ends[np.argsort(keys)]
    keys.sort()
    keys, ends = sort_pairs(np.cumsum(run_boundaries(keys)[:-1]) - 1, ends)
    ngram_counts = totals[keys]
    if leave_one_out:
        term_freqs = np.diff(
            np.flatnonzero(run_boundaries(keys) | run_boundaries(doc_idx[ends]))
        )
        ngram_counts -= np.repeat(term_freqs, term_freqs)
    counts = np.full(len(doc_idx), -1)
    counts[ends] = ngram_counts
    return counts


def _total_words(shards: DataFrame) -> int:
    return shards.agg(F.sum("n_words")).first()[0] or 0


def _hash_words(docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in a shard and the word count of each document."""
    word_batches = (
        lowercase_words(batch["text"]) for batch in rebatch(docs.to_batches())
    )
    hashes, lengths = zip(*((words.hashes(), words.counts()) for words in word_batches))
    return np.concatenate(hashes), np.concatenate(lengths)
