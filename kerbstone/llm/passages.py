"""Detect duplicate passages of a given word count, regardless of their length in bytes.

A *window* is that many consecutive words in one text. Words are split on ASCII whitespace, and
windows are compared by a 64-bit hash *key* of their words, so spacing is ignored.

Each shard first finds its local duplicate keys. It then assigns each distinct window an *anchor*
(a minimizer): the minimum hash of the shorter n-grams in the window. Consecutive windows tend to
share an anchor, forming long *segments*. Keys are shuffled only for segments whose anchor occurs
more than once, and are then compared in buckets of bounded size.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from kerbstone.llm.arrays import (
    mix,
    lengths_to_offsets,
    concat_ranges,
    extend_hashes,
    run_boundaries,
    true_runs,
    widen_windows,
)
from kerbstone.llm.batches import Columns, read_shard
from kerbstone.llm.texts import Spans, Texts, is_space
from kerbstone.operators.joins import lookup
from kerbstone.operators.rows import union_all
from kerbstone.session import materialize

PASSAGE_SUMMARY_SCHEMA = """
    window_start array<int>, window_stop array<int>,
    word_anchor array<long>, word_first array<int>, word_windows array<int>
"""


@dataclass(frozen=True)
class PassageSearch:
    """Duplicate passage search over stored shards.

    A window is identified by the index of its first word within the shard.
    """

    words: int
    bucket_keys: int

    def __post_init__(self):
        if self.words < 2:
            raise ValueError("A passage has at least two words.")

    def summarise(self, shard: pa.Table) -> Columns:
        """Return a shard's runs of locally duplicated windows and its anchor segments."""
        words = _split_words(shard["text"])
        hashes, keys = self._hashes(words)
        anchors = widen_windows(
            hashes, 1, self.words - self._anchor_words + 1, np.minimum
        )
        valid = concat_ranges(
            words.offsets[:-1], np.maximum(words.counts() - self.words + 1, 0)
        )
        is_first, is_repeated = np.zeros((2, len(keys)), bool)
        is_first[valid], is_repeated[valid] = _flag_first_and_repeated(keys[valid])
        segment_starts, segment_stops = _split_true_runs(
            is_first, run_boundaries(anchors)
        )
        starts, stops = true_runs(is_repeated)
        columns = dict(window_start=starts, window_stop=stops)
        columns |= dict(
            word_first=segment_starts, word_windows=segment_stops - segment_starts
        )
        int_columns = {
            name: values.astype(np.int32) for name, values in columns.items()
        }
        return {"word_anchor": anchors[segment_starts], **int_columns}

    def matches(self, summaries: DataFrame, shard_rows: GroupedData) -> DataFrame:
        """Return runs of duplicate windows as `shard`, `window_start` and `window_stop`.

        `summaries` holds the per-shard summaries, and `shard_rows` the rows grouped by shard.
        """
        segments = summaries.selectExpr(
            "shard",
            "inline(arrays_zip(word_anchor, word_first, word_windows)) AS (anchor, first, windows)",
        )
        agg_exprs = F.count("*").alias("stretches"), F.sum("windows").alias("load")
        anchor_stats = segments.groupBy("anchor").agg(*agg_exprs)
        shared = materialize(
            anchor_stats.where("stretches > 1").select("anchor", "load")
        )
        is_hot = F.col("load") > self.bucket_keys
        key_counts = dict(shared.groupBy(is_hot).agg(F.sum("load")).collect())

        def load_keys(anchors: DataFrame) -> DataFrame:
            candidates = lookup(segments, anchors.select("anchor"), ["anchor"], "inner")
            schema = f"{candidates.schema.toDDL()}, keys array<long>"
            return shard_rows.cogroup(candidates.groupBy("shard")).applyInArrow(
                add_keys, schema
            )

        def add_keys(shard: pa.Table, candidates: pa.Table) -> pa.Table:
            starts = candidates["first"].to_numpy()
            lengths = candidates["windows"].to_numpy()
            keys = np.empty(0, np.int64)
            if len(candidates):
                _, keys = self._hashes(_split_words(read_shard(shard)["text"]))
            key_lists = pa.ListArray.from_arrays(
                lengths_to_offsets(lengths), keys[concat_ranges(starts, lengths)]
            )
            return candidates.append_column("keys", key_lists)

        results = [
            summaries.selectExpr(
                "shard", "inline(arrays_zip(window_start, window_stop))"
            )
        ]
        if False in key_counts:
            num_buckets = math.ceil(key_counts[False] / self.bucket_keys)
            results.append(
                _find_repeats_in_buckets(load_keys(shared.where(~is_hot)), num_buckets)
            )
        if True in key_counts:
            results.append(_find_repeats_by_count(load_keys(shared.where(is_hot))))
        return union_all(results)

    def locate(
        self, shard: pa.Table, matches: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert runs of windows to start and stop byte offsets in the shard's texts."""
        words = _split_words(shard["text"])
        runs = matches.filter(matches["window_start"].is_valid())
        first_word = runs["window_start"].to_numpy()
        last_word = runs["window_stop"].to_numpy() + self.words - 2
        added_spaces = np.searchsorted(words.offsets, first_word, "right") - 1
        return (
            words.starts[first_word] - added_spaces,
            words.stops[last_word] - added_spaces,
        )

    @property
    def _anchor_words(self) -> int:
        return math.ceil(self.words / 4)

    def _hashes(self, words: Spans) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every anchor-length n-gram and the key of every window."""

        def combine(head: np.ndarray, tail: np.ndarray) -> np.ndarray:
            return mix(extend_hashes(head, tail))

        hashes = widen_windows(words.hashes(), 1, self._anchor_words, combine)
        keys = widen_windows(hashes, self._anchor_words, self.words, combine)
        return hashes.view(np.int64), keys.view(np.int64)


def _split_words(column: pa.ChunkedArray) -> Spans:
    texts = Texts.of(column, ending=b" ")
    return Spans.where(texts, ~is_space(texts.data))


def _flag_first_and_repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the first occurrence of each key and all occurrences of duplicate keys."""
    order = np.argsort(keys)
    boundaries = run_boundaries(keys[order])
    is_first, is_repeated = np.zeros((2, len(keys)), bool)
    is_first[np.minimum.reduceat(order, np.flatnonzero(boundaries[:-1]))] = True
    is_repeated[order] = ~(boundaries[:-1] & boundaries[1:])
    return is_first, is_repeated


def _split_true_runs(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of True runs in `mask`, split at `boundaries`."""
    split_points = np.flatnonzero(boundaries | run_boundaries(mask))
    is_true_run = mask[split_points[:-1]]
    return split_points[:-1][is_true_run], split_points[1:][is_true_run]


def _find_repeats_in_buckets(segments: DataFrame, num_buckets: int) -> DataFrame:
    """Bucket segments by anchor and find the runs of duplicate keys in each bucket."""

    def find_duplicate_runs(bucket: pa.Table) -> pa.Table:
        keys = bucket["keys"].combine_chunks()
        offsets = lengths_to_offsets(keys.value_lengths().to_numpy())
        boundaries = np.zeros(offsets[-1] + 1, bool)
        boundaries[offsets] = True
        starts, stops = _split_true_runs(
            _flag_first_and_repeated(keys.flatten().to_numpy())[1], boundaries
        )
        segment_idx = np.searchsorted(offsets, starts, "right") - 1
        shift = bucket["first"].to_numpy()[segment_idx] - offsets[segment_idx]
        starts, stops = (
            (indices + shift).astype(np.int32) for indices in (starts, stops)
        )
        runs = {"window_start": starts, "window_stop": stops}
        return pa.table({"shard": bucket["shard"].take(segment_idx), **runs})

    bucket_col = F.pmod("anchor", F.lit(num_buckets)).alias("bucket")
    buckets = segments.select(bucket_col, "shard", "first", "keys").groupBy("bucket")
    return buckets.applyInArrow(
        find_duplicate_runs, "shard long, window_start int, window_stop int"
    )


def _find_repeats_by_count(segments: DataFrame) -> DataFrame:
    """Find duplicate windows for hot anchors that exceed the bucket size.

    Partial aggregation spreads the counting of a skewed key across tasks.
    """
    windows = segments.selectExpr("shard", "first", "posexplode(keys) AS (place, key)")
    duplicate_keys = windows.groupBy("key").count().where("count > 1").select("key")
    return lookup(windows, duplicate_keys, ["key"], "inner").selectExpr(
        "shard", "first + place AS window_start", "first + place + 1 AS window_stop"
    )
