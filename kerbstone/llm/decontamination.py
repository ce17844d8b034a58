"""Benchmark decontamination using SimHash fingerprints of sliding windows.

A window with the same word count as a benchmark item is a candidate if their fingerprints are
within a Hamming radius. Fingerprints are split into enough bands that any such pair differs by at
most one bit in some band. Each item is indexed under its band values and all their single-bit
flips, so the lookup has no false negatives within the radius.
A similar window can still fall outside the radius, so prefix filtering adds every window that
contains one of the item's *probes*: its rarest shingles, enough of them that the remaining shingles
cannot reach the similarity threshold.
Candidates are then verified by exact shingle overlap, weighted by length.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbstone.llm.arrays import (
    mix,
    lengths_to_offsets,
    owners,
    concat_ranges,
    extend_hashes,
    run_boundaries,
    window_hashes,
)
from kerbstone.llm.batches import (
    arrow_schema,
    content_key,
    id_and_text,
    rebatch,
    broadcast_model,
    valid_text,
)
from kerbstone.llm.texts import lowercase_words
from kerbstone.operators.joins import lookup
from kerbstone.operators.rows import union_all
from kerbstone.session import materialize

_LEAK_SCHEMA = (
    "item_id long, similarity double, bit_distance int, first_word long, n_words long"
)
_WINDOW_BATCH_SIZE = 1 << 15
_SHINGLE_BATCH_SIZE = 1 << 20
# Estimated index overhead per item, added to its text size when sizing broadcast blocks.
_ITEM_BYTES = 128


@dataclass(frozen=True)
class Matching:
    """Settings for matching document windows against benchmark items.

    Similarity is the weighted Dice coefficient: twice the weight of the shared shingles, divided by
    the total weight of both sides. Items are broadcast in blocks of about `block_bytes`, with one
    scan per block. Neither `block_bytes` nor `radius` affects the result.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 13
    block_bytes: int = 1 << 23

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.min_similarity <= 1
            or not 0 <= self.radius < 64
        ):
            raise ValueError(f"{self} is out of range.")

    @property
    def share_needed(self) -> int:
        """Minimum overlap for similarity s: s / (2 - s) of either side's weight, in 1024ths."""
        return int(1024 * self.min_similarity / (2 - self.min_similarity))


def find_leaks(
    docs: DataFrame, items: DataFrame, matching: Matching = Matching()
) -> DataFrame:
    """Return one row per document and benchmark item (`item_id`, `text`) found in it.

    The columns are `doc_id`, `item_id`, and the best window's `similarity`, `bit_distance`,
    `first_word` and `n_words`. Ties go to the earliest window. Case, whitespace and punctuation are
    ignored. A text shorter than an item is treated as a single window. An item shorter than a
    shingle is treated as a single shingle, so it must appear in full. Texts and items with no
    words, including nulls, never match. Null ids are preserved, and items are deduplicated.
    """
    return _match_items(id_and_text(docs), items, matching)


def flag_contaminated(
    docs: DataFrame, items: DataFrame, matching: Matching = Matching()
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, matched `item_ids` and best `similarity`.

    A clean document has empty `item_ids` and a `similarity` of 0.
    """
    aggs = map(
        F.expr,
        ["array_sort(collect_set(item_id)) AS item_ids", "max(similarity) AS best"],
    )
    leaks = _find_leaks_by_text(docs, items, matching).groupBy("key").agg(*aggs)
    keyed_docs = docs.select("doc_id", content_key("text").alias("key"))
    return lookup(keyed_docs, leaks, ["key"]).selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(best, 0D) AS similarity",
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, matching: Matching = Matching()
) -> DataFrame:
    """Drop rows in which `find_leaks` finds a benchmark item, preserving all columns."""
    leaks = materialize(
        _find_leaks_by_text(docs, items, matching).select("key").distinct()
    )
    keyed_docs = docs.select(
        content_key("text").alias("key"), F.struct("*").alias("row")
    )
    return lookup(keyed_docs, leaks, ["key"], "left_anti").select("row.*")


def holding_items(
    rows: DataFrame, items: DataFrame, matching: Matching = Matching()
) -> DataFrame:
    """Return the rows in which `find_leaks` finds an item, without `text` and deduplicated."""
    packed_rows = rows.select(
        F.struct("*").dropFields("text").alias("row"), valid_text()
    )
    return _match_items(packed_rows, items, matching).select("row.*").distinct()


def build_item_detector(
    items: DataFrame, matching: Matching = Matching()
) -> Callable[[bytes], bool]:
    """Build a task-side predicate for whether `find_leaks` would find an item in a UTF-8 chunk.

    Characters truncated at the chunk boundaries are ignored. A worker that calls the predicate
    keeps every benchmark block in memory, whereas the DataFrame scans load one at a time.
    """
    indexes = _share_blocks(items, matching)

    def contains_item(chunk: bytes) -> bool:
        column = pa.chunked_array([[chunk.decode(errors="ignore")]])
        results = (index.value.search(column) for index in indexes)
        return any(leaks and len(leaks[0]) for leaks in results)

    return contains_item


def _find_leaks_by_text(
    docs: DataFrame, items: DataFrame, matching: Matching
) -> DataFrame:
    return _match_items(
        docs.select(content_key("text").alias("key"), valid_text()), items, matching
    )


def _match_items(rows: DataFrame, items: DataFrame, matching: Matching) -> DataFrame:
    schema = StructType([*rows.drop("text").schema, *StructType.fromDDL(_LEAK_SCHEMA)])
    pa_schema = arrow_schema(schema)

    def match_block(index: Broadcast) -> DataFrame:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in rebatch(batches):
                if leaks := index.value.search(table["text"]):
                    matched = table.drop_columns("text").take(leaks[0])
                    yield from pa.table(
                        [*matched.columns, *leaks[1:]], schema=pa_schema
                    ).to_batches()

        return rows.mapInArrow(scan, schema)

    return union_all(map(match_block, _share_blocks(items, matching)))


def _share_blocks(items: DataFrame, matching: Matching) -> list[Broadcast]:
    """Hash-partition the distinct items into size-bounded blocks and broadcast an index of each."""
    items = items.select(F.col("item_id").cast("long"), valid_text()).distinct()
    (total_bytes,) = items.selectExpr(
        f"sum(zeroifnull(octet_length(text)) + {_ITEM_BYTES})"
    ).first()
    num_blocks = (total_bytes or 0) // matching.block_bytes + 1
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    tables = (items.where(block_id == i).toArrow() for i in range(num_blocks))
    return [
        broadcast_model(items.sparkSession, ItemIndex(table, matching))
        for table in tables
    ]


class _Words(NamedTuple):
    """Word hashes for a batch of texts and the shingle at each word, weighted by byte length."""

    offsets: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray
    shingles: np.ndarray
    shingle_weights: np.ndarray

    @classmethod
    def of(cls, column: pa.ChunkedArray, shingle_words: int) -> "_Words":
        words = lowercase_words(column)
        hashes = words.hashes()
        weights = words.stops - words.starts
        return cls.shingled(words.offsets, hashes, weights, shingle_words)

    @classmethod
    def shingled(
        cls,
        offsets: np.ndarray,
        hashes: np.ndarray,
        weights: np.ndarray,
        shingle_words: int,
    ) -> "_Words":
        prefix_sums = lengths_to_offsets(weights)
        shingles = window_hashes(hashes, shingle_words)
        shingle_weights = prefix_sums[shingle_words:] - prefix_sums[: len(shingles)]
        return cls(offsets, hashes, weights, shingles, shingle_weights)

    def fingerprints(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Compute each window's SimHash using prefix sums over the words the windows cover."""
        bounds, inverse = np.unique(
            np.concatenate([starts, stops]), return_inverse=True
        )
        start_idx, stop_idx = inverse.reshape(2, -1)
        depth = np.cumsum(np.bincount(inverse, np.repeat([1, -1], len(starts))))
        lengths = np.diff(bounds) * (depth[:-1] > 0)
        covered = concat_ranges(bounds[:-1], lengths)
        bits = (
            np.unpackbits(self.hashes[covered].view(np.uint8))
            .reshape(-1, 64)
            .view(np.int8)
        )
        votes = np.zeros((len(covered) + 1, 64), np.int32)
        np.multiply(
            2 * bits - 1, self.weights[covered, None].astype(np.int32), out=votes[1:]
        )
        votes = np.cumsum(votes, axis=0, dtype=np.int32)[lengths_to_offsets(lengths)]
        return np.packbits(votes[stop_idx] > votes[start_idx]).view(np.uint64)


class ItemIndex:
    """An index over one block of benchmark items, keyed by word count and fingerprint band.

    Items shorter than a shingle go into one sub-index per length, with that length as shingle size.
    """

    def __init__(self, items: pa.Table, matching: Matching):
        self._matching = matching
        self._overhang = matching.shingle_words - 1
        words = _Words.of(items["text"], matching.shingle_words)
        lengths = np.diff(words.offsets)
        self._shorter = {
            size: ItemIndex(
                items.filter(lengths == size), replace(matching, shingle_words=size)
            )
            for size in range(1, matching.shingle_words)
            if size in lengths
        }
        eligible = np.flatnonzero(lengths > self._overhang)
        starts = words.offsets[eligible]
        sizes = lengths[eligible]
        self._item_ids = items["item_id"].take(eligible)
        self._sizes = np.unique(sizes)
        batches = np.array_split(
            np.arange(len(eligible)), sizes.sum() // _WINDOW_BATCH_SIZE + 1
        )
        fingerprints = [
            words.fingerprints(starts[batch], starts[batch] + sizes[batch])
            for batch in batches
        ]
        self._prints = np.concatenate(fingerprints)
        self._item_sizes = sizes
        self._index_blocks(sizes)
        self._index_shingles(words, starts, sizes - self._overhang)

    def _index_blocks(self, sizes: np.ndarray) -> None:
        bits = np.left_shift(1, np.arange(64, dtype=np.uint64))
        bands = np.array_split(bits, self._matching.radius // 2 + 1)
        self._masks = [np.bitwise_or.reduce(band) for band in bands]
        flips = [
            (mask, bit) for mask, band in zip(self._masks, bands) for bit in (0, *band)
        ]
        keys = np.concatenate(
            [_index_key(self._prints ^ bit, mask, sizes) for mask, bit in flips]
        )
        order = np.argsort(keys)
        self._keys, self._key_items = keys[order], (order % max(len(sizes), 1)).astype(
            np.int32
        )

    def _index_shingles(
        self, words: _Words, starts: np.ndarray, counts: np.ndarray
    ) -> None:
        positions = concat_ranges(starts, counts)
        items = owners(counts)
        shingles = words.shingles[positions]
        self._item_weights = np.bincount(items, words.shingle_weights[positions])
        self._held, self._copies = np.unique(
            extend_hashes(items.view("u8"), shingles), return_counts=True
        )
        self._shift = 64 - max(22, (8 * len(shingles)).bit_length())
        self._maybe_held = np.zeros(1 << 64 - self._shift, bool)
        self._maybe_held[shingles >> self._shift] = True
        self._index_probes(shingles, words.shingle_weights[positions], counts)

    def _index_probes(
        self, shingles: np.ndarray, weights: np.ndarray, counts: np.ndarray
    ) -> None:
        items = owners(counts)
        _, inverse, frequencies = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        rarest_first = np.lexsort((frequencies[inverse], items))
        prefix_sums = lengths_to_offsets(weights[rarest_first])
        bounds = prefix_sums[lengths_to_offsets(counts)]
        remaining = bounds[items + 1] - prefix_sums[:-1]
        totals = np.diff(bounds)[items]
        probes = rarest_first[1024 * remaining >= self._matching.share_needed * totals]
        probes = probes[np.argsort(shingles[probes])]
        self._probes, self._probe_items = shingles[probes], items[probes].astype(
            np.int32
        )

    def search(self, column: pa.ChunkedArray) -> list:
        """Return the best window per matching (text, item) pair as columns, empty if none match.

        The columns are text index, item id, similarity, Hamming distance, first word and length.
        """
        words = _Words.of(column, self._matching.shingle_words)
        results = [self._best_windows(words)]
        for size, index in self._shorter.items():
            reshingled = _Words.shingled(
                words.offsets, words.hashes, words.weights, size
            )
            results.append(index._best_windows(reshingled))
        if not any(results):
            return []
        text_idx, item_ids, *match_cols = zip(*filter(None, results))
        item_ids = pa.chunked_array(
            [chunk for ids in item_ids for chunk in ids.chunks], pa.int64()
        )
        return [np.concatenate(text_idx), item_ids, *map(np.concatenate, match_cols)]

    def _best_windows(self, words: _Words) -> list:
        matches = []
        for starts, stops, sizes in self._windows(words):
            windows, items, distances = self._candidates(words, starts, stops, sizes)
            starts, stops = starts[windows], stops[windows]
            scores = self._similarities(words, starts, stops, items)
            is_match = scores >= self._matching.min_similarity
            matches.append(
                [col[is_match] for col in (starts, stops, items, scores, distances)]
            )
        if not matches:
            return []
        starts, stops, items, scores, distances = map(np.concatenate, zip(*matches))
        text_idx = np.searchsorted(words.offsets, starts, "right") - 1
        pair_keys = text_idx * len(self._prints) + items
        order = np.lexsort((starts, -scores, pair_keys))
        best = order[run_boundaries(pair_keys[order])[:-1]]
        match_cols = scores, distances, starts - words.offsets[text_idx], stops - starts
        return [
            text_idx[best],
            self._item_ids.take(items[best]),
            *(col[best] for col in match_cols),
        ]

    def _windows(
        self, words: _Words
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of window starts, stops and item lengths, pruning those that cannot match.

        To reach similarity s, at least s / (2 - s) of a window's weight must be in item shingles.
        """
        maybe_indexed = self._maybe_held[(words.shingles >> self._shift).view(np.int64)]
        surplus = lengths_to_offsets(
            words.shingle_weights * (1024 * maybe_indexed - self._matching.share_needed)
        )
        candidate_starts = np.flatnonzero(
            np.maximum.accumulate(surplus[:0:-1])[::-1] >= surplus[:-1]
        )
        num_batches = len(candidate_starts) * len(self._sizes) // _WINDOW_BATCH_SIZE + 1
        for batch in np.array_split(candidate_starts, num_batches):
            starts = batch[:, None]
            next_text = np.searchsorted(words.offsets, starts, "right")
            stops = np.minimum(starts + self._sizes, words.offsets[next_text])
            is_complete = (stops - starts == self._sizes) | (
                starts == words.offsets[next_text - 1]
            )
            ends = np.maximum(stops - self._overhang, starts)
            rows, cols = np.nonzero(
                is_complete & (ends > starts) & (surplus[ends] >= surplus[starts])
            )
            if len(rows):
                yield batch[rows], stops[rows, cols], self._sizes[cols]

    def _candidates(
        self, words: _Words, starts: np.ndarray, stops: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return candidate (window, item) pairs of matching size and their Hamming distances."""
        fingerprints = words.fingerprints(starts, stops)
        windows, items, _ = self.within_radius(fingerprints, sizes)
        pair_keys = [
            windows * len(self._prints) + items,
            *self._probed(words, starts, stops, sizes),
        ]
        windows, items = np.divmod(
            np.unique(np.concatenate(pair_keys)), len(self._prints)
        )
        return (
            windows,
            items,
            np.bitwise_count(fingerprints[windows] ^ self._prints[items]),
        )

    def _probed(
        self, words: _Words, starts: np.ndarray, stops: np.ndarray, sizes: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield keys of same-size (window, item) pairs that share one of the item's probes."""
        ends = stops - self._overhang
        low, high = starts.min(), ends.max()
        maybe_indexed = self._maybe_held[
            (words.shingles[low:high] >> self._shift).view(np.int64)
        ]
        positions = low + np.flatnonzero(maybe_indexed)
        shingles = words.shingles[positions]
        first, last = (
            np.searchsorted(self._probes, shingles, side) for side in ("left", "right")
        )
        items = self._probe_items[concat_ranges(first, last - first)]
        hits = self._item_sizes[items] * high + np.repeat(positions, last - first)
        order = np.argsort(hits)
        hits, items = hits[order], items[order]
        first, last = (
            np.searchsorted(hits, sizes * high + bound) for bound in (starts, ends)
        )
        counts = last - first
        for batch in np.array_split(
            np.flatnonzero(counts), counts.sum() // _SHINGLE_BATCH_SIZE + 1
        ):
            hit_items = items[concat_ranges(first[batch], counts[batch])]
            yield np.unique(
                np.repeat(batch, counts[batch]) * len(self._prints) + hit_items
            )

    def within_radius(
        self, fingerprints: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return same-size (fingerprint, item) pairs within the Hamming radius, with distances."""
        pair_keys = []
        for mask in self._masks:
            keys = _index_key(fingerprints, mask, sizes)
            first, last = (
                np.searchsorted(self._keys, keys, side) for side in ("left", "right")
            )
            windows = owners(last - first)
            items = self._key_items[concat_ranges(first, last - first)]
            in_radius = (
                np.bitwise_count(fingerprints[windows] ^ self._prints[items])
                <= self._matching.radius
            )
            pair_keys.append(windows[in_radius] * len(self._prints) + items[in_radius])
        windows, items = np.divmod(
            np.unique(np.concatenate(pair_keys)), len(self._prints)
        )
        return (
            windows,
            items,
            np.bitwise_count(fingerprints[windows] ^ self._prints[items]),
        )

    def _similarities(
        self, words: _Words, starts: np.ndarray, stops: np.ndarray, items: np.ndarray
    ) -> np.ndarray:
        counts = stops - starts - self._overhang
        scores = np.empty(len(starts))
        for batch in np.array_split(
            np.arange(len(starts)), counts.sum() // _SHINGLE_BATCH_SIZE + 1
        ):
            positions = concat_ranges(starts[batch], counts[batch])
            windows = owners(counts[batch])
            weights = words.shingle_weights[positions]
            lookup_keys = extend_hashes(
                items[batch][windows].view("u8"), words.shingles[positions]
            )
            entries = np.minimum(
                np.searchsorted(self._held, lookup_keys), len(self._held) - 1
            )
            hits = np.flatnonzero(self._held[entries] == lookup_keys)
            pair_keys = windows[hits] * len(self._held) + entries[hits]
            _, first, hit_counts = np.unique(
                pair_keys, return_index=True, return_counts=True
            )
            hits = hits[first]
            shared_weights = (
                np.minimum(hit_counts, self._copies[entries[hits]]) * weights[hits]
            )
            overlap = np.bincount(windows[hits], shared_weights, len(batch))
            totals = np.bincount(windows, weights) + self._item_weights[items[batch]]
            scores[batch] = 2 * overlap / totals
        return scores


def _index_key(
    fingerprints: np.ndarray, mask: np.uint64, sizes: np.ndarray
) -> np.ndarray:
    """Hash one band of each fingerprint together with the item length into an index key."""
    return mix(fingerprints & mask) ^ mix(extend_hashes(sizes.view(np.uint64), mask))
