"""Per-shard suffix arrays, longest common prefix (LCP) arrays, and cross-shard search.

A *window* is a substring of `width` bytes, identified by its start offset.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from kerbstone.llm.arrays import uint64_windows, run_boundaries, sort_pairs
from kerbstone.llm.texts import Texts

_COMPARISON_BATCH_BYTES = 1 << 19


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return suffix start offsets in lexicographic order, using Larsson-Sadakane prefix doubling.

    Suffixes are first grouped by their leading bytes. Each pass doubles the sorted depth by
    ordering each group by the rank of the suffix `depth` bytes ahead, skipping fully sorted groups.
    """
    size = len(data)
    rank_bits = (size + 8).bit_length()
    depth = (63 - rank_bits) // 8
    # Ranks 0 to 7 are reserved for padding past the end, so that shorter suffixes sort first.
    rank = np.concatenate([np.empty(size, np.int64), np.arange(7, -1, -1)])
    slots = np.arange(8, size + 8)
    keys, suffixes = sort_pairs(
        uint64_windows(data, ">")[:size] >> (64 - 8 * depth), np.arange(size)
    )
    while len(suffixes):
        is_boundary = run_boundaries(keys)
        rank[suffixes] = groups = np.maximum.accumulate(slots * is_boundary[:-1])
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        slots, suffixes = slots[tied], suffixes[tied]
        keys, suffixes = sort_pairs(
            groups[tied] << rank_bits | rank[depth:][suffixes], suffixes
        )
        depth *= 2
    order = np.empty(size + 8, np.int64)
    order[rank] = np.arange(size + 8)
    return order[8:]


def lcp_array(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in `order` (Kasai's algorithm).

    In text order, match end offsets never decrease. When a suffix and its predecessor both continue
    the previous pair's match, that end offset is reused without a comparison.
    """
    size = len(data)
    predecessor = np.empty(size, np.int64)
    predecessor[order[1:]], predecessor[order[:1]] = order[:-1], size
    continues_match = np.zeros(size, bool)
    continues_match[1:] = (np.diff(predecessor) == 1) & (
        data == data.take(predecessor, mode="clip")
    )[:-1]
    to_compare = np.flatnonzero(~continues_match)
    match_ends = np.zeros(size, np.int64)
    match_ends[to_compare] = to_compare + _match_lengths(
        data, to_compare, predecessor[to_compare]
    )
    return np.maximum.accumulate(match_ends)[order] - order


def _match_lengths(data: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix pair, comparing 8-byte blocks in increasing strides."""
    blocks = np.ascontiguousarray(uint64_windows(data))

    def common_prefix_bytes(
        left_offsets: np.ndarray, right_offsets: np.ndarray
    ) -> np.ndarray:
        differences = blocks.take(left_offsets, mode="clip") ^ blocks.take(
            right_offsets, mode="clip"
        )
        return np.bitwise_count(~differences & (differences - 1)) >> 3

    limits = len(data) - np.maximum(left, right)
    lengths = common_prefix_bytes(left, right).astype(np.int64)
    active, offset = np.flatnonzero(lengths == 8), 8
    while len(active):
        stride = min(offset, 8 + _COMPARISON_BATCH_BYTES // len(active) // 8 * 8)
        steps = np.arange(offset, offset + stride, 8)[:, None]
        block_lcp = common_prefix_bytes(left[active] + steps, right[active] + steps)
        offset += stride
        lengths[active] = matched_bytes = np.where(
            block_lcp < 8, steps + block_lcp, offset
        ).min(axis=0)
        active = active[(matched_bytes == offset) & (offset < limits[active])]
    return np.minimum(lengths, limits)


def sort_shard_windows(
    texts: Texts, width: int, shard_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each shard's distinct windows in lexicographic order, and its repeated windows.

    Windows never cross text boundaries, and duplicates are represented by their first occurrence.
    A text may span several shards, which overlap so that each window belongs to exactly one.
    """
    lengths = np.diff(texts.offsets)
    window_counts = np.maximum(lengths - width + 1, 0)
    run_lengths = np.column_stack([window_counts, lengths - window_counts]).ravel()
    is_window = np.repeat(np.tile([True, False], len(lengths)), run_lengths)
    n_shards = max(1, round(len(is_window) / shard_bytes))
    bounds = np.arange(n_shards + 1) * len(is_window) // n_shards
    for start, stop in zip(bounds, bounds[1:]):
        if not is_window[start:stop].any():
            continue
        data = texts.data[start : stop + width - 1]
        order = suffix_array(data)
        group_ids = np.cumsum(lcp_array(data, order) < width, dtype=np.int32)
        valid_idx = np.flatnonzero(np.pad(is_window[start:stop], (0, width))[order])
        windows = order[valid_idx] + start
        is_boundary = run_boundaries(group_ids[valid_idx])
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        repeated = windows[tied]
        group_starts = np.flatnonzero(is_boundary[tied])
        windows[tied[group_starts]] = np.minimum.reduceat(repeated, group_starts)
        yield windows[is_boundary[:-1]], repeated


def repeated_windows(texts: Texts, width: int, shard_bytes: int) -> np.ndarray:
    """Return a mask of the byte offsets at which a repeated window starts.

    Each shard is sorted separately, then merged into the earlier shards' windows by binary search.
    """
    is_repeated = np.zeros(len(texts.data), bool)
    blocks = uint64_windows(texts.data, ">")
    merged, merged_prefixes = np.empty(0, np.int64), np.empty(0, np.uint64)
    for windows, repeated in sort_shard_windows(texts, width, shard_bytes):
        prefixes = blocks[windows] >> 8 * max(8 - width, 0)
        bounds = (
            np.searchsorted(merged_prefixes, prefixes, side)
            for side in ("left", "right")
        )
        positions, found = _bisect(
            sliding_window_view(texts.data, width), merged, windows, *bounds
        )
        is_repeated[
            np.concatenate([repeated, windows[found], merged[positions[found]]])
        ] = True
        merged = np.insert(merged, positions[~found], windows[~found])
        merged_prefixes = np.insert(
            merged_prefixes, positions[~found], prefixes[~found]
        )
    return is_repeated


def _bisect(
    window_view: np.ndarray,
    merged: np.ndarray,
    windows: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Search `merged` between `low` and `high`, returning insertion points and a match mask."""
    found = np.zeros(len(windows), bool)
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) // 2
        sign = _compare_windows(window_view, windows[active], merged[middle])
        found[active] = sign == 0
        low[active] = np.where(sign < 0, low[active], middle + (sign > 0))
        high[active] = np.where(sign > 0, high[active], middle)
        active = active[low[active] < high[active]]
    return low, found


def _compare_windows(
    window_view: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compare window pairs: negative if left < right, zero if equal, positive if left > right."""
    signs = np.empty(len(left), np.int16)
    batch_size = 1 + _COMPARISON_BATCH_BYTES // window_view.shape[1]
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        left_bytes = window_view[left[batch]]
        right_bytes = window_view[right[batch]]
        first_difference = np.arange(len(left_bytes)), (
            left_bytes != right_bytes
        ).argmax(axis=1)
        signs[batch] = (
            left_bytes[first_difference].astype(np.int16)
            - right_bytes[first_difference]
        )
    return signs
