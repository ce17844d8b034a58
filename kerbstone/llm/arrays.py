"""NumPy helpers for run detection, ragged arrays, hashing and integer compression."""

from collections.abc import Callable

import numpy as np
import zstandard

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def extend_hashes(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Extend each polynomial hash by one element, which must already be well mixed."""
    return hashes * _ODD_MULTIPLIER + next_values


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the rolling hash of each sliding window of `window_size` elements."""
    rolling_hashes = hashes
    for step in range(1, window_size):
        rolling_hashes = extend_hashes(rolling_hashes[:-1], hashes[step:])
    return rolling_hashes


def widen_windows(
    values: np.ndarray, size: int, target_size: int, combine: Callable
) -> np.ndarray:
    """Combine aggregates over sliding windows of `size` into windows of `target_size`."""
    while size < target_size:
        step = min(size, target_size - size)
        values = combine(values[:-step], values[step:])
        size = size + step
    return values


def uint64_windows(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return a zero-padded uint64 view of the eight bytes at each offset, including the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment of `values`. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values, plus a final True sentinel."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return is_boundary


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop indices of each run of true values."""
    transitions = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return transitions[0::2].copy(), transitions[1::2].copy()


def sort_pairs(keys: np.ndarray, payload: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort pairs of non-negative integers, by key and then by payload.

    Pairs that fit in a single int64 are packed before sorting, which is several times faster.
    """
    payload_bits = int(payload.max(initial=0)).bit_length()
    if int(keys.max(initial=0)).bit_length() + payload_bits > 63:
        order = np.lexsort((payload, keys))
        return keys[order], payload[order]
    pairs = keys.astype(np.int64, copy=False) << payload_bits
    pairs |= payload
    pairs.sort()
    return pairs >> payload_bits, pairs & ((1 << payload_bits) - 1)


def pack_integers(values: np.ndarray) -> bytes:
    """Compress non-negative integers as byte planes, entropy-coding each plane separately."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width]
    stream = zstandard.ZstdCompressor(level=1).compressobj(size=planes.size)
    parts = [bytes([width])]
    for plane in planes:
        parts += stream.compress(plane.tobytes()), stream.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*parts, stream.flush()])


def unpack_integers(packed: bytes) -> np.ndarray:
    """Decode the output of `pack_integers` into signed 64-bit integers."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.reshape(-1).view("<i8")
