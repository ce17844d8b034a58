"""Text batches as flat arrays of bytes and word spans, avoiding per-item Python objects."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from kerbstone.llm.arrays import mix, uint64_windows, owners, extend_hashes, true_runs

# Up to this length, vectorised hashing is faster than one xxhash call per span.
_SHORT_SPAN_BYTES = 32


class Texts(NamedTuple):
    """Concatenated UTF-8 texts. Text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray, ending: bytes = b"") -> "Texts":
        """Wrap a string or binary column, appending `ending` to each text. Nulls count as empty."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_binary()).fill_null(b"")
        if ending:
            parts = (pa.scalar(part, pa.large_binary()) for part in (ending, b""))
            column = pc.binary_join_element_wise(column, *parts)
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )


class Spans(NamedTuple):
    """Byte ranges such as words or lines. The spans of text `i` are `offsets[i]:offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @classmethod
    def where(cls, texts: Texts, mask: np.ndarray) -> "Spans":
        """Build spans from the true runs in `mask`, which must be false at each text's last byte."""
        starts, stops = true_runs(mask)
        return cls(texts.data, starts, stops, np.searchsorted(starts, texts.offsets))

    def counts(self) -> np.ndarray:
        """Return the number of spans in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each span."""
        return owners(self.counts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span's bytes."""
        lengths = self.stops - self.starts
        blocks = uint64_windows(self.data)
        masks = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
        first_block = blocks[self.starts] & masks.take(lengths, mode="clip")
        hashes = mix(extend_hashes(lengths.view(np.uint64), first_block))
        active = np.flatnonzero((lengths > 8) & (lengths <= _SHORT_SPAN_BYTES))
        for offset in range(8, _SHORT_SPAN_BYTES, 8):
            remaining = lengths[active] - offset
            block = blocks[self.starts[active] + offset] & masks.take(
                remaining, mode="clip"
            )
            hashes[active] = mix(extend_hashes(hashes[active], block))
            active = active[remaining > 8]
        long_idx = np.flatnonzero(lengths > _SHORT_SPAN_BYTES)
        view = self.data.data
        bounds = zip(self.starts[long_idx].tolist(), self.stops[long_idx].tolist())
        hashes[long_idx] = [
            xxhash.xxh3_64_intdigest(view[start:stop]) for start, stop in bounds
        ]
        return hashes


def between(data: np.ndarray, low: int, high: int) -> np.ndarray:
    """Return a mask of the bytes between `low` and `high`, inclusive."""
    return data - low <= high - low


def is_in(data: np.ndarray, values: bytes) -> np.ndarray:
    """Return a mask of the bytes that match any of a small set of values."""
    return np.logical_or.reduce([data == value for value in values])


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == 0x20) | between(data, 0x09, 0x0D)


def is_digit(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII digits."""
    return between(data, *b"09")


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are part of a letter.

    All non-ASCII characters count as letters except Latin-1 symbols (U+0080 to U+00BF), general
    punctuation (U+2000 to U+203F) and CJK punctuation (U+3000 to U+303F).
    """
    mask = between(data | 0x20, *b"az") | (data >= 0x80)
    symbol_idx = np.flatnonzero(data[:-1] == 0xC2)
    punct_idx = np.flatnonzero(between(data[:-2], 0xE2, 0xE3) & (data[1:-1] == 0x80))
    mask[
        np.concatenate(
            [symbol_idx, symbol_idx + 1, punct_idx, punct_idx + 1, punct_idx + 2]
        )
    ] = False
    return mask


def lowercase_texts(column: pa.Array | pa.ChunkedArray) -> Texts:
    """Lowercase each text and append a space."""
    return Texts.of(pc.replace_substring(pc.utf8_lower(column), "ß", "ss"), ending=b" ")


def lowercase_words(column: pa.Array | pa.ChunkedArray) -> Spans:
    """Split texts into lowercase alphanumeric words, ignoring whitespace and punctuation."""
    texts = lowercase_texts(column)
    return Spans.where(texts, is_letter(texts.data) | is_digit(texts.data))
