"""Tokenize text using a `tokenizers` definition, caching the token ids of each distinct word."""

import json
import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from kerbstone.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums
from kerbstone.llm.batches import id_and_text, map_texts, broadcast_model
from kerbstone.llm.texts import Spans, Texts, is_in, between, is_space

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ENCODING_BATCH_BYTES = 1 << 21

_MAX_REMEMBERED_IDS = 12_000_000
_PIECES_PER_STRING = 64


def load_encoder(path: str | os.PathLike | None = None) -> "TextEncoder":
    """Load the fastest encoder for a tokenizer file, by default one in `$TOKENIZER_DIR`.

    The encoder embeds the tokenizer definition, so executors do not need access to the file.
    """
    path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    definition = Path(path).read_text(encoding="utf-8")
    encoder_cls = (
        CachingEncoder if _splits_at_word_ends(json.loads(definition)) else TextEncoder
    )
    return encoder_cls(definition)


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return `doc_id` and `n_tokens` for each row, including one end-of-document token."""
    encoder = broadcast_model(docs.sparkSession, load_encoder(tokenizer_path))
    return map_texts(
        id_and_text(docs),
        lambda texts: {"n_tokens": encoder.value.count(texts) + 1},
        "n_tokens long",
        ENCODING_BATCH_BYTES,
    )


class TextEncoder:
    """Batch encoder equivalent to `Tokenizer.encode(text, add_special_tokens=False)`."""

    def __init__(self, definition: str):
        self._definition = definition

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's token count. Nulls have no tokens."""
        return self._encode_strings(column.fill_null("").to_pylist())

    def count(self, column: pa.ChunkedArray) -> np.ndarray:
        """Return the number of tokens in each text."""
        return self.encode(column)[1]

    def _encode_strings(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Spark allocates one core per task, but `tokenizers` defaults to a thread on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = chain.from_iterable(encoding.ids for encoding in encodings)
        return np.fromiter(ids, np.int32), np.fromiter(map(len, encodings), np.int64)


class CachingEncoder(TextEncoder):
    """A caching `TextEncoder` for byte-level tokenizers that never merge across word boundaries.

    Texts are split into pieces at word ends, and each piece's token ids are cached under its 64-bit
    hash. The cache is bounded and is cleared when full.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self._forget()

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token, by id. Vocabulary entries use one character per byte."""
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        sizes |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        return np.bincount(list(sizes), list(sizes.values())).astype(np.int64)

    def encode(self, column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        starts, lengths, offsets = self._look_up(column)
        return self._ids[concat_ranges(starts, lengths)], segment_sums(lengths, offsets)

    def count(self, column: pa.ChunkedArray) -> np.ndarray:
        return segment_sums(*self._look_up(column)[1:])

    def _forget(self) -> None:
        self._hashes = np.array([np.iinfo(np.uint64).max], np.uint64)
        self._starts, self._lengths, self._ids = np.zeros((3, 1), np.int32)

    def _look_up(
        self, column: pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each piece's cache offset and token count, and each text's first piece index."""
        if len(self._ids) > _MAX_REMEMBERED_IDS:
            self._forget()
        texts = Texts.of(column)
        is_split = np.append(_word_ends(texts.data), True)
        is_split[texts.offsets] = True
        split_offsets = np.flatnonzero(is_split)
        pieces = _split_at_offsets(texts.data, split_offsets).dictionary_encode()
        data, bounds = Texts.of(pieces.dictionary)
        hashes = Spans(data, bounds[:-1], bounds[1:], np.arange(len(bounds))).hashes()
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        is_miss = self._hashes[positions] != hashes[order]
        if is_miss.any():
            miss_idx = order[is_miss]
            self._remember(
                pieces.dictionary.take(miss_idx), hashes[miss_idx], positions[is_miss]
            )
        cache_idx = np.empty_like(order)
        cache_idx[order] = positions + lengths_to_offsets(is_miss)[:-1]
        codes = pieces.indices.to_numpy()
        starts = self._starts[cache_idx].take(codes)
        lengths = self._lengths[cache_idx].take(codes)
        return starts, lengths, np.searchsorted(split_offsets, texts.offsets)

    def _remember(
        self, pieces: pa.Array, hashes: np.ndarray, positions: np.ndarray
    ) -> None:
        """Encode and cache new pieces, concatenating those that the tokenizer will split again."""
        data, bounds = Texts.of(pieces)
        is_split = ~np.append(_word_ends(data), False)[bounds]
        is_split[::_PIECES_PER_STRING] = True
        ids, _ = self._encode_strings(
            _split_at_offsets(data, bounds[is_split]).to_pylist()
        )
        offsets = np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), bounds)
        self._hashes = np.insert(self._hashes, positions, hashes)
        self._starts = np.insert(self._starts, positions, len(self._ids) + offsets[:-1])
        self._lengths = np.insert(self._lengths, positions, np.diff(offsets))
        self._ids = np.concatenate([self._ids, ids])


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which the byte-level pre-tokenizer always splits.

    These are whitespace after a visible character and punctuation after an ASCII letter. Characters
    with lead byte C2 or E1 to E3 are not treated as visible, since they include Unicode spaces.
    """
    after_visible, after_letter = np.zeros((2, len(data)), bool)
    after_visible[1:] = between(data[:-1], 0x21, 0x7E)
    after_visible[2:] |= between(data[:-2], 0xC3, 0xDF)
    after_visible[3:] |= between(data[:-3], 0xE4, 0xEF) | (data[:-3] == 0xE0)
    after_letter[1:] = between(data[:-1] | 0x20, *b"az")
    return is_space(data) & after_visible | is_in(data, b".,;:!?#$%&*") & after_letter


def _splits_at_word_ends(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(map(_is_split_sensitive, definition.get("added_tokens", [])))
    )


def _is_split_sensitive(added_token: dict) -> bool:
    content = np.frombuffer(added_token["content"].encode(), np.uint8)
    context_flags = map(added_token.get, ("lstrip", "rstrip", "single_word"))
    return _word_ends(content).any() or is_space(content).any() or any(context_flags)
