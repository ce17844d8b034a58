"""Near-duplicate document detection using the Hamming distance between SimHash fingerprints."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.llm.batches import (
    Columns,
    content_key,
    id_and_text,
    map_texts,
    valid_text,
)
from kerbstone.llm.pigeonring import BUCKET_SIZE, find_hamming_edges
from kerbstone.operators.components import connected_components
from kerbstone.operators.joins import lookup
from kerbstone.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_HASH_BATCH_SIZE = 1 << 15


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash fingerprint as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Text is lowercased
    (ASCII only) and split on ASCII whitespace. A shingle is `shingle_words` consecutive words
    joined by spaces, or all the words if there are fewer. Returns 0 for a text with no words.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    bit_counts = np.zeros(64, np.uint32)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(bit_counts > len(hashes) // 2), signed=True)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return each row's `fingerprint` and `component_id`, the minimum `doc_id` in its component.

    Fingerprints are connected if they differ in at most `max_distance` bits. Null and empty texts
    have fingerprint 0 and are matched normally. Matching uses only the text, so every row with a
    null or duplicate id still gets a result. `component_id` is null if all ids in a group are null.
    """
    clustered_df = _with_groups(
        id_and_text(docs), shingle_words, max_distance, bucket_size
    )
    min_ids = clustered_df.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return lookup(clustered_df, min_ids, ["group"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, preserving all columns.

    Selects the row with the smallest id, with nulls last. Ties are broken by a hash of the text.
    Among rows with the same id and text, an arbitrary one is kept.
    """
    key = content_key("doc_id", "text").alias("key")
    keyed_df = docs.select(key, "doc_id", valid_text())
    clustered_df = _with_groups(keyed_df, shingle_words, max_distance, bucket_size)
    canonical_key_expr = F.expr("min(struct(doc_id IS NULL, doc_id, key)).key AS key")
    canonical_keys = clustered_df.groupBy("group").agg(canonical_key_expr)
    # Exact duplicates are dropped map-side before the shuffle, and the join reuses that shuffle.
    deduped_df = docs.select(key, F.struct("*").alias("row")).dropDuplicates(["key"])
    return deduped_df.join(canonical_keys, "key", "left_semi").select("row.*")


def _with_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_size: int
) -> DataFrame:
    """Replace `text` with `fingerprint` and `group`, the minimum fingerprint in its component."""
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")

    def compute_fingerprints(column: pa.ChunkedArray) -> Columns:
        texts = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return {"fingerprint": [simhash(text, shingle_words) for text in texts]}

    fingerprints = materialize(
        map_texts(docs, compute_fingerprints, "fingerprint long")
    )
    components = connected_components(
        find_hamming_edges(fingerprints, max_distance, bucket_size)
    )
    joined_df = lookup(
        fingerprints, components.toDF("fingerprint", "group"), ["fingerprint"]
    )
    return joined_df.withColumn("group", F.coalesce("group", "fingerprint"))
