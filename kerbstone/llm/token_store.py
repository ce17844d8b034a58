"""Store a corpus as a single Re-Pair-compressed stream of token ids with random access.

A store is a directory with two Parquet tables. Each row of `shards` holds a batch of complete
documents: their ids, lengths and token grammar. A *part* is the output of one Spark task, and
`parts` records each one's start offset in the stream. `parts` is written last, so an incomplete
store cannot be read.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.llm.arrays import lengths_to_offsets, pack_integers, unpack_integers
from kerbstone.llm.batches import arrow_schema, id_and_text, rebatch, broadcast_model
from kerbstone.llm.grammar import Grammar, re_pair
from kerbstone.llm.tokens import ENCODING_BATCH_BYTES, load_encoder
from kerbstone.session import create_local_df

_PACKED_FIELDS = Grammar._fields[1:]
_SHARD_SCHEMA = f"""
    offset_in_part long, n_tokens long, doc_ids array<long>, doc_lengths array<long>,
    terminals int, {", ".join(f"{name} binary" for name in _PACKED_FIELDS)}
"""
_PART_SCHEMA = "part int, part_start long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
# Readers buffer one row group at a time, and a single row is nearly a megabyte.
_PARQUET_OPTIONS = {"parquet.block.size": 1 << 24, "parquet.page.size.row.check.min": 1}


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    shard_bytes: int = ENCODING_BATCH_BYTES,
) -> None:
    """Tokenize documents into a new store in ascending `doc_id` order, appending `end_id` to each.

    A null or empty text is stored as just `end_id`. Null ids sort last. Rows with duplicate ids are
    all stored, ordered by text hash. Each shard holds about `shard_bytes` of text, and documents
    are never split across shards.
    """
    spark = docs.sparkSession
    encoder = broadcast_model(spark, load_encoder(tokenizer_path))
    output_schema = arrow_schema(_SHARD_SCHEMA)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in rebatch(batches, shard_bytes):
            ids, lengths = encoder.value.encode(batch["text"])
            ids = np.insert(ids, np.cumsum(lengths), end_id)
            grammar = re_pair(ids)
            shard = {
                "offset_in_part": offset,
                "n_tokens": len(ids),
                "doc_ids": batch["doc_id"].to_pylist(),
                "doc_lengths": lengths + 1,
                "terminals": grammar.terminals,
                **{
                    name: pack_integers(getattr(grammar, name))
                    for name in _PACKED_FIELDS
                },
            }
            yield pa.RecordBatch.from_pylist([shard], output_schema)
            offset += len(ids)

    # The last sort key allows identical rows to be spread across partitions.
    sort_keys = F.asc_nulls_last("doc_id"), "text_hash", "origin"
    shards = (
        id_and_text(docs)
        .withColumns(
            {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
        .mapInArrow(compress, _SHARD_SCHEMA)
        .withColumn("part", F.spark_partition_id())
    )
    shards.write.options(**_PARQUET_OPTIONS).parquet(f"{path}/shards")

    part_sizes = sorted(
        _read_shards(spark, path).groupBy("part").agg(F.sum("n_tokens")).collect()
    )
    part_starts = accumulate((size for _, size in part_sizes), initial=0)
    parts = create_local_df(
        spark, zip((part for part, _ in part_sizes), part_starts), _PART_SCHEMA
    )
    parts.coalesce(1).write.parquet(f"{path}/parts")


def read_tokens(
    spark: SparkSession, path: str, start: int = 0, stop: int | None = None
) -> DataFrame:
    """Read the tokens in `[start, stop)`, one row per document. Defaults to the entire stream.

    Returns `doc_id`, the row's `start` offset in the stream, `n_tokens`, and the `ids` as
    little-endian unsigned 32-bit integers. The first and last documents are clipped to the range.
    Only parts that overlap the range are read, and only symbols that overlap it are expanded.
    """
    stop = np.iinfo(np.int64).max if stop is None else stop
    output_schema = arrow_schema(_DOCUMENT_SCHEMA)

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                (shard,) = batch.slice(row, 1).to_pylist()
                yield pa.record_batch(
                    _decode_documents(shard, start, stop), output_schema
                )

    # There is one part for each task that wrote the store.
    parts = spark.read.schema(_PART_SCHEMA).parquet(f"{path}/parts")
    first_part, last_part = parts.select(
        F.max(F.when(F.col("part_start") <= start, F.col("part"))),
        F.max(F.when(F.col("part_start") < stop, F.col("part"))),
    ).first()
    return (
        _read_shards(spark, path)
        .where(F.col("part").between(first_part or 0, last_part or 0))
        .join(F.broadcast(parts), "part")
        .withColumn("start", F.col("part_start") + F.col("offset_in_part"))
        .where(f"greatest(start, {start:d}) < least(start + n_tokens, {stop:d})")
        .mapInArrow(decompress, _DOCUMENT_SCHEMA)
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_SHARD_SCHEMA}, part int").parquet(f"{path}/shards")


def _decode_documents(shard: dict, start: int, stop: int) -> dict:
    grammar = Grammar(
        shard["terminals"], *(unpack_integers(shard[name]) for name in _PACKED_FIELDS)
    )
    offsets = np.clip(
        shard["start"] + lengths_to_offsets(shard["doc_lengths"]), start, stop
    )
    ids = grammar.expand(offsets[0] - shard["start"], offsets[-1] - shard["start"])
    doc_tokens = np.split(ids.astype("<u4", copy=False), offsets[1:-1] - offsets[0])
    docs_in_range = np.flatnonzero(np.diff(offsets))
    return {
        "doc_id": [shard["doc_ids"][doc_idx] for doc_idx in docs_in_range],
        "start": offsets[docs_in_range],
        "n_tokens": np.diff(offsets)[docs_in_range],
        "ids": [doc_tokens[doc_idx].tobytes() for doc_idx in docs_in_range],
    }
