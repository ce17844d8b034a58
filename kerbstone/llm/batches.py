"""Helpers for running vectorised code over documents in size-bounded Arrow batches."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbstone.llm.arrays import lengths_to_offsets
from kerbstone.session import materialize

Columns = Mapping[str, Sequence]

# Small enough for a batch's working arrays to fit in the CPU cache.
BATCH_BYTES = 1 << 19
# Per-row overhead, so that rows with empty text still count towards the batch size.
_ROW_BYTES = 32


def valid_text() -> Column:
    """Return the `text` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def id_and_text(docs: DataFrame) -> DataFrame:
    """Select and cast `doc_id` and `text`, the input columns of every operator."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), valid_text())


def content_key(*columns: Column | str) -> Column:
    """Build a non-null 128-bit content hash that identifies a row without relying on its id."""
    null_flags = map(F.isnull, columns)
    return F.array(
        F.xxhash64(*null_flags, *columns), F.xxhash64(F.lit("low"), *columns)
    )


def arrow_schema(schema: str | StructType) -> pa.Schema:
    """Convert a Spark schema to an Arrow schema for building task output tables."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def build_struct_lists(offsets: np.ndarray, **fields: Sequence) -> pa.ListArray:
    """Build a list-of-structs column from flat field arrays and per-row offsets."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets, structs)


def rebatch(
    batches: Iterable[pa.RecordBatch], size: int = BATCH_BYTES
) -> Iterator[pa.Table]:
    """Buffer rows in order, yielding a table each time the buffered `text` reaches `size` bytes."""
    _raise_malloc_thresholds()
    buffer, bytes_left = [], size
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        offsets = lengths_to_offsets(lengths + _ROW_BYTES)
        start = 0
        while (
            stop := int(np.searchsorted(offsets, offsets[start] + bytes_left))
        ) <= len(batch):
            yield pa.Table.from_batches([*buffer, batch[start:stop]])
            buffer, bytes_left, start = [], size, stop
        if start < len(batch):
            buffer.append(batch[start:])
            bytes_left -= offsets[-1] - offsets[start]
    if buffer:
        yield pa.Table.from_batches(buffer)


def _raise_malloc_thresholds() -> None:
    """Allocate and free a large block so glibc reuses smaller ones, avoiding new page faults."""
    np.empty(30 << 20, np.uint8)


def map_texts(
    df: DataFrame,
    batch_fn: Callable[[pa.ChunkedArray], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replace `text` with the columns that `batch_fn` computes from each batch of texts."""
    output_schema = StructType([*df.drop("text").schema, *StructType.fromDDL(schema)])
    pa_schema = arrow_schema(output_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch(batches, batch_bytes):
            columns = dict(zip(table.column_names, table.columns)) | batch_fn(
                table["text"]
            )
            yield from pa.table(columns, pa_schema).to_batches()

    return df.mapInArrow(map_partition, output_schema)


def store_shards(
    df: DataFrame,
    shard_bytes: int,
    metadata_fn: Callable[[pa.Table], Mapping],
    schema: str,
) -> DataFrame:
    """Materialize rows to shared storage as compressed shards of about `shard_bytes` of text.

    Returns one row per shard with its id (`shard`), serialised `rows` and the columns from
    `metadata_fn`. A shard id and offset form a stable address for any byte, independent of
    document ids.
    """
    output_schema = f"rows binary, {schema}"
    pa_schema = arrow_schema(output_schema)

    def encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(
            compression=pa.Codec("zstd", 3), use_threads=False
        )
        for table in rebatch(batches, shard_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
                writer.write_table(table)
            record = {"rows": sink.getvalue().to_pybytes(), **metadata_fn(table)}
            yield pa.RecordBatch.from_pylist([record], pa_schema)

    shards = df.mapInArrow(encode_shards, output_schema)
    return materialize(shards.withColumn("shard", F.monotonically_increasing_id()))


def read_shard(shard: pa.Table) -> pa.Table:
    """Deserialise a shard's rows from a single-row table produced by `store_shards`."""
    _raise_malloc_thresholds()
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(shard["rows"][0].as_py(), options=options).read_all()


class _PickleByValue:
    """Wrapper that pickles a value with its class's code and unpickles as the original value."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size so that each Python worker loads it only once."""
    return spark.sparkContext.broadcast(_PickleByValue(model))
