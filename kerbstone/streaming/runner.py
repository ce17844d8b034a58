"""File stream sources, exactly-once micro-batches, and replay of stored tables as streams.

Each streaming job takes its input streams and a warehouse, and returns a writer. The caller sets
the trigger and starts the query.
"""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from kerbstone.session import (
    changed_settings,
    run_concurrently,
    scratch_folder,
    shuffle_partitions,
)
from kerbstone.sources.files import Folder
from kerbstone.sources.warehouse import Warehouse

StreamingJob = Callable[..., DataStreamWriter]

MAX_BATCH_BYTES = 256 * 2**30
_ROWS_PER_STATE_PARTITION = 1_000_000
_MIN_ROWS_PER_TASK = 25_000
_MAX_ROWS_ON_HEAP = 10_000_000
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_inbox(
    spark: SparkSession, location: str, schema: StructType | str
) -> DataFrame:
    """Stream Parquet files from a directory in micro-batches of bounded size."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    return reader.parquet(location)


def build_idempotent_writer(
    rows: DataFrame,
    warehouse: Warehouse,
    table: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that calls `process_batch` for each micro-batch not yet committed to `table`.

    `process_batch` must publish that table last. The checkpoint is stored inside the warehouse so
    that it stays in sync with the tables.
    """

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        if warehouse.has_batch(table, batch_id):
            # Stateful operators commit their state only if the batch is evaluated.
            batch.write.format("noop").mode("append").save()
        else:
            process_batch(batch, batch_id)

    writer = rows.writeStream.outputMode(output_mode).foreachBatch(handle_batch)
    return writer.option("checkpointLocation", f"{warehouse.location}/_streams/{table}")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop. The next call resumes from the checkpoint."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(job: StreamingJob, *tables: DataFrame, deliveries: int = 3) -> None:
    """Backfill a streaming job by replaying tables in their stored order.

    The job runs once per delivery and resumes from its checkpoint, as it would on a schedule.
    """
    spark = tables[0].sparkSession
    sources = run_concurrently(
        spark, [partial(_ReplaySource, table, deliveries) for table in tables]
    )
    writer = job(*(source.stream for source in sources))
    with changed_settings(
        spark, _get_state_store_config(spark, sum(source.rows for source in sources))
    ):
        for remaining in range(deliveries, 0, -1):
            for source in sources:
                source.deliver(remaining)
            run_available_now(writer)


class _ReplaySource:
    """A stream source that copies a table to scratch space and moves its files into an inbox."""

    def __init__(self, table: DataFrame, deliveries: int):
        spark = table.sparkSession
        self.rows = table.count()
        self._folder = Folder(spark, scratch_folder(spark, "replay"))
        rows_per_delivery = math.ceil(self.rows / deliveries)
        rows_per_core = rows_per_delivery // spark.sparkContext.defaultParallelism + 1
        rows_per_file = min(rows_per_delivery, max(rows_per_core, _MIN_ROWS_PER_TASK))
        table.write.option("maxRecordsPerFile", rows_per_file).parquet(
            self._folder.uri("waiting")
        )
        self._folder.create("inbox")
        self.stream = read_inbox(spark, self._folder.pattern("inbox"), table.schema)

    def deliver(self, remaining_deliveries: int) -> None:
        pending_files = [
            name for name in self._folder.files("waiting") if name.startswith("part-")
        ]
        next_files = pending_files[
            : math.ceil(len(pending_files) / remaining_deliveries)
        ]
        self._folder.move({f"waiting/{name}": f"inbox/{name}" for name in next_files})


def _get_state_store_config(spark: SparkSession, rows: int) -> dict[str, object]:
    """Return settings that size state partitions by row count and use RocksDB for large inputs."""
    # Spark cannot coalesce state partitions, and each one writes files for every micro-batch.
    target_partitions = max(
        spark.sparkContext.defaultParallelism, rows // _ROWS_PER_STATE_PARTITION
    )
    settings = {
        "spark.sql.shuffle.partitions": min(
            shuffle_partitions(spark), target_partitions
        )
    }
    if rows > _MAX_ROWS_ON_HEAP:
        settings["spark.sql.streaming.stateStore.providerClass"] = _ROCKSDB_PROVIDER
    return settings
