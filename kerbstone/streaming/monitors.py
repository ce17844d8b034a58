"""Monitoring jobs for the raw crash stream.

Both keep unbounded state for every crash, because duplicates and conflicts can arrive arbitrarily
late. On a cluster, use the RocksDB state store to keep that state off-heap.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kerbstone.functions.text import release_tag
from kerbstone.functions.times import clock_time
from kerbstone.models.staging import stage_columns
from kerbstone.operators.rows import (
    drop_null_rows,
    sum_counts,
    sum_counts_within_batches,
    union_all,
)
from kerbstone.schema import CRASH, FINGERPRINT_COLUMNS, SEVERE_SEVERITIES
from kerbstone.sources.warehouse import Warehouse
from kerbstone.streaming.runner import build_idempotent_writer

COUNCIL_WINDOWS = "live_council_windows"
RELEASE_CONFLICTS = "live_release_conflicts"

# The staged columns required by `council_windows`.
WINDOW_INPUT_COLUMNS = ("report_id", "lga_name", "crash_date_time", "csef_severity")

_WINDOW_WEEKS = 4


def council_windows(raw_crash: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Count distinct reports per council in four-week event-time windows starting every Monday.

    The deduplication state holds one key per report and window, plus a second if the report is
    severe in that window. Redeliveries add no state. Each batch adds its new keys to the counts.
    """
    crashes = stage_columns(raw_crash, CRASH, WINDOW_INPUT_COLUMNS).select(
        "lga_name",
        "report_id",
        F.trunc(clock_time(F.col("crash_date_time")).cast("date"), "week").alias(
            "week"
        ),
        F.col("csef_severity").isin(*SEVERE_SEVERITIES).alias("severe"),
    )
    window_starts = ", ".join(f"week - {7 * offset}" for offset in range(_WINDOW_WEEKS))
    increments = (
        sum_counts_within_batches(drop_null_rows(crashes, "lga_name", "week"), [])
        .selectExpr(
            *("lga_name", "report_id"),
            f"explode(array({window_starts})) AS window_start",
            "explode(if(severe, array(0, 1), array(0))) AS severe_crashes",
        )
        .dropDuplicates()
        .selectExpr(
            "lga_name",
            "window_start",
            "1 - severe_crashes AS crashes",
            "severe_crashes",
        )
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        existing = (
            [warehouse.read(COUNCIL_WINDOWS)]
            if warehouse.exists(COUNCIL_WINDOWS)
            else []
        )
        window_counts = sum_counts(
            union_all([batch, *existing]), ("crashes", "severe_crashes")
        )
        warehouse.replace(COUNCIL_WINDOWS, window_counts, batch_id=batch_id)

    return build_idempotent_writer(
        increments, warehouse, COUNCIL_WINDOWS, process_batch
    )


def release_conflicts(raw_crash: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert one alert per crash fingerprint once it has more than one release tag."""
    alerts = (
        drop_null_rows(raw_crash, "report_id")
        .groupBy(*FINGERPRINT_COLUMNS)
        .agg(F.collect_set(release_tag(F.col("report_id"))).alias("tags"))
        .where("size(tags) > 1")
        .selectExpr(
            *FINGERPRINT_COLUMNS,
            "array_join(sort_array(tags), ',') AS release_tags",
            "bigint(size(tags)) AS release_count",
        )
    )
    upsert_batch = partial(warehouse.upsert, RELEASE_CONFLICTS, key=FINGERPRINT_COLUMNS)
    return build_idempotent_writer(
        alerts, warehouse, RELEASE_CONFLICTS, upsert_batch, "update"
    )
