"""Incrementally update marts from streams of raw rows.

Releases revise historical years, so the jobs accept arbitrarily late data and use no watermarks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kerbstone.models import marts
from kerbstone.models.staging import stage_columns
from kerbstone.operators.rows import sum_counts_within_batches, union_all
from kerbstone.schema import CASUALTY, CRASH
from kerbstone.sources.warehouse import Warehouse
from kerbstone.streaming.runner import build_idempotent_writer

SEVERITY_TRENDS = "live_severity_trends"
CASUALTY_DEMOGRAPHICS = "live_casualty_demographics"

# The staged columns that the casualty mart needs from each stream.
CRASH_INPUT_COLUMNS = ("report_id", *marts.YEAR_SEVERITY_COLUMNS)
CASUALTY_INPUT_COLUMNS = (
    "report_id age sex casualty_type injury_extent hospitalised thrown_out".split()
)


def severity_trends(raw_crash: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Run the batch mart as a streaming aggregation, with one state row per year and severity."""

    def write_batch(mart: DataFrame, batch_id: int) -> None:
        warehouse.replace(SEVERITY_TRENDS, mart, batch_id=batch_id)

    crashes = stage_columns(raw_crash, CRASH, marts.SEVERITY_TRENDS_INPUTS)
    mart = marts.mart_crash_severity_trends(crashes)
    return build_idempotent_writer(
        mart, warehouse, SEVERITY_TRENDS, write_batch, "complete"
    )


def casualty_demographics(
    raw_casualty: DataFrame, raw_crash: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Update the casualty mart from two streams; a crash may arrive long after its casualties.

    A stream-stream outer join cannot retract a casualty already emitted as unmatched. Instead, each
    casualty is counted under a null year on arrival, and an inner join emits corrections: +1 for
    every crash row of its report, and -1 under the null year for the first such row. Join state is
    keyed by report, so a batch reads state only for the reports it contains.
    """
    count_cols = list(marts.CASUALTY_COUNTS)
    casualties = marts.select_casualty_counts(
        stage_columns(raw_casualty, CASUALTY, CASUALTY_INPUT_COLUMNS)
    )
    casualties = casualties.withColumns(
        {name: F.col(name).cast("long") for name in count_cols}
    )
    crashes = stage_columns(raw_crash, CRASH, CRASH_INPUT_COLUMNS).selectExpr(
        "*", "1L AS weight"
    )
    crashes = sum_counts_within_batches(crashes, ["weight"])
    retractions = (
        crashes.select("report_id").dropDuplicates().selectExpr("*", "-1L AS weight")
    )
    corrections = sum_counts_within_batches(casualties, count_cols).join(
        union_all([crashes, retractions]), "report_id"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        dfs = [batch]
        if warehouse.exists(CASUALTY_DEMOGRAPHICS):
            dfs.append(
                warehouse.read(CASUALTY_DEMOGRAPHICS).withColumn("weight", F.lit(1))
            )
        totals = marts.sum_casualty_counts(union_all(dfs)).where("total_casualties > 0")
        warehouse.replace(
            CASUALTY_DEMOGRAPHICS, marts.casualty_rates(totals), batch_id=batch_id
        )

    changes = union_all([casualties.selectExpr("*", "1L AS weight"), corrections])
    return build_idempotent_writer(
        changes, warehouse, CASUALTY_DEMOGRAPHICS, process_batch
    )
