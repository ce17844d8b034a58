"""Queries that replay a data directory's tables through a streaming job and return its output."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbstone.functions.measures import row_count
from kerbstone.models.marts import SEVERITY_TRENDS_INPUTS
from kerbstone.models.staging import get_raw_columns
from kerbstone.operators.rows import union_all
from kerbstone.quality.screening import REASON_COLUMN
from kerbstone.schema import CASUALTY, CRASH, FINGERPRINT_COLUMNS, UNITS, TableType
from kerbstone.session import scratch_folder
from kerbstone.sources.tables import read_table
from kerbstone.sources.warehouse import Warehouse
from kerbstone.streaming import ingestion, marts, monitors
from kerbstone.streaming.runner import StreamingJob, replay


def _replay_to_warehouse(job: StreamingJob, *tables: DataFrame) -> Warehouse:
    warehouse = Warehouse.scratch(tables[0].sparkSession)
    replay(partial(job, warehouse=warehouse), *tables)
    return warehouse


def _read_raw_columns(
    spark: SparkSession,
    data_dir: str,
    table_type: TableType,
    staged_columns: Iterable[str],
) -> DataFrame:
    """Read only the raw columns a job needs, to minimise the data copied for replay."""
    return read_table(spark, data_dir, table_type.raw_table).select(
        get_raw_columns(table_type, staged_columns)
    )


def stream_severity_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the severity mart incrementally from the crash stream."""
    crashes = _read_raw_columns(spark, data_dir, CRASH, SEVERITY_TRENDS_INPUTS)
    return _replay_to_warehouse(marts.severity_trends, crashes).read(
        marts.SEVERITY_TRENDS
    )


def stream_casualty_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the casualty mart incrementally from independent casualty and crash streams."""
    casualties = _read_raw_columns(
        spark, data_dir, CASUALTY, marts.CASUALTY_INPUT_COLUMNS
    )
    crashes = _read_raw_columns(spark, data_dir, CRASH, marts.CRASH_INPUT_COLUMNS)
    warehouse = _replay_to_warehouse(marts.casualty_demographics, casualties, crashes)
    return warehouse.read(marts.CASUALTY_DEMOGRAPHICS)


def stream_council_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crashes and severe crashes per council in sliding four-week windows."""
    crashes = _read_raw_columns(spark, data_dir, CRASH, monitors.WINDOW_INPUT_COLUMNS)
    return _replay_to_warehouse(monitors.council_windows, crashes).read(
        monitors.COUNCIL_WINDOWS
    )


def stream_release_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for crashes that appear under more than one release tag."""
    crashes = read_table(spark, data_dir, "raw_crash").select(
        "report_id", *FINGERPRINT_COLUMNS
    )
    return _replay_to_warehouse(monitors.release_conflicts, crashes).read(
        monitors.RELEASE_CONFLICTS
    )


def stream_land_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version and delivery count of each downloaded or extracted file."""
    job = partial(ingestion.land_downloads, landing=scratch_folder(spark, "landing"))
    downloads = read_table(spark, data_dir, "portal_downloads")
    return _replay_to_warehouse(job, downloads).read(ingestion.LANDED_FILES)


def stream_release_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-precedence line per crash report after streaming all release lines."""
    job = partial(
        ingestion.merge_crashes, files=read_table(spark, data_dir, "release_files")
    )
    lines = read_table(spark, data_dir, "release_lines")
    merged = _replay_to_warehouse(job, lines).read(ingestion.MERGED_CRASHES)
    return merged.select(
        "report_id",
        "file_path",
        "line_id",
        "year",
        "suburb",
        "csef_severity",
        "crash_type",
    )


def stream_unit_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-precedence line per unit; units may arrive before their crash."""
    job = partial(
        ingestion.merge_units, files=read_table(spark, data_dir, "release_files")
    )
    lines = read_table(spark, data_dir, "release_lines")
    merged = _replay_to_warehouse(job, lines).read(ingestion.MERGED_UNITS)
    return merged.select("line_id", "file_path", *UNITS.columns)


def stream_stage_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted units by crash year and rejected units by reason."""
    job = partial(
        ingestion.stage_units, raw_crash=read_table(spark, data_dir, "raw_crash")
    )
    warehouse = _replay_to_warehouse(job, read_table(spark, data_dir, "raw_units"))
    outcomes = [
        warehouse.read(ingestion.STAGED_UNITS).selectExpr(
            "'accepted' AS outcome", "crash_year"
        ),
        warehouse.read(ingestion.UNIT_QUARANTINE).selectExpr(
            f"{REASON_COLUMN} AS outcome"
        ),
    ]
    return (
        union_all(outcomes).groupBy("outcome", "crash_year").agg(row_count("row_count"))
    )
