"""End-to-end pipeline from release files to raw tables, validated marts and reports."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from kerbstone.models.marts import MARTS
from kerbstone.models.reports import REPORTS
from kerbstone.operators.rows import count_rows
from kerbstone.plans.build import build_warehouse, get_skipped_marts
from kerbstone.plans.dashboard import publish_dashboard
from kerbstone.plans.ingest import ingest_releases
from kerbstone.quality.suite import CheckReport
from kerbstone.schema import TABLE_TYPES
from kerbstone.session import create_local_df

_LAYERS = {
    "raw": [table_type.raw_table for table_type in TABLE_TYPES],
    "staging": [table_type.staged_table for table_type in TABLE_TYPES],
    "mart": list(MARTS),
    "report": list(REPORTS),
}


class RefreshResult(NamedTuple):
    """One status row per table, view and report, plus the build's check report."""

    objects: DataFrame
    build: CheckReport


def refresh_warehouse(
    spark: SparkSession, landing: str, warehouse: str
) -> RefreshResult:
    """Ingest releases, build the marts and publish the reports.

    Every stage overwrites whole tables, so the job is safe to rerun. Reports are published only if
    all marts were built, so they never mix stale and refreshed marts.
    """
    ingest_releases(spark, landing, warehouse)
    build_report = build_warehouse(spark, warehouse, fill_missing=True)
    row_counts = dict(build_report.row_counts)
    if not get_skipped_marts(build_report):
        row_counts |= count_rows(publish_dashboard(spark, warehouse))
    status_rows = [
        (
            name,
            layer,
            "built" if name in row_counts else "skipped",
            row_counts.get(name),
        )
        for layer, names in _LAYERS.items()
        for name in names
    ]
    schema = "object_name string, layer string, status string, row_count long"
    return RefreshResult(create_local_df(spark, status_rows, schema), build_report)
