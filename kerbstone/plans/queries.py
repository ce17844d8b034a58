"""Run each batch job on the tables in a data folder, writing its output to scratch space.

Use these to test a job or reprocess an archive without modifying a live warehouse.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.models.marts import MARTS, build_marts
from kerbstone.models.reports import YearRange
from kerbstone.models.staging import stage_all
from kerbstone.plans import (
    build,
    dashboard,
    export,
    fetch,
    incremental,
    ingest,
    refresh,
)
from kerbstone.plans.mart_refresh import (
    compare_marts,
    store_marts_with_totals,
    update_with_marts,
)
from kerbstone.plans.reconcile import audit_marts
from kerbstone.releases import editions
from kerbstone.releases.merge import ReadingPlan
from kerbstone.schema import TABLE_TYPES
from kerbstone.session import run_concurrently, scratch_folder
from kerbstone.sources.landing import read_releases, restore_landing_folder
from kerbstone.sources.tables import read_raw_tables, read_table, table_path
from kerbstone.sources.warehouse import Warehouse

LAST_LOAD = datetime(2026, 1, 1, tzinfo=UTC)
DASHBOARD_YEARS = YearRange(2018, 2023)


def _restore_landing(spark: SparkSession, data_dir: str) -> str:
    landing = scratch_folder(spark, "landing")
    restore_landing_folder(read_releases(spark, data_dir), landing)
    return landing


def _create_warehouse_from_raw(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    tables = (table_type.raw_table for table_type in TABLE_TYPES)
    run_concurrently(
        spark, [partial(warehouse.attach, t, table_path(data_dir, t)) for t in tables]
    )
    return warehouse


def _read_portal_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("portal_pages", "portal_downloads")
    ]


def land_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save newly linked files, extract archives and return one row per resource."""
    landed_df = read_table(spark, data_dir, "release_files")
    landing = scratch_folder(spark, "landing")
    warehouse = Warehouse.scratch(spark)
    return fetch.land_resources(
        *_read_portal_tables(spark, data_dir), landed_df, landing, warehouse
    )


def ingest_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing folder into the raw tables and return one audit row per table."""
    landing = _restore_landing(spark, data_dir)
    return ingest.ingest_releases(spark, landing, scratch_folder(spark, "warehouse"))


def ingest_from_portal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land new portal files, load the landing folder and return one row per file used."""
    landing = _restore_landing(spark, data_dir)
    warehouse = scratch_folder(spark, "warehouse")
    return ingest.ingest_from_portal(
        *_read_portal_tables(spark, data_dir), landing, warehouse
    )


def apply_new_releases(
    spark: SparkSession, data_dir: str, last_load: datetime = LAST_LOAD
) -> DataFrame:
    """Load files landed before `last_load`, upsert the rest and return the changes per table."""
    releases = read_releases(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    ingest.load_releases(
        ReadingPlan.resolve(releases.landed_before(last_load)), warehouse
    )
    return incremental.apply_new_releases(releases, warehouse)


def refresh_mart_incremental(
    spark: SparkSession, data_dir: str, last_load: datetime = LAST_LOAD
) -> DataFrame:
    """Refresh and return the severity mart, flagging the years that changed since `last_load`."""
    releases = read_releases(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    incremental.refresh_severity_mart(releases.landed_before(last_load), warehouse)
    changed_years = incremental.refresh_severity_mart(releases, warehouse)
    mart_df = warehouse.read(incremental.SEVERITY_MART)
    return mart_df.withColumn("year_changed", F.col("crash_year").isin(changed_years))


def refresh_marts_from_changes(
    spark: SparkSession, data_dir: str, last_load: datetime = LAST_LOAD
) -> DataFrame:
    """Compare all five marts' measures before and after applying the changes since `last_load`."""
    releases = read_releases(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    ingest.load_releases(
        ReadingPlan.resolve(releases.landed_before(last_load)), warehouse
    )
    store_marts_with_totals(warehouse)
    previous_marts = {name: warehouse.read(name) for name in MARTS}
    update_with_marts(releases, warehouse)
    return compare_marts(previous_marts, {name: warehouse.read(name) for name in MARTS})


def yearly_totals_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each year's headline totals with its validity period."""
    history_df = editions.yearly_totals_history(read_releases(spark, data_dir))
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(editions.YEARLY_TOTALS_HISTORY, history_df)
    return warehouse.read(editions.YEARLY_TOTALS_HISTORY)


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and validate the data, then build the models not blocked by a failed check.

    Returns one row per model and check.
    """
    warehouse = _create_warehouse_from_raw(spark, data_dir)
    return build.build_results(spark, build.build_warehouse(spark, warehouse.location))


def rebuild_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all five marts without running checks and return one row of totals per mart."""
    return build.rebuild_marts(
        spark, _create_warehouse_from_raw(spark, data_dir).location
    )


def mart_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the marts, reconcile them against the raw row counts and return one row per mart."""
    warehouse = _create_warehouse_from_raw(spark, data_dir)
    build.store_marts(warehouse, build.read_raw(warehouse))
    return audit_marts(spark, warehouse.location).rows


def build_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts from valid rows and return row counts per table and outcome."""
    return build.build_with_quarantine(
        spark, _create_warehouse_from_raw(spark, data_dir).location
    )


def publish_dashboard(
    spark: SparkSession, data_dir: str, years: YearRange | None = DASHBOARD_YEARS
) -> DataFrame:
    """Write the marts and six reports, and return each report row's labels and primary measure."""
    warehouse = _create_warehouse_from_raw(spark, data_dir)
    build.store_marts(warehouse, build.read_raw(warehouse))
    return dashboard.combine_report_metrics(
        dashboard.publish_dashboard(spark, warehouse.location, years)
    )


def export_ordered_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the marts in their published sort order and return each sort key pair's position."""
    marts = build_marts(stage_all(read_raw_tables(spark, data_dir)))
    return export.export_marts(spark, marts, scratch_folder(spark, "export"))


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline and return one row per table, view and report."""
    landing = _restore_landing(spark, data_dir)
    return refresh.refresh_warehouse(
        spark, landing, scratch_folder(spark, "warehouse")
    ).objects
