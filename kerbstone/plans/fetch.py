"""Fetch stage: save new data files from the portal to the landing folder."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.operators.rows import union_all
from kerbstone.session import materialize, run_concurrently
from kerbstone.sources.archives import land_files, list_contents, staging_folder
from kerbstone.sources.files import Folder
from kerbstone.sources.portal import select_latest_downloads, extract_resource_links
from kerbstone.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FETCH_REPORT = "fetch_report"
FILE_ORIGINS = "file_origins"
UNSAVED_FILES = "unsaved_files"


def land_resources(
    pages: DataFrame,
    downloads: DataFrame,
    landed: DataFrame,
    landing: str,
    warehouse: Warehouse,
) -> DataFrame:
    """Save the linked files whose names are not in `landed`, extracting any archives.

    Returns the stored report, with one row per resource and a status of 'saved', 'unpacked',
    'corrupt' or 'failed'. Payloads are read and extracted once into a staging folder, then the
    latest version of each file is moved into place. Each file therefore lands atomically, and a
    rerun completes an interrupted fetch.
    """
    resources = materialize(
        select_latest_downloads(extract_resource_links(pages), downloads, landed)
    )
    selected_downloads = downloads.join(resources, "download_id", "left_semi")
    with staging_folder(warehouse.spark) as staging:
        contents = materialize(list_contents(selected_downloads, staging))
        run_concurrently(
            warehouse.spark,
            [
                partial(_save_latest_files, contents, staging, landing, warehouse),
                partial(_write_fetch_report, resources, contents, warehouse),
            ],
        )
    return warehouse.read(FETCH_REPORT)


def _save_latest_files(
    contents: DataFrame, staging: Folder, landing: str, warehouse: Warehouse
) -> None:
    candidates = contents.where("NOT corrupt").selectExpr(
        "member_path AS file_path", "download_id"
    )
    existing = [warehouse.read(FILE_ORIGINS)] if warehouse.exists(FILE_ORIGINS) else []
    latest = (
        union_all([candidates, *existing])
        .groupBy("file_path")
        .agg(F.max("download_id"))
    )
    # Archives are extracted on every run, while saved CSV files are skipped. Record file origins
    # first so a rerun cannot overwrite a saved CSV with an older copy from an archive.
    warehouse.replace(FILE_ORIGINS, latest.toDF(*candidates.columns))
    origins = warehouse.read(FILE_ORIGINS).withColumnRenamed("file_path", "member_path")
    latest_files = contents.join(origins, origins.columns, "left_semi")
    warehouse.replace(UNSAVED_FILES, land_files(latest_files, staging, landing))
    if num_unsaved := warehouse.read(UNSAVED_FILES).count():
        log.warning(
            "%d files have names that cannot be stored; see %s",
            num_unsaved,
            UNSAVED_FILES,
        )


def _write_fetch_report(
    resources: DataFrame, contents: DataFrame, warehouse: Warehouse
) -> None:
    download_stats = contents.groupBy("download_id").agg(
        F.expr("bool_or(corrupt) AS corrupt"),
        F.expr("count(member_path) AS file_count"),
        F.expr("sum(size_bytes) AS size_bytes"),
    )
    report = resources.join(download_stats, "download_id", "left").selectExpr(
        "file_name",
        "download_id",
        """CASE WHEN download_id IS NULL THEN 'failed'
                WHEN corrupt THEN 'corrupt'
                WHEN endswith(file_name, '.zip') THEN 'unpacked'
                ELSE 'saved' END AS status""",
        "coalesce(file_count, 0) AS file_count",
        "coalesce(size_bytes, 0) AS size_bytes",
    )
    warehouse.replace(FETCH_REPORT, report)
    for status, count in (
        warehouse.read(FETCH_REPORT).groupBy("status").count().collect()
    ):
        level = logging.WARNING if status in ("failed", "corrupt") else logging.INFO
        log.log(level, "%d resources %s; see %s", count, status, FETCH_REPORT)
