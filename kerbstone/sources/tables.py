"""Read a data folder's input tables with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.schema import TABLE_TYPES

SCHEMAS = {
    "portal_pages": "page_id long, url string, fetched_at timestamp, html string",
    "portal_downloads": "download_id long, url string, fetched_at timestamp, payload binary",
    "release_files": "file_path string, landed_at timestamp, header_line string",
    "release_lines": "line_id long, file_path string, line_text string",
    **{table_type.raw_table: table_type.raw_schema for table_type in TABLE_TYPES},
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of Parquet files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the three raw tables, keyed by table name."""
    return {
        kind.raw_table: read_table(spark, data_dir, kind.raw_table)
        for kind in TABLE_TYPES
    }
