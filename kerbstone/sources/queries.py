"""Queries for portal resources and archive contents, run against a data folder's tables."""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.sources import archives, portal
from kerbstone.sources.tables import read_table


def resource_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links to CSV and ZIP resources on the fetched catalogue pages."""
    return portal.extract_resource_links(read_table(spark, data_dir, "portal_pages"))


def new_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linked data files that have not landed yet."""
    landed_df = read_table(spark, data_dir, "release_files")
    return portal.find_new_resources(resource_links(spark, data_dir), landed_df)


def expand_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of every downloaded archive and flag corrupt archives."""
    return archives.expand_archives(read_table(spark, data_dir, "portal_downloads"))
