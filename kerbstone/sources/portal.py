"""Find the data files that the portal's catalogue pages link to."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.markup import (
    extract_anchors,
    extract_attribute,
    decode_entities,
    has_class,
)
from kerbstone.operators.rows import dedup_first

# CSS class of the portal's download links.
RESOURCE_CLASS = "resource-url-analytics"
DATA_SUFFIXES = (".csv", ".zip")


def extract_resource_links(
    pages_df: DataFrame,
    css_class: str = RESOURCE_CLASS,
    suffixes: Sequence[str] = DATA_SUFFIXES,
) -> DataFrame:
    """Extract data file links. `pos` numbers a page's `css_class` links before suffix filtering."""
    resource_anchors = F.filter(
        extract_anchors(F.col("html")), lambda element: has_class(element, css_class)
    )
    url = decode_entities(extract_attribute(F.col("element"), "href"))
    return (
        pages_df.select(
            "page_id", F.posexplode(resource_anchors).alias("pos", "element")
        )
        .select("page_id", F.expr("pos + 1 AS pos"), url.alias("url"))
        .withColumn("file_name", F.substring_index("url", "/", -1))
        .where(reduce(or_, map(F.col("file_name").endswith, suffixes)))
    )


def _exclude_landed(resources_df: DataFrame, landed_df: DataFrame) -> DataFrame:
    return resources_df.join(
        landed_df.selectExpr("file_path AS file_name"), "file_name", "left_anti"
    )


def find_new_resources(links_df: DataFrame, landed_df: DataFrame) -> DataFrame:
    """Return the first link for each file name that does not match a landed file path."""
    first_links_df = dedup_first(links_df, ["file_name"], ["page_id", "pos"])
    return _exclude_landed(
        first_links_df.withColumnRenamed("copies", "link_count"), landed_df
    )


def select_latest_downloads(
    links_df: DataFrame, downloads_df: DataFrame, landed_df: DataFrame
) -> DataFrame:
    """Return each new file name with its latest successful download across its URLs, or null."""
    latest_df = (
        downloads_df.where("payload IS NOT NULL")
        .groupBy("url")
        .agg(F.max("download_id").alias("download_id"))
    )
    urls_df = links_df.groupBy("url").agg(F.first("file_name").alias("file_name"))
    downloads_by_file = urls_df.join(latest_df, "url", "left").groupBy("file_name")
    return _exclude_landed(
        downloads_by_file.agg(F.max("download_id").alias("download_id")), landed_df
    )
