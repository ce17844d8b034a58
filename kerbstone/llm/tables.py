"""Read corpus tables from a data directory using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality long, toxic long",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, ignoring any columns that are not in its schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
