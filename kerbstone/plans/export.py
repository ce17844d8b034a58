"""Export marts as Parquet files that preserve each mart's sort order when read by file name."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbstone.models.marts import MARTS, order_mart
from kerbstone.operators.rows import union_labelled
from kerbstone.session import run_concurrently
from kerbstone.sources.files import Folder


def export_marts(
    spark: SparkSession, marts: Mapping[str, DataFrame], output_dir: str
) -> DataFrame:
    """Write each mart to a new folder named after it and return an index of the exported data.

    The index holds the first and last row position for each pair of sort key values.
    """
    folder = Folder(spark, output_dir)

    def export_mart(name: str) -> DataFrame:
        order_mart(name, marts[name]).write.parquet(folder.uri(name))
        written_df = spark.read.schema(marts[name].schema).parquet(folder.pattern(name))
        primary_sort, secondary_sort = MARTS[name].order
        return written_df.selectExpr(
            f"string({primary_sort}) AS sort1",
            f"string({secondary_sort}) AS sort2",
            "_metadata.file_name AS file",
            "_metadata.row_index + 1 AS row",
        )

    exported = run_concurrently(spark, [partial(export_mart, name) for name in marts])
    return _build_export_index(
        union_labelled(dict(zip(marts, exported, strict=True)), "mart")
    )


def _build_export_index(df: DataFrame) -> DataFrame:
    """Convert per-file row positions to per-mart positions using cumulative file row counts."""
    row_ranges = df.groupBy("mart", "file", "sort1", "sort2").agg(
        F.expr("min(row) AS first_row"), F.expr("max(row) AS last_row")
    )
    window = (
        Window.partitionBy("mart")
        .orderBy("file")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.groupBy("mart", "file")
        .count()
        .select(
            "mart",
            "file",
            F.coalesce(F.sum("count").over(window), F.lit(0)).alias("offset"),
        )
    )
    return (
        row_ranges.join(offsets, ["mart", "file"])
        .groupBy("mart", "sort1", "sort2")
        .agg(
            F.expr("min(offset + first_row) AS first_row"),
            F.expr("max(offset + last_row) AS last_row"),
        )
    )
