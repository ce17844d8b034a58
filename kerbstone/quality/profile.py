"""Profile string columns before type casting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.measures import weighted_mode, row_count
from kerbstone.functions.numbers import is_plain_decimal


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's null, distinct and numeric counts, max length and mode in one scan.

    Values are counted first so that each distinct value is evaluated only once.
    """
    value_counts_df = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(row_count("n"))
    )
    # Placeholders ensure that every column has an output row even when the input is empty.
    placeholders_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.split(F.lit(",".join(columns)), ",")), F.lit(None), F.lit(0)
    )
    return (
        value_counts_df.union(placeholders_df)
        .withColumn("is_number", is_plain_decimal(F.col("value")))
        .groupBy("column_name")
        .agg(
            F.expr("sum(if(value IS NULL, n, 0)) AS null_rows"),
            F.expr("count(value) AS distinct_values"),
            F.expr("sum(if(is_number, n, 0)) AS numeric_rows"),
            F.expr("max(length(value)) AS max_length"),
            weighted_mode("value", "n").alias("top"),
        )
        .selectExpr(
            "* EXCEPT (top)",
            "top.value AS top_value",
            "coalesce(-top.rank, 0) AS top_rows",
        )
    )
