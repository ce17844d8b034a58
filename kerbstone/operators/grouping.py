"""Aggregation over high-cardinality keys using fixed-size partitions.

Spark sizes shuffle partitions from a session setting and compressed bytes. A key takes ten bytes in
shuffle data but hundreds in a hash table, and map-side aggregation barely reduces near-unique keys.
Rows are therefore repartitioned up front, with the partition count derived from the row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.operators.joins import find_hot_keys, lookup
from kerbstone.operators.rows import sum_counts, compute_task_count, union_all
from kerbstone.session import create_local_df

_TASK_ROWS = 400_000
_BUCKETS_PER_TASK = 16
# Consecutive ids share a bucket so that a typical group is not split.
_IDS_PER_BUCKET = 64


def aggregate_nested(
    rows: DataFrame,
    group_columns: Sequence[str],
    detail_columns: Sequence[str],
    key_aggs: Sequence[Column],
    group_aggs: Sequence[Column],
) -> DataFrame:
    """Aggregate by `group_columns` and `detail_columns`, then re-aggregate by `group_columns`.

    In `key_aggs`, each row represents `copies` identical rows. Large groups are partially
    aggregated by bucket, so `group_aggs` must preserve column names and be able to merge their own
    partial results, as sum and max do.
    """
    num_partitions = compute_task_count(rows, _TASK_ROWS)
    dtypes = dict(rows.dtypes)
    bucket_keys = (
        (
            F.expr(f"zeroifnull(`{name}` div {_IDS_PER_BUCKET})")
            if dtypes[name] == "int"
            else name
        )
        for name in detail_columns
    )
    return (
        _collapse_hot_rows(rows)
        .withColumn(
            "part",
            F.pmod(
                F.xxhash64(F.lit(0), *bucket_keys),
                F.lit(_BUCKETS_PER_TASK * num_partitions),
            ),
        )
        .repartition(num_partitions, *group_columns, "part")
        .groupBy(*group_columns, "part", *detail_columns)
        .agg(*key_aggs)
        .groupBy(*group_columns, "part")
        .agg(*group_aggs)
        .repartition(num_partitions, *group_columns)
        .groupBy(*group_columns)
        .agg(*group_aggs)
    )


def _collapse_hot_rows(rows: DataFrame) -> DataFrame:
    """Add a `copies` count, pre-aggregating rows duplicated often enough to skew a partition."""
    columns = rows.columns
    with_copies = rows.withColumn("copies", F.expr("1L"))
    hot_rows = find_hot_keys(rows, columns)
    if not hot_rows:
        return with_copies
    hot_df = F.broadcast(create_local_df(rows.sparkSession, hot_rows, rows.schema))
    collapsed = sum_counts(
        lookup(with_copies, hot_df, columns, "left_semi"), ["copies"]
    )
    return union_all([lookup(with_copies, hot_df, columns, "left_anti"), collapsed])
