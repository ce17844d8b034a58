"""Helpers to filter, union, count and deduplicate rows."""

import math
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.measures import row_count, sums


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`, using a filter Spark can push down to the scan."""
    return df.where(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a `label_col` column with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def count_rows(dfs: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of several DataFrames in a single job."""
    if not dfs:
        return {}
    combined_df = union_labelled(
        {name: df.select() for name, df in dfs.items()}, "name"
    )
    return dict.fromkeys(dfs, 0) | dict(combined_df.groupBy("name").count().collect())


def sum_counts(df: DataFrame, count_cols: Collection[str]) -> DataFrame:
    """Sum `count_cols`, grouping by all other columns."""
    key = [name for name in df.columns if name not in count_cols]
    return df.groupBy(*key).agg(
        *sums(*(name for name in df.columns if name in count_cols))
    )


def sum_counts_within_batches(df: DataFrame, count_cols: Sequence[str]) -> DataFrame:
    """Sum long-typed `count_cols` like `sum_counts`, but only within each Arrow batch.

    This is stateless and needs no shuffle, so it can pre-aggregate hot keys before a stateful
    streaming operator, for which Spark does no partial aggregation.
    """
    columns = df.columns
    key = df.drop(*count_cols).columns
    aggs = [(name, "sum") for name in count_cols]
    renames = {f"{name}_sum": name for name in count_cols}

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            aggregated = (
                pa.table(batch).group_by(key, use_threads=False).aggregate(aggs)
            )
            yield from aggregated.rename_columns(renames).select(columns).to_batches()

    return df.mapInArrow(aggregate_batches, df.schema.toNullable())


def compute_task_count(df: DataFrame, rows_per_task: int) -> int:
    """Return a task count that averages at most `rows_per_task`, with at least one task per core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, math.ceil(df.count() / rows_per_task))


def spread(df: DataFrame, partition_col: str) -> DataFrame:
    """Repartition a batch scan only if it has so few partitions that most cores would be idle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        not df.isStreaming and df.rdd.getNumPartitions() * 4 <= num_cores
    )
    return df.repartition(num_cores, partition_col) if needs_repartition else df


def dedup_first(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key according to `order_by`, with the key's row count in `copies`.

    Null keys are treated as equal. This uses an aggregate rather than a window, so each task
    shuffles only one row per key regardless of the number of duplicates.
    """
    value_cols = [name for name in df.columns if name not in key]
    first_row = F.min_by(F.struct(*value_cols), F.struct(*order_by)).alias("first")
    return (
        df.groupBy(*key)
        .agg(first_row, row_count("copies"))
        .select(*key, "first.*", "copies")
    )
