"""Skew-resistant joins that spread hot keys across tasks.

`lookup` relies on Spark's skew handling and adds no overhead. The salted joins make an extra pass
over the join keys to detect hot keys, so they work best when the inputs are scans. Each side of a
hot key is split into salt buckets, and every pair of left and right buckets gets its own join key.
Other keys are not replicated, and salting is skipped if Spark will broadcast the right side.
"""

import math
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from kerbstone.functions.measures import sums_or_zero
from kerbstone.operators.rows import drop_null_rows, sum_counts, union_all
from kerbstone.session import create_local_df, shuffle_partitions

# Sampling only affects how work is distributed; every row still takes part in the join.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS_PER_SLICE = 20
_SLICES_PER_PARTITION = 4
_MAX_PAIRS_PER_ROW = 2
_SALT_COLUMNS = ("left_salt", "right_salt")


def lookup(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a lookup table with one row per key, using null-safe equality.

    Adaptive query execution splits skewed partitions, but not when an adjacent aggregate shares
    the join's partitioning, which is typical for a lookup table. Null-safe keys force a separate
    shuffle on both sides, so skew handling always applies. The shuffle also gives Spark the
    table's actual size, so it is broadcast if it is under the session's threshold.
    """
    key_aliases = {name: f"lookup_{name}" for name in key}
    condition = " AND ".join(
        f"`{name}` <=> `{alias}`" for name, alias in key_aliases.items()
    )
    joined = rows.join(table.withColumnsRenamed(key_aliases), F.expr(condition), how)
    return joined.drop(*key_aliases.values())


def broadcast_if_small(rows: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if the row count is at most `max_rows`."""
    return F.broadcast(rows) if rows.count() <= max_rows else rows


def salted_lookup(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a `lookup` with the hot keys of `rows` salted. `table` is evaluated only once."""
    hot_keys = [] if _fits_broadcast(table) else _sample_keys(rows, None, key).hot_keys
    if not hot_keys:
        return lookup(rows, table, key, how)
    rows, table = _salt_both_sides(rows, table, key, hot_keys)
    return lookup(rows, table, [*key, *_SALT_COLUMNS], how).drop(
        *_SALT_COLUMNS, "right_slices"
    )


def salted_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left equi-join, salting keys that are hot on either or both sides."""
    hot_keys = [] if _fits_broadcast(right) else _sample_keys(left, right, key).hot_keys
    return _join_with_salts(left, right, key, how, hot_keys)


def join_counts(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    count_cols: Collection[str],
    how: str = "inner",
) -> DataFrame:
    """Join two DataFrames when the caller only needs sums of products of their `count_cols`.

    If many-to-many keys would cause high fan-out, both sides are pre-aggregated to avoid the row
    explosion. Otherwise a salted join is used, which needs half as many shuffles.
    """
    sample = _sample_keys(left, right, key)
    if sample.pairs_per_row > _MAX_PAIRS_PER_ROW:
        return sum_counts(left, count_cols).join(
            sum_counts(right, count_cols), list(key), how
        )
    return _join_with_salts(
        left, right, key, how, [] if _fits_broadcast(right) else sample.hot_keys
    )


def find_hot_keys(rows: DataFrame, key: Sequence[str]) -> list[tuple]:
    """Return the keys frequent enough to cause skew, estimated from a sample."""
    return [hot_key[: len(key)] for hot_key in _sample_keys(rows, None, key).hot_keys]


def _fits_broadcast(rows: DataFrame) -> bool:
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return int(estimated_bytes) <= sql_conf.autoBroadcastJoinThreshold()


class _KeySample(NamedTuple):
    """Hot keys with their left and right salt bucket counts, and the estimated join fan-out."""

    hot_keys: list[tuple]
    pairs_per_row: float


def _sample_keys(
    left: DataFrame, right: DataFrame | None, key: Sequence[str]
) -> _KeySample:
    num_buckets = _SLICES_PER_PARTITION * shuffle_partitions(left.sparkSession)
    right = left.where("false") if right is None else drop_null_rows(right, *key)
    sides = {"left_rows": left, "right_rows": right}
    sampled = union_all(
        df.selectExpr(*key, f"1D AS {side}").sample(_SAMPLE_FRACTION, seed=seed * 2**32)
        for seed, (side, df) in enumerate(sides.items())
    )
    totals = Observation()
    # At most `num_buckets` keys can exceed the bucket size, so the limit never drops a hot key.
    top_keys = (
        sampled.groupBy(*key)
        .agg(*sums_or_zero(*sides))
        .observe(
            totals,
            F.expr("sum(left_rows + right_rows) AS rows"),
            F.expr("sum(left_rows * right_rows) AS pairs"),
        )
        .orderBy(F.expr("-left_rows - right_rows"))
        .take(num_buckets)
    )
    if not top_keys:
        return _KeySample([], 0.0)
    num_rows = totals.get["rows"]
    num_pairs = totals.get["pairs"]
    bucket_size = max(num_rows / num_buckets, _MIN_SAMPLED_ROWS_PER_SLICE)
    hot_keys = [
        (
            *key_values,
            math.ceil(left_rows / bucket_size),
            math.ceil(right_rows / bucket_size),
        )
        for *key_values, left_rows, right_rows in top_keys
        if max(left_rows, right_rows) > bucket_size
    ]
    return _KeySample(hot_keys, num_pairs / num_rows / _SAMPLE_FRACTION)


def _join_with_salts(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str,
    hot_keys: list[tuple],
) -> DataFrame:
    if how not in ("inner", "left"):
        raise ValueError(f"A salted join is 'inner' or 'left', not {how!r}.")
    if not hot_keys:
        return left.join(right, list(key), how)
    left, right = _salt_both_sides(left, right, key, hot_keys)
    joined = left.join(
        right.withColumn("matched", F.lit(True)), [*key, *_SALT_COLUMNS], how
    )
    # A key with several right buckets always has a match, so drop unmatched rows from empty ones.
    return joined.where("matched OR right_slices = 1").drop(
        *_SALT_COLUMNS, "right_slices", "matched"
    )


def _salt_both_sides(
    left: DataFrame, right: DataFrame, key: Sequence[str], hot_keys: list[tuple]
) -> tuple[DataFrame, DataFrame]:
    """Assign each row to a salt bucket and replicate it for every bucket on the other side."""
    schema = left.selectExpr(*key, "0 AS left_slices", "0 AS right_slices").schema
    bucket_counts = F.broadcast(create_local_df(left.sparkSession, hot_keys, schema))

    def add_salt(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        # Hashing the partition ID spreads out duplicate rows. Unlike a random salt, it does not
        # depend on row order, so a retried task assigns every row to the same bucket.
        column_list = ", ".join(f"`{name}`" for name in rows.columns)
        salt_expr = f"int(pmod(xxhash64(spark_partition_id(), {column_list}), {side}_slices)) + 1"
        other_salts = (
            f"if({other_side}_slices > 1, sequence(1, {other_side}_slices), array(1))"
        )
        return lookup(rows, bucket_counts, key).selectExpr(
            "* EXCEPT (left_slices, right_slices)",
            "greatest(right_slices, 1) AS right_slices",
            f"if({side}_slices > 1, {salt_expr}, 1) AS {side}_salt",
            f"explode({other_salts}) AS {other_side}_salt",
        )

    return add_salt(left, "left", "right"), add_salt(right, "right", "left").drop(
        "right_slices"
    )
