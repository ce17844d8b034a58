"""Aggregates and ratios shared by marts and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sums(*columns: str) -> list[Column]:
    """Sum each column, keeping its name. The sum is null if all values are null."""
    return [F.expr(f"sum(`{name}`) AS `{name}`") for name in columns]


def sums_or_zero(*columns: str) -> list[Column]:
    """Sum each column, keeping its name. The sum is 0 if there are no non-null values."""
    return [F.expr(f"coalesce(sum(`{name}`), 0) AS `{name}`") for name in columns]


def non_null_counts(*columns: str) -> list[Column]:
    """Count the non-null values in each column, aliased as `known_<name>`.

    Stored alongside a sum, the count shows when retracting rows has left no non-null inputs.
    """
    return [F.expr(f"count(`{name}`) AS `known_{name}`") for name in columns]


def row_count(alias: str) -> Column:
    """Count the rows in the group, with the given alias."""
    return F.expr(f"count(*) AS `{alias}`")


def conditional_counts(**conditions: Column | str) -> list[Column]:
    """Count the rows matching each condition, aliased by its keyword. Null is treated as false."""
    return [F.count_if(condition).alias(name) for name, condition in conditions.items()]


def weighted_mode(value_col: str, count_col: str) -> Column:
    """Return the most frequent non-null value in pre-aggregated counts; the smallest on ties.

    The result is a struct of `rank` (the negated count) and `value`, or null if all values are.
    """
    return F.expr(
        f"min(struct(-{count_col} AS rank, {value_col} AS value)) FILTER (WHERE {value_col} IS NOT NULL)"
    )


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null instead of raising when the denominator is 0."""
    return F.try_divide(numerator, denominator)


def rate_pct(numerator: str, denominator: str, decimals: int | None = None) -> Column:
    """Return one column as a percentage of another, optionally rounded half away from zero."""
    rate = safe_ratio(F.col(numerator) * 100.0, denominator)
    return rate if decimals is None else F.round(rate, decimals)
