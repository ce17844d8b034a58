"""Data-quality checks that return their violations so that failures can be investigated.

Tables are compared with a union and aggregation instead of a join. This handles skew: the rows of
a report id that dominates a table are counted across many tasks.
"""

from collections.abc import Collection, Mapping, Sequence
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.measures import row_count, safe_ratio, sums, sums_or_zero
from kerbstone.functions.numbers import is_unparseable
from kerbstone.functions.text import release_tag
from kerbstone.models.staging import FIELDS, staged_column
from kerbstone.operators.grouping import aggregate_nested
from kerbstone.operators.rows import drop_null_rows, union_all, union_labelled
from kerbstone.schema import CRASH, FINGERPRINT_COLUMNS, TABLE_TYPES, TableType

# Deduplicating units on the wrong key pushes the units-per-crash ratio out of this range.
UNITS_PER_CRASH_RANGE = (1.5, 3.0)


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the nulls in each of the given columns in a single scan."""
    counts_df = df.selectExpr(
        *(f"count_if({name} IS NULL) AS {name}" for name in columns)
    )
    return counts_df.unpivot([], list(columns), "column_name", "null_rows")


def _count_invalid_values(df: DataFrame, is_invalid: Mapping[str, Column]) -> DataFrame:
    invalid_df = df.where(reduce(or_, is_invalid.values())).select(
        *(
            F.when(condition, F.col(name)).alias(name)
            for name, condition in is_invalid.items()
        )
    )
    values_df = invalid_df.unpivot([], list(is_invalid), "column_name", "bad_value")
    return (
        drop_null_rows(values_df, "bad_value")
        .groupBy(values_df.columns)
        .agg(row_count("row_count"))
    )


def find_unaccepted_values(
    df: DataFrame, accepted: Mapping[str, Collection[str]]
) -> DataFrame:
    """Return the values outside each column's accepted list, with counts. Nulls are accepted."""
    return _count_invalid_values(
        df, {name: ~F.col(name).isin(*values) for name, values in accepted.items()}
    )


@cache
def _cast_failure_conditions(table_type: TableType) -> dict[str, Column]:
    strict_fields = (field for field in FIELDS[table_type].values() if field.strict)
    return {
        field.source: is_unparseable(F.col(field.source), field.read)
        for field in strict_fields
    }


def unreadable_cells(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the values in strict numeric columns that staging casts to null, with counts."""
    failures_by_table = {
        table_type.raw_table: _count_invalid_values(
            drop_null_rows(raw_tables[table_type.raw_table], "report_id"),
            _cast_failure_conditions(table_type),
        )
        for table_type in TABLE_TYPES
    }
    return union_labelled(failures_by_table, "table_name")


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row counts. Nulls in key columns compare as equal."""
    return df.groupBy(*key).agg(row_count("row_count")).where("row_count > 1")


def _count_rows_by_key(tables: Mapping[str, DataFrame], *key: str) -> DataFrame:
    """Count rows per key, with one count column for each table."""
    flagged_df = union_all(
        df.selectExpr(*key, f"1 AS {name}") for name, df in tables.items()
    )
    return flagged_df.groupBy(*key).agg(*sums_or_zero(*tables))


def find_orphan_keys(
    children: Mapping[str, DataFrame], parent: DataFrame, *key: str
) -> DataFrame:
    """Return each child table's non-null keys that are missing from the parent, with row counts."""
    return (
        drop_null_rows(
            _count_rows_by_key({**children, "parent_rows": parent}, *key), *key
        )
        .where("parent_rows = 0")
        .unpivot(key, list(children), "table_name", "orphan_rows")
        .where("orphan_rows > 0")
        .select("table_name", *key, "orphan_rows")
    )


def count_key_violations(
    tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]], parent: str
) -> DataFrame:
    """Return one row with each table's `repeated_keys` and `orphan_rows` counts, in a single pass.

    Every key must start with the parent key. Rows are shuffled once; after that, only the counts
    per parent key are shuffled.
    """
    keys_df = union_labelled(
        {name: tables[name].select(*keys[name]) for name in keys}, "name"
    )
    measures = {}
    for name in keys:
        count_expr = f"sum(if(name = '{name}', copies, 0))"
        measures |= {
            f"{name}_rows": count_expr,
            f"{name}_repeats": f"int({count_expr} > 1)",
        }
    key_aggs = [F.expr(f"{expr} AS {measure}") for measure, expr in measures.items()]
    total_exprs = (
        f"""struct(zeroifnull(sum({name}_repeats)) AS repeated_keys,
            zeroifnull(sum(if({parent}_rows = 0, {name}_rows, 0))) AS orphan_rows) AS {name}"""
        for name in keys
    )
    child_key_columns = keys_df.drop("name", *keys[parent]).columns
    counts_df = aggregate_nested(
        keys_df, keys[parent], child_key_columns, key_aggs, sums(*measures)
    )
    return counts_df.selectExpr(*total_exprs)


def profile_month_spellings(raw_crash: DataFrame) -> DataFrame:
    """Count staged crashes per month spelling and flag whether it parses to a month (1-12)."""
    month_columns = [
        staged_column(CRASH, name) for name in ("crash_month_name", "crash_month")
    ]
    return (
        drop_null_rows(raw_crash, "report_id")
        .groupBy("month")
        .agg(row_count("row_count"))
        .select(*month_columns, "row_count")
        .withColumn("passed", F.expr("coalesce(crash_month BETWEEN 1 AND 12, false)"))
    )


def reconcile_row_counts(staged_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Return one row with the staging and raw row counts and whether they match."""
    counts_df = _count_rows_by_key(
        {"staging_row_count": staged_df, "raw_row_count": raw_df}
    )
    return counts_df.selectExpr("*", "staging_row_count = raw_row_count AS passed")


def units_per_crash(
    units_df: DataFrame,
    crash_df: DataFrame,
    bounds: tuple[float, float] = UNITS_PER_CRASH_RANGE,
) -> DataFrame:
    """Return one row checking that the ratio is within bounds. Passes if there are no crashes."""
    return (
        _count_rows_by_key({"unit_count": units_df, "crash_count": crash_df})
        .withColumn("units_per_crash", safe_ratio("unit_count", "crash_count"))
        .withColumn(
            "passed", F.coalesce(F.col("units_per_crash").between(*bounds), F.lit(True))
        )
    )


def find_multi_release_fingerprints(raw_crash: DataFrame) -> DataFrame:
    """Return the crash fingerprints (time and suburb) that appear under multiple release tags."""
    tagged_df = raw_crash.select(
        *FINGERPRINT_COLUMNS, release_tag(F.col("report_id")).alias("tag")
    )
    tag_aggs = [F.expr("int(tag IS NOT NULL) AS release_count")]
    counts_df = aggregate_nested(
        tagged_df, FINGERPRINT_COLUMNS, ["tag"], tag_aggs, sums("release_count")
    )
    return counts_df.where("release_count > 1")


def find_total_mismatches(
    crash_df: DataFrame, units_df: DataFrame, casualty_df: DataFrame
) -> DataFrame:
    """Return the crashes whose unit, casualty or fatality totals do not match their child rows."""
    measures = ("units", "casualties", "fatalities")
    reported_totals = [
        F.expr(f"max(total_{name}) AS total_{name}") for name in measures
    ]
    combined_df = union_labelled(
        {
            "crash": crash_df.select(
                "report_id", *(f"total_{name}" for name in measures)
            ),
            "unit": units_df.select("report_id", "unit_number"),
            "casualty": casualty_df.selectExpr(
                "report_id",
                "unit_number",
                "casualty_number",
                "injury_extent = 'Fatal' AS died",
            ),
        },
        "kind",
    )
    stack_args = ", ".join(f"'{name}', total_{name}, {name}" for name in measures)
    key_aggs = [
        *reported_totals,
        F.expr("max(int(kind = 'unit')) AS units"),
        F.expr("max(int(kind = 'casualty')) AS casualties"),
        F.expr("max(int(died <=> true)) AS fatalities"),
        F.expr("bool_or(kind = 'crash') AS has_crash"),
    ]
    report_aggs = [
        *reported_totals,
        *sums(*measures),
        F.expr("bool_or(has_crash) AS has_crash"),
    ]
    child_key_columns = ["unit_number", "casualty_number"]
    return (
        aggregate_nested(
            combined_df, ["report_id"], child_key_columns, key_aggs, report_aggs
        )
        .where("has_crash")
        .selectExpr(
            "report_id", f"stack(3, {stack_args}) AS (measure, stated, counted)"
        )
        .where("NOT stated <=> counted")
    )
