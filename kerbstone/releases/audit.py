"""Audit the contents of release files and the effects of merging them."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.functions.measures import rate_pct, row_count, sums, sums_or_zero
from kerbstone.functions.numbers import canonical_number
from kerbstone.operators.joins import lookup
from kerbstone.operators.rows import drop_null_rows, union_all
from kerbstone.releases.catalog import (
    release_coverage,
    release_ranges,
    resolve_year_owners,
)
from kerbstone.releases.lines import header_layouts, name_array, parse_lines
from kerbstone.releases.merge import ReadingPlan, get_crash_ids, owns_year
from kerbstone.schema import CRASH, TABLE_TYPES, TableType
from kerbstone.sources.landing import ReleaseTables

log = logging.getLogger(__name__)

_LINE_OUTCOMES = ("unread", "malformed", "empty", "filtered", "duplicate", "loaded")


def _typed_layouts(files: DataFrame) -> DataFrame:
    typed_files = drop_null_rows(release_ranges(files), "table_type")
    return header_layouts(
        typed_files.select("file_path", "table_type", "start_year", "header_line")
    )


def _columns_by_table_type(get_columns: Callable[[TableType], Sequence[str]]) -> Column:
    """Build an expression that maps a file's table_type to an array of column names."""
    map_args = [
        arg
        for kind in TABLE_TYPES
        for arg in (F.lit(kind.name), name_array(get_columns(kind)))
    ]
    return F.element_at(F.create_map(*map_args), F.col("table_type"))


def _year_and_key(plan: ReadingPlan) -> Column:
    """Return the column names to parse: year, the key padded to three, and any fallback key."""
    return _columns_by_table_type(
        lambda kind: ["year", *(*kind.key, "-", "-")[:3], *plan.whole_row(kind)]
    )


def _key_parts() -> dict[str, Column]:
    """Return key expressions for lines of any table type parsed with `_year_and_key`."""
    return {
        "report_id": F.expr("cells[1]"),
        "unit": canonical_number(F.expr("cells[2]")),
        "casualty": canonical_number(F.expr("cells[3]")),
        "whole_row": F.expr("if(size(cells) > 4, slice(cells, 5, size(cells)), NULL)"),
    }


def _passes_year_filter() -> Column:
    return (F.col("table_type") != CRASH.name) | owns_year(F.expr("cells[0]"))


def _count_line_outcomes(plan: ReadingPlan) -> DataFrame:
    """Count the planned files' lines by merge outcome, per file and key."""
    outcome = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(_passes_year_filter(), "candidate")
        .otherwise("filtered")
    )
    key_exprs = _key_parts()
    # After aggregation, a key has at most one row per file.
    key_window = Window.partitionBy("table_type", "fate", *key_exprs)
    line_counts = (
        plan.parse(_year_and_key(plan))
        .withColumns({"fate": outcome, **key_exprs})
        .groupBy("table_type", "file_path", "file_rank", "fate", *key_exprs)
        .agg(row_count("lines"))
        .withColumn("wins", F.col("file_rank") == F.min("file_rank").over(key_window))
    )
    if (crash_ids := get_crash_ids(plan)) is not None:
        line_counts = lookup(
            line_counts, crash_ids.withColumn("has_crash", F.lit(True)), ["report_id"]
        )
        line_counts = line_counts.withColumn(
            "fate",
            F.expr("if(fate = 'candidate' AND has_crash IS NULL, 'filtered', fate)"),
        )
    return line_counts.selectExpr(
        "file_path",
        "table_type",
        "if(fate = 'malformed', lines, 0) AS malformed_lines",
        "if(fate = 'empty', lines, 0) AS empty_lines",
        "if(fate = 'filtered', lines, 0) AS filtered_lines",
        "if(fate = 'candidate', lines - int(wins), 0) AS duplicate_lines",
        "if(fate = 'candidate', int(wins), 0) AS loaded_lines",
    )


def audit_release_lines(source: ReleaseTables) -> DataFrame:
    """Count each release file's lines by outcome: loaded, or the first reason for exclusion."""
    plan = ReadingPlan.resolve(source)
    typed_files = drop_null_rows(release_ranges(source.files), "table_type")
    typed_files = typed_files.select("file_path", "table_type")
    unread_counts = (
        source.lines.where(
            ~F.col("file_path").isin([release.file_path for release in plan.releases])
        )
        .groupBy("file_path")
        .agg(row_count("unread_lines"))
        .join(typed_files, "file_path")
    )
    count_cols = [f"{outcome}_lines" for outcome in _LINE_OUTCOMES]
    return (
        union_all([_count_line_outcomes(plan), unread_counts, typed_files])
        .groupBy("file_path", "table_type")
        .agg(*sums_or_zero(*count_cols))
        .selectExpr(
            "file_path",
            "table_type",
            f"{' + '.join(count_cols)} AS total_lines",
            *count_cols,
        )
    )


def find_superseded_files(source: ReleaseTables) -> DataFrame:
    """Return the dated files that own no year, with their line counts and superseding files."""
    owners = resolve_year_owners(source.files).selectExpr(
        "table_type", "year", "file_path AS owner"
    )
    covered_year_owners = (
        release_coverage(source.files)
        .join(F.broadcast(owners), ["table_type", "year"])
        .select("file_path", "table_type", "owner")
    )
    dated_files = drop_null_rows(release_ranges(source.files), "start_year")
    line_counts = source.lines.groupBy("file_path").agg(row_count("lines"))
    return (
        union_all([covered_year_owners, dated_files.select("file_path", "table_type")])
        .groupBy("file_path", "table_type")
        .agg(F.collect_set("owner").alias("owners"))
        .where("NOT array_contains(owners, file_path)")
        .join(line_counts, "file_path", "left")
        .selectExpr(
            "file_path",
            "table_type",
            "array_join(sort_array(owners), ',') AS superseded_by",
            "coalesce(lines, 0) AS unread_lines",
        )
    )


def measure_overlap_inflation(source: ReleaseTables) -> DataFrame:
    """Measure how much a naive union of all dated releases inflates each table's row count."""
    plan = ReadingPlan.resolve(source)
    dated_layouts = drop_null_rows(_typed_layouts(source.files), "start_year")
    used_files = F.broadcast(plan.frame().select("file_path", "years"))
    is_candidate = F.col("years").isNotNull() & _passes_year_filter()
    key = F.struct(*(expr.alias(name) for name, expr in _key_parts().items()))
    # After aggregation, a report has at most one row per table type.
    has_crash = F.expr(
        f"bool_or(table_type = '{CRASH.name}' AND keys > 0) OVER (PARTITION BY report_id)"
    )
    passes_orphan_filter = has_crash if plan.of(CRASH).releases else F.lit(True)
    row_counts = (
        parse_lines(source.lines, dated_layouts, _year_and_key(plan))
        .where("status = 'ok'")
        .join(used_files, "file_path", "left")
        .groupBy("table_type", F.when(is_candidate, key).alias("key"))
        .agg(row_count("naive_rows"))
        .groupBy("table_type", "key.report_id")
        .agg(*sums("naive_rows"), F.count("key").alias("keys"))
        .withColumn("resolved_rows", F.when(passes_orphan_filter, F.col("keys")))
    )
    return (
        union_all(
            [dated_layouts.selectExpr("table_type", "1 AS file_count"), row_counts]
        )
        .groupBy("table_type")
        .agg(*sums_or_zero("file_count", "naive_rows", "resolved_rows"))
        .withColumn("excess", F.expr("naive_rows - resolved_rows"))
        .withColumn("inflation_pct", rate_pct("excess", "resolved_rows"))
        .drop("excess")
    )


def audit_dedup_fallback(source: ReleaseTables) -> DataFrame:
    """Count each file's rows before and after deduplicating it on its available key columns.

    A file with no key columns is deduplicated on whole rows. A missing key column silently merges
    distinct units or casualties; the counts show how many.
    """
    layouts = (
        _typed_layouts(source.files)
        .withColumn("full_key", _columns_by_table_type(lambda kind: kind.key))
        .selectExpr(
            "file_path",
            "names",
            "array_intersect(full_key, names) AS key",
            "array_join(key, ',') AS keys_used",
            "size(key) = size(full_key) AS key_complete",
        )
    )
    files = layouts.select("file_path", "keys_used", "key_complete")
    for file in files.where("NOT key_complete").toLocalIterator():
        log.warning(
            "%s has an incomplete key: %s", file.file_path, file.keys_used or "none"
        )

    dedup_columns = F.expr("if(keys_used = '', array_compact(names), key)")
    dedup_key = F.zip_with(
        "cells",
        "key",
        lambda cell, name: F.when(
            name != "report_id", canonical_number(cell)
        ).otherwise(cell),
    )
    row_counts = (
        parse_lines(source.lines, layouts, dedup_columns)
        .where("status = 'ok'")
        .groupBy("file_path", dedup_key.alias("identity"))
        .agg(row_count("rows_before"))
        .groupBy("file_path")
        .agg(*sums("rows_before"), row_count("rows_after"))
    )
    return files.join(row_counts, "file_path", "left").fillna(0)


def detect_schema_drift(source: ReleaseTables) -> DataFrame:
    """Report each file's present, missing and extra columns, with their non-null counts."""
    layouts = _typed_layouts(source.files)
    # The sentinel at position 0 is never null, so its count is the number of valid lines.
    non_null_counts = (
        parse_lines(source.lines, layouts)
        .where("status = 'ok'")
        .selectExpr("file_path", "posexplode(array_prepend(cells, '')) AS (pos, cell)")
        .where("cell IS NOT NULL")
        .groupBy("file_path", "pos")
        .agg(row_count("cells"))
        .groupBy("file_path")
        .agg(F.expr("map_from_entries(collect_list(struct(pos, cells))) AS filled"))
    )
    return (
        layouts.join(non_null_counts, "file_path", "left")
        .withColumn("standard", _columns_by_table_type(lambda kind: kind.columns))
        .selectExpr(
            "*", "explode(array_union(standard, array_compact(names))) AS column_name"
        )
        .withColumn("pos", F.expr("int(nullif(array_position(names, column_name), 0))"))
        .selectExpr(
            "file_path",
            "column_name",
            """CASE WHEN pos IS NULL THEN 'missing'
                    WHEN array_contains(standard, column_name) THEN 'present'
                    ELSE 'extra' END AS presence""",
            "pos",
            "coalesce(try_element_at(filled, 0), 0) AS ok_lines",
            "coalesce(try_element_at(filled, pos), 0) AS filled_cells",
        )
    )
