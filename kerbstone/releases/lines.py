"""Parse lines from multiple CSV files in a single scan, using each file's own header."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions import csv
from kerbstone.operators.joins import broadcast_if_small
from kerbstone.operators.rows import spread

_MAX_BROADCAST_LAYOUTS = 100_000


@cache
def _header_steps() -> dict[str, Column]:
    return {
        "titles": csv.parse_header(F.col("header_line")),
        "column_names": F.transform("titles", csv.column_name),
        "names": csv.nullify_invalid_names(F.col("column_names")),
    }


def header_layouts(files: DataFrame) -> DataFrame:
    """Replace `header_line` with `names`: the column name at each position, or null if unusable."""
    return _with_steps(files, _header_steps()).drop(
        "header_line", "titles", "column_names"
    )


def normalize_headers(files: DataFrame) -> DataFrame:
    """Return one row per header field, marking empty names and later duplicates as unusable."""
    return (
        _with_steps(files, _header_steps())
        .selectExpr(
            "*", "posexplode(arrays_zip(titles, column_names, names)) AS (i, field)"
        )
        .selectExpr(
            "file_path",
            "i + 1 AS pos",
            "field.titles AS title",
            "field.column_names AS column_name",
            "field.names IS NOT NULL AS usable",
        )
    )


@cache
def _line_steps() -> dict[str, Column]:
    cells = F.transform(
        "positions", lambda position: csv.cell_value(F.get("fields", position))
    )
    return {
        "fields": _evaluate_once(csv.split_fields(F.col("line_text"))),
        "status": csv.line_status(F.col("fields"), F.col("width")),
        "cells": _evaluate_once(cells),
    }


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so Spark does not inline it into each filter."""
    return F.explode(F.array(expr))


def _with_steps(df: DataFrame, steps: dict[str, Column]) -> DataFrame:
    for name, expr in steps.items():
        df = df.withColumn(name, expr)
    return df


def parse_lines(
    lines: DataFrame, layouts: DataFrame, projection: Column | None = None
) -> DataFrame:
    """Parse lines of the files in `layouts`, adding `status`, `cells` and file metadata columns.

    `projection` is an array of column names, which may differ by file. Cells follow its order and
    are null where the file lacks the column. If it is omitted, cells follow the header order.
    """
    layouts = broadcast_if_small(layouts, _MAX_BROADCAST_LAYOUTS)
    return parse_by_layout(spread(lines, "line_id"), layouts, projection)


def parse_by_layout(
    lines: DataFrame, layouts: DataFrame, projection: Column | None
) -> DataFrame:
    """Parse like `parse_lines`, but leave repartitioning and broadcasting to the caller."""
    if projection is None:
        positions = F.expr("transform(names, (name, i) -> i)")
    else:
        layouts = layouts.withColumn("wanted", projection)
        positions = F.expr(
            "transform(wanted, name -> int(array_position(names, name)) - 1)"
        )
    layouts = layouts.withColumns({"positions": positions, "width": F.size("names")})
    lines = lines.join(layouts.drop("names", "wanted"), "file_path")
    return _with_steps(lines, _line_steps()).drop("fields", "positions", "width")


def read_release_csv(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Parse every line of the given files, returning its status and, if valid, its cells."""
    layouts = header_layouts(files.select("file_path", "header_line"))
    return parse_lines(lines, layouts).selectExpr(
        "line_id", "file_path", "status", "if(status = 'ok', cells, NULL) AS cells"
    )


def name_array(names: Sequence[str]) -> Column:
    """Build an array literal from normalised column names."""
    return F.split(F.lit(",".join(names)), ",")


def cell_select_exprs(names: Sequence[str]) -> list[str]:
    """Build select expressions that unpack `cells`, given the column names it was parsed with."""
    return [f"cells[{position}] AS `{name}`" for position, name in enumerate(names)]
