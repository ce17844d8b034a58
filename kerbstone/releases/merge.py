"""Merge overlapping releases into one row per crash, unit and casualty."""

import hashlib
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.numbers import canonical_number
from kerbstone.operators.joins import lookup
from kerbstone.operators.rows import dedup_first, spread
from kerbstone.releases.catalog import release_plan
from kerbstone.releases.lines import (
    header_layouts,
    name_array,
    cell_select_exprs,
    parse_by_layout,
)
from kerbstone.schema import CRASH, UNITS, TableType
from kerbstone.session import create_local_df
from kerbstone.sources.landing import ReleaseSource

# These table types fall back to whole-row deduplication if none of their releases has a key column.
# Other types have no fallback, so their rows would all share one key and collapse into one row.
WHOLE_ROW_TYPES = (UNITS,)
# Deduplication keeps the first line per key, ordered by these columns.
PRECEDENCE_COLUMNS = ("file_rank", "line_id")


class Release(NamedTuple):
    """A file that owns at least one year, with the usable column name at each header position."""

    table_type: str
    file_path: str
    years: list[str]
    span: str
    file_rank: int
    names: list[str | None]
    stamp: str

    @property
    def delivery(self) -> str:
        """A hash of the path and stamp that identifies this delivery of the file."""
        return hashlib.sha256(f"{self.file_path}\n{self.stamp}".encode()).hexdigest()[
            :24
        ]

    @property
    def identity(self) -> str:
        """A key of table type, delivery and years, used to detect changes between loads."""
        return " ".join([self.table_type, self.delivery, *self.years])


_RELEASE_SCHEMA = """table_type string, file_path string, years array<string>, span string,
    file_rank int, names array<string>, stamp string"""


@dataclass(frozen=True)
class ReadingPlan:
    """The releases selected from a source. Other files are never opened.

    `stored_crash_ids` holds the report ids of the merged crashes once they have been written.
    """

    source: ReleaseSource
    releases: tuple[Release, ...]
    whole_row_types: Collection[TableType] = WHOLE_ROW_TYPES
    stored_crash_ids: DataFrame | None = None

    @classmethod
    def resolve(
        cls,
        source: ReleaseSource,
        whole_row_types: Collection[TableType] = WHOLE_ROW_TYPES,
    ) -> Self:
        """Select the releases to read. There are at most 300, so they can be held as literals."""
        plan_rows = sorted(
            release_plan(source.files).collect(), key=lambda row: row.file_rank
        )
        headers = header_layouts(source.headers([row.file_path for row in plan_rows]))
        layouts = {row.file_path: (row.names, row.stamp) for row in headers.collect()}
        releases = tuple(
            Release(table_type, path, years.split(","), span, rank, *layouts[path])
            for table_type, path, years, span, rank in plan_rows
        )
        return cls(source, releases, whole_row_types)

    @property
    def spark(self) -> SparkSession:
        return self.source.files.sparkSession

    def of(self, table_type: TableType) -> Self:
        """Return the plan filtered to one table type."""
        releases = tuple(
            release
            for release in self.releases
            if release.table_type == table_type.name
        )
        return replace(self, releases=releases)

    def inputs(self, *table_types: TableType) -> list[str]:
        """Return the identities of these tables' input releases, including the crash releases."""
        type_names = {kind.name for kind in (CRASH, *table_types)}
        return sorted(
            release.identity
            for release in self.releases
            if release.table_type in type_names
        )

    def columns(self) -> list[str]:
        """Return the distinct usable column names across releases, in order of first appearance."""
        return list(
            dict.fromkeys(
                name for release in self.releases for name in release.names if name
            )
        )

    def whole_row(
        self, table_type: TableType, columns: Sequence[str] | None = None
    ) -> list[str]:
        """Return the fallback key columns, or an empty list if the fallback does not apply.

        `columns` lists the table's columns and defaults to those of its planned releases.
        """
        columns = self.of(table_type).columns() if columns is None else columns
        use_fallback = table_type in self.whole_row_types and set(
            table_type.key
        ).isdisjoint(columns)
        return sorted(columns) if use_fallback else []

    def key(self, table_type: TableType) -> list[str]:
        """Return the columns of `read_candidate_lines` to deduplicate a table type on."""
        return (
            [*table_type.key, "whole_row"]
            if self.whole_row(table_type)
            else [*table_type.key]
        )

    def frame(self) -> DataFrame:
        """Return a DataFrame with one row per release."""
        return create_local_df(self.spark, self.releases, _RELEASE_SCHEMA)

    def lines(self) -> DataFrame:
        """Return the releases' unparsed lines."""
        return self.source.lines_of([release.file_path for release in self.releases])

    def parse(self, projection: Column) -> DataFrame:
        """Parse the releases' lines, adding their status and the cells named in `projection`."""
        # Skip `spread` for shuffled lines: counting their partitions would rerun the shuffles.
        lines = (
            self.lines()
            if self.source.shuffles_lines
            else spread(self.lines(), "line_id")
        )
        return parse_by_layout(lines, F.broadcast(self.frame()), projection)

    def cells(self, table_type: TableType, columns: Sequence[str]) -> DataFrame:
        """Parse a table type's lines, adding their status and the cells for `columns`."""
        return self.of(table_type).parse(name_array(columns))

    def malformed(self, table_type: TableType) -> DataFrame:
        """Return a table type's malformed lines."""
        malformed = self.cells(table_type, ()).where("status = 'malformed'")
        return malformed.select("line_id", "file_path", "line_text")


def natural_key(
    table_type: TableType,
    get_cell: Callable[[str], Column],
    fallback_columns: Sequence[str] = (),
) -> dict[str, Column]:
    """Build a table type's key expressions: the report id as is, and numbers in canonical form.

    Any `fallback_columns` are serialised to JSON as an additional `whole_row` key column, with
    null fields omitted.
    """
    report_id, *numeric_cols = table_type.key
    key = {report_id: get_cell(report_id)} | {
        name: canonical_number(get_cell(name)) for name in numeric_cols
    }
    if fallback_columns:
        cells = F.struct(*(get_cell(name).alias(name) for name in fallback_columns))
        key["whole_row"] = F.to_json(cells, {"ignoreNullFields": "true"})
    return key


def owns_year(year: Column) -> Column:
    """Check whether a parsed line's source file owns the given year."""
    return F.array_contains("years", canonical_number(year))


def read_candidate_lines(
    plan: ReadingPlan, table_type: TableType, columns: Sequence[str]
) -> DataFrame:
    """Read a table type's valid lines with their keys, limiting crashes to years their file owns."""
    fallback_columns = plan.whole_row(table_type)
    parsed_columns = list(
        dict.fromkeys([*columns, *table_type.key, "year", *fallback_columns])
    )

    def get_cell(name: str) -> Column:
        return F.expr(f"cells[{parsed_columns.index(name)}]")

    lines = plan.cells(table_type, parsed_columns).where("status = 'ok'")
    if table_type is CRASH:
        lines = lines.where(owns_year(get_cell("year")))
    key = natural_key(table_type, get_cell, fallback_columns)
    return lines.withColumns(key).select(
        *key, "file_path", *PRECEDENCE_COLUMNS, "cells"
    )


def get_crash_ids(plan: ReadingPlan) -> DataFrame | None:
    """Return the report ids of the merged crashes, or None if the plan has no crash releases."""
    if not plan.of(CRASH).releases:
        return None
    if plan.stored_crash_ids is not None:
        return plan.stored_crash_ids
    return read_candidate_lines(plan, CRASH, ()).select("report_id").distinct()


def drop_orphan_lines(lines: DataFrame, parent_ids: DataFrame | None) -> DataFrame:
    """Drop lines whose report id is not in `parent_ids`. Keep all lines if it is None."""
    return (
        lines
        if parent_ids is None
        else lookup(lines, parent_ids, ["report_id"], "left_semi")
    )


def merge_lines(
    plan: ReadingPlan, table_type: TableType, columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first line from the oldest release, and drop orphans.

    `cells` starts with the given columns, and `copies` counts the lines that shared the key. A key
    column missing from a release is null, so its rows are deduplicated on the remaining ones.
    """
    candidates = read_candidate_lines(plan, table_type, columns)
    deduped = dedup_first(candidates, plan.key(table_type), PRECEDENCE_COLUMNS)
    return drop_orphan_lines(
        deduped, None if table_type is CRASH else get_crash_ids(plan)
    )


def merge_releases(source: ReleaseSource, table_type: TableType) -> DataFrame:
    """Merge a table type's releases, returning the raw standard columns and source file path."""
    merged = merge_lines(ReadingPlan.resolve(source), table_type, table_type.columns)
    return merged.selectExpr(*cell_select_exprs(table_type.columns), "file_path")
