"""Persist the parsed lines of every release loaded into a warehouse, so each is parsed only once.

A merge drops lines that are superseded on their key, fall outside their file's years or have no
parent crash, and a later release can restore any of them. With all lines in columnar storage, an
incremental load finds the affected reports by scanning two narrow columns and re-merges only those.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import or_
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.numbers import canonical_number
from kerbstone.operators.rows import union_all
from kerbstone.operators.sieve import BloomFilter
from kerbstone.releases.lines import cell_select_exprs
from kerbstone.releases.merge import (
    ReadingPlan,
    read_candidate_lines,
    drop_orphan_lines,
)
from kerbstone.schema import CRASH, TABLE_TYPES, TableType
from kerbstone.session import create_local_df, materialize, run_concurrently
from kerbstone.sources.warehouse import Warehouse

# Normalised column names never contain '-', so these cannot collide with a data column.
_DELIVERY = "delivery-id"
_LINE_ID = "line-id"
_MALFORMED = "malformed-text"

_YearsByDelivery = Mapping[str, Sequence[str]]


def lines_table_name(kind: TableType) -> str:
    """Return the name of a type's parsed-lines table, which is partitioned by file delivery."""
    return f"{kind.raw_table}_lines"


def store_lines(
    plan: ReadingPlan, warehouse: Warehouse, afresh: bool = False
) -> "StoredPlan":
    """Parse and store planned releases not yet in the warehouse. `afresh` forces a full refresh."""
    kinds = [kind for kind in TABLE_TYPES if plan.of(kind).releases]
    run_concurrently(
        plan.spark,
        [partial(_store_table_lines, plan, warehouse, kind, afresh) for kind in kinds],
    )
    return StoredPlan(
        plan.source, plan.releases, plan.whole_row_types, warehouse=warehouse
    )


def _store_table_lines(
    plan: ReadingPlan, warehouse: Warehouse, kind: TableType, afresh: bool
) -> None:
    table_name = lines_table_name(kind)
    stored_deliveries = set() if afresh else _get_stored_deliveries(warehouse, kind)
    new_releases = tuple(
        release
        for release in plan.of(kind).releases
        if release.delivery not in stored_deliveries
    )
    if not new_releases:
        return
    stored_columns = (
        warehouse.read(table_name).drop(_DELIVERY, _LINE_ID, _MALFORMED).columns
        if stored_deliveries
        else []
    )
    columns = list(dict.fromkeys([*stored_columns, *plan.of(kind).columns()]))
    when_clauses = " ".join(
        f"WHEN {release.file_rank} THEN '{release.delivery}'"
        for release in new_releases
    )
    parsed_df = (
        replace(plan, releases=new_releases)
        .cells(kind, columns)
        .where("status != 'empty'")
        .selectExpr(
            f"CASE file_rank {when_clauses} END AS `{_DELIVERY}`",
            f"line_id AS `{_LINE_ID}`",
            f"if(status = 'malformed', line_text, NULL) AS `{_MALFORMED}`",
            *cell_select_exprs(columns),
        )
    )
    new_deliveries = [release.delivery for release in new_releases]
    if stored_deliveries:
        warehouse.replace_partitions(
            table_name,
            parsed_df,
            new_deliveries,
            inputs=[*sorted(stored_deliveries), *new_deliveries],
        )
    else:
        warehouse.replace(
            table_name, parsed_df, partition_by=_DELIVERY, inputs=new_deliveries
        )


def _get_stored_deliveries(warehouse: Warehouse, kind: TableType) -> set[str]:
    return set(warehouse.inputs(lines_table_name(kind)) or ())


@dataclass(frozen=True, kw_only=True)
class StoredPlan(ReadingPlan):
    """A reading plan backed by lines stored in a warehouse, restricted to `reports` if set."""

    warehouse: Warehouse
    reports: DataFrame | None = None
    sieve: BloomFilter | None = None

    def sift(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches for the plan's reports."""
        if self.sieve is None or "report_id" not in df.columns:
            return df, df.where("false")
        return self.sieve.split(df)

    def own_rows(self, df: DataFrame) -> DataFrame:
        """Filter to the plan's reports. A table without `report_id` is returned unchanged."""
        candidates_df, _ = self.sift(df)
        return (
            drop_orphan_lines(candidates_df, self.reports)
            if "report_id" in df.columns
            else df
        )

    def cells(self, table_type: TableType, columns: Sequence[str]) -> DataFrame:
        releases = self.of(table_type).releases
        if not releases:
            return super().cells(table_type, columns)
        files_df = create_local_df(
            self.spark,
            [
                (release.delivery, release.file_path, release.file_rank, release.years)
                for release in releases
            ],
            "delivery string, file_path string, file_rank int, years array<string>",
        )
        lines_df = self._read(
            table_type,
            [release.delivery for release in releases],
            ["report_id", *columns],
        )
        columns_sql = ", ".join(f"`{column}`" for column in columns)
        parsed_df = self.own_rows(lines_df).selectExpr(
            f"`{_DELIVERY}` AS delivery",
            f"`{_LINE_ID}` AS line_id",
            f"`{_MALFORMED}` AS line_text",
            f"if(`{_MALFORMED}` IS NULL, 'ok', 'malformed') AS status",
            f"array({columns_sql}) AS cells",
        )
        return parsed_df.join(F.broadcast(files_df), "delivery")

    def narrowed(
        self, inputs_by_type: Mapping[TableType, Sequence[str] | None]
    ) -> Self:
        """Restrict the plan to reports that may differ from tables built from the given inputs.

        Return the full plan if they cannot be determined, e.g. when a table's lineage is unknown.
        """
        affected: dict[TableType, dict[str, set[str]]] = defaultdict(
            lambda: defaultdict(set)
        )
        for table_type, inputs in inputs_by_type.items():
            for kind in {CRASH, table_type}:
                old, new = (
                    _get_years_by_delivery(kind, input_ids or ())
                    for input_ids in (inputs, self.inputs(kind))
                )
                if inputs is None or old.keys() - _get_stored_deliveries(
                    self.warehouse, kind
                ):
                    return self
                if kind is CRASH and bool(old) != bool(new):
                    return self
                for delivery, years in _find_affected_years(kind, old, new).items():
                    affected[kind][delivery] |= years
        # Rows with a null id change key when a type switches to or from whole-row deduplication.
        null_id_df = create_local_df(self.spark, [(None,)], "report_id string")
        report_id_dfs = [
            self._report_ids(kind, years) for kind, years in affected.items()
        ]
        reports_df = materialize(union_all([null_id_df, *report_id_dfs]).distinct())
        return replace(
            self, reports=reports_df, sieve=BloomFilter.of(reports_df, "report_id")
        )

    def affected_years(self, previous_inputs: Sequence[str]) -> set[str]:
        """Return the years whose merged crashes may differ from a load of `previous_inputs`."""
        old = _get_years_by_delivery(CRASH, previous_inputs)
        new = _get_years_by_delivery(CRASH, self.inputs(CRASH))
        affected_df = read_candidate_lines(
            self.narrowed({CRASH: previous_inputs}), CRASH, ["year"]
        )
        year_rows = (
            affected_df.select(canonical_number(F.expr("cells[0]")))
            .distinct()
            .collect()
        )
        return {year for (year,) in year_rows}.union(
            *_find_affected_years(CRASH, old, new).values()
        )

    def of_years(self, years: set[str]) -> Self:
        """Restrict the plan to reports with a crash line in any of the given years."""
        years_by_delivery = {
            release.delivery: years.intersection(release.years)
            for release in self.of(CRASH).releases
        }
        if matches := {
            delivery: overlap
            for delivery, overlap in years_by_delivery.items()
            if overlap
        }:
            return replace(
                self, reports=self._report_ids(CRASH, matches).distinct(), sieve=None
            )
        return replace(self, releases=())

    def _report_ids(
        self, kind: TableType, years_by_delivery: Mapping[str, set[str]]
    ) -> DataFrame:
        lines_df = self._read(kind, years_by_delivery, ["report_id", "year"])
        if kind is CRASH:
            year = canonical_number(F.col("year"))
            predicates = (
                (F.col(_DELIVERY) == delivery) & year.isin(years)
                for delivery, years in years_by_delivery.items()
            )
            lines_df = lines_df.where(reduce(or_, predicates))
        return lines_df.select("report_id")

    def _read(
        self, kind: TableType, deliveries: Iterable[str], columns: Sequence[str]
    ) -> DataFrame:
        lines_df = self.warehouse.read(lines_table_name(kind), list(deliveries))
        missing_columns = set(columns).difference(lines_df.columns)
        return lines_df.withColumns(
            dict.fromkeys(missing_columns, F.lit(None).cast("string"))
        )


def _get_years_by_delivery(
    kind: TableType, input_ids: Iterable[str]
) -> _YearsByDelivery:
    """Map each delivery of a table type to the years assigned to it."""
    parsed_ids = map(str.split, input_ids)
    return {
        delivery: years
        for type_name, delivery, *years in parsed_ids
        if type_name == kind.name
    }


def _find_affected_years(
    kind: TableType, old: _YearsByDelivery, new: _YearsByDelivery
) -> dict[str, set[str]]:
    """Return deliveries whose lines may merge differently and, for crashes, the affected years."""
    stable = old.keys() & new.keys()
    if sorted(stable, key=old.get) != sorted(stable, key=new.get):
        stable = set()
    affected = {
        delivery: {*old.get(delivery, ()), *new.get(delivery, ())}
        for delivery in {*old, *new} - stable
    }
    if kind is CRASH:
        affected |= {
            delivery: set(old[delivery]) ^ set(new[delivery])
            for delivery in stable
            if old[delivery] != new[delivery]
        }
    return affected
