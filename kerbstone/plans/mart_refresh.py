"""Incrementally refresh the five marts from the rows changed by an update.

Each mart has a companion table of additive totals. A refresh subtracts the old contributions of the
changed reports and adds their new ones, without reading any other reports. Totals and marts record
the raw table state they reflect, so a change is never applied twice.
"""

from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.models.marts import MARTS, Mart
from kerbstone.models.staging import stage_all
from kerbstone.operators.rows import sum_counts, union_all, union_labelled
from kerbstone.plans.build import read_raw
from kerbstone.plans.incremental import ChangeSet, apply_new_releases, get_raw_state
from kerbstone.releases.merge import ReadingPlan
from kerbstone.session import run_concurrently
from kerbstone.sources.landing import ReleaseSource
from kerbstone.sources.warehouse import Warehouse

_DIMENSIONS = [
    f"dim{n + 1}" for n in range(max(len(mart.key) for mart in MARTS.values()))
]


def totals_table_name(mart: str) -> str:
    """Return the name of a mart's totals table."""
    return f"{mart}_totals"


def update_with_marts(
    source: ReleaseSource | ReadingPlan, warehouse: Warehouse
) -> DataFrame:
    """Apply new releases to the raw tables and marts, and return the changes per raw table.

    A mart that cannot be refreshed incrementally, such as one with no totals yet, is fully rebuilt.
    """
    audit_df = apply_new_releases(
        source, warehouse, partial(refresh_marts, warehouse=warehouse)
    )
    state = get_raw_state(warehouse)
    store_marts_with_totals(
        warehouse, [name for name in MARTS if warehouse.inputs(name) != state]
    )
    return audit_df


def store_marts_with_totals(
    warehouse: Warehouse, names: Collection[str] = tuple(MARTS)
) -> None:
    """Fully rebuild marts along with the totals needed for incremental refresh.

    Missing tables are treated as empty and missing columns as null.
    """
    staged = stage_all(read_raw(warehouse, fill_missing=True))
    state = get_raw_state(warehouse)

    def rebuild_mart(name: str) -> None:
        warehouse.replace(
            totals_table_name(name), _totals(MARTS[name], staged), inputs=state
        )
        _publish_mart(warehouse, name, state)

    run_concurrently(warehouse.spark, [partial(rebuild_mart, name) for name in names])


def refresh_marts(changes: ChangeSet, warehouse: Warehouse) -> None:
    """Apply a change set to each mart whose state matches `changes.before`, skipping the others."""
    old, new = (stage_all(changes.raw(side)) for side in ("old", "new"))

    def refresh_mart(name: str, mart: Mart) -> None:
        table = totals_table_name(name)
        if warehouse.inputs(table) == changes.before:
            totals_df = _apply_deltas(
                mart, warehouse.read(table), _totals(mart, old), _totals(mart, new)
            )
            warehouse.replace(table, totals_df, inputs=changes.after)
        if warehouse.inputs(table) == changes.after != warehouse.inputs(name):
            _publish_mart(warehouse, name, changes.after)

    run_concurrently(
        warehouse.spark, [partial(refresh_mart, *item) for item in MARTS.items()]
    )


def compare_marts(
    previous: Mapping[str, DataFrame], current: Mapping[str, DataFrame]
) -> DataFrame:
    """Unpivot the current marts' measures into rows with `value` and `previous_value`, if any."""

    def unpivot(name: str, df: DataFrame, value_column: str) -> DataFrame:
        key = MARTS[name].key
        padded_keys = zip(
            [*key, *["NULL"] * len(_DIMENSIONS)], _DIMENSIONS, strict=False
        )
        measures = ", ".join(
            f"'{column}', double({column})" for column in df.drop(*key).columns
        )
        return df.selectExpr(
            *(f"string({column}) AS {dimension}" for column, dimension in padded_keys),
            f"explode(map({measures})) AS (measure, {value_column})",
            f"{value_column == 'value'} AS remains",
        )

    dfs = {
        name: union_all(
            [
                unpivot(name, df, "value"),
                unpivot(name, previous[name], "previous_value"),
            ]
        )
        for name, df in current.items()
    }
    aggs = (
        F.max(column).alias(column) for column in ("value", "previous_value", "remains")
    )
    comparison_df = (
        union_labelled(dfs, "mart").groupBy("mart", *_DIMENSIONS, "measure").agg(*aggs)
    )
    return comparison_df.where("remains").drop("remains")


def _totals(mart: Mart, staged: Mapping[str, DataFrame]) -> DataFrame:
    return mart.totals(*map(staged.get, mart.inputs))


def _apply_deltas(
    mart: Mart, stored: DataFrame, old: DataFrame, new: DataFrame
) -> DataFrame:
    """Compute totals as stored - old + new. A sum with no remaining non-null inputs is null."""
    measures = stored.drop(*mart.key).columns
    negated = old.selectExpr(*mart.key, *(f"-{name} AS {name}" for name in measures))
    totals_df = sum_counts(union_all([stored, negated, new]), measures).where(
        f"{mart.volume} > 0"
    )
    nullable = [name for name in measures if f"known_{name}" in measures]
    return totals_df.withColumns(
        {c: F.expr(f"if(known_{c} > 0, {c}, NULL)") for c in nullable}
    )


def _publish_mart(warehouse: Warehouse, name: str, state: Sequence[str]) -> None:
    warehouse.replace(
        name, MARTS[name].rates(warehouse.read(totals_table_name(name))), inputs=state
    )
