"""Iceberg cube: the cells of a high-dimensional cube that meet a minimum support."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.measures import sums
from kerbstone.operators.joins import lookup
from kerbstone.session import materialize

_DIMENSIONS_PER_PASS = 4


def iceberg_cube(
    cells: DataFrame, dimensions: Sequence[str], support_column: str, min_support: int
) -> DataFrame:
    """Sum the non-dimension columns for each cube cell whose support is at least `min_support`.

    A null dimension in the output is a wildcard; input nulls count only towards that wildcard.
    A full cube replicates every row once per subset of the dimensions. To limit this fan-out, a few
    dimensions are rolled up per pass and infrequent combinations are pruned between passes.
    """
    sum_aggs = sums(*(name for name in cells.columns if name not in dimensions))
    is_frequent = F.col(support_column) >= min_support
    for start in range(0, len(dimensions), _DIMENSIONS_PER_PASS):
        if processed_dims := dimensions[:start]:
            cells = materialize(cells)
            frequent = (
                cells.groupBy(*processed_dims)
                .agg(*sums(support_column))
                .where(is_frequent)
            )
            cells = lookup(cells, frequent, processed_dims, "left_semi")
        for name in dimensions[start : start + _DIMENSIONS_PER_PASS]:
            value_and_wildcard = (
                f"if({name} IS NULL, array({name}), array({name}, NULL))"
            )
            cells = cells.withColumn(name, F.expr(f"explode({value_and_wildcard})"))
        cells = cells.groupBy(*dimensions).agg(*sum_aggs)
    return cells.where(is_frequent)
