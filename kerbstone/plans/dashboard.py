"""Reporting: build and persist the dashboard datasets using only the stored marts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from kerbstone.models.marts import MARTS
from kerbstone.models.reports import REPORTS, YearRange, build_reports
from kerbstone.operators.rows import union_labelled
from kerbstone.sources.warehouse import Warehouse


def publish_dashboard(
    spark: SparkSession, warehouse: str, years: YearRange | None = None
) -> dict[str, DataFrame]:
    """Overwrite the six report tables and return them keyed by name."""
    store = Warehouse(spark, warehouse)
    store.replace_all(build_reports({name: store.read(name) for name in MARTS}, years))
    return {name: store.read(name) for name in REPORTS}


def combine_report_metrics(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union all reports in long format, with up to three dimensions and the primary measure."""
    metric_dfs = {
        name: reports[name].selectExpr(
            *(
                f"string({dimension}) AS dim{i}"
                for i, dimension in enumerate(dimensions, 1)
            ),
            f"`{measure}` AS amount",
        )
        for name, (dimensions, measure) in REPORTS.items()
    }
    return union_labelled(metric_dfs, "report").select(
        "report", "dim1", "dim2", "dim3", "amount"
    )
