"""Approximate aggregations that use fixed-size sketches to avoid shuffling every distinct value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.measures import row_count, sums
from kerbstone.operators.rows import drop_null_rows, union_all
from kerbstone.session import create_local_df
from kerbstone.sources.warehouse import Warehouse

SITE_SKETCHES_TABLE = "site_sketches"

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_QUANTILE_ACCURACY = 1_000


def merge_site_sketches(crash: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge a batch of crashes into the stored sketches per council and year, and return them."""
    group_keys = ("lga_name", "crash_year")
    site_sketch = F.hll_sketch_agg(F.xxhash64("unique_loc"), _HLL_LG_CONFIG_K).alias(
        "sites"
    )
    sketches = (
        drop_null_rows(crash, *group_keys, "unique_loc")
        .groupBy(*group_keys)
        .agg(row_count("crashes"), site_sketch)
    )
    if warehouse.exists(SITE_SKETCHES_TABLE):
        combined = union_all([warehouse.read(SITE_SKETCHES_TABLE), sketches])
        sketches = combined.groupBy(*group_keys).agg(
            *sums("crashes"), F.hll_union_agg("sites").alias("sites")
        )
    warehouse.replace(SITE_SKETCHES_TABLE, sketches)
    return warehouse.read(SITE_SKETCHES_TABLE)


def approx_distinct_sites(site_sketches: DataFrame) -> DataFrame:
    """Estimate distinct crash site counts by council and year, with subtotals and a grand total."""
    return site_sketches.cube("lga_name", "crash_year").agg(
        *sums("crashes"),
        F.expr("hll_sketch_estimate(hll_union_agg(sites)) AS approx_sites"),
    )


def approx_driver_age_quantiles(units: DataFrame) -> DataFrame:
    """Estimate p10, p50 and p90 driver age by unit type and sex, with at most 0.1% rank error."""
    age_quantiles = F.percentile_approx(
        "driver_age", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY
    )
    return (
        drop_null_rows(units, "unit_type", "driver_age")
        .groupBy("unit_type", "driver_sex")
        .agg(row_count("drivers"), age_quantiles.alias("ages"))
        .selectExpr(
            "* EXCEPT (ages)",
            "ages[0] AS age_p10",
            "ages[1] AS age_p50",
            "ages[2] AS age_p90",
        )
    )


def approx_busiest_sites(crash: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find sites with at least `min_share` of all crashes. `min_share` must be at least 0.0001.

    A frequent-items sketch returns at most 1 / min_share candidates, with no false negatives.
    A second scan counts only those candidates, so the counts are exact.
    """
    sites = drop_null_rows(crash, "unique_loc").select("unique_loc")
    candidates = sites.freqItems(["unique_loc"], min_share).selectExpr(
        "explode(unique_loc_freqItems) AS candidate"
    )
    joined = sites.join(
        F.broadcast(candidates), F.expr("unique_loc = candidate"), "left"
    )
    counts = dict(joined.groupBy("candidate").count().collect())
    total = sum(counts.values())
    return create_local_df(
        crash.sparkSession,
        [
            (s, n, total)
            for s, n in counts.items()
            if s is not None and n / total >= min_share
        ],
        "unique_loc string, approx_crashes long, total_rows long",
    )
