"""Cluster crashes into recurring types using crash, unit and casualty features."""

import logging
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.operators import bit_kmeans
from kerbstone.operators.rows import union_all
from kerbstone.schema import SEVERE_SEVERITIES
from kerbstone.session import create_local_df, materialize

log = logging.getLogger(__name__)

_CRASH_FEATURES = {
    "country": "stats_area = 'Country'",
    "high speed": "speed_limit >= 80",
    "night": "day_or_night = 'Night'",
    "wet road": "moisture_condition = 'Wet'",
    "unsealed road": "road_surface = 'Unsealed'",
    "alcohol or drugs": "dui_involved OR drugs_involved",
    "single unit": "total_units = 1",
    "three or more units": "total_units >= 3",
    "severe": f"csef_severity IN {SEVERE_SEVERITIES}",
}
_UNIT_FEATURES = {
    "motorist under 26": "driver_age < 26",
    "motorist over 74": "driver_age > 74",
    "rollover": "rolled_over",
}
_CASUALTY_FEATURES = {
    "someone hurt": "true",
    "hospitalised": "hospitalised",
    "child hurt": "age < 18",
}
_FEATURES_IN_DESCRIPTION = 3


class Typology(NamedTuple):
    """Cluster assignments per report, and feature frequencies per cluster and overall."""

    assignments: DataFrame
    kinds: DataFrame


def learn_typology(
    crash: DataFrame,
    units: DataFrame,
    casualty: DataFrame,
    k: int = 8,
    seed: int = 1,
    max_iterations: int = 100,
) -> Typology:
    """Cluster crashes with k-means on binary features, numbering clusters by descending size.

    Every crash type, unit type and casualty type is also a feature, however rare. Features are
    encoded as bitmasks and combined map-side before the shuffle. Reports with identical features
    are clustered as one weighted point. Warns if k-means does not converge within
    `max_iterations`. `distance` measures how far a crash is from its cluster's centroid.
    """
    feature_names, mask_dfs = [], []
    for df, type_col, conditions in (
        (crash, "crash_type", _CRASH_FEATURES),
        (units, "unit_type", _UNIT_FEATURES),
        (casualty, "casualty_type", _CASUALTY_FEATURES),
    ):
        types = sorted(
            row[0] for row in df.select(type_col).dropna().distinct().collect()
        )
        masks = _feature_bitmasks(
            list(conditions.values()), type_col, types, first_bit=len(feature_names)
        )
        mask_dfs.append(
            df.select("report_id", *masks, F.lit(df is crash).alias("is_crash"))
        )
        feature_names += [*conditions, *(f"{type_col}={value}" for value in types)]
    mask_exprs = (
        f"zeroifnull(bit_or(word{i}))" for i in range((len(feature_names) + 63) // 64)
    )
    reports = materialize(
        union_all(mask_dfs)
        .groupBy("report_id")
        .agg(
            F.expr(f"array({', '.join(mask_exprs)}) AS traits"),
            F.max("is_crash").alias("is_crash"),
        )
        .where("is_crash")
    )

    points = materialize(reports.groupBy("traits").count())
    centroids, cluster_sizes = bit_kmeans.fit(
        points, len(feature_names), k, seed, max_iterations
    )
    global_mean = cluster_sizes @ centroids / max(cluster_sizes.sum(), 1)
    descriptions = [
        _describe_cluster(feature_names, c - global_mean) for c in centroids
    ]
    log.info("Kinds of crash: %s", "; ".join(descriptions))

    nearest = bit_kmeans.nearest_centre(F.col("traits"), centroids)
    assignments = reports.withColumn("nearest", nearest).select(
        "report_id",
        F.expr("nearest.index + 1 AS kind_id"),
        F.get(F.lit(descriptions).cast("array<string>"), "nearest.index").alias(
            "description"
        ),
        "nearest.distance",
    )
    cluster_stats = create_local_df(
        crash.sparkSession,
        [
            (index + 1, description, feature, centroids[index, bit], global_mean[bit])
            for index, description in enumerate(descriptions)
            for bit, feature in enumerate(feature_names)
        ],
        "kind_id int, description string, trait string, kind_share double, overall_share double",
    )
    return Typology(assignments, cluster_stats)


def _feature_bitmasks(
    conditions: Sequence[str], column: str, categories: list[str], first_bit: int
) -> Iterator[Column]:
    """Yield 64-bit masks with one bit per condition, followed by one per category of `column`."""
    category_offset = first_bit + len(conditions)
    position = F.array_position(F.lit(categories).cast("array<string>"), F.col(column))
    bits = [
        F.expr(f"if({cond}, {bit}, NULL)")
        for bit, cond in enumerate(conditions, first_bit)
    ]
    bits.append(F.when(position > 0, position.cast("int") + (category_offset - 1)))
    for word in range(first_bit // 64, (category_offset + len(categories) + 63) // 64):
        shifts = (F.when(F.shiftright(bit, 6) == word, bit % 64) for bit in bits)
        masks = (
            F.zeroifnull(F.call_function("shiftleft", F.expr("1L"), bit))
            for bit in shifts
        )
        yield reduce(add, masks).alias(f"word{word}")


def _describe_cluster(feature_names: Sequence[str], freq_diff: np.ndarray) -> str:
    """Describe a cluster by its most over-represented features relative to all crashes."""
    top_bits = np.argsort(-freq_diff, kind="stable")[:_FEATURES_IN_DESCRIPTION]
    return (
        ", ".join(feature_names[bit] for bit in top_bits if freq_diff[bit] > 0)
        or "typical"
    )
