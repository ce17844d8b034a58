"""Weighted k-means for binary feature vectors bit-packed into arrays of longs.

MLlib's k-means ignores weights during initialisation, so on pre-aggregated points it starts from
rare points and converges to poor solutions.
"""

import logging
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

_NUM_RUNS = 8
_CONVERGENCE_TOLERANCE = 0.01
_MAX_COORDINATES_PER_CHUNK = 1 << 20


def fit(
    points: DataFrame, width: int, k: int, seed: int, max_iterations: int = 100
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster distinct (bits, weight) rows and return up to k centres and their total weights.

    Several runs are initialised and updated together, with one Spark pass over all points per step.
    The lowest-cost run is returned, sorted by descending cluster weight. A run has converged when
    every centre coordinate moves by less than the tolerance. Logs a warning if any run has not
    converged after `max_iterations`.
    """
    points = points.toDF("bits", "weight")
    if points.isEmpty():
        return np.zeros((0, width)), np.zeros(0)
    centres = _init_centres(points, width, k, seed)
    sizes = np.zeros(centres.shape[:2])
    costs = np.zeros(_NUM_RUNS)
    active_runs = np.arange(_NUM_RUNS)
    for _ in range(max_iterations):
        prev_centres = centres[active_runs]
        partial_sums = points.mapInArrow(
            partial(_sum_partition, prev_centres), "slot long, total double"
        )
        slots, totals = partial_sums.groupBy("slot").sum("total").toArrow().columns
        sums = np.bincount(slots, totals).reshape(len(active_runs), -1, width + 2)
        weights = sums[..., width, None]
        centres[active_runs] = np.divide(
            sums[..., :width], weights, prev_centres.copy(), where=weights > 0
        )
        sizes[active_runs], costs[active_runs] = sums[..., width], sums[..., -1].sum(
            axis=1
        )
        active_runs = active_runs[
            np.abs(centres[active_runs] - prev_centres).max(axis=(1, 2))
            >= _CONVERGENCE_TOLERANCE
        ]
        if not len(active_runs):
            break
    else:
        log.warning(
            "%d attempts had not settled after %d iterations",
            len(active_runs),
            max_iterations,
        )
    order = np.argsort(-sizes[costs.argmin()], kind="stable")
    return centres[costs.argmin(), order], sizes[costs.argmin(), order]


def nearest_centre(bits: Column, centres: np.ndarray) -> Column:
    """Return a struct of the nearest centre's `index` and `distance`, using an Arrow UDF."""

    def find_nearest(batch: pa.Array) -> pa.Array:
        sq_distances = np.vstack(
            [
                _squared_distances(chunk, centres)
                for chunk in _unpack_bits(batch, centres)
            ]
        )
        fields = [
            sq_distances.argmin(axis=1).astype(np.int32),
            np.sqrt(sq_distances.min(axis=1)),
        ]
        return pa.StructArray.from_arrays(fields, ["index", "distance"])

    return F.arrow_udf(find_nearest, "index int, distance double")(bits)


def _init_centres(points: DataFrame, width: int, k: int, seed: int) -> np.ndarray:
    """Pick k initial centres per run with weighted k-means++, or fewer if there are too few points.

    Points are sampled with probability proportional to weight times squared distance, by taking the
    minimum of exponential variates. These are hash-based, so results do not depend on partitioning.
    """
    centres = np.zeros((_NUM_RUNS, 0, width))
    for step in range(k):
        sq_distances = _min_squared_distances(F.col("bits"), centres)
        uniform = f"(pmod(xxhash64({seed}, {step}, attempt, bits), 1L << 52) + 1) / (1L << 52)"
        sampled = (
            points.select("*", F.posexplode(sq_distances).alias("attempt", "square"))
            .groupBy("attempt")
            .agg(
                F.expr(
                    f"min_by(bits, try_divide(-ln({uniform}), weight * square)) AS bits"
                )
            )
        )
        bits = sampled.toArrow().sort_by("attempt")["bits"].combine_chunks()
        if bits.null_count:
            break
        centres = np.hstack(
            [centres, np.vstack(list(_unpack_bits(bits, centres)))[:, None]]
        )
    return centres


def _unpack_bits(bits: pa.Array, centres: np.ndarray) -> Iterator[np.ndarray]:
    """Unpack points into 0/1 vectors of the centres' dimension, yielding chunks of bounded size."""
    width = centres.shape[-1]
    packed = (
        bits.flatten().to_numpy().astype("<i8").view(np.uint8).reshape(len(bits), -1)
    )
    for chunk in np.array_split(
        packed, len(bits) * width // _MAX_COORDINATES_PER_CHUNK + 1
    ):
        yield np.unpackbits(chunk, axis=1, count=width, bitorder="little").astype(float)


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    products = np.tensordot(points, 1 - 2 * centres, (1, -1))
    return np.maximum(products + (centres**2).sum(axis=-1), 0)


def _min_squared_distances(bits: Column, centres: np.ndarray) -> Column:
    """Return the squared distance to each run's nearest centre, or the maximum possible if none."""

    def compute_min_sq_distances(batch: pa.Array) -> pa.Array:
        sq_distances = np.vstack(
            [
                _squared_distances(chunk, centres)
                for chunk in _unpack_bits(batch, centres)
            ]
        )
        return pa.array(list(sq_distances.min(axis=-1, initial=centres.shape[-1])))

    return F.arrow_udf(compute_min_sq_distances, "array<double>")(bits)


def _sum_partition(
    centres: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's weighted point sum, total weight and cost for each run and centre."""
    num_runs, k, width = centres.shape
    sums = np.zeros((num_runs, k, width + 2))
    for batch in batches:
        weights = batch["weight"].to_numpy()
        for points in _unpack_bits(batch["bits"], centres):
            chunk_weights, weights = np.split(weights, [len(points)])
            sq_distances = _squared_distances(points, centres)
            member_weights = (
                sq_distances.argmin(axis=-1)[..., None] == np.arange(k)
            ) * chunk_weights[:, None, None]
            sums[..., :width] += np.tensordot(
                member_weights.astype(float), points, (0, 0)
            )
            sums[..., width] += member_weights.sum(axis=0)
            sums[..., -1] += (member_weights * sq_distances).sum(axis=0)
    yield pa.record_batch({"slot": np.arange(sums.size), "total": sums.ravel()})
