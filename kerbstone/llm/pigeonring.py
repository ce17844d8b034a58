"""Link 64-bit fingerprints within a Hamming distance using the pigeonring principle.

Split the bits into a ring of d + 1 segments. If two fingerprints differ in at most d bits, there is
a starting segment from which every chain of k consecutive segments differs in at most
k * d / (d + 1) bits (Qin and Xiao, 2018). That segment must match exactly, so it serves as the
bucket key. Within a bucket, successively longer chains prune candidate pairs before the full
distance check.

Oversized buckets, caused by a large corpus or many near-duplicates, are split recursively by
building a new ring from the bits that are not yet part of the bucket key.
"""

from itertools import accumulate
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.llm.arrays import run_boundaries
from kerbstone.operators.components import label_components
from kerbstone.operators.joins import lookup
from kerbstone.operators.rows import union_all
from kerbstone.session import create_local_df, materialize

BUCKET_SIZE = 2048

_BUCKETS_PER_TASK = 16
_RING_SCHEMA = "shared long, agreed long, chains array<long>"


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges (`node`, `root`) that connect all `fingerprint` pairs within `max_distance`.

    Each bucket emits spanning trees rather than all pairs, so it has fewer edges than members.
    `bucket_size` only bounds the work per task and does not affect the connected components.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63.")
    pending = fingerprints.selectExpr("fingerprint", "0L AS shared")
    masks, edge_dfs = [0], []
    while masks:
        rows = [
            (mask, mask | c[0], c)
            for mask in masks
            for c in ring_chains(mask, max_distance)
        ]
        rings = create_local_df(fingerprints.sparkSession, rows, _RING_SCHEMA)
        members = (
            materialize(pending.distinct())
            .join(rings, "shared")
            .withColumn(
                "bucket", F.expr("xxhash64(shared, agreed, fingerprint & agreed)")
            )
        )
        is_oversized = (
            f"count > {bucket_size} AND bit_count(~agreed) > {max_distance} AS crowded"
        )
        bucket_counts = members.groupBy("bucket", "agreed").count().where("count > 1")
        buckets = materialize(bucket_counts.selectExpr("*", is_oversized))
        counts_df = buckets.groupBy(F.expr("if(crowded, agreed, NULL)")).agg(
            F.sum("count")
        )
        counts_by_mask = dict(counts_df.collect())
        members = lookup(
            members, buckets.select("bucket", "crowded"), ["bucket"], "inner"
        )

        num_tasks = counts_by_mask.pop(None, 0) // (bucket_size * _BUCKETS_PER_TASK) + 1
        edge_dfs.append(
            members.where("NOT crowded")
            .selectExpr(
                f"pmod(bucket, {num_tasks}) AS task", "bucket", "fingerprint", "chains"
            )
            .groupBy("task")
            .applyInArrow(_link_within_buckets, "node long, root long")
        )
        pending = members.where("crowded").selectExpr("fingerprint", "agreed AS shared")
        masks = sorted(counts_by_mask)
    return union_all(edge_dfs)


def ring_chains(key_mask: int, max_distance: int) -> list[list[int]]:
    """Split the bits outside `key_mask` into segments and return the chain masks from each one."""
    free = np.left_shift(
        1, [bit for bit in range(64) if not key_mask >> bit & 1], dtype=np.int64
    )
    segments = [
        int(np.bitwise_or.reduce(bits))
        for bits in np.array_split(free, max_distance + 1)
    ]
    rotations = (segments[start:] + segments[:start] for start in range(len(segments)))
    return [list(accumulate(ring, or_)) for ring in rotations]


def _link_within_buckets(members: pa.Table) -> pa.Table:
    members = members.sort_by([("bucket", "ascending"), ("fingerprint", "ascending")])
    hashes = members["fingerprint"].to_numpy()
    chains = (
        members["chains"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(hashes), -1)
        .T
    )
    bounds = np.flatnonzero(run_boundaries(members["bucket"].to_numpy()))
    roots = np.arange(len(hashes))
    num_following = np.repeat(bounds[1:], np.diff(bounds)) - roots - 1
    active = np.flatnonzero(num_following)
    for gap in range(1, num_following.max() + 1):
        candidates = active = active[num_following[active] >= gap]
        diff_bits = hashes[candidates] ^ hashes[gap:][candidates]
        # A chain of k segments may differ in up to k - 1 bits. The last checks the full distance.
        for threshold, chain in enumerate(chains[1:], start=1):
            distances = np.bitwise_count(
                (diff_bits & chain[candidates]).view(np.uint64)
            )
            within_threshold = np.flatnonzero(distances <= threshold)
            candidates = candidates[within_threshold]
            diff_bits = diff_bits[within_threshold]
        candidates = candidates[roots[candidates] != roots[candidates + gap]]
        if len(candidates):
            roots = label_components(
                len(roots), roots[candidates], roots[candidates + gap]
            )[roots]
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table({"node": hashes[non_roots], "root": hashes[roots[non_roots]]})
