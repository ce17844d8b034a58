"""Connected components for graphs with arbitrarily long paths and high-degree nodes."""

import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.operators.joins import lookup
from kerbstone.session import materialize

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in a two-column edge list with its `component`, the smallest reachable node.

    Each partition contracts its edges locally. When partitions assign different roots to a node,
    edges between those roots form a much smaller graph, which is contracted in turn. Edges are
    partitioned by an endpoint chosen with a new hash at each level, so the number of levels is
    logarithmic in graph size rather than dependent on diameter. The rebalance hint lets Spark size
    the partitions and split the edges of high-degree nodes.
    """
    edges = edges.toDF("node", "root")
    levels = []
    for level in itertools.count():
        partition_key = F.expr(
            f"least(xxhash64({level}, node), xxhash64({level}, root))"
        )
        node_roots = materialize(
            edges.withColumn("anchor", partition_key)
            .hint("rebalance", "anchor")
            .drop("anchor")
            .mapInArrow(_contract_edges, edges.schema.toNullable())
            .groupBy("node")
            # The set is bounded: each partition emits at most one root per node.
            .agg(F.expr("sort_array(collect_set(root)) AS roots"))
        )
        levels.append(node_roots.selectExpr("node", "roots[0] AS component"))
        conflicts = node_roots.where("size(roots) > 1")
        if conflicts.isEmpty():
            break
        edges = conflicts.selectExpr(
            "explode(slice(roots, 2, size(roots))) AS node", "roots[0] AS root"
        ).distinct()

    components = levels.pop()
    for level_components in reversed(levels):
        merged = lookup(
            level_components, components.toDF("component", "merged"), ["component"]
        )
        components = merged.selectExpr(
            "node", "coalesce(merged, component) AS component"
        )
    return materialize(components) if levels else components


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to the smallest node reachable via that partition's edges."""
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.Table.from_batches(batches).columns
    nodes = pc.unique(
        pa.chunked_array(endpoints[0].chunks + endpoints[1].chunks)
    ).sort()
    left, right = (pc.index_in(endpoint, nodes).to_numpy() for endpoint in endpoints)
    roots = nodes.take(label_components(len(nodes), left, right))
    yield from pa.table({"node": nodes, "root": roots}).to_batches(65_536)


def label_components(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each of `count` nodes with the smallest index in its component, using union-find."""
    parent = np.arange(count)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    return parent
