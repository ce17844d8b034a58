"""Aggregate partial n-gram counts into a hash-partitioned table and join the totals back.

A partial-count row holds one sender's distinct hashed n-grams and their counts for one partition.
Its keys are sorted and delta-encoded, and the packed columns take about five bytes per n-gram. Each
partition sums its partial counts and returns the totals to every row with `asks` set. The full
model is never held in one place, and even the most frequent n-gram takes one entry per sender.

With very many partitions, each row would hold only a few n-grams. In that case the shuffle runs in
multiple stages: intermediate relays merge the partial counts of many senders for a range of
partitions, then split them into finer partitions.
"""

import math
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbstone.llm.arrays import lengths_to_offsets, pack_integers, unpack_integers
from kerbstone.llm.batches import arrow_schema

PARTIAL_COUNTS_SCHEMA = (
    "sender long, size int, partition long, asks boolean, keys binary, counts binary"
)
_RESPONSE_SCHEMA = "sender long, size int, partition long, counts binary"


@dataclass(frozen=True)
class Routing:
    """Shuffle plan with `hops` stages of fan-out `ways`. Final partitions span `width` keys."""

    width: int
    ways: int
    hops: int

    @classmethod
    def of(cls, key_bits: int, min_partitions: int, max_fan_out: int) -> "Routing":
        """Build the plan with the fewest hops that reaches at least `min_partitions` partitions."""
        hops = next(hops for hops in count(1) if max_fan_out**hops >= min_partitions)
        fan_out = math.ceil(min_partitions ** (1 / hops))
        return cls(2**key_bits // fan_out**hops + 1, fan_out, hops)

    def cut(
        self, keys: np.ndarray, counts: np.ndarray, parent: int = 0, **metadata
    ) -> list[dict]:
        """Split sorted, distinct keys into partial-count rows for the next hop.

        `parent` is the partition id from the previous hop.
        """
        partitions, keys = np.divmod(keys, self.width * self.ways ** (self.hops - 1))
        partition_ids, starts = np.unique(partitions, return_index=True)
        return [
            {
                **metadata,
                "partition": parent * self.ways + partition_id,
                "keys": pack_integers(np.diff(keys[start:stop], prepend=0)),
                "counts": pack_integers(counts[start:stop]),
            }
            for partition_id, start, stop in zip(
                partition_ids, starts, [*starts[1:], len(keys)]
            )
        ]


def join_counts(partials: DataFrame, routing: Routing) -> DataFrame:
    """For each row with `asks` set, return the global `counts` of its keys for that n-gram size."""
    if routing.hops == 1:
        return partials.groupBy("size", "partition").applyInArrow(
            _merge_and_lookup_counts, _RESPONSE_SCHEMA
        )
    next_hop = replace(routing, hops=routing.hops - 1)
    pa_schema = arrow_schema(PARTIAL_COUNTS_SCHEMA)

    def merge_and_forward(group_key: tuple, incoming: pa.Table) -> pa.Table:
        n, partition, relay = (scalar.as_py() for scalar in group_key)
        merged = _MergedCounts(incoming)
        asks = any(incoming["asks"].to_pylist())
        rows = next_hop.cut(
            merged.keys, merged.counts, partition, sender=relay, size=n, asks=asks
        )
        return pa.Table.from_pylist(rows, pa_schema)

    def route_responses(incoming: pa.Table, responses: pa.Table) -> pa.Table:
        return _MergedCounts(incoming).answer(unpack_responses(responses))

    relay_expr = f"pmod(xxhash64(sender), {next_hop.ways**next_hop.hops}) AS relay"
    relay_groups = partials.selectExpr("*", relay_expr).groupBy(
        "size", "partition", "relay"
    )
    responses = join_counts(
        relay_groups.applyInArrow(merge_and_forward, PARTIAL_COUNTS_SCHEMA), next_hop
    )
    responses_with_origin = responses.selectExpr(
        "*", f"partition div {routing.ways} AS origin"
    )
    response_groups = responses_with_origin.groupBy("size", "origin", "sender")
    return relay_groups.cogroup(response_groups).applyInArrow(
        route_responses, _RESPONSE_SCHEMA
    )


def unpack_responses(responses: pa.Table) -> np.ndarray:
    """Decode the counts returned to one sender for one n-gram size, in key order."""
    blocks = responses.sort_by("partition")["counts"].to_pylist()
    return np.concatenate([np.empty(0, np.int64), *map(unpack_integers, blocks)])


def _merge_and_lookup_counts(partials: pa.Table) -> pa.Table:
    merged = _MergedCounts(partials)
    return merged.answer(merged.counts)


class _MergedCounts:
    """Partial counts for one partition, merged into distinct `keys` and summed `counts`."""

    def __init__(self, partials: pa.Table):
        keys = [np.cumsum(unpack_integers(block.as_py())) for block in partials["keys"]]
        self.keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        self._tallies = partials
        self._entries = np.split(
            inverse, lengths_to_offsets(list(map(len, keys)))[1:-1]
        )
        self.counts = np.zeros(len(self.keys), np.int64)
        for key_indices, block in zip(self._entries, partials["counts"]):
            self.counts[key_indices] += unpack_integers(block.as_py())

    def answer(self, totals: np.ndarray) -> pa.Table:
        """Join the per-key `totals` to each partial-count row with `asks` set."""
        request_rows = np.flatnonzero(self._tallies["asks"])
        packed_counts = [
            pack_integers(totals[self._entries[row]]) for row in request_rows
        ]
        metadata = self._tallies.select(["sender", "size", "partition"]).take(
            request_rows
        )
        return metadata.append_column("counts", pa.array(packed_counts, pa.binary()))
