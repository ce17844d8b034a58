"""Best-fit packing of documents into training sequences of several allowed lengths."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbstone.llm.arrays import owners, concat_ranges
from kerbstone.llm.batches import arrow_schema
from kerbstone.session import materialize

# Training cost per sequence, in tokens: a fixed overhead, a linear token term and a quadratic
# attention term. A length of 2,048 has the lowest cost per token.
SEQUENCE_COSTS = {
    size: 128 + size + size**2 / 24_576 for size in (512, 1024, 2048, 4096, 8192)
}

_PIECE_SCHEMA = """
    doc_id long, piece int, token_offset long, n_tokens int,
    sequence_id long, capacity int, position int
"""


def pack_documents(
    token_counts: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    shard_pieces: int = 50_000,
) -> DataFrame:
    """Pack documents (`doc_id`, `n_tokens`) into sequences without dropping any tokens.

    `costs` maps each allowed sequence length to its cost. Only documents over the maximum length
    are split, into full-length pieces and a remainder. Packing is best-fit decreasing: pieces are
    assigned, longest first, to the open sequence with the tightest fit. If none has space, a new
    one is opened at the length with the lowest cost per token that fits the piece. Finally, each
    sequence is resized to the cheapest length that fits its contents.

    Returns one row per piece: `doc_id`, `piece`, its `token_offset` and `n_tokens` in the document,
    and its `sequence_id`, `capacity` and `position`. Documents are hash-partitioned into shards of
    about `shard_pieces` pieces, which are packed independently. Ties are broken by lower id and
    shorter length, so the result does not depend on input partitioning. Rows without tokens produce
    no pieces. Rows with a null or duplicate id are packed normally.
    """
    if not costs or min(costs) < 1:
        raise ValueError("Give at least one sequence length, and only positive ones.")
    sizes = SequenceSizes(costs)
    output_schema = arrow_schema(_PIECE_SCHEMA)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("n_tokens", "ascending")])
        docs = shard.take(owners(shard["copies"].to_numpy()))
        doc_lengths = docs["n_tokens"].to_numpy()
        counts = -(-doc_lengths // sizes.longest)
        doc_idx = owners(counts)
        piece_idx = concat_ranges(np.zeros_like(counts), counts)
        piece_lengths = np.minimum(
            doc_lengths[doc_idx] - piece_idx * sizes.longest, sizes.longest
        )
        seq_idx, capacity, position = pack_best_fit(piece_lengths, sizes)
        sequence_id = shard["shard"][0].as_py() << 32 | seq_idx
        columns = (
            docs["doc_id"].take(doc_idx),
            piece_idx,
            piece_idx * sizes.longest,
            piece_lengths,
        )
        return pa.table(
            [*columns, sequence_id, capacity, position], schema=output_schema
        )

    typed_df = token_counts.selectExpr(
        "bigint(doc_id) AS doc_id", "bigint(n_tokens) AS n_tokens"
    )
    docs = materialize(
        typed_df.where("n_tokens > 0").groupBy("doc_id", "n_tokens").count()
    )
    (num_pieces,) = docs.selectExpr(
        f"sum(count * ceil(n_tokens / {sizes.longest}))"
    ).first()
    num_shards = (num_pieces or 0) // shard_pieces + 1
    # Distribute duplicate rows round-robin across consecutive shards.
    salted_df = docs.selectExpr(
        "*", f"explode(sequence(1, least(count, {num_shards}))) AS turn"
    )
    sharded_df = salted_df.selectExpr(
        *("doc_id", "n_tokens"),
        f"(pmod(xxhash64(doc_id, n_tokens), {num_shards}) + turn) % {num_shards} AS shard",
        f"(count - turn) div {num_shards} + 1 AS copies",
    )
    return sharded_df.groupBy("shard").applyInArrow(pack_shard, _PIECE_SCHEMA)


class SequenceSizes:
    """Cost-based selection of an allowed sequence length for a given token count."""

    def __init__(self, costs: Mapping[int, float]):
        self._sizes = sorted(costs)
        candidates = [self._sizes[start:] for start in range(len(costs))]
        self._to_open = [
            min(sizes, key=lambda size: costs[size] / size) for sizes in candidates
        ]
        self._to_keep = [min(sizes, key=costs.get) for sizes in candidates]
        self.longest = self._sizes[-1]

    def to_open(self, num_tokens: int) -> int:
        """Return the length with the lowest cost per token that fits `num_tokens`."""
        return self._to_open[bisect_left(self._sizes, num_tokens)]

    def to_keep(self, num_tokens: int) -> int:
        """Return the length with the lowest total cost that fits `num_tokens`."""
        return self._to_keep[bisect_left(self._sizes, num_tokens)]


def pack_best_fit(
    piece_lengths: np.ndarray, sizes: SequenceSizes
) -> tuple[np.ndarray, ...]:
    """Pack pieces and return each one's sequence index, final sequence capacity and position."""
    seq_ids, positions = np.empty((2, len(piece_lengths)), np.int64)
    used_tokens: list[int] = []
    seqs_by_free_space: dict[int, list[int]] = defaultdict(list)
    # Bit r is set while some sequence has space for exactly r more tokens.
    free_space_mask = 0
    order = np.argsort(-piece_lengths, kind="stable")
    for piece_idx, length in zip(order.tolist(), piece_lengths[order].tolist()):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            seq_id = seqs_by_free_space[free_space].pop()
            if not seqs_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = sizes.to_open(length)
            seq_id = len(used_tokens)
            used_tokens.append(0)
        seq_ids[piece_idx], positions[piece_idx] = seq_id, used_tokens[seq_id]
        used_tokens[seq_id] += length
        seqs_by_free_space[free_space - length].append(seq_id)
        free_space_mask |= 1 << free_space - length
    return (
        seq_ids,
        np.array(list(map(sizes.to_keep, used_tokens)), np.int64)[seq_ids],
        positions,
    )
