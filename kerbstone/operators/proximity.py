"""Spatiotemporal range search that counts each point's earlier neighbours without a self-join.

Points are grouped into grid cells, and each task recursively bisects a cell's earlier points, as
in a k-d tree. A bounding box entirely within the radius is counted with a prefix sum over time,
one entirely outside is pruned, and only boxes on the boundary are split further. A query in a
dense cluster of n points therefore takes about sqrt(n) steps.
"""

import sys
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.operators.joins import lookup
from kerbstone.operators.rows import union_all
from kerbstone.session import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Cell size as a multiple of the search range. A point's range overlaps three cells on average.
_CELL_SIZE = 4
_SLICE_POINTS = 16_384
_SEARCH_BATCH_SIZE = 2_048
_CELL_COLUMNS = ("cell_x", "cell_y", "cell_t")
_POINT_COLUMNS = ("t", "x", "y", "party", "reports", "scattered")
_INT64_SENTINEL = np.iinfo(np.int64).max


def find_earlier_neighbours(points: DataFrame, radius: int, seconds: int) -> DataFrame:
    """For each `party`, find other parties' nearby points from 1 to `seconds` before its own.

    `radius` is in metres. Each point has `t`, `x`, `y` and a `reports` weight, and `scattered`
    flags parties with multiple points. Returns `closest`, a (gap, party) struct for the nearest
    neighbour in time with ties going to the smallest party, and `earlier_reports`, the sum of
    weights over distinct neighbouring parties.
    """
    width = _CELL_SIZE * radius
    duration = _CELL_SIZE * seconds
    own_cell = (f"floor(x / {width})", f"floor(y / {width})", f"floor(t / {duration})")
    cells_in_range = (
        f"explode(sequence(floor((x - {radius}) / {width}), floor((x + {radius}) / {width})))",
        f"explode(sequence(floor((y - {radius}) / {width}), floor((y + {radius}) / {width})))",
        f"explode(sequence(floor(t / {duration}), floor((t + {seconds}) / {duration})))",
    )
    cell_points = union_all(
        points.selectExpr(
            *_POINT_COLUMNS,
            f"{is_later} AS later",
            *map(" AS ".join, zip(cells, _CELL_COLUMNS)),
        )
        for is_later, cells in ((True, own_cell), (False, cells_in_range))
    )
    num_tasks = 2 * points.count() // _SLICE_POINTS + 1
    # Each tile of a hot cell gets its own task; the remaining cells are hash-partitioned.
    task_expr = f"if(tile IS NULL, pmod(xxhash64(cell), {num_tasks}), xxhash64(cell, tile)) AS task"
    neighbours = (
        _tile_hot_cells(
            cell_points.selectExpr(
                *_POINT_COLUMNS, "later", f"struct({', '.join(_CELL_COLUMNS)}) AS cell"
            )
        )
        .selectExpr(*_POINT_COLUMNS, "later", "cell.*", task_expr)
        .groupBy("task")
        .applyInArrow(
            lambda rows: _search_neighbours(rows, radius, seconds),
            "party string, partner string, reports long, gap long, closest string",
        )
    )
    # Two parties can match more than once only if one has multiple points, so `partner` is set
    # only for those pairs, to deduplicate them.
    closest_expr = (
        "min(struct(gap, closest AS party)) FILTER (WHERE gap IS NOT NULL) AS closest"
    )
    reports_expr = "if(partner IS NULL, sum(reports), max(reports)) AS reports"
    return (
        neighbours.groupBy("party", "partner")
        .agg(F.expr(closest_expr), F.expr(reports_expr))
        .groupBy("party")
        .agg(
            F.expr("min(closest) AS closest"), F.expr("sum(reports) AS earlier_reports")
        )
    )


def _tile_hot_cells(points: DataFrame) -> DataFrame:
    """Bucket a hot cell's later and earlier points, replicating them to a `tile` per bucket pair."""
    bucket_counts = (
        F.expr(f"ceil(count_if({predicate}) / {_SLICE_POINTS}) AS {name}")
        for name, predicate in (("rows", "later"), ("columns", "NOT later"))
    )
    hot_cells = materialize(
        points.groupBy("cell").agg(*bucket_counts).where("greatest(rows, columns) > 1")
    )
    return (
        lookup(points, hot_cells, ["cell"])
        .where("NOT rows * columns <=> 0")
        .withColumn(
            "own", F.expr("pmod(xxhash64(t, x, y, party), if(later, rows, columns))")
        )
        .withColumn(
            "other", F.expr("explode_outer(sequence(0, if(later, columns, rows) - 1))")
        )
        .withColumn(
            "tile", F.expr("if(later, own * columns + other, other * columns + own)")
        )
    )


class _Points(NamedTuple):
    """Columnar point data. Parties are dictionary-encoded in name order."""

    t: np.ndarray
    x: np.ndarray
    y: np.ndarray
    party: np.ndarray
    reports: np.ndarray
    scattered: np.ndarray
    cell: np.ndarray

    def take(self, rows: np.ndarray) -> "_Points":
        return _Points(*(column[rows] for column in self))


class _Boxes:
    """Points grouped into bounding boxes, each sorted by time and then by descending party."""

    def __init__(self, points: _Points, box_ids: np.ndarray):
        order = np.lexsort((-points.party, points.t, box_ids))
        self.points = points.take(order)
        self.names, box_starts, self._box, _ = np.unique_all(box_ids[order])
        self._times, time_ranks = np.unique(self.points.t, return_inverse=True)
        self._keys = self._box * len(self._times) + time_ranks
        self.reports_before = np.concatenate([[0], np.cumsum(self.points.reports)])
        self._places = np.stack([self.points.x, self.points.y])
        self.low = np.minimum.reduceat(self._places, box_starts, axis=1)
        self.high = np.maximum.reduceat(self._places, box_starts, axis=1)

    def first_from(self, box_idx: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Return the offset where each box's points at or after the given time begin."""
        time_ranks = np.searchsorted(self._times, times)
        return np.searchsorted(self._keys, box_idx * len(self._times) + time_ranks)

    @cached_property
    def halves(self) -> "_Boxes":
        """The next tree level: box b is bisected on its longer axis into IDs 2b and 2b + 1."""
        axis = (self.high - self.low).argmax(axis=0)[self._box]
        box_idx = self._box
        coord = self._places[axis, np.arange(len(box_idx))]
        is_upper = coord - self.low[axis, box_idx] > self.high[axis, box_idx] - coord
        return _Boxes(self.points, 2 * box_idx + is_upper)


def _search_neighbours(rows: pa.Table, radius: int, seconds: int) -> pa.Table:
    names = pc.unique(rows["party"]).sort()
    cell_ids = np.unique(
        np.column_stack(rows.select(_CELL_COLUMNS).columns), axis=0, return_inverse=True
    )[1]
    columns = (
        pc.index_in(rows[name], names) if name == "party" else rows[name]
        for name in _POINT_COLUMNS
    )
    points = _Points(*(column.to_numpy() for column in columns), cell_ids)
    later, earlier = (
        points.take(rows["later"].to_numpy() == is_later) for is_later in (True, False)
    )
    num_parties = len(names)
    # Give each multi-point party its own boxes so that all of its points count as one match.
    boxes = _Boxes(
        earlier,
        earlier.cell * (num_parties + 1) + earlier.scattered * (earlier.party + 1),
    )
    box_start, box_stop = (
        np.searchsorted(boxes.names, (later.cell + n) * (num_parties + 1))
        for n in (0, 1)
    )

    reports = np.zeros(num_parties, np.int64)
    closest = np.full(num_parties, _INT64_SENTINEL)
    pair_keys = [np.empty(0, np.int64)]
    num_batches = (box_stop - box_start).sum() // _SEARCH_BATCH_SIZE + 1
    for batch in np.array_split(np.lexsort((later.party, later.cell)), num_batches):
        queries = np.repeat(batch, (box_stop - box_start)[batch]), _concat_ranges(
            box_start[batch], box_stop[batch]
        )
        for level, query_idx, start, stop in _find_neighbour_runs(
            boxes, later, *queries, radius, seconds
        ):
            party = later.party[query_idx].astype(np.int64)
            latest = level.points.take(stop - 1)
            is_other_party = ~latest.scattered | (latest.party != party)
            gaps = (later.t[query_idx] - latest.t) * num_parties + latest.party
            np.minimum.at(closest, party[is_other_party], gaps[is_other_party])
            needs_dedup = later.scattered[query_idx] | latest.scattered
            counts = level.reports_before[stop] - level.reports_before[start]
            np.add.at(reports, party, counts * ~needs_dedup)
            runs = party, np.where(latest.scattered, stop - 1, start), stop
            query_party, match_idx = _covered_positions(
                *(values[needs_dedup & is_other_party] for values in runs),
                len(earlier.t),
            )
            pair_keys.append(query_party * num_parties + level.points.party[match_idx])
        if sum(map(len, pair_keys)) >= 2 * len(pair_keys[0]):
            pair_keys = [np.unique(np.concatenate(pair_keys))]

    weights = np.zeros(num_parties, np.int64)
    weights[earlier.party] = earlier.reports
    matched_ids = np.flatnonzero(closest < _INT64_SENTINEL)
    gaps, closest_ids = np.divmod(closest[matched_ids], num_parties)
    party_ids, partner_ids = np.divmod(
        np.unique(np.concatenate(pair_keys)), num_parties
    )
    pairs = dict(
        party=names.take(party_ids),
        partner=names.take(partner_ids),
        reports=weights[partner_ids],
    )
    totals = dict(party=names.take(matched_ids), reports=reports[matched_ids], gap=gaps)
    tables = pa.table(pairs), pa.table(totals | {"closest": names.take(closest_ids)})
    return pa.concat_tables(tables, promote_options="default")


def _find_neighbour_runs(
    level: _Boxes,
    later: _Points,
    query_idx: np.ndarray,
    box_idx: np.ndarray,
    radius: int,
    seconds: int,
) -> Iterator[tuple[_Boxes, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each tree level with query indices and the [start, stop) runs of their neighbours."""
    while len(query_idx):
        start, stop = (
            level.first_from(box_idx, later.t[query_idx] - lag) for lag in (seconds, 0)
        )
        coords = np.stack([later.x[query_idx], later.y[query_idx]])
        below = level.low[:, box_idx] - coords
        above = coords - level.high[:, box_idx]
        min_dist_sq = np.square(np.maximum(np.maximum(below, above), 0)).sum(axis=0)
        max_dist_sq = np.square(np.minimum(below, above)).sum(axis=0)
        is_inside = (start < stop) & (max_dist_sq <= radius**2)
        yield level, query_idx[is_inside], start[is_inside], stop[is_inside]
        on_boundary = (start < stop) & (min_dist_sq <= radius**2) & ~is_inside
        if not on_boundary.any():
            return
        level = level.halves
        left_child = np.searchsorted(level.names, 2 * box_idx[on_boundary])
        query_idx, box_idx = np.tile(query_idx[on_boundary], 2), np.concatenate(
            [left_child, left_child + 1]
        )


def _covered_positions(
    group_ids: np.ndarray, starts: np.ndarray, stops: np.ndarray, size: int
) -> tuple:
    """Return the distinct (group, position) pairs covered by possibly overlapping ranges."""
    order = np.lexsort((starts, group_ids))
    starts, stops = ((group_ids * size + bounds)[order] for bounds in (starts, stops))
    stops = np.maximum.accumulate(stops)
    starts[1:] = np.maximum(starts[1:], stops[:-1])
    return np.divmod(_concat_ranges(starts, stops), size)


def _concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    lengths = stops - starts
    return np.repeat(stops - np.cumsum(lengths), lengths) + np.arange(lengths.sum())
