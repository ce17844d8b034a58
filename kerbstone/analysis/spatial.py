"""Spatial crash analysis, independent of suburb boundaries. Coordinates are planar, in metres."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from kerbstone.functions.measures import row_count
from kerbstone.functions.times import to_epoch_seconds, clock_time
from kerbstone.operators.components import connected_components
from kerbstone.operators.joins import lookup, salted_lookup
from kerbstone.operators.proximity import find_earlier_neighbours
from kerbstone.operators.rows import drop_null_rows, union_all
from kerbstone.schema import INJURY_SEVERITIES
from kerbstone.session import create_local_df, materialize

# Crashes with no known location are published with null, zero or out-of-range coordinates.
MAP_EXTENT = (1, 100_000_000)

# Cell ids are encoded as cell_x * stride + cell_y, so they sort by x and then y.
_CELL_ID_STRIDE = 2**32
_SPACE_TIME_COLUMNS = ("t", "x", "y")


def filter_geolocated_crashes(crash: DataFrame) -> DataFrame:
    """Keep crashes with valid coordinates, renaming the coordinate columns to `x` and `y`."""
    renamed = crash.withColumnsRenamed({"longitude": "x", "latitude": "y"})
    return renamed.where(
        F.col("x").between(*MAP_EXTENT) & F.col("y").between(*MAP_EXTENT)
    )


def hotspot_zones(
    crash: DataFrame,
    cell_metres: int = 100,
    min_crashes: int = 3,
    mean_multiplier: int = 2,
) -> DataFrame:
    """Merge dense grid cells that share an edge or a corner into zones.

    A cell is dense if its report count is at least `min_crashes` and at least `mean_multiplier`
    times the mean count of non-empty cells.
    """
    cell_id = F.expr(
        f"floor(x / {cell_metres}) * {_CELL_ID_STRIDE} + floor(y / {cell_metres}) AS node"
    )
    cells = materialize(
        filter_geolocated_crashes(crash)
        .groupBy(cell_id)
        .agg(F.expr("count(DISTINCT report_id) AS crashes"))
    )
    crash_count, cell_count = cells.selectExpr("sum(crashes)", "count(*)").first()
    mean = Fraction(crash_count, cell_count) if cell_count else 0
    dense_cells = cells.where(
        F.col("crashes") >= max(min_crashes, math.ceil(mean_multiplier * mean))
    )

    # Check only the N, SE, E and NE neighbours; symmetry covers the other four directions.
    offsets = (1, _CELL_ID_STRIDE - 1, _CELL_ID_STRIDE, _CELL_ID_STRIDE + 1)
    neighbours_sql = ", ".join(f"node + {offset}" for offset in offsets)
    neighbours = dense_cells.selectExpr(
        "node AS origin", f"explode(array({neighbours_sql})) AS node"
    )
    components = connected_components(neighbours.join(dense_cells, "node", "left_semi"))

    cell_zones = dense_cells.join(components, "node", "left").selectExpr(
        "node", "crashes", "coalesce(component, node) AS zone"
    )
    zone_totals = cell_zones.groupBy("zone").agg(
        row_count("zone_cells"), F.expr("sum(crashes) AS zone_crashes")
    )
    return lookup(cell_zones, zone_totals, ["zone"]).selectExpr(
        f"node DIV {_CELL_ID_STRIDE} AS cell_x",
        f"node % {_CELL_ID_STRIDE} AS cell_y",
        "crashes",
        f"zone DIV {_CELL_ID_STRIDE} AS zone_x",
        f"zone % {_CELL_ID_STRIDE} AS zone_y",
        "zone_cells",
        "zone_crashes",
    )


def secondary_crashes(
    crash: DataFrame, radius_metres: int = 500, max_gap_seconds: int = 3_600
) -> DataFrame:
    """Find reports shortly after a nearby crash, matching each to the one closest in time.

    Reports with a single, identical time and location are grouped into one point, so the
    comparison cost does not grow with the size of the group.
    """
    events = materialize(
        filter_geolocated_crashes(crash)
        .withColumn("crash_at", clock_time(F.col("crash_date_time")))
        .select("report_id", to_epoch_seconds(F.col("crash_at")).alias("t"), "x", "y")
        .distinct()
    ).where("t IS NOT NULL")
    multi_event_reports = materialize(
        events.groupBy("report_id")
        .agg(F.expr("count(*) > 1 AS scattered"))
        .where("scattered")
    )
    # `party` is the group's smallest report id. A report with multiple events forms its own group.
    points = materialize(
        salted_lookup(events, multi_event_reports, ["report_id"])
        .groupBy(
            *_SPACE_TIME_COLUMNS, F.expr("if(scattered, report_id, NULL) AS own_id")
        )
        .agg(F.expr("min(report_id) AS party"), row_count("reports"))
        .selectExpr("* EXCEPT (own_id)", "own_id IS NOT NULL AS scattered")
    )
    matches = materialize(
        find_earlier_neighbours(points, radius_metres, max_gap_seconds)
    )
    multi_report_groups = points.where("reports > 1").join(matches, "party")
    other_members = salted_lookup(
        events, materialize(multi_report_groups), _SPACE_TIME_COLUMNS, "inner"
    )
    other_members = other_members.where("report_id != party").join(
        multi_event_reports, "report_id", "left_anti"
    )
    return union_all(
        [matches.withColumnRenamed("party", "report_id"), other_members]
    ).selectExpr(
        "report_id",
        "closest.party AS primary_report_id",
        "closest.gap AS gap_seconds",
        "earlier_reports",
    )


def injury_crash_centres(
    crash: DataFrame, k: int = 12, max_iterations: int = 20
) -> DataFrame:
    """Compute k-means centroids of injury crashes, seeded from the top `k` councils by count."""
    injury_crashes = filter_geolocated_crashes(crash).where(
        F.col("csef_severity").isin(*INJURY_SEVERITIES)
    )
    points = injury_crashes.select("lga_name", "x", "y").persist()
    try:
        councils = (
            drop_null_rows(points, "lga_name")
            .groupBy("lga_name")
            .agg(row_count("crashes"), F.avg("x").alias("x"), F.avg("y").alias("y"))
            .orderBy(F.desc("crashes"), "lga_name")
        )
        centroids = [(row.x, row.y) for row in councils.take(k)]
        clusters = _summarise_clusters(points, centroids)
        for _ in range(max_iterations):
            new_centroids = [(cluster.x, cluster.y) for cluster in clusters]
            if new_centroids == centroids:
                break
            centroids, clusters = new_centroids, _summarise_clusters(
                points, new_centroids
            )
    finally:
        points.unpersist()
    return create_local_df(
        crash.sparkSession,
        [
            (c.centre, *centroid, c.crashes, c.distance)
            for centroid, c in zip(centroids, clusters, strict=True)
        ],
        "centre_id int, centre_x double, centre_y double, crashes long, mean_distance double",
    )


def _summarise_clusters(
    points: DataFrame, centroids: Sequence[tuple[float, float]]
) -> list[Row]:
    """Aggregate points by nearest centroid. An empty cluster keeps its current centroid."""
    if not centroids:
        return []
    # Pass centroids as a subquery, not literals, so every iteration generates the same code.
    coordinates = [coordinate for centroid in centroids for coordinate in centroid]
    centroid_subquery = create_local_df(
        points.sparkSession, [(coordinates,)], "at array<double>"
    ).scalar()
    offsets = [
        (f"(x - at[{i}])", f"(y - at[{i + 1}])") for i in range(0, len(coordinates), 2)
    ]
    squared_distances_sql = ", ".join(
        f"{dx} * {dx} + {dy} * {dy}" for dx, dy in offsets
    )
    summaries = (
        points.withColumn("at", centroid_subquery)
        .selectExpr("x", "y", f"array({squared_distances_sql}) AS squares")
        .groupBy(F.expr("array_position(squares, array_min(squares)) AS centre"))
        .agg(
            F.expr("avg(x) AS x"),
            F.expr("avg(y) AS y"),
            row_count("crashes"),
            F.expr("avg(sqrt(array_min(squares))) AS distance"),
        )
    )
    summaries_by_id = {row.centre: row for row in summaries.collect()}
    return [
        summaries_by_id.get(
            cluster_id, Row(centre=cluster_id, x=x, y=y, crashes=0, distance=None)
        )
        for cluster_id, (x, y) in enumerate(centroids, 1)
    ]
