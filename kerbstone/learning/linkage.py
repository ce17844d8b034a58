"""Probabilistic record linkage for crashes republished with a new id and revised details.

Reports with the same core attributes (`facts`) form candidate pairs if they are close in time, or
close in location within a day. Each pair is compared on time, location, road and units.

Match weights are learnt without labels. A crash appears once per release, so within-release pairs
give the non-match distribution, and any excess agreement among cross-release pairs is attributed
to matches. Chance agreement is more likely in dense data, so day size and block size are also
terms in the score. Ids with unchanged stems are not used as labels, so they can validate the model.
"""

import logging
import sys
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.analysis.duplicates import cluster_reports
from kerbstone.analysis.spatial import MAP_EXTENT
from kerbstone.functions.measures import row_count
from kerbstone.functions.text import release_tag, report_stem
from kerbstone.functions.times import clock_time, minute_of_day
from kerbstone.operators.joins import lookup
from kerbstone.operators.rows import compute_task_count
from kerbstone.session import materialize, run_concurrently, shuffle_partitions

log = logging.getLogger(__name__)

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CRASH_COLUMNS = ("crash_type", "total_units", "responsible_unit", "weather_condition")
_SITE_COLUMNS = ("unique_loc", "suburb")
_ROAD_COLUMNS = (
    """lga_name position_type speed_limit road_surface horizontal_align vertical_align
    traffic_controls""".split()
)
_UNIT_COLUMNS = ("unit_type", "vehicle_year", "driver_sex", "driver_age")
_MINUTES_PER_DAY = 24 * 60

# Each rule lists exact-match columns and the tolerances within which reports always share a block.
# All pairs in a block are compared. The stricter rules measure how many close candidates compete.
_BLOCKING_RULES = (
    ((), {"minute": 15}),
    (("site",), {"minute": _MINUTES_PER_DAY}),
    ((), {"minute": _MINUTES_PER_DAY, "x": 100, "y": 100}),
    (("road",), {"minute": 5, "x": 10, "y": 10}),
    (("road", "units"), {"minute": 15}),
    (("road", "units", "site"), {"minute": _MINUTES_PER_DAY}),
)
# Skewed blocks are split across tasks in slices of about this size. It does not affect results.
_SLICE_REPORTS = 256
# Blocks with the same `facts` that start in the same period share a partition key, `home`, so a
# report is shuffled once per key rather than once per block. Neither size affects results.
_PERIOD_MINUTES = 32 * _MINUTES_PER_DAY
_TASK_REPORTS = 65_536

# Terms of the match score. Levels are cumulative: a closer pair also meets the looser levels.
_COMPARISON_LEVELS = {
    "time": "minutes = 0",
    "time within 15 min": "minutes <= 15",
    "time within 2 h": "minutes <= 120",
    "day": f"abs(a.minute - b.minute) <= {_MINUTES_PER_DAY}",
    "site": "a.site = b.site",
    "place within 10 m": "metres <= 10",
    "place within 100 m": "metres <= 100",
    "road": "a.road = b.road",
    "units": "a.units = b.units",
}
_DENSITY_TERMS = {"day size": "ln(day_size)", "block size": "ln(block_size - 1)"}
_TERMS = {
    "facts": "true",
    **_COMPARISON_LEVELS,
    "other units": "a.units != b.units",
    **_DENSITY_TERMS,
}
# The prior assumes a non-match, with agreement raising the odds and density lowering them. Fitting
# sets the magnitude of the comparison and density weights but cannot flip their signs.
_PRIOR_MEANS = (
    dict.fromkeys(_TERMS, -1.0)
    | dict.fromkeys(_COMPARISON_LEVELS, 1.0)
    | {"facts": -5.0}
)
_PRIOR_STDDEV = 3.0


class LinkageResult(NamedTuple):
    """The matched reports, each term's weight in log odds, and a validation metric.

    `recall` is the fraction of stems in multiple releases that are matched without using the id.
    """

    matches: DataFrame
    weights: dict[str, float]
    recall: float | None


def match_renumbered_crashes(
    crash: DataFrame, units: DataFrame, min_confidence: float = 0.9
) -> LinkageResult:
    """Cluster reports of the same crash across stems, using the smallest id as the `crash_id`.

    `agrees_on` and `confidence` describe the best pair linking the report's stem to another.
    """
    reports = materialize(_extract_report_features(crash, units))
    # Large blocks have far more pairs than reports, so pairs are computed twice rather than cached.
    pairs = _compute_pair_features(_generate_candidate_pairs(_add_daily_stats(reports)))
    weights = _fit_weights(pairs)
    score = " + ".join(f"{weight}D * `{term}`" for term, weight in weights.items())
    likely_matches = (
        pairs.where("a.tag != b.tag")
        .withColumn("confidence", F.expr(f"1 / (1 + exp(-({score})))"))
        .where(F.col("confidence") >= min_confidence)
    )
    choices = materialize(_select_best_matches(likely_matches))
    matches, recall = run_concurrently(
        crash.sparkSession,
        [
            partial(_cluster_mutual_matches, reports, choices),
            partial(_compute_recall, reports, choices),
        ],
    )
    log.info("Weights: %s; recall on unchanged stems: %s", weights, recall)
    return LinkageResult(matches, weights, recall)


def _hash_expr(columns: Sequence[str]) -> str:
    """Build a SQL hash expression over the columns that distinguishes which of them are null."""
    return f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in columns)})"


def _nullable_hash_expr(columns: Sequence[str]) -> str:
    """Build a SQL hash expression that evaluates to null if all the columns are null."""
    return f"if({' AND '.join(f'{name} IS NULL' for name in columns)}, NULL, {_hash_expr(columns)})"


def _extract_report_features(crash: DataFrame, units: DataFrame) -> DataFrame:
    """Return one narrow feature row per version of a dated report. The time defaults to noon."""
    # Older releases store the weekday instead of the day of month, so fall back to the timestamp.
    day = F.coalesce("crash_day", F.dayofmonth(clock_time(F.col("crash_date_time"))))
    month_start = "try_cast(format_string('%04d-%d', crash_year, crash_month) AS date)"
    in_bounds = F.col("longitude").between(*MAP_EXTENT) & F.col("latitude").between(
        *MAP_EXTENT
    )
    # Use a generator to stop Spark from inlining this expression into each filter on the column.
    date = F.explode(F.array(F.expr(f"bigint(unix_date({month_start}))") + day - 1))
    with_date = crash.withColumn("date", date)
    versions = with_date.withColumns(
        {
            "clock": minute_of_day(F.col("crash_time")),
            "x": F.when(in_bounds, F.col("longitude")),
            "y": F.when(in_bounds, F.col("latitude")),
        }
    ).selectExpr(
        *("report_id", "date", "x", "y"),
        f"date * {_MINUTES_PER_DAY} + coalesce(clock, {_MINUTES_PER_DAY // 2}) AS minute",
        "clock IS NOT NULL AS timed",
        f"{_hash_expr(_CRASH_COLUMNS)} AS facts",
        f"if(unique_loc IS NULL, NULL, {_hash_expr(_SITE_COLUMNS)}) AS site",
        f"{_nullable_hash_expr(_ROAD_COLUMNS)} AS road",
    )
    unit_hashes = units.selectExpr(
        "report_id", f"{_hash_expr(_UNIT_COLUMNS)} AS unit"
    ).distinct()
    unit_hashes = unit_hashes.groupBy("report_id").agg(F.expr("bit_xor(unit) AS units"))
    report_id = F.col("report_id")
    return lookup(
        versions.distinct().where("date IS NOT NULL"), unit_hashes, ["report_id"]
    ).withColumns({"stem": report_stem(report_id), "tag": release_tag(report_id)})


def _blocking_keys() -> Iterator[tuple[str, str]]:
    """Yield SQL expressions for each blocking key and the start minute of its block.

    With d + 1 diagonally shifted grids, points close on all d axes share a cell in at least one.
    """
    yield _hash_expr(["facts", "minute", "site", "x", "y", "road", "units"]), "minute"
    for rule_id, (exact_cols, tolerances) in enumerate(_BLOCKING_RULES):
        num_grids = len(tolerances) + 1
        not_null = " AND ".join(
            f"{name} IS NOT NULL" for name in (*exact_cols, *tolerances)
        )
        for shift in range(num_grids):
            cells = {
                col: f"floor(({col} / {tol} + {shift}) / {num_grids})"
                for col, tol in tolerances.items()
            }
            key_parts = ", ".join(["facts", *exact_cols, *cells.values()])
            start = (
                f"({cells['minute']} * {num_grids} - {shift}) * {tolerances['minute']}"
            )
            yield f"if({not_null}, xxhash64({rule_id}, {shift}, {key_parts}), NULL)", start


def _add_daily_stats(reports: DataFrame) -> DataFrame:
    """Add the daily report count and `exposure`, the log odds that a random pair spans releases."""
    # A pseudo-count of half a pair on each side keeps the odds finite on single-release days.
    exposure = (
        "ln((pow(sum(n), 2) - sum(n * n) + 1) / (sum(n * n) - sum(n) + 1)) AS exposure"
    )
    by_release = reports.groupBy("date", "tag").agg(F.expr("double(count(*)) AS n"))
    daily_stats = by_release.groupBy("date").agg(
        F.expr("sum(n) AS day_size"), F.expr(exposure)
    )
    return lookup(reports, materialize(daily_stats), ["date"])


def _partition_reports(reports: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition by `home`, with one row per `report` and `home` listing its `blocks` there.

    `split` flags reports whose blocks span several partition keys. Periods too large for one task
    are salted by blocking key.
    """
    max_span = max((len(tols) + 1) * tols["minute"] for _, tols in _BLOCKING_RULES)
    periods = f"sequence(floor((minute - {max_span}) / {_PERIOD_MINUTES}), floor(minute / {_PERIOD_MINUTES}))"
    # Each skewed period fills at least one task, so there are few enough to broadcast.
    skewed_periods = (
        reports.selectExpr("facts", f"explode({periods}) AS period")
        .groupBy("facts", "period")
        .agg(F.expr(f"ceil(count(*) / {_TASK_REPORTS}) AS homes"))
        .where("homes > 1")
        .groupBy("facts")
        .agg(F.expr("map_from_entries(collect_list(struct(period, homes))) AS homes"))
    )
    block_keys = ", ".join(
        f"struct({key} AS block, floor({start} / {_PERIOD_MINUTES}) AS period)"
        for key, start in _blocking_keys()
    )
    salted_key = (
        "xxhash64(facts, one.period, pmod(one.block, coalesce(homes[one.period], 1)))"
    )
    blocks = f"""transform(filter(array({block_keys}), one -> one.block IS NOT NULL),
        one -> struct(one.block AS block, {salted_key} AS home))"""
    unsalted_keys = f"transform({periods}, period -> xxhash64(facts, period, 0L))"
    partition_keys = (
        f"if(homes IS NULL, {unsalted_keys}, array_distinct({blocks}.home))"
    )
    return (
        reports.join(F.broadcast(skewed_periods), "facts", "left")
        .withColumn("home", F.expr(f"explode({partition_keys})"))
        .repartition(num_partitions, "home")
        # Reports close in time share many values, so this sort order improves compression.
        .sortWithinPartitions("home", "minute")
        .withColumn("blocks", F.expr(blocks))
        .selectExpr(
            f"struct({', '.join(reports.columns)}) AS report",
            "home",
            "exists(blocks, one -> one.home != home) AS split",
            "filter(blocks, one -> one.home = home).block AS blocks",
        )
    )


def _add_block_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the `sizes` of each row's `blocks`. The partition must contain all their members."""
    batches = list(batches)
    if not batches:
        return
    keys = [batch["blocks"].flatten().to_numpy() for batch in batches]
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    for batch, batch_keys in zip(batches, keys, strict=True):
        sizes = counts[np.searchsorted(unique_keys, batch_keys)]
        yield batch.append_column(
            "sizes", pa.ListArray.from_arrays(batch["blocks"].offsets, sizes)
        )


def _block_members(reports: DataFrame, num_partitions: int) -> DataFrame:
    """Return each `report` that has non-singleton `blocks`, with those blocks smallest first.

    A block larger than one slice gets its own partition key.
    """
    partitioned = _partition_reports(reports, num_partitions)
    with_sizes = partitioned.mapInArrow(
        _add_block_sizes, partitioned.selectExpr("*", "blocks AS sizes").schema
    )
    block = f"struct(n AS block_size, key AS block, if(n > {_SLICE_REPORTS}, key, home) AS home)"
    shared = f"filter(zip_with(blocks, sizes, (key, n) -> {block}), one -> one.block_size > 1)"
    members = materialize(
        with_sizes.where("array_max(sizes) > 1").selectExpr(
            "report", "split", f"{shared} AS blocks"
        )
    )
    merged = (
        members.where("split")
        .groupBy("report")
        .agg(F.expr("flatten(collect_list(blocks))"))
    )
    all_members = members.where("NOT split").drop("split").union(merged)
    return all_members.withColumn("blocks", F.sort_array("blocks"))


def _generate_candidate_pairs(reports: DataFrame) -> DataFrame:
    """Return all pairs (`a`, `b`) that share a block, with the size of the smallest shared block.

    Each pair of slices in a block forms a tile, and tiles are distributed across tasks. A pair is
    emitted only from its smallest block, so no shuffle is needed to deduplicate pairs.
    """
    num_partitions = compute_task_count(reports, _TASK_REPORTS)
    tile_keys = ("home", "low", "high")
    slice_spec = (
        f"struct(one.home AS home, ceil(one.block_size / {_SLICE_REPORTS}) AS slices)"
    )
    tiles = (
        _block_members(reports, num_partitions)
        .selectExpr(
            "*", f"inline(array_distinct(transform(blocks, one -> {slice_spec})))"
        )
        .withColumn("own", F.expr("pmod(xxhash64(report), slices)"))
        .withColumn("other", F.expr("explode(sequence(0, slices - 1))"))
        .withColumns(
            {"low": F.least("own", "other"), "high": F.greatest("own", "other")}
        )
        # Tiles are small but compute-heavy, so AQE must not coalesce their partitions.
        .repartition(
            max(num_partitions, shuffle_partitions(reports.sparkSession)), *tile_keys
        )
        .selectExpr("*", "posexplode(blocks) AS (place, one)")
        .where("one.home = home")
        .selectExpr(
            "*",
            "one.block",
            "one.block_size",
            "slice(blocks.block, 1, place) AS smaller",
        )
        .groupBy("block", "block_size", *tile_keys)
        .agg(
            F.expr(
                "collect_list(struct(report, smaller)) FILTER (WHERE own = low) AS lows"
            ),
            F.expr(
                "collect_list(struct(report, smaller)) FILTER (WHERE own != low) AS highs"
            ),
        )
        .withColumn("highs", F.expr("if(low = high, lows, highs)"))
    )
    in_order = "one.report.report_id < other.report.report_id"
    return (
        tiles.selectExpr(
            "block_size", "low = high AS diagonal", "highs", "explode(lows) AS one"
        )
        .selectExpr("block_size", "diagonal", "one", "explode(highs) AS other")
        .where(
            f"if(diagonal, {in_order}, one.report.report_id != other.report.report_id)"
        )
        .where("NOT arrays_overlap(one.smaller, other.smaller)")
        .selectExpr(
            f"if({in_order}, one.report, other.report) AS a",
            f"if({in_order}, other.report, one.report) AS b",
            "block_size",
        )
    )


def _compute_pair_features(pairs: DataFrame) -> DataFrame:
    """Compute the score terms and exposure for each candidate pair."""
    with_distances = pairs.selectExpr(
        "*",
        "a.day_size",
        "a.exposure",
        "if(a.timed AND b.timed, abs(a.minute - b.minute), NULL) AS minutes",
        "hypot(a.x - b.x, a.y - b.y) AS metres",
    )
    return with_distances.selectExpr(
        *(f"struct({side}.stem, {side}.tag) AS {side}" for side in "ab"),
        *(f"zeroifnull(double({expr})) AS `{term}`" for term, expr in _TERMS.items()),
        "exposure",
    )


def _fit_weights(pairs: DataFrame) -> dict[str, float]:
    """Fit maximum a posteriori weights by Fisher scoring, given which pairs span releases.

    If a pair's match odds are m, its odds of spanning releases are exp(exposure) * (1 + m).
    Log-scale features are rounded to the nearest 0.25 before pairs are aggregated, which leaves
    few distinct rows.
    """
    rounded = [F.expr(f"rint(4 * `{name}`) / 4") for name in (*_TERMS, "exposure")]
    counts = pairs.groupBy(*rounded).agg(
        F.expr("count_if(a.tag != b.tag)"), F.count("*")
    )
    table = np.array(sorted(counts.collect()), float).reshape(-1, len(_TERMS) + 3)
    design, (exposure, cross_release, total) = table[:, :-3], table[:, -3:].T
    prior = np.array(list(_PRIOR_MEANS.values()))
    precision = _PRIOR_STDDEV**-2
    signs = np.sign(prior) * [term != "facts" for term in _TERMS]

    def log_odds(weights: np.ndarray) -> np.ndarray:
        return exposure + np.logaddexp(0, design @ weights)

    def loss(weights: np.ndarray) -> float:
        nll = total @ np.logaddexp(0, log_odds(weights)) - cross_release @ log_odds(
            weights
        )
        return nll + precision * np.square(weights - prior).sum() / 2

    def apply_step(weights: np.ndarray, step: np.ndarray) -> np.ndarray:
        return np.where(signs * (weights + step) < 0, 0, weights + step)

    def minimise_loss(weights: np.ndarray) -> np.ndarray:
        step = np.ones(len(prior))
        ridge = precision * np.eye(len(prior))
        while np.abs(step).max() > 1e-5:
            p_cross, p_match = (
                1 + np.tanh([log_odds(weights) / 2, design @ weights / 2])
            ) / 2
            jacobian = design.T * p_match
            gradient = jacobian @ (cross_release - total * p_cross) - precision * (
                weights - prior
            )
            free_mask = (weights != 0) | (signs * gradient >= 0)
            jacobian *= free_mask[:, None]
            fisher_info = (
                jacobian * total * p_cross * (1 - p_cross) @ jacobian.T + ridge
            )
            step = np.linalg.solve(fisher_info, gradient * free_mask)
            while (
                loss(apply_step(weights, step)) >= loss(weights)
                and np.abs(step).max() > 1e-6
            ):
                step /= 2
            weights = apply_step(weights, step)
        return weights

    # In dense data the prior makes a match so unlikely that the loss is flat around it, so also
    # optimise from a second starting point with the density weights set to zero.
    initial_weights = prior, prior * [term not in _DENSITY_TERMS for term in _TERMS]
    weights = min(map(minimise_loss, initial_weights), key=loss)
    return dict(zip(_TERMS, weights.tolist(), strict=True))


def _select_best_matches(likely_matches: DataFrame) -> DataFrame:
    """Select each report's best match per release. On a tie, `rival` differs from `other`."""
    agreements = ", ".join(
        f"if(`{term}` > 0, '{term}', NULL)" for term in ("facts", *_COMPARISON_LEVELS)
    )
    directed_pairs = likely_matches.selectExpr(
        "inline(array(struct(a AS one, b AS other), struct(b AS one, a AS other)))",
        f"struct(confidence, concat_ws('+', {agreements}) AS agrees_on) AS evidence",
    )
    return directed_pairs.groupBy("one", "other.tag").agg(
        F.expr("max(struct(evidence.confidence, other)).other AS other"),
        F.expr("min(struct(-evidence.confidence, other)).other AS rival"),
        F.expr("max(evidence) AS evidence"),
        F.expr("bool_or(one.stem = other.stem) AS recognised"),
    )


def _cluster_mutual_matches(reports: DataFrame, choices: DataFrame) -> DataFrame:
    """Link unambiguous mutual best matches per release and group them into connected components."""
    choices = choices.where("other = rival AND one.stem != other.stem")
    edges = materialize(
        choices.groupBy(F.expr("sort_array(array(one, other)) AS ends"))
        .agg(row_count("choices"), F.expr("max(evidence) AS evidence"))
        .where("choices = 2")
    )
    evidence = edges.selectExpr("explode(ends.stem) AS stem", "evidence").groupBy(
        "stem"
    )
    evidence = evidence.agg(F.expr("max(evidence) AS best"))
    ids = reports.select("report_id", "stem")
    matched = materialize(lookup(ids, evidence, ["stem"], "inner").distinct())
    clusters = cluster_reports(
        matched, edges.selectExpr("ends[0].stem", "ends[1].stem")
    )
    return clusters.join(matched, "report_id").selectExpr(
        "report_id",
        "cluster_id AS crash_id",
        "cluster_size AS reports",
        "best.agrees_on",
        "best.confidence",
    )


def _compute_recall(reports: DataFrame, choices: DataFrame) -> float | None:
    stems = reports.groupBy("stem").agg(F.expr("min(tag) != max(tag) AS republished"))
    republished_count = stems.where("republished").count()
    true_positives = choices.where("recognised").select("one.stem").distinct()
    return true_positives.count() / republished_count if republished_count else None
