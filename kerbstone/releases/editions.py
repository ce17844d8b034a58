"""Version history of each year's headline totals, so that earlier figures can be reproduced.

An edition is a snapshot of the landing folder at the time a crash file arrived. Rather than loading
editions sequentially, each file is parsed once and its lines are joined to every edition using it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.measures import row_count, sums_or_zero
from kerbstone.functions.numbers import canonical_number
from kerbstone.models.staging import get_raw_columns, staged_column
from kerbstone.operators.joins import broadcast_if_small
from kerbstone.operators.rows import dedup_first
from kerbstone.releases.catalog import (
    file_priority_order,
    release_coverage,
    release_ranges,
)
from kerbstone.releases.lines import (
    header_layouts,
    name_array,
    cell_select_exprs,
    parse_lines,
)
from kerbstone.schema import CRASH
from kerbstone.session import materialize
from kerbstone.sources.landing import ReleaseTables

YEARLY_TOTALS_HISTORY = "yearly_totals_history"

_CASUALTY_TOTAL_COLUMNS = (
    "total_fatalities",
    "total_serious_injuries",
    "total_casualties",
)
_MAX_BROADCAST_OWNERS = 1_000_000


def yearly_totals_history(source: ReleaseTables) -> DataFrame:
    """Build a type 2 slowly changing dimension of yearly totals.

    Consecutive editions with the same totals share a row. Current rows have a null `valid_until`.
    """
    files = release_ranges(source.files).where(f"table_type = '{CRASH.name}'")
    owners = materialize(_resolve_edition_owners(files))
    measures = ("total_crashes", *_CASUALTY_TOTAL_COLUMNS)
    totals_window = f"PARTITION BY crash_year, {', '.join(measures)} ORDER BY edition"
    editions = owners.select("edition", "valid_from", "valid_until").distinct()
    return (
        _crashes_by_edition(source, files, owners)
        .where("csef_severity IS NOT NULL")
        .groupBy("edition", F.expr("int(year) AS crash_year"))
        .agg(row_count("total_crashes"), *sums_or_zero(*_CASUALTY_TOTAL_COLUMNS))
        .join(editions, "edition")
        .withColumn("run", F.expr(f"edition - row_number() OVER ({totals_window})"))
        .groupBy("crash_year", "run", *measures)
        .agg(
            F.expr("min(valid_from) AS valid_from"),
            F.expr("max_by(valid_until, edition) AS valid_until"),
        )
        .select("crash_year", "valid_from", "valid_until", *measures)
    )


def _resolve_edition_owners(files: DataFrame) -> DataFrame:
    """Resolve the owning file and its rank per edition and year, without reading file contents."""
    arrival_window = "OVER (PARTITION BY table_type ORDER BY landed_at)"
    arrival_times = files.select("table_type", "landed_at").distinct()
    editions = arrival_times.selectExpr(
        "table_type",
        f"row_number() {arrival_window} AS edition",
        "landed_at AS valid_from",
        f"lead(landed_at) {arrival_window} AS valid_until",
    )
    return (
        release_coverage(files)
        .join(editions, "table_type")
        .where("landed_at <= valid_from")
        .groupBy("edition", "valid_from", "valid_until", "year")
        .agg(F.min_by("file_path", file_priority_order()).alias("file_path"))
        .withColumn(
            "file_rank", F.expr("min(year) OVER (PARTITION BY edition, file_path)")
        )
        .withColumn("year", F.col("year").cast("string"))
    )


def _crashes_by_edition(
    source: ReleaseTables, files: DataFrame, owners: DataFrame
) -> DataFrame:
    """Deduplicate crash lines to one row per report and edition."""
    columns = get_raw_columns(
        CRASH, ["report_id", "crash_year", "csef_severity", *_CASUALTY_TOTAL_COLUMNS]
    )
    used_files = files.join(owners, "file_path", "left_semi").select(
        "file_path", "header_line"
    )
    lines = (
        parse_lines(source.lines, header_layouts(used_files), name_array(columns))
        .where("status = 'ok'")
        .selectExpr("file_path", "line_id", *cell_select_exprs(columns))
        .where("report_id IS NOT NULL")
        .select(
            *("report_id", "file_path", "line_id", "csef_severity"),
            canonical_number(F.col("year")).alias("year"),
            *(staged_column(CRASH, name) for name in _CASUALTY_TOTAL_COLUMNS),
        )
    )
    # Keep one line per report, file and year, so a single task can resolve all a report's editions.
    deduped = dedup_first(lines, ["report_id", "file_path", "year"], ["line_id"]).drop(
        "copies"
    )
    file_ranks = broadcast_if_small(
        owners.drop("valid_from", "valid_until"), _MAX_BROADCAST_OWNERS
    )
    candidates = deduped.repartition("report_id").join(
        file_ranks, ["file_path", "year"]
    )
    return dedup_first(candidates, ["report_id", "edition"], ["file_rank", "line_id"])
