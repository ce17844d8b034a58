"""Resolve which release supplies each year, using only file names.

The portal publishes single-year files and rolling multi-year files, so one crash appears in
several of them. Each year is therefore loaded from a single file, its owner. File names can only
encode the years 2000 to 2099, so at most 300 files are selected, however many land.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.functions.measures import row_count
from kerbstone.schema import TABLE_TYPES

# Release files are named YYYY[-YYYY]_DATA_SA_<type>.csv.
_TABLE_TYPE_PATTERN = (
    rf"\A(?!\.)[^/]*_DATA_SA_({'|'.join(kind.name for kind in TABLE_TYPES)})\.csv\z"
)
_START_YEAR_PATTERN = r"\A(20[0-9]{2})(?:-20[0-9]{2})?_"
_END_YEAR_PATTERN = r"\A(?:20[0-9]{2}-)?(20[0-9]{2})_"


@cache
def _parse_file_name() -> dict[str, Column]:
    has_table_type = F.col("file_path").rlike(_TABLE_TYPE_PATTERN)

    def extract(pattern: str) -> Column:
        return F.when(
            has_table_type,
            F.nullif(F.regexp_extract("file_path", pattern, 1), F.lit("")),
        )

    return {
        "table_type": extract(_TABLE_TYPE_PATTERN),
        "start_year": extract(_START_YEAR_PATTERN).cast("int"),
        "end_year": extract(_END_YEAR_PATTERN).cast("int"),
    }


def release_ranges(files: DataFrame) -> DataFrame:
    """Add the table type and year range parsed from each file name, or null if unparseable."""
    return files.withColumns(_parse_file_name())


def release_coverage(files: DataFrame) -> DataFrame:
    """Explode each file's year range into one row per year. An inverted range yields no rows."""
    ranges = release_ranges(files).where("start_year <= end_year")
    return ranges.selectExpr("*", "explode(sequence(start_year, end_year)) AS year")


def file_priority_order() -> Column:
    """Return a sort key for overlapping files: latest end year, then widest range, then path."""
    return F.expr("struct(-end_year, start_year, file_path)")


def resolve_year_owners(files: DataFrame) -> DataFrame:
    """Select the highest-priority file for each table type and year."""
    return (
        release_coverage(files)
        .groupBy("table_type", "year")
        .agg(
            F.min_by("file_path", file_priority_order()).alias("file_path"),
            row_count("covering_files"),
        )
    )


def release_plan(files: DataFrame) -> DataFrame:
    """Return the files to load and the years to read from each, ranked from oldest to newest."""
    # There are at most 300 owner rows, so coalesce to one partition to avoid further shuffles.
    years_by_file = (
        resolve_year_owners(files)
        .coalesce(1)
        .groupBy("table_type", "file_path")
        .agg(F.expr("sort_array(collect_list(year)) AS owned"))
    )
    first_year_window = Window.partitionBy("table_type").orderBy("owned")
    return years_by_file.select(
        "table_type",
        "file_path",
        F.expr("array_join(owned, ',') AS years"),
        F.expr(
            "array_join(array_distinct(array(owned[0], array_max(owned))), '–') AS span"
        ),
        F.row_number().over(first_year_window).alias("file_rank"),
    )


def build_release_catalog(files: DataFrame, plan: DataFrame | None = None) -> DataFrame:
    """List each file's table type, year range and status. Pass `plan` to avoid recomputing it."""
    used_files = (release_plan(files) if plan is None else plan).select(
        "file_path", "file_rank"
    )
    return (
        release_ranges(files)
        .join(F.broadcast(used_files), "file_path", "left")
        .selectExpr(
            "file_path",
            "table_type",
            "start_year",
            "end_year",
            """CASE WHEN table_type IS NULL THEN 'ignored'
                    WHEN start_year IS NULL THEN 'unparseable'
                    WHEN file_rank IS NULL THEN 'superseded'
                    ELSE 'used' END AS status""",
        )
    )
