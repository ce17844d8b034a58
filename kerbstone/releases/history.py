"""Track changes to published records across releases."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.functions.numbers import canonical_number
from kerbstone.functions.text import report_stem
from kerbstone.operators.rows import dedup_first, drop_null_rows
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
from kerbstone.schema import CASUALTY, CRASH, TableType
from kerbstone.session import create_local_df
from kerbstone.sources.landing import ReleaseTables

CLASSIFICATION_COLUMNS = ("csef_severity", "crash_type", "suburb", "total_cas")


def _dated_layouts(files: DataFrame, table_type: TableType) -> DataFrame:
    """Return the header layouts of a table type's used and superseded files."""
    ranges = release_ranges(files.select("file_path", "header_line"))
    dated_files = drop_null_rows(
        ranges.where(F.col("table_type") == table_type.name), "start_year"
    )
    return header_layouts(dated_files)


def union_releases(
    source: ReleaseTables, table_type: TableType = CASUALTY
) -> DataFrame:
    """Union valid lines from all releases of a table type by column name, keeping duplicates."""
    standard_cols = table_type.columns
    projection = F.array_union(name_array(standard_cols), F.array_compact("names"))
    return (
        parse_lines(source.lines, _dated_layouts(source.files, table_type), projection)
        .where("status = 'ok'")
        .selectExpr(
            "line_id",
            "file_path",
            *cell_select_exprs(standard_cols),
            f"size(array_compact(slice(cells, {len(standard_cols) + 1}, size(cells)))) AS extra_cells",
        )
    )


def find_release_revisions(source: ReleaseTables) -> DataFrame:
    """Find crashes added, removed or changed between each year's two highest-priority releases."""
    diff_cols = sorted(set(CRASH.columns) - {"report_id", "year"})
    # Safe to collect: at most two files for each of 100 years.
    top_files = (
        release_coverage(_dated_layouts(source.files, CRASH))
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("year").orderBy(file_priority_order())
            ),
        )
        .where("place <= 2")
        .select("year", "place", "file_path", "names")
        .collect()
    )
    headers = {row.file_path: row.names for row in top_files}
    owners = {row.year: row.file_path for row in top_files if row.place == 1}
    file_pairs = [
        (str(r.year), r.file_path, owners[r.year]) for r in top_files if r.place == 2
    ]
    paths = sorted({path for _, *files in file_pairs for path in files})

    spark = source.files.sparkSession
    layouts = create_local_df(
        spark,
        [(path, headers[path]) for path in paths],
        "file_path string, names array<string>",
    )
    file_pairs_df = create_local_df(
        spark,
        [
            (
                year,
                old,
                new,
                [
                    c if c in headers[old] and c in headers[new] else None
                    for c in diff_cols
                ],
            )
            for year, old, new in file_pairs
        ],
        "year string, old_file string, new_file string, shared array<string>",
    )
    versions = (
        parse_lines(
            source.lines_of(paths),
            layouts,
            name_array([*diff_cols, "year", "report_id"]),
        )
        .where("status = 'ok' AND element_at(cells, -1) IS NOT NULL")
        .withColumn("year", canonical_number(F.element_at("cells", -2)))
        .join(F.broadcast(file_pairs_df.drop("shared")), "year")
        .where("file_path IN (old_file, new_file)")
        .groupBy("year", report_stem(F.element_at("cells", -1)).alias("stem"))
        .agg(
            F.expr("min_by(cells, if(file_path = old_file, line_id, NULL)) AS old"),
            F.expr("min_by(cells, if(file_path = new_file, line_id, NULL)) AS new"),
        )
    )
    changed_columns_sql = (
        "array_join(filter(shared, (name, i) -> NOT old[i] <=> new[i]), ',')"
    )
    return (
        versions.where("NOT old <=> new")
        .join(F.broadcast(file_pairs_df), "year")
        .selectExpr(
            "int(year) AS year",
            "stem",
            "old_file",
            "new_file",
            """CASE WHEN old IS NULL THEN 'added'
                    WHEN new IS NULL THEN 'removed'
                    ELSE 'changed' END AS change""",
            f"if(change = 'changed', {changed_columns_sql}, '') AS changed_columns",
        )
        .where("change != 'changed' OR changed_columns != ''")
    )


def crash_version_history(
    source: ReleaseTables, tracked_columns: Sequence[str] = CLASSIFICATION_COLUMNS
) -> DataFrame:
    """Build a type 2 slowly changing dimension of crashes, versioned on the tracked columns."""
    projection = name_array([*tracked_columns, "report_id"])
    lines = (
        parse_lines(source.lines, _dated_layouts(source.files, CRASH), projection)
        .where("status = 'ok' AND element_at(cells, -1) IS NOT NULL")
        .select(
            report_stem(F.element_at("cells", -1)).alias("stem"),
            F.slice("cells", 1, len(tracked_columns)).alias("cells"),
            "file_path",
            "start_year",
            "end_year",
            "line_id",
        )
    )
    # Deduplicate first, so that each stem's window partition has at most one row per file.
    deduped = dedup_first(lines, ["stem", "file_path"], ["line_id"])
    stem_window = Window.partitionBy("stem")
    release_window = stem_window.orderBy(
        "end_year", F.desc("start_year"), F.desc("file_path")
    )
    changes = deduped.select(
        "*",
        F.row_number().over(release_window).alias("sighting"),
        F.count("*").over(stem_window).alias("last_sighting"),
        F.lag("cells").over(release_window).alias("previous"),
    ).where("NOT cells <=> previous")
    next_change = F.coalesce(
        F.lead("sighting").over(release_window), F.expr("last_sighting + 1")
    )
    return changes.select(
        "stem",
        F.row_number().over(release_window).alias("version"),
        *map(F.expr, cell_select_exprs(tracked_columns)),
        F.col("file_path").alias("from_file"),
        F.lead("file_path").over(release_window).alias("until_file"),
        (next_change - F.col("sighting")).alias("sightings"),
    )
