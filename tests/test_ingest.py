"""Test full and incremental loads from landing folders of synthetic release files."""

import csv
import io
import json
import random

import pytest

from kerbstone.plans import incremental, ingest
from kerbstone.releases.catalog import build_release_catalog, release_plan
from kerbstone.releases.merge import ReadingPlan, merge_releases
from kerbstone.schema import CRASH, UNITS
from kerbstone.session import create_local_df
from kerbstone.sources.landing import (
    LandingFolder,
    ReleaseTables,
    read_releases,
    restore_landing_folder,
)
from kerbstone.sources.tables import SCHEMAS
from kerbstone.sources.warehouse import Warehouse
from tests.support import assert_rows, get_executed_plan, count_spark_jobs, read_rows

RAW_TABLES = ("raw_crash", "raw_casualty", "raw_units")
INITIAL_FILES = {
    "2018_DATA_SA_Crash.csv": "REPORT_ID,Year,CSEF Severity\nz,2018,2: MI",
    "2019-2020_DATA_SA_Crash.csv": (
        "REPORT_ID,Year,Suburb,CSEF Severity\n"
        "a,2019,first,2: MI\na,2019,second,2: MI\nb,2020,old,2: MI\nc,2020,withdrawn,2: MI\n"
        '\n,N/A\n"unclosed,2019\nd,2019,one,too,many\ne,,no year\n'
    ),
    "2019_DATA_SA_Crash.csv": "REPORT_ID,Year\nsuperseded,2019\n",
    "latest_DATA_SA_Crash.csv": "REPORT_ID,Year\nunparseable,2019\n",
    "2019-2020_DATA_SA_Units.csv": (
        "REPORT_ID,Unit No.\na,01\na,1.0\na,2\nb,1\nc,1\nf,1\nx,1,2\nx,1,2\n"
    ),
    "2019-2020_DATA_SA_Casualty.csv": "REPORT_ID,UND_UNIT_NUMBER,Casualty Number\na,1,1\nc,1,1\n",
}
NEWER_FILES = {
    "2020-2021_DATA_SA_Crash.csv": (
        '\N{BYTE ORDER MARK}"Suburb", Year ,Notes,REPORT_ID,CSEF Severity\r\n'
        '"new, revised",2020.0,checked,b,3: SI\r\nlate,2021,,f,2: MI\r\n"cut\r\n'
    ),
}
LARGE = "2020_DATA_SA_Crash.csv"
LARGE_LINES = [f"{number},2020" for number in range(100)]


def put(folder, files):
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return folder


def read_ordered_lines(source, file_name):
    return [
        row.line_text
        for row in source.lines_of([file_name]).orderBy("line_id").collect()
    ]


def assert_same_tables(actual, expected):
    for name in (*RAW_TABLES, ingest.FILE_CATALOG, ingest.MALFORMED_LINES):
        assert actual.read(name).columns == expected.read(name).columns
        assert_rows(actual.read(name), expected.read(name).collect())


def spy_on_reads(source, monkeypatch):
    read_paths, lines_of = set(), source.lines_of
    monkeypatch.setattr(
        source, "lines_of", lambda paths: read_paths.update(paths) or lines_of(paths)
    )
    return read_paths


def restored(spark, folder, file_name, lines):
    files = create_local_df(
        spark, [(file_name, None, "REPORT_ID,Year")], SCHEMAS["release_files"]
    )
    rows = [(line_id, file_name, line) for line_id, line in enumerate(lines)]
    archive = ReleaseTables(
        files, create_local_df(spark, rows, SCHEMAS["release_lines"])
    )
    restore_landing_folder(archive, folder)
    return folder


@pytest.fixture
def in_pieces(spark, tmp_path):
    return restored(spark, tmp_path / "pieces", LARGE, LARGE_LINES)


@pytest.fixture
def landing(tmp_path):
    return put(tmp_path / "landing", INITIAL_FILES)


def test_release_precedence_prefers_newest_then_widest_year_range(spark):
    statuses = {"2019": "used", "2020-2024": "used", "2023-2025": "used"}
    statuses |= dict.fromkeys(["2019_z", "2021", "2025", "2030-2026"], "superseded")
    statuses |= {"1999": "unparseable", "2020-21": "unparseable", "d/2030": "ignored"}
    files = create_local_df(
        spark, [(f"{p}_DATA_SA_Units.csv",) for p in statuses], "file_path string"
    )
    catalog = build_release_catalog(files).selectExpr(
        "substring_index(file_path, '_DATA', 1)", "status"
    )
    assert dict(catalog.collect()) == statuses
    assert_rows(
        release_plan(files).select("years", "span", "file_rank"),
        [
            ("2019", "2019", 1),
            ("2020,2021,2022", "2020–2022", 2),
            ("2023,2024,2025", "2023–2025", 3),
        ],
    )


def test_load_merges_by_column_name_and_reports_skipped_input(
    spark, landing, warehouse
):
    audit = ingest.ingest_releases(spark, put(landing, NEWER_FILES), warehouse.location)
    assert_rows(
        audit,
        [
            ("raw_crash", 3, 5, 5, 4, 1),
            ("raw_casualty", 1, 3, 1, 1, 0),
            ("raw_units", 1, 2, 5, 4, 1),
        ],
    )
    assert_rows(
        warehouse.read("raw_crash").select("report_id", "suburb", "notes"),
        [
            ("z", None, None),
            ("a", "first", None),
            ("b", "new, revised", "checked"),
            ("f", "late", None),
        ],
    )
    units = warehouse.read("raw_units").drop(ingest.SOURCE_FILE)
    assert_rows(units, [("a", "01"), ("a", "2"), ("b", "1"), ("f", "1")])
    malformed = warehouse.read(ingest.MALFORMED_LINES).select("line_text")
    assert_rows(
        malformed,
        zip(['"unclosed,2019', "d,2019,one,too,many", '"cut', "x,1,2", "x,1,2"]),
    )
    assert_rows(
        warehouse.read(ingest.FILE_CATALOG)
        .where("status != 'used'")
        .select("file_path", "status"),
        [
            ("2019_DATA_SA_Crash.csv", "superseded"),
            ("latest_DATA_SA_Crash.csv", "unparseable"),
        ],
    )


def test_rerun_completes_interrupted_load(spark, landing, warehouse, monkeypatch):
    ingest.ingest_releases(spark, landing, warehouse.location)
    initial_units_version = warehouse.version("raw_units")
    original_publish = Warehouse.publish

    def fail_on_casualties(self, name, version):
        if name == "raw_casualty":
            raise ConnectionError
        original_publish(self, name, version)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Warehouse, "publish", fail_on_casualties)
        ingest.ingest_releases(spark, put(landing, NEWER_FILES), warehouse.location)
    assert "notes" in warehouse.read("raw_crash").columns
    assert warehouse.read("raw_casualty").count() == 2
    assert warehouse.version("raw_units") == initial_units_version

    reference = Warehouse.scratch(spark)
    for target in (warehouse, reference):
        ingest.ingest_releases(spark, landing, target.location)
    assert_same_tables(warehouse, reference)


def test_failure_after_loading_crashes_leaves_no_orphaned_folders(
    spark, landing, warehouse, monkeypatch
):
    def fail_after_load(table):
        raise ConnectionError(table)

    source = LandingFolder(spark, landing)
    read_paths = spy_on_reads(source, monkeypatch)
    with pytest.raises(ConnectionError, match="raw_crash"):
        ingest.load_releases(
            ReadingPlan.resolve(source), warehouse, on_loaded=fail_after_load
        )
    assert read_paths == {"2018_DATA_SA_Crash.csv", "2019-2020_DATA_SA_Crash.csv"}
    assert warehouse.read("raw_crash").count() == 4
    assert not any(warehouse.unused_folders(name) for name in RAW_TABLES)


def test_child_rows_are_filtered_by_written_crash_table(
    spark, tmp_path, warehouse, monkeypatch
):
    # Synthetic data: duplicate and null IDs, an empty line and a year outside the file's range.
    files = {
        "2020_DATA_SA_Crash.csv": "REPORT_ID,Year\na,2020\na,2020\n,2020\nNA,2020\n\nb,2019\n",
        "2020_DATA_SA_Units.csv": "REPORT_ID,Unit No.\na,1\na,01\n,1\n,\nb,1\nc,1\n",
    }
    input_tables, original_write = {}, Warehouse.write

    def spy_on_write(self, name, df, *partition_by):
        input_tables[name] = {path.split("/")[-4] for path in df.inputFiles()}
        return original_write(self, name, df, *partition_by)

    monkeypatch.setattr(Warehouse, "write", spy_on_write)
    audit = ingest.ingest_releases(
        spark, put(tmp_path / "landing", files), warehouse.location
    )
    assert_rows(audit, [("raw_crash", 1, 2, 4, 2, 2), ("raw_units", 1, 2, 3, 2, 1)])
    assert_rows(
        warehouse.read("raw_units").drop(ingest.SOURCE_FILE), [("a", "1"), (None, "1")]
    )
    assert input_tables["raw_units"] == {"raw_units_lines", "raw_crash"}


@pytest.mark.parametrize("whole_rows", [False, True])
def test_missing_crash_id_column_keeps_only_units_with_null_id(
    spark, tmp_path, warehouse, whole_rows
):
    files = {
        "2020_DATA_SA_Crash.csv": "Year,Suburb\n2020,one\n2020,other\n",
        "2020_DATA_SA_Units.csv": "REPORT_ID,Unit No.\na,1\n,2\n",
    }
    folder = put(tmp_path / "landing", files)
    ingest.ingest_releases(spark, folder, warehouse.location, whole_rows=whole_rows)
    assert_rows(warehouse.read("raw_units").drop(ingest.SOURCE_FILE), [(None, "2")])


def test_load_without_crash_files_preserves_crash_table_and_all_child_rows(
    spark, tmp_path, warehouse, caplog
):
    warehouse.replace("raw_crash", create_local_df(spark, [("a",)], "report_id string"))
    folder = put(
        tmp_path / "landing",
        {n: text for n, text in INITIAL_FILES.items() if "Crash" not in n},
    )
    ingest.ingest_releases(spark, folder, warehouse.location)
    assert warehouse.row_counts(RAW_TABLES) == {
        "raw_crash": 1,
        "raw_casualty": 2,
        "raw_units": 5,
    }
    assert "No usable Crash files" in caplog.text


def test_empty_file_supersedes_releases_in_its_year_range(spark, landing, warehouse):
    put(landing, {"2000-2099_DATA_SA_Crash.csv": ""})
    audit = ingest.ingest_releases(spark, landing, warehouse.location)
    assert audit.first() == ("raw_crash", 1, 0, 0, 0, 0)
    assert warehouse.row_counts(RAW_TABLES) == dict.fromkeys(RAW_TABLES, 0)


def test_missing_key_column_warns_or_raises_in_strict_mode(
    spark, tmp_path, warehouse, caplog
):
    folder = put(
        tmp_path / "landing", {"2020_DATA_SA_Units.csv": "REPORT_ID,Age\na,30\na,40\n"}
    )
    with pytest.raises(ValueError, match="lacks the key columns unit_no"):
        ingest.ingest_releases(spark, folder, warehouse.location, strict_keys=True)
    assert warehouse.tables() == []
    assert (
        ingest.ingest_releases(spark, folder, warehouse.location).first().rows_after
        == 1
    )
    assert "different rows may be merged" in caplog.text


def test_upsert_matches_full_load_and_rewrites_only_changed_partitions(
    spark, landing, warehouse
):
    ingest.ingest_releases(spark, landing, warehouse.location)
    unchanged_partition = warehouse.version("raw_crash").folders[
        "2018_DATA_SA_Crash.csv"
    ]
    source = LandingFolder(spark, put(landing, NEWER_FILES))
    assert_rows(
        incremental.apply_new_releases(source, warehouse),
        [
            ("raw_crash", 1, 1, 1, 2, 4),
            ("raw_casualty", 0, 0, 1, 1, 1),
            ("raw_units", 1, 0, 1, 3, 4),
        ],
    )
    assert unchanged_partition in warehouse.version("raw_crash").folders.values()
    reference = Warehouse.scratch(spark)
    ingest.load_releases(ReadingPlan.resolve(source), reference)
    assert_same_tables(warehouse, reference)

    versions = [warehouse.version(name) for name in RAW_TABLES]
    rerun_changes = incremental.apply_new_releases(source, warehouse)
    assert all(row.unchanged == row.rows_after for row in rerun_changes.collect())
    assert [warehouse.version(name) for name in RAW_TABLES] == versions


def test_incremental_load_reads_only_republished_file(
    spark, landing, warehouse, monkeypatch
):
    ingest.ingest_releases(spark, landing, warehouse.location)
    file_name = "2019-2020_DATA_SA_Units.csv"
    source = LandingFolder(
        spark, put(landing, {file_name: "REPORT_ID,Unit No.\na,1\na,2\na,3\n"})
    )
    read_paths = spy_on_reads(source, monkeypatch)
    changes = incremental.apply_new_releases(source, warehouse)
    assert changes.collect()[-1] == ("raw_units", 1, 1, 2, 1, 3)
    assert read_paths == {file_name}
    assert warehouse.read(ingest.MALFORMED_LINES).count() == 2


def test_mart_refresh_rewrites_only_changed_year_partitions(spark, landing, warehouse):
    def refresh(files):
        return incremental.refresh_severity_mart(
            LandingFolder(spark, put(landing, files)), warehouse
        )

    assert refresh({}) == [2018, 2019, 2020]
    unchanged_partition = warehouse.version(incremental.SEVERITY_MART).folders["2019"]
    assert refresh(NEWER_FILES | {"2017-2018_DATA_SA_Crash.csv": "Year\n"}) == [
        2018,
        2020,
        2021,
    ]
    version = warehouse.version(incremental.SEVERITY_MART)
    assert version.folders["2019"] == unchanged_partition
    mart = warehouse.scan(version).select(
        "crash_year", "csef_severity", "total_crashes"
    )
    assert_rows(mart, [(2019, "2: MI", 1), (2020, "3: SI", 1), (2021, "2: MI", 1)])
    assert refresh({}) == []
    assert warehouse.version(incremental.SEVERITY_MART) == version


def test_reader_preserves_line_order_across_splits_and_skips_only_first_line(
    spark, settings, tmp_path
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": 2_000,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    sizes = {"a é+%41[1].csv": 3_000, "b.csv": 2, "c.csv": 3, "d.csv": 0}
    lines = {name: ["head", *map(str, range(size))] for name, size in sizes.items()}
    source = LandingFolder(
        spark, put(tmp_path, {n: "\n".join(["head", *lines[n]]) for n in lines})
    )
    actual = (
        source.lines_of(list(lines))
        .orderBy("file_path", "line_id")
        .drop("line_id")
        .collect()
    )
    assert actual == [(name, line) for name in lines for line in lines[name]]


def test_units_merge_uses_skew_join_for_hot_report_id(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    unit_lines = "".join(f"holding,{number}\n" for number in range(20_000))
    files = {
        "2020_DATA_SA_Crash.csv": "REPORT_ID,Year\nholding,2020\n",
        "2020_DATA_SA_Units.csv": f"REPORT_ID,Unit No.\n{unit_lines}",
    }
    merged = merge_releases(LandingFolder(spark, put(tmp_path, files)), UNITS)
    assert len(merged.collect()) == 20_000
    assert "skew=true" in get_executed_plan(merged)


def test_reader_handles_mixed_line_endings_and_invalid_utf8(spark, tmp_path):
    source = LandingFolder(
        spark, put(tmp_path, {"a.csv": b"h\xff\r\na\rb\r\n\n\xffc\nlast"})
    )
    assert source.headers(["a.csv"]).first().header_line == "h\N{REPLACEMENT CHARACTER}"
    assert read_ordered_lines(source, "a.csv") == [
        "a\rb",
        "",
        "\N{REPLACEMENT CHARACTER}c",
        "last",
    ]


def test_complete_file_takes_precedence_over_part_files(spark, in_pieces):
    assert read_ordered_lines(LandingFolder(spark, in_pieces), LARGE) == LARGE_LINES
    put(in_pieces, {LARGE: "head\n3"})
    assert read_ordered_lines(LandingFolder(spark, in_pieces), LARGE) == ["3"]


def test_orphaned_part_file_is_ignored(spark, landing, warehouse):
    orphaned_part = "2018-2030_DATA_SA_Crash.csv.part-000003"
    ingest.ingest_releases(
        spark, put(landing, {orphaned_part: "x,2020\n"}), warehouse.location
    )
    assert warehouse.read("raw_crash").count() == 4
    ignored = warehouse.read(ingest.FILE_CATALOG).where("status = 'ignored'")
    assert_rows(ignored.select("file_path"), [(orphaned_part,)])


def test_modified_part_file_is_detected_and_missing_part_fails_load(
    spark, in_pieces, warehouse
):
    ingest.ingest_releases(spark, in_pieces, warehouse.location)
    part_files = json.loads((in_pieces / ".pieces/manifest.json").read_text())[LARGE]
    with open(in_pieces / part_files[-1], "a") as last_part:
        last_part.write("added,2020\n")
    changes = incremental.apply_new_releases(LandingFolder(spark, in_pieces), warehouse)
    assert changes.first() == ("raw_crash", 1, 0, 0, 100, 101)

    (in_pieces / part_files[1]).unlink()
    with pytest.raises(FileNotFoundError, match="is missing"):
        ingest.ingest_releases(spark, in_pieces, warehouse.location)
    assert warehouse.read("raw_crash").count() == 101


def test_loads_file_with_colon_in_name(spark, tmp_path, warehouse):
    file_name = "2020_rev10:30[a]_DATA_SA_Crash.csv"
    landing_dir = put(tmp_path / "landed", {file_name: "REPORT_ID,Year\na,2020\n"})
    for folder in (
        landing_dir,
        restored(spark, tmp_path / "restored", file_name, ["a,2020"]),
    ):
        assert (
            ingest.ingest_releases(spark, folder, warehouse.location).first().rows_after
            == 1
        )


def test_deduplicates_on_all_columns_when_key_columns_are_missing(
    spark, tmp_path, warehouse
):
    files = {
        "2020_DATA_SA_Units.csv": "Age,Sex\n30,F\n30,M\n30,F\n030,F\n",
        "2021_DATA_SA_Units.csv": "Sex,Note,Age\nF,,30\nF,extra,30\n",
        "2020_DATA_SA_Casualty.csv": "Age\n1\n2\n2\n",
    }
    folder = put(tmp_path / "landing", files)
    for whole_rows, expected_casualties in ((True, 2), (False, 1)):
        audit = ingest.ingest_releases(
            spark, folder, warehouse.location, whole_rows=whole_rows
        )
        assert [row.rows_after for row in audit.collect()] == [expected_casualties, 4]
    folder_with_keys = put(
        folder, {"2022_DATA_SA_Units.csv": "REPORT_ID,Unit No.\na,1\n"}
    )
    changes = incremental.apply_new_releases(
        LandingFolder(spark, folder_with_keys), warehouse
    )
    assert changes.collect()[-1].rows_after == 2


def test_multiline_quoted_fields_are_preserved_across_splits(
    spark, settings, tmp_path, warehouse
):
    settings(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.openCostInBytes": 0}
    )
    rng = random.Random(0)
    tokens = ["\n", "\r\n", '"', ",", "x", "a,2020\n"]
    notes = ["".join(rng.choices(tokens, k=rng.randint(1, 12))) for _ in range(200)]
    rows = list(enumerate([*notes, "no quotes for several splits\n" * 80, "last"]))
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [("REPORT_ID", "No\ntes", "Year"), *((*row, 2020) for row in rows)]
    )
    buffer.write('inch,5" pipe,2020\nopen,"never closed,2020\nafter,fine,2020')
    folder = put(tmp_path / "landing", {LARGE: buffer.getvalue()})
    ingest.ingest_releases(spark, folder, warehouse.location, multiline=True)
    expected = [
        *((str(n), note) for n, note in rows),
        ("inch", '5" pipe'),
        ("after", "fine"),
    ]
    assert_rows(warehouse.read("raw_crash").select("report_id", "notes"), expected)
    assert_rows(
        warehouse.read(ingest.MALFORMED_LINES), [(LARGE, 'open,"never closed,2020')]
    )


def test_multiline_records_are_reassembled_once_with_single_shuffle(
    spark, tmp_path, monkeypatch
):
    # Synthetic data: a duplicate ID, a null ID, an empty line and an unclosed quote.
    csv_text = 'REPORT_ID,Notes\na,"x\ny"\na,"x\ny"\n,"no\r\nid"\n\nb,\nc,"open\n'
    source = LandingFolder(spark, put(tmp_path, {LARGE: csv_text}), multiline=True)
    plan = ReadingPlan.resolve(source)
    records = source.lines_of([LARGE])
    assert get_executed_plan(records).count("Exchange hashpartitioning") == 1

    monkeypatch.setattr(source, "lines_of", lambda paths: records)
    assert count_spark_jobs(spark, lambda: plan.cells(CRASH, ["notes"])) == 0
    parsed = plan.cells(CRASH, ["report_id", "notes"]).orderBy("line_id")
    assert parsed.select("status", "cells").collect() == [
        ("ok", ["a", "x\ny"]),
        ("ok", ["a", "x\ny"]),
        ("ok", [None, "no\r\nid"]),
        ("empty", [None, None]),
        ("ok", ["b", None]),
        ("malformed", [None, None]),
    ]


def test_incremental_load_matches_full_load_with_superseded_files_and_restored_rows(
    spark, tmp_path, warehouse, monkeypatch
):
    def make_release(years, crashes, age):
        lines = "".join(f"{line},2: MI\n" for line in crashes.split())
        return {
            f"{years}_DATA_SA_Crash.csv": f"REPORT_ID,Year,CSEF Severity\n{lines}",
            f"{years}_DATA_SA_Units.csv": f"REPORT_ID,Unit No.,Age\na,1,{age}\nlate,1,{age}",
            f"{years}_DATA_SA_Casualty.csv": f"REPORT_ID,Casualty Number\nb,{age}",
        }

    initial = make_release("2015-2018", "a,2016 a,2018 b,2015", 1) | make_release(
        "2019", "a,2019 b,2019", 2
    )
    folder = put(tmp_path / "landing", initial)
    ingest.ingest_releases(spark, folder, warehouse.location)
    incremental.refresh_severity_mart(LandingFolder(spark, folder), warehouse)
    for files in (
        make_release("2014", "late,2014", 3),
        make_release("2014-2018", "c,2017", 4),
    ):
        source = LandingFolder(spark, put(folder, files))
        read_paths = spy_on_reads(source, monkeypatch)
        incremental.apply_new_releases(source, warehouse)
        incremental.refresh_severity_mart(source, warehouse)
        assert read_paths == files.keys()
        reference = Warehouse.scratch(spark)
        ingest.ingest_releases(spark, folder, reference.location)
        assert_same_tables(warehouse, reference)
        counts_by_year = (
            reference.read("raw_crash").selectExpr("int(year)").groupBy("year").count()
        )
        mart = warehouse.read(incremental.SEVERITY_MART).select(
            "crash_year", "total_crashes"
        )
        assert_rows(mart, counts_by_year.collect())


def test_restore_landing_folder_round_trip(spark, awkward_data, tmp_path):
    restore_landing_folder(read_releases(spark, awkward_data), tmp_path)
    paths = [row["file_path"] for row in read_rows(awkward_data, "release_files")]
    source = LandingFolder(spark, tmp_path)
    assert_rows(source.files, [(path,) for path in paths if "/" not in path])

    dated_paths = [path for path in paths if path.startswith("20")]
    archive = read_releases(spark, awkward_data)
    actual, expected = (
        reader.lines_of(dated_paths)
        .orderBy("file_path", "line_id")
        .drop("line_id")
        .collect()
        for reader in (source, archive)
    )
    assert actual == expected
    with pytest.raises(FileExistsError):
        restore_landing_folder(archive, tmp_path)
