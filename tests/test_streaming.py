"""Tests for streaming job output after each synthetic batch, across restarts and failures."""

import itertools
from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from kerbstone.quality.screening import REASON_COLUMN
from kerbstone.session import changed_settings, create_local_df
from kerbstone.sources.tables import SCHEMAS, read_table
from kerbstone.sources.warehouse import Warehouse
from kerbstone.streaming import ingestion, marts, monitors, runner
from kerbstone.streaming.runner import run_available_now, read_inbox
from tests.samples import EARLY, make_zip_archive, casualty, crash, unit
from tests.support import assert_rows, read_all_files, write_table, write_tables


@pytest.fixture
def deliver(spark, tmp_path, warehouse):
    """Return a function that writes rows to the source folders and runs a job to consume them."""
    file_ids = itertools.count()

    def run(job, **tables):
        for name, rows in tables.items():
            write_table(tmp_path / name / f"{next(file_ids)}.parquet", name, rows)
        streams = [
            read_inbox(spark, str(tmp_path / name), SCHEMAS[name]) for name in tables
        ]
        run_available_now(job(*streams, warehouse=warehouse))

    return run


@pytest.fixture
def deliver_and_fail(deliver, monkeypatch):
    """Like `deliver`, but inject a failure right after the job publishes the given table."""
    original_publish = Warehouse.publish

    def run(target_table, job, **tables):
        def publish_then_fail(self, name, version):
            original_publish(self, name, version)
            if name == target_table:
                raise ConnectionError("lost")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost"
        ):
            patch.setattr(Warehouse, "publish", publish_then_fail)
            deliver(job, **tables)

    return run


def test_replayed_batch_is_not_double_counted(deliver, deliver_and_fail, warehouse):
    deliver(marts.severity_trends, raw_crash=[crash("a")])
    deliver_and_fail(
        marts.SEVERITY_TRENDS, marts.severity_trends, raw_crash=[crash("a")]
    )
    deliver(marts.severity_trends, raw_crash=[crash("b"), crash("late", year="1999")])
    mart_df = warehouse.read(marts.SEVERITY_TRENDS)
    assert_rows(mart_df.select("crash_year", "total_crashes"), [(2020, 3), (1999, 1)])


def test_late_arriving_crash_joins_to_earlier_casualties(
    deliver, deliver_and_fail, warehouse
):
    def read_totals():
        return warehouse.read(marts.CASUALTY_DEMOGRAPHICS).select(
            "crash_year", "total_casualties"
        )

    job = marts.casualty_demographics
    deliver(
        job,
        raw_casualty=[casualty("a"), casualty("a")],
        raw_crash=[crash("b", year="2021")],
    )
    assert_rows(read_totals(), [(None, 2)])
    deliver(job, raw_casualty=[casualty("b")], raw_crash=[crash("a")])
    assert_rows(read_totals(), [(2020, 2), (2021, 1)])
    deliver_and_fail(
        marts.CASUALTY_DEMOGRAPHICS,
        job,
        raw_casualty=[casualty("a")],
        raw_crash=[crash("a")],
    )
    assert_rows(read_totals(), [(2020, 6), (2021, 1)])
    deliver(job, raw_casualty=[], raw_crash=[])
    assert_rows(read_totals(), [(2020, 6), (2021, 1)])


def run_thirty_batches(spark, folder, job, make_batch):
    for batch_id in range(30):
        for name, rows in make_batch(batch_id).items():
            write_table(folder / name / f"{batch_id:02}.parquet", name, rows)
    reader = spark.readStream.option("maxFilesPerTrigger", 1)
    streams = [
        reader.schema(SCHEMAS[name]).parquet(str(folder / name))
        for name in make_batch(0)
    ]
    with changed_settings(spark, {"spark.sql.shuffle.partitions": 1}):
        query = job(*streams).trigger(availableNow=True).start()
    query.awaitTermination()
    return query.recentProgress


def test_casualty_batch_does_not_rescan_history(spark, warehouse, tmp_path):
    def make_batch(n):
        return {
            "raw_casualty": [casualty(str(n))] * 5,
            "raw_crash": [crash(str(n - 3))],
        }

    job = partial(marts.casualty_demographics, warehouse=warehouse)
    progress = run_thirty_batches(spark, tmp_path, job, make_batch)
    assert len(progress) == 30 and len({batch.numInputRows for batch in progress}) == 1
    assert (
        max(
            state.numRowsUpdated for batch in progress for state in batch.stateOperators
        )
        <= 3
    )
    assert warehouse.tables() == [marts.CASUALTY_DEMOGRAPHICS]
    mart_df = warehouse.read(marts.CASUALTY_DEMOGRAPHICS)
    assert_rows(
        mart_df.select("crash_year", "total_casualties"), [(2020, 135), (None, 15)]
    )


def test_redelivered_rows_do_not_grow_window_state(spark, warehouse, tmp_path):
    def make_batch(n):
        return {
            "raw_crash": [
                crash("a", crash_date_time="2020-01-27 00:00:00"),
                crash(str(n)),
            ]
        }

    job = partial(monitors.council_windows, warehouse=warehouse)
    progress = run_thirty_batches(spark, tmp_path, job, make_batch)
    assert [batch.stateOperators[0].numRowsTotal for batch in progress] == [4] * 30
    assert_rows(warehouse.read(monitors.COUNCIL_WINDOWS).select("crashes"), [(1,)] * 4)


def test_redelivered_report_is_counted_once_when_severity_increases(deliver, warehouse):
    def make_report(report_id, timestamp, severity="2: MI"):
        return crash(report_id, crash_date_time=timestamp, csef_severity=severity)

    sunday = "2020-01-26 23:59:59"
    monday = "27/01/2020 00:00:00"
    deliver(monitors.council_windows, raw_crash=[make_report("a", monday)])
    deliver(
        monitors.council_windows,
        raw_crash=[make_report("a", sunday, "4: Fatal"), make_report("b", "?")],
    )
    shared_windows = [(date(2020, 1, day), 1, 1) for day in (6, 13, 20)]
    expected = [(date(2019, 12, 30), 1, 1), *shared_windows, (date(2020, 1, 27), 1, 0)]
    assert_rows(warehouse.read(monitors.COUNCIL_WINDOWS).drop("lga_name"), expected)


def test_window_batch_that_fails_before_publish_is_counted_on_replay(
    deliver, warehouse, monkeypatch
):
    def fail_publish(*_):
        raise ConnectionError("lost")

    rows = [crash("a", crash_date_time="2020-01-27 00:00:00")]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(Warehouse, "publish", fail_publish)
        deliver(monitors.council_windows, raw_crash=rows)
    deliver(monitors.council_windows, raw_crash=rows)
    assert_rows(warehouse.read(monitors.COUNCIL_WINDOWS).select("crashes"), [(1,)] * 4)


def test_large_replay_uses_rocksdb_state_store(spark, warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "_MAX_ROWS_ON_HEAP", 1)
    rows = [crash("a-R1"), crash("a-R1") | {"report_id": "a-R2"}]
    crash_df = read_table(
        spark, write_tables(tmp_path / "data", {"raw_crash": rows}), "raw_crash"
    )
    runner.replay(
        partial(monitors.release_conflicts, warehouse=warehouse), crash_df, deliveries=2
    )
    assert warehouse.read(monitors.RELEASE_CONFLICTS).first().release_tags == "R1,R2"
    assert warehouse.version(monitors.RELEASE_CONFLICTS).batch_id == 1
    assert (
        "RocksDB" in next(tmp_path.glob("warehouse/_streams/*/offsets/0")).read_text()
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_conflict_alert_is_raised_on_second_release_tag_then_updated(
    deliver, warehouse
):
    for ids, expected_alerts in (
        (["a-R2", "b-R2", None], []),
        (["a-R1"], [("R1,R2", 2)]),
        (["a-R1", "a-"], [(",R1,R2", 3)]),
    ):
        deliver(
            monitors.release_conflicts, raw_crash=[crash(i, suburb=None) for i in ids]
        )
        conflicts_df = warehouse.read(monitors.RELEASE_CONFLICTS)
        assert_rows(
            conflicts_df.select("release_tags", "release_count"), expected_alerts
        )


def test_out_of_order_download_does_not_overwrite_newer_file(
    deliver, warehouse, tmp_path
):
    def make_downloads(*rows):
        return [
            dict(zip(("download_id", "url", "payload"), row, strict=True))
            for row in rows
        ]

    job = partial(ingestion.land_downloads, landing=tmp_path / "landing")
    deliver(
        job,
        portal_downloads=make_downloads(
            (9, "x/a.csv", b"newest"), (1, "x/b.csv", b"oldest")
        ),
    )
    archive = make_zip_archive(("a.csv", b"middle"), ("b.csv", b"middle"))
    deliver(
        job,
        portal_downloads=make_downloads(
            (5, "x.zip", archive), (6, "cut.zip", archive[:20])
        ),
    )
    assert read_all_files(tmp_path / "landing") == {
        "a.csv": b"newest",
        "b.csv": b"middle",
    }
    landed_df = warehouse.read(ingestion.LANDED_FILES).drop("size_bytes", "sha256")
    assert_rows(landed_df, [("a.csv", 9, 2), ("b.csv", 5, 2)])
    assert_rows(warehouse.read(ingestion.LANDING_PROBLEMS), [(6, None, "corrupt")])


def test_dedup_keeps_lowest_line_id_across_batches(
    spark, deliver, deliver_and_fail, warehouse
):
    name = "2020_DATA_SA_Crash.csv"
    files_df = create_local_df(
        spark, [(name, EARLY, "REPORT_ID,Year,Suburb")], SCHEMAS["release_files"]
    )

    def make_lines(texts):
        return [
            {"line_id": n, "file_path": name, "line_text": text}
            for n, text in texts.items()
        ]

    job = partial(ingestion.merge_crashes, files=files_df)
    first_batch = make_lines({5: "a,2020,later", 1: ",2020,stays", 3: '"broken'})
    deliver_and_fail(ingestion.MALFORMED_LINES, job, release_lines=first_batch)
    deliver(
        job,
        release_lines=make_lines(
            {2: "a,2020,earlier", 7: "NA,2020,loses", 0: "a,2019,unowned"}
        ),
    )
    merged_df = warehouse.read(ingestion.MERGED_CRASHES)
    assert_rows(
        merged_df.select("report_id", "suburb"), [("a", "earlier"), (None, "stays")]
    )
    assert_rows(
        warehouse.read(ingestion.MALFORMED_LINES).select("line_text"), [('"broken',)]
    )


def test_unmatched_units_stay_buffered_across_failure(
    spark, deliver, deliver_and_fail, warehouse
):
    names = {"crashes": "2020_DATA_SA_Crash.csv", "units": "2020_DATA_SA_Units.csv"}
    headers = zip(
        names.values(), [EARLY] * 2, ["REPORT_ID,Year", "REPORT_ID,Unit No.,Age"]
    )
    files_df = create_local_df(spark, headers, SCHEMAS["release_files"])

    def make_lines(**lines_by_file):
        return [
            {"line_id": line_id, "file_path": names[file], "line_text": text}
            for file, texts in lines_by_file.items()
            for line_id, text in texts.items()
        ]

    def read_merged_units():
        return warehouse.read(ingestion.MERGED_UNITS).select("report_id", "age")

    job = partial(ingestion.merge_units, files=files_df)
    units = {
        5: "a,1,waits",
        6: "b,1,later",
        7: ",1,no id",
        8: "c,1,never",
        9: '"broken',
    }
    deliver(
        job, release_lines=make_lines(units=units, crashes={20: "b,2020", 21: "c,2019"})
    )
    assert_rows(read_merged_units(), [("b", "later")])
    second_batch = make_lines(
        units={1: "b,01,earlier", 10: "a,1.0,loses"}, crashes={22: "a,2020"}
    )
    deliver_and_fail(ingestion.WAITING_UNITS, job, release_lines=second_batch)
    deliver(job, release_lines=make_lines(crashes={23: "NA,2020"}))
    assert_rows(
        read_merged_units(), [("a", "waits"), ("b", "earlier"), (None, "no id")]
    )
    assert warehouse.read(ingestion.MALFORMED_UNIT_LINES).count() == 1


def merge_units_in_one_batch(spark, folder, warehouse, **releases):
    """Run the unit merge on each table type's header and lines; return the input row count."""
    contents = {
        f"2020_DATA_SA_{table_type}.csv": texts
        for table_type, texts in releases.items()
    }
    headers = [(name, EARLY, texts[0]) for name, texts in contents.items()]
    lines = [(name, text) for name, texts in contents.items() for text in texts[1:]]
    rows = [
        {"line_id": n, "file_path": name, "line_text": text}
        for n, (name, text) in enumerate(lines)
    ]
    write_table(folder / "inbox/0.parquet", "release_lines", rows)
    stream = read_inbox(spark, str(folder / "inbox"), SCHEMAS["release_lines"])
    files_df = create_local_df(spark, headers, SCHEMAS["release_files"])
    query = (
        ingestion.merge_units(stream, files_df, warehouse)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sum(batch.numInputRows for batch in query.recentProgress)


def test_unit_merge_scans_batch_once_for_lines_and_once_for_state(
    spark, tmp_path, warehouse
):
    # Synthetic data covering duplicate and missing IDs, plus empty, null and malformed lines.
    crashes = [
        "2020,a",
        "2020,a",
        "2020,",
        "2019,b",
        "2020,c,too wide",
        '"cut',
        "",
        None,
    ]
    units = [
        "a,1,first",
        "a,01,repeat",
        "a",
        ",1,no id",
        "b,1,",
        "c,1,",
        ",,",
        '"broken',
        None,
    ]
    num_input_rows = merge_units_in_one_batch(
        spark,
        tmp_path,
        warehouse,
        Crash=["Year,REPORT_ID", *crashes],
        Units=["REPORT_ID,Unit No.,Age", *units],
    )
    merged_df = warehouse.read(ingestion.MERGED_UNITS).select(
        "report_id", "unit_no", "age"
    )
    assert_rows(
        merged_df, [("a", "1", "first"), ("a", None, None), (None, "1", "no id")]
    )
    assert_rows(warehouse.read(ingestion.WAITING_UNITS).select("report_id"), zip("bc"))
    malformed_df = warehouse.read(ingestion.MALFORMED_UNIT_LINES)
    assert_rows(malformed_df.select("line_text"), zip(['"broken', None]))
    assert num_input_rows == 2 * len(crashes + units)


def test_streamed_units_without_keys_or_crashes_are_scanned_once(
    spark, tmp_path, warehouse
):
    units = ["30,x", "30,x", "30,y"]
    num_input_rows = merge_units_in_one_batch(
        spark, tmp_path, warehouse, Units=["Age,Note", *units]
    )
    assert_rows(warehouse.read(ingestion.MERGED_UNITS).select("line_id"), [(0,), (2,)])
    assert num_input_rows == len(units)


def test_units_are_staged_or_quarantined_exactly_once_after_failure_between_writes(
    spark, deliver, deliver_and_fail, warehouse, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data", {"raw_crash": [crash("a"), crash("a", year="2021")]}
    )
    job = partial(
        ingestion.stage_units, raw_crash=read_table(spark, data_dir, "raw_crash")
    )
    first_batch = [unit("a", "01"), unit("a", "XX"), unit(None, "XX")]
    deliver_and_fail(ingestion.UNIT_QUARANTINE, job, raw_units=first_batch)
    deliver(job, raw_units=[unit("a", "01"), unit("b", "1.0")])
    accepted_df = warehouse.read(ingestion.STAGED_UNITS).select(
        "unit_number", "crash_year"
    )
    assert_rows(accepted_df, [(1, 2021), (1, 2021)])
    rejected_df = warehouse.read(ingestion.UNIT_QUARANTINE).select(
        "unit_no", REASON_COLUMN
    )
    assert_rows(
        rejected_df, [("XX", "bad_unit_number"), ("XX", "null_id"), ("1.0", "orphan")]
    )
