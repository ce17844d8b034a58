"""End-to-end CLI tests, from synthetic release files to reports."""

import csv

import pytest

from kerbstone.cli import main
from tests.samples import make_clean_tables, crash
from tests.support import get_data_dir, write_table

pytestmark = pytest.mark.usefixtures("spark")


def publish(landing, years, tables):
    landing.mkdir(exist_ok=True)
    for name, rows in tables.items():
        file_name = f"{years}_DATA_SA_{name.removeprefix('raw_').title()}.csv"
        with open(landing / file_name, "w", newline="") as file:
            writer = csv.DictWriter(file, list(rows[0]))
            writer.writeheader()
            writer.writerows(rows)


def test_refresh_publishes_reports_only_when_checks_pass(tmp_path, warehouse, capsys):
    landing = tmp_path / "landing"
    publish(landing, "2019-2020", make_clean_tables())
    assert main(["refresh", str(landing), warehouse.location]) == 0
    assert capsys.readouterr().out.count("built") == 17
    assert main(["export", warehouse.location, str(tmp_path / "export")]) == 0
    assert len(list((tmp_path / "export").iterdir())) == 5

    publish(
        landing, "2021", {"raw_crash": [crash("e-R2", year="2021", daynight="Dusk")]}
    )
    assert main(["refresh", str(landing), warehouse.location]) == 1
    assert capsys.readouterr().out.count("skipped") == 11
    query = "SELECT count(*) || ' of ' || (SELECT total_crashes FROM kpi_summary) FROM stg_crash"
    main(["sql", warehouse.location, query])
    assert "5 of 4" in capsys.readouterr().out


def test_pipeline_stages_run_individually(tmp_path, warehouse):
    publish(tmp_path / "landing", "2019-2020", make_clean_tables())
    for command in (["ingest"], ["update", "--severity-mart"]):
        assert main([*command, str(tmp_path / "landing"), warehouse.location]) == 0
    assert warehouse.read("mart_crash_severity_trends").count() == 2
    with pytest.raises(ValueError, match="raw_crash lacks the columns stats_area"):
        main(["build", warehouse.location])
    assert (
        main(
            ["build", warehouse.location, "--fill-missing", "--bad-data", "quarantine"]
        )
        == 0
    )
    assert main(["dashboard", warehouse.location, "--years", "2019", "2019"]) == 0
    assert warehouse.read("top_vehicle_types").first().total_units_involved == 2


def test_stream_processes_available_data_and_exits(tmp_path, warehouse):
    write_table(tmp_path / "inbox/raw_crash/1.parquet", "raw_crash", [crash("a")])
    assert (
        main(["stream", str(tmp_path / "inbox"), warehouse.location, "severity-trends"])
        == 0
    )
    assert warehouse.read("live_severity_trends").first().total_crashes == 1


def test_query_writes_result_to_parquet(spark, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(
            ["--output", output_path, "query", get_data_dir("sf0.001"), "top_locations"]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 20
