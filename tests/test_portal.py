"""Tests for extracting catalogue links and writing downloads to the landing folder."""

import hashlib
import os
from collections import Counter

import pytest
from py4j.protocol import Py4JJavaError

from kerbstone.plans import fetch
from kerbstone.plans import queries as plans
from kerbstone.sources import archives, queries
from kerbstone.sources.landing import LandingFolder
from kerbstone.sources.tables import read_table
from kerbstone.streaming.queries import stream_land_downloads
from tests import by_hand
from tests.samples import make_zip_archive, portal
from tests.support import (
    assert_rows,
    get_data_dir,
    read_all_files,
    read_rows,
    run_sql,
    write_tables,
)

# Synthetic HTML; @ is a placeholder for the CSS class of download links.
EDGE_CASE_PAGE = """
<A\nHREF='/1.csv' CLASS="x\t@">  <a class=@ href=/d/2.zip>  <a class="@">  <a class="@" href="">
<a class="@" href="a.CSV"> <a class="@" href="a.csv?x=1"> <a class="@" href="a.csv ">
<a data-href="no.csv" title='href="no.csv" >' class = "@" href = "3.csv" href="no.csv"/>
<a class="@" href="/get?a=1&amp;b=&#233;&#x2F;&eacute;&amp;amp;4.csv">
<!-- <a class="@" href="no.csv"> --> <script>'<a class="@" href="no.csv">'</script>
<abbr class="@" href="no.csv"> <a class="@-old" href="no.csv"> <a data-class="@" href="no.csv">
<p title='<a class="@" href="no.csv"> <!--'> 1 < 2 <a href="it's 5.csv"class="@">
""".replace("@", "resource-url-analytics")

VALID_ARCHIVE = make_zip_archive(
    ("t/", b""),
    ("../up.csv", b"1"),
    ("/t/./é.csv", b""),
    ("up.csv", b"22"),
    ("..", b"x"),
)
# Synthetic downloads, several of them intentionally corrupted.
EDGE_CASE_DOWNLOADS = [
    ("a/sound.zip", VALID_ARCHIVE),
    ("a/empty.zip", make_zip_archive()),
    ("a/cut.zip", VALID_ARCHIVE[:-30]),
    (
        "a/flipped.zip",
        make_zip_archive(("ok.csv", b"fine"), ("bad.csv", b"abcd")).replace(
            b"abcd", b"abce"
        ),
    ),
    ("a/page.zip", b"<html>Not found</html>"),
    (
        "a/nested.zip",
        make_zip_archive(
            ("inner.zip", VALID_ARCHIVE), ("twice.csv", b"from the archive")
        ),
    ),
    ("a/twice.csv", b"old"),
    ("b/twice.csv", b"new\r\n\xff"),
    ("b/twice.csv", None),
    ("a/never.csv", None),
    ("a/upper.ZIP", VALID_ARCHIVE),
]


@pytest.fixture(params=["sample", "tricky"])
def data_dir(request, spark, tmp_path):
    if request.param == "sample":
        return get_data_dir("sf0.01")
    tables = portal(*EDGE_CASE_DOWNLOADS) | {"release_files": [{"file_path": "1.csv"}]}
    tables["portal_pages"] += [{"page_id": n, "html": EDGE_CASE_PAGE} for n in (3, 2)]
    tables["portal_pages"].append({"page_id": 4})
    return write_tables(tmp_path / "data", tables)


def get_landed_file_names(data_dir):
    return {row["file_path"] for row in read_rows(data_dir, "release_files")}


def get_expected_downloads(data_dir):
    tables = (read_rows(data_dir, f"portal_{name}") for name in ("pages", "downloads"))
    return by_hand.select_latest_downloads(*tables, get_landed_file_names(data_dir))


def run_land_resources(spark, data_dir, landed_df, folder, warehouse):
    tables = (
        read_table(spark, data_dir, f"portal_{name}") for name in ("pages", "downloads")
    )
    return fetch.land_resources(*tables, landed_df, folder, warehouse)


def get_size_and_checksum(content):
    return len(content), hashlib.sha256(content).hexdigest()


def test_extracted_links_match_html_parser(spark, data_dir):
    links = by_hand.extract_links(read_rows(data_dir, "portal_pages"))
    assert_rows(queries.resource_links(spark, data_dir), links)

    first_links = {
        name: link
        for *link, name in reversed(links)
        if name not in get_landed_file_names(data_dir)
    }
    link_counts = Counter(name for *_, name in links)
    expected = [(name, *link, link_counts[name]) for name, link in first_links.items()]
    assert_rows(queries.new_resources(spark, data_dir), expected)


def test_query_parameter_is_not_decoded_as_html_entity(spark, tmp_path):
    data_dir = write_tables(tmp_path, portal(("get?a&copy=1&notes/x.csv", None)))
    assert (
        queries.resource_links(spark, data_dir).first().url
        == "get?a&copy=1&notes/x.csv"
    )


def test_large_page_is_fully_parsed_in_linear_time(spark, tmp_path):
    (page,) = portal(("last.csv", None))["portal_pages"]
    page["html"] = "<p " + "a='b' " * 200_000 + ">" + page["html"] + "<a " * 200_000
    data_dir = write_tables(tmp_path, {"portal_pages": [page]})
    assert_rows(
        queries.resource_links(spark, data_dir), [(1, 1, "last.csv", "last.csv")]
    )


def test_archives_are_extracted_or_flagged_as_corrupt(spark, data_dir):
    expected = []
    for download in read_rows(data_dir, "portal_downloads"):
        download_id, files = download["download_id"], by_hand.unpack_download(download)
        if files is None:
            expected.append((download_id, None, None, None, True))
        elif download["url"].endswith(".zip"):
            expected += [
                (download_id, path, *get_size_and_checksum(files[path]), False)
                for path in files
            ]
    assert_rows(queries.expand_archives(spark, data_dir), expected)


def test_landing_writes_latest_content_and_reports_resource_status(
    spark, data_dir, tmp_path, warehouse
):
    latest_downloads = get_expected_downloads(data_dir)
    expected = []
    for name, download in latest_downloads.items():
        files = download and by_hand.unpack_download(download)
        status = "unpacked" if name.endswith(".zip") else "saved"
        status = (
            "failed" if download is None else "corrupt" if files is None else status
        )
        sizes = [len(content) for content in (files or {}).values()]
        expected.append(
            (name, download and download["download_id"], status, len(sizes), sum(sizes))
        )

    landed_df = read_table(spark, data_dir, "release_files")
    assert_rows(
        run_land_resources(
            spark, data_dir, landed_df, tmp_path / "outer/inner", warehouse
        ),
        expected,
    )
    files = by_hand.get_latest_files(latest_downloads.values())
    assert read_all_files(tmp_path / "outer") == {
        f"inner/{path}": files[path] for path in files
    }


def test_rerun_restores_missing_files_without_overwriting_newer_ones(
    spark, tmp_path, warehouse
):
    data_dir = write_tables(tmp_path / "data", portal(*EDGE_CASE_DOWNLOADS))
    folder = tmp_path / "landing"
    run_land_resources(
        spark, data_dir, LandingFolder(spark, folder).files, folder, warehouse
    )
    expected_files = read_all_files(folder)
    (folder / "up.csv").unlink()
    report_df = run_land_resources(
        spark, data_dir, LandingFolder(spark, folder).files, folder, warehouse
    )
    assert read_all_files(folder) == expected_files
    assert report_df.where("file_name = 'twice.csv'").isEmpty()


def test_worker_crash_leaves_no_partial_files(spark, tmp_path, warehouse, monkeypatch):
    def exit_mid_write(opener):
        yield b"half of a file"
        os._exit(1)

    data_dir = write_tables(
        tmp_path / "data", portal(("a.zip", make_zip_archive(("a.csv", b"whole"))))
    )
    folder = tmp_path / "landing"
    with monkeypatch.context() as patch, pytest.raises(Py4JJavaError, match="crashed"):
        patch.setattr(archives, "_chunks", exit_mid_write)
        run_land_resources(
            spark, data_dir, LandingFolder(spark, folder).files, folder, warehouse
        )
    assert read_all_files(folder) == {}
    run_land_resources(
        spark, data_dir, LandingFolder(spark, folder).files, folder, warehouse
    )
    assert read_all_files(folder) == {"a.csv": b"whole"}


def test_invalid_file_name_does_not_block_other_files(spark, tmp_path, warehouse):
    archive = make_zip_archive(("x" * 300, b"1"), ("fine.csv", b"2"))
    data_dir = write_tables(tmp_path / "data", portal(("a.zip", archive)))
    folder = tmp_path / "landing"
    run_land_resources(
        spark, data_dir, LandingFolder(spark, folder).files, folder, warehouse
    )
    assert read_all_files(folder) == {"fine.csv": b"2"}
    assert warehouse.read(fetch.UNSAVED_FILES).first().file_path == "x" * 300


def test_streamed_downloads_keep_latest_version_of_each_file(spark, data_dir):
    expected = {}
    for download in sorted(
        read_rows(data_dir, "portal_downloads"), key=lambda d: d["download_id"]
    ):
        for path, content in (by_hand.unpack_download(download) or {}).items():
            delivery_count = expected.get(path, [0])[-1] + 1
            expected[path] = (
                path,
                download["download_id"],
                *get_size_and_checksum(content),
                delivery_count,
            )
    assert_rows(stream_land_downloads(spark, data_dir), expected.values())


def test_year_ownership_is_resolved_across_new_and_landed_files(spark, tmp_path):
    data_dir = get_data_dir("sf0.01")
    new_files = by_hand.get_latest_files(get_expected_downloads(data_dir).values())
    tables = {
        name: [
            row
            for row in read_rows(data_dir, name)
            if row["file_path"] not in new_files
        ]
        for name in ("release_files", "release_lines")
    }
    for path, content in new_files.items():
        header, *lines = (
            content.decode(errors="replace").replace("\r\n", "\n").split("\n")
        )
        tables["release_files"].append({"file_path": path, "header_line": header})
        tables["release_lines"] += [
            {"file_path": path, "line_id": n, "line_text": line}
            for n, line in enumerate(lines)
        ]
    expected = run_sql(
        write_tables(tmp_path, tables),
        """SELECT plan.table_type, file_path, span, count(*) FILTER (fate = 'loaded')
        FROM {{release_plan}} AS plan LEFT JOIN {{line_fates}} USING (file_path) GROUP BY ALL""",
    )
    assert any(path in new_files for _, path, _, _ in expected)
    assert_rows(plans.ingest_from_portal(spark, data_dir), expected)
