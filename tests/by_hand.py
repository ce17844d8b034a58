"""Naive Python reference implementations of the steps that cannot be expressed in SQL."""

import io
import zipfile
from html.parser import HTMLParser


def parse_csv_line(line: str) -> list[str] | None:
    """Parse a CSV line into fields, one character at a time. Return None for invalid quoting."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += char.strip('"')
        elif char == ",":
            state = "start"
            fields.append("")
        elif char == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif state == "closed":
            return None
        else:
            state = "bare"
            fields[-1] += char
    return None if state == "quoted" else fields


class _ResourceLinkParser(HTMLParser):
    def __init__(self, page: str):
        super().__init__()
        self.urls = []
        self.feed(page)

    def handle_starttag(self, tag, attrs):
        attributes = dict(reversed(attrs))
        if (
            tag == "a"
            and "resource-url-analytics" in (attributes.get("class") or "").split()
        ):
            self.urls.append(attributes.get("href") or "")


def extract_links(pages: list[dict]) -> list[tuple]:
    """Return (page_id, pos, url, file_name) for each link to a data file."""
    return sorted(
        (page["page_id"], pos, url, url.split("/")[-1])
        for page in pages
        for pos, url in enumerate(_ResourceLinkParser(page["html"] or "").urls, 1)
        if url[-4:] in (".csv", ".zip")
    )


def unpack_download(download: dict) -> dict[str, bytes] | None:
    """Return a download's file contents by path, or None for a corrupt archive."""
    url = download["url"]
    payload = download["payload"]
    if payload is None or url[-4:] not in (".csv", ".zip"):
        return {}
    if url.endswith(".csv"):
        return {url.split("/")[-1]: payload}
    try:
        archive = zipfile.ZipFile(io.BytesIO(payload))
        members = [
            (m.filename, archive.read(m)) for m in archive.infolist() if not m.is_dir()
        ]
    except zipfile.BadZipFile:
        return None
    files = {
        "/".join(
            part for part in name.split("/") if part not in ("", ".", "..")
        ): content
        for name, content in members
    }
    return {path: content for path, content in files.items() if path}


def select_latest_downloads(
    pages: list[dict], downloads: list[dict], landed: set[str]
) -> dict:
    """Map each linked file name not yet landed to its latest successful download, or None."""
    names_by_url = {
        url: name for _, _, url, name in extract_links(pages) if name not in landed
    }
    latest_downloads = dict.fromkeys(names_by_url.values())
    for download in sorted(downloads, key=lambda row: row["download_id"]):
        if download["url"] in names_by_url and download["payload"] is not None:
            latest_downloads[names_by_url[download["url"]]] = download
    return latest_downloads


def get_latest_files(downloads) -> dict[str, bytes]:
    """Return the latest content for each path by unpacking the downloads oldest first."""
    files = {}
    for download in sorted(filter(None, downloads), key=lambda row: row["download_id"]):
        files |= unpack_download(download) or {}
    return files
