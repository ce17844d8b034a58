"""Extract downloaded CSV files and ZIP archives inside Spark tasks.

Extracted bytes are never loaded into a DataFrame. They are streamed to a checksum and a file, so
only names and sizes are shuffled and an archive member can be larger than a task's memory.
"""

import errno
import hashlib
import io
import lzma
import struct
import sys
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbstone.session import scratch_folder
from kerbstone.sources.files import Folder

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Exceptions that zipfile raises for truncated, corrupt, encrypted or unsupported archives.
_UNPACKING_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
# Errors caused by an unusable file name. Other storage errors fail the task so Spark retries it.
_NAME_ERRORS = (
    errno.ENAMETOOLONG,
    errno.ENOTDIR,
    errno.EISDIR,
    errno.EEXIST,
    errno.ENOTEMPTY,
)
_CHUNK_BYTES = 1 << 20


class _CorruptArchiveError(Exception):
    """Raised when reading an archive fails, as distinct from a failure to write its members."""


@contextmanager
def staging_folder(spark: SparkSession) -> Iterator[Folder]:
    """Yield a temporary scratch folder, which keeps partial files out of the landing folder."""
    scratch = Folder(spark, scratch_folder(spark, "unpacked"))
    with scratch.workspace() as workspace:
        yield Folder(spark, scratch.uri(workspace))


def list_contents(downloads_df: DataFrame, staging: Folder | None = None) -> DataFrame:
    """List the files in each download: a '.csv' itself or a '.zip' file's members. Skip others.

    A corrupt archive yields a single row with `corrupt` set instead of failing the job. If
    `staging` is given, the same pass extracts each file there under the name in `staged`.
    """
    url = F.col("url")
    fetched_df = downloads_df.where(
        F.col("payload").isNotNull() & (url.endswith(".csv") | url.endswith(".zip"))
    )
    return _flat_map_rows(
        fetched_df.select("download_id", "url", "payload"),
        partial(_describe_download, staging),
        """download_id long, member_path string, size_bytes long, sha256 string, staged string,
        corrupt boolean""",
    )


def expand_archives(downloads_df: DataFrame) -> DataFrame:
    """Return the size and checksum of each member of every downloaded archive."""
    return list_contents(downloads_df.where(F.col("url").endswith(".zip"))).drop(
        "staged"
    )


def land_files(contents_df: DataFrame, staging: Folder, location: str) -> DataFrame:
    """Move staged files to their member paths under `location` when the result is evaluated.

    The result lists the files whose names the file system rejects. Evaluation is idempotent.
    """
    return _flat_map_rows(
        contents_df.select("download_id", "member_path", "staged"),
        partial(_land_file, staging, Folder(contents_df.sparkSession, location)),
        "download_id long, file_path string, problem string",
    )


def _flat_map_rows(
    rows: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map `func` over rows in Arrow batches, passing the columns as keyword arguments."""
    struct_type = StructType.fromDDL(schema)
    row_type = pa.struct(to_arrow_schema(struct_type))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [result for row in batch.to_pylist() for result in func(**row)]
            yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))

    return rows.mapInArrow(map_batches, struct_type)


def _list_members(url: str, payload: bytes) -> list[tuple[str, Callable[[], BinaryIO]]]:
    """Return each file's sanitized relative path and a callable that opens it."""
    if not url.endswith(".zip"):
        return [(url.rpartition("/")[2], partial(io.BytesIO, payload))]
    archive = zipfile.ZipFile(io.BytesIO(payload))
    return [
        (_sanitize_path(member.filename), partial(archive.open, member))
        for member in archive.infolist()
        if not member.filename.endswith("/")
    ]


def _sanitize_path(name: str) -> str:
    return "/".join(
        segment for segment in name.split("/") if segment not in ("", ".", "..")
    )


def _describe_download(
    staging: Folder | None, download_id: int, url: str, payload: bytes
) -> list[tuple]:
    try:
        with _wrap_archive_errors():
            members = _list_members(url, payload)
        metadata_by_path = {
            path: _extract_member(opener, staging) for path, opener in members
        }
    except _CorruptArchiveError:
        return [(download_id, None, None, None, None, True)]
    return [
        (download_id, path, *metadata, False)
        for path, metadata in metadata_by_path.items()
        if path
    ]


def _extract_member(
    opener: Callable[[], BinaryIO], staging: Folder | None
) -> tuple[int, str, str | None]:
    """Stream a member to `staging`, if given, and return its size, checksum and staged name."""
    size = 0
    digest = hashlib.sha256()
    staged_name = staging and uuid.uuid4().hex
    with (
        staging.open_to_write(staged_name) if staging else pa.MockOutputStream()
    ) as sink:
        for chunk in _chunks(opener):
            size += len(chunk)
            digest.update(chunk)
            sink.write(chunk)
    return size, digest.hexdigest(), staged_name


def _chunks(opener: Callable[[], BinaryIO]) -> Iterator[bytes]:
    with _wrap_archive_errors(), opener() as stream:
        yield from iter(partial(stream.read, _CHUNK_BYTES), b"")


@contextmanager
def _wrap_archive_errors() -> Iterator[None]:
    try:
        yield
    except _UNPACKING_ERRORS as error:
        raise _CorruptArchiveError from error


def _land_file(
    staging: Folder, folder: Folder, download_id: int, member_path: str, staged: str
) -> Iterator[tuple]:
    try:
        folder.take(staging, staged, member_path)
    except (OSError, pa.ArrowInvalid) as error:
        if isinstance(error, OSError) and error.errno not in _NAME_ERRORS:
            raise
        yield download_id, member_path, "unusable file name"
