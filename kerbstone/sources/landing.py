"""The landing folder of CSV releases, stored either as files or as two archive tables."""

import io
import json
import posixpath
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property
from itertools import islice
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.csv import ENDS_IN_QUOTES
from kerbstone.operators.rows import union_all
from kerbstone.session import create_local_df, scratch_folder, shuffle_partitions
from kerbstone.sources.files import Folder
from kerbstone.sources.records import assemble_multiline_records
from kerbstone.sources.tables import SCHEMAS, read_table

_PIECES = ".pieces"
_MANIFEST = f"{_PIECES}/manifest.json"
_PIECE_SCHEMA = "address string, name string, file_path string, piece int"
# A header with a quote still open after this many lines is treated as malformed.
_MAX_HEADER_LINES = 10_000
_ROWS_PER_PARTITION_ID = 2**33


class ReleaseSource(Protocol):
    """The interface that the loader uses to read landed files."""

    @property
    def files(self) -> DataFrame:
        """One row per landed file, with its file_path."""

    @property
    def shuffles_lines(self) -> bool:
        """Whether reading lines involves a shuffle that already distributes them across tasks."""

    def headers(self, file_paths: Sequence[str]) -> DataFrame:
        """Return each file's file_path, header_line and a stamp that changes on redelivery."""

    def lines_of(self, file_paths: Sequence[str]) -> DataFrame:
        """Return the non-header lines: file_path, line_text and a line_id in line order."""


@dataclass(frozen=True)
class ReleaseTables:
    """A landing folder archived as a table of files and a table of their lines."""

    files: DataFrame
    lines: DataFrame
    shuffles_lines = False

    def headers(self, file_paths: Sequence[str]) -> DataFrame:
        selected_df = self.files.where(F.col("file_path").isin(*file_paths))
        return selected_df.selectExpr(
            "file_path", "header_line", "string(unix_micros(landed_at)) AS stamp"
        )

    def lines_of(self, file_paths: Sequence[str]) -> DataFrame:
        return self.lines.where(F.col("file_path").isin(*file_paths))

    def landed_before(self, cutoff: datetime) -> "ReleaseTables":
        """Return a point-in-time view of the files that landed before `cutoff`."""
        return replace(self, files=self.files.where(F.col("landed_at") < cutoff))


def read_releases(spark: SparkSession, data_dir: str) -> ReleaseTables:
    """Read the archived landing folder from `data_dir`."""
    return ReleaseTables(
        read_table(spark, data_dir, "release_files"),
        read_table(spark, data_dir, "release_lines"),
    )


class LandingFolder:
    """A release source backed by a folder's top-level files, listed at construction time.

    A release too large for one writer may be split into part files at line boundaries. Parts are
    stored in the hidden `.pieces` subfolder and read only if listed in its manifest. An unsplit
    file of the same name takes precedence. With `multiline`, quoted fields may contain newlines.
    """

    def __init__(self, spark: SparkSession, location: str, multiline: bool = False):
        self._spark = spark
        self._folder = Folder(spark, location)
        self._multiline = multiline
        split_files = {}
        if self._folder.has_file(_MANIFEST):
            with self._folder.open(_MANIFEST) as manifest:
                split_files = json.load(manifest)
        unsplit_files = {name: [name] for name in self._folder.files()}
        self._pieces = {
            name: parts
            for name, parts in (split_files | unsplit_files).items()
            if "/" not in name
        }

    @cached_property
    def files(self) -> DataFrame:
        return create_local_df(self._spark, zip(self._pieces), "file_path string")

    @property
    def shuffles_lines(self) -> bool:
        return self._multiline

    def headers(self, file_paths: Sequence[str]) -> DataFrame:
        rows = [(path, self._stamp(path), self._header(path)) for path in file_paths]
        return create_local_df(
            self._spark, rows, "file_path string, stamp string, header_line string"
        )

    def lines_of(self, file_paths: Sequence[str]) -> DataFrame:
        if not file_paths:
            return create_local_df(self._spark, [], SCHEMAS["release_lines"])
        parts = [
            (*self._readable(part), path, index)
            for path in file_paths
            for index, part in enumerate(self._pieces[path])
        ]
        text_df = self._spark.read.text(
            [uri for uri, *_ in parts], lineSep="\n"
        ).select(
            _url_decode(F.col("_metadata.file_name")).alias("name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
            F.make_valid_utf8("value").alias("line_text"),
        )
        if not self._multiline:
            text_df = text_df.where(
                ~_is_first_line([name for _, name, _, index in parts if index == 0])
            )
        parts_df = create_local_df(self._spark, parts, _PIECE_SCHEMA)
        lines_df = text_df.join(F.broadcast(parts_df), "name").selectExpr(
            "file_path", "struct(piece, block, row) AS line_id", "line_text"
        )
        records_df = (
            assemble_multiline_records(lines_df) if self._multiline else lines_df
        )
        return records_df.withColumn(
            "line_text", _strip_carriage_return(F.col("line_text"))
        )

    def _stamp(self, path: str) -> str:
        return f"{[self._folder.stamp(part) for part in self._pieces[path]]} {self._multiline}"

    def _header(self, path: str) -> str:
        lines = []
        with io.BufferedReader(self._folder.open(self._pieces[path][0])) as reader:
            for line in islice(reader, _MAX_HEADER_LINES if self._multiline else 1):
                lines.append(line.decode(errors="replace"))
                if not re.fullmatch(ENDS_IN_QUOTES, '"' * (len(lines) > 1) + lines[-1]):
                    break
        return "".join(lines).removesuffix("\n").removesuffix("\r")

    def _readable(self, part_path: str) -> tuple[str, str]:
        """Return a file's URI and name, copying it if its path has a colon Hadoop cannot handle."""
        if ":" not in part_path:
            return self._folder.pattern(part_path), posixpath.basename(part_path)
        temp_folder = Folder(self._spark, scratch_folder(self._spark, "copy"))
        name = uuid.uuid4().hex
        with self._folder.open(part_path) as content:
            temp_folder.write(name, content)
        return temp_folder.pattern(name), name


def _url_decode(name: Column) -> Column:
    decoded = F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.when(name.contains("%"), decoded).otherwise(name)


def _strip_carriage_return(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _is_first_line(file_names: Sequence[str]) -> Column:
    """Identify header lines without a shuffle, even though text scans have no row index.

    One task may read several files, so each file gets its own counter, which increments only
    within that file's first block.
    """
    counters = [
        F.when(F.col("name") == name, F.monotonically_increasing_id())
        for name in file_names
    ]
    row_index = F.when(
        F.col("block") == 0, F.coalesce(*counters) % _ROWS_PER_PARTITION_ID
    )
    return row_index.eqNullSafe(0)


def restore_landing_folder(archive: ReleaseTables, location: str) -> None:
    """Restore archived files to an empty folder.

    Lines are range-partitioned evenly across tasks, so a large release is written as several part
    files. The manifest is written last, so each release becomes visible atomically.
    """
    spark = archive.files.sparkSession
    folder = Folder(spark, location)
    if folder.files() or folder.has_file(_MANIFEST):
        raise FileExistsError(f"{folder.location} already holds files.")
    headers_df = archive.files.selectExpr(
        "file_path", "coalesce(header_line, '') AS line_text"
    )
    lines_df = union_all(
        [archive.lines.join(archive.files, "file_path", "left_semi"), headers_df]
    )
    num_partitions = shuffle_partitions(spark)
    sort_keys = ("file_path", F.asc_nulls_first("line_id"))
    sorted_df = (
        lines_df.repartitionByRange(num_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("line_id")
    )
    with folder.workspace() as workspace:
        output_dir = f"{workspace}/lines"
        sorted_df.write.partitionBy("file_path").text(
            folder.uri(output_dir), lineSep="\r\n"
        )
        renames, manifest = {}, {}
        for partition in folder.subfolders(output_dir):
            file_path = unquote(partition.removeprefix("file_path="))
            parts = [
                p
                for p in folder.files(f"{output_dir}/{partition}")
                if p.startswith("part-")
            ]
            parts.sort(key=lambda part: int(part.split("-")[1]))
            targets = [file_path]
            if len(parts) > 1 or ":" in file_path:
                targets = manifest[file_path] = [
                    f"{_PIECES}/{uuid.uuid4().hex}" for _ in parts
                ]
            renames.update(
                zip((f"{output_dir}/{partition}/{part}" for part in parts), targets)
            )
        folder.move(renames)
    if manifest:
        folder.write(_MANIFEST, io.BytesIO(json.dumps(manifest).encode()))
