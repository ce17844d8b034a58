"""File operations on local, HDFS or object storage, usable from both the driver and executors."""

import errno
import os
import posixpath
import re
import shutil
import sys
import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Pickle this module's classes by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CONCURRENT_MOVES = 64


class Folder:
    """A picklable folder handle for use in tasks. Its methods take paths relative to the folder."""

    def __init__(self, spark: SparkSession, location: str | os.PathLike):
        # As in Spark, a location without a scheme resolves against the default file system.
        path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
        file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location = file_system.makeQualified(path).toString()
        if self.location.startswith("file:"):
            self._storage, self._root = (
                fs.LocalFileSystem(),
                self.location.removeprefix("file:"),
            )
        else:
            uri = quote(re.sub(r"^s3[an]:", "s3:", self.location), safe="/:@")
            self._storage, self._root = fs.FileSystem.from_uri(uri)

    def _path(self, path: str) -> str:
        if ".." in path.split("/"):
            raise ValueError(f"{path!r} leads out of {self.location}")
        return f"{self._root}/{path}".rstrip("/")

    def uri(self, path: str) -> str:
        """Return the fully qualified URI for a Spark writer."""
        return f"{self.location}/{path}"

    def pattern(self, path: str) -> str:
        """Return the URI with glob characters escaped for a Spark reader."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.uri(path))

    def _names(self, path: str, file_type: fs.FileType) -> list[str]:
        selector = fs.FileSelector(self._path(path), allow_not_found=True)
        entries = self._storage.get_file_info(selector)
        return sorted(entry.base_name for entry in entries if entry.type == file_type)

    def files(self, path: str = "") -> list[str]:
        """Return the sorted names of the files directly under `path`, including empty files."""
        return self._names(path, fs.FileType.File)

    def subfolders(self, path: str = "") -> list[str]:
        """Return the sorted names of the folders directly under `path`."""
        return self._names(path, fs.FileType.Directory)

    def has_file(self, path: str) -> bool:
        """Return whether a file exists at `path`."""
        return self._storage.get_file_info(self._path(path)).is_file

    def stamp(self, path: str) -> str:
        """Return a version stamp from the file's size and mtime, or raise FileNotFoundError."""
        info = self._storage.get_file_info(self._path(path))
        if not info.is_file:
            raise FileNotFoundError(f"{self.uri(path)} is missing.")
        return f"{info.size}@{info.mtime_ns}"

    def open(self, path: str) -> BinaryIO:
        """Open a file for binary reading."""
        return self._storage.open_input_stream(self._path(path), compression=None)

    def open_to_write(self, path: str) -> BinaryIO:
        """Open a new file for a non-atomic write. It must not be read until it is complete."""
        return self._storage.open_output_stream(self._path(path), compression=None)

    def create(self, path: str) -> None:
        """Create a subfolder if it does not exist."""
        self._storage.create_dir(self._path(path))

    def move(self, renames: Mapping[str, str]) -> None:
        """Rename files concurrently, because renames are slow on object stores."""
        for parent in set(map(posixpath.dirname, renames.values())):
            self.create(parent)
        with ThreadPoolExecutor(_CONCURRENT_MOVES) as pool:
            paths = (
                map(self._path, names) for names in (renames.keys(), renames.values())
            )
            list(pool.map(self._storage.move, *paths))

    def write(self, path: str, content: BinaryIO, replace: bool = True) -> None:
        """Write a file atomically.

        Raise FileExistsError if the file already exists and `replace` is false.
        """
        self.create(posixpath.dirname(path))
        with self.workspace() as workspace:
            with self.open_to_write(f"{workspace}/file") as sink:
                shutil.copyfileobj(content, sink)
            temp_path = self._path(f"{workspace}/file")
            target_path = self._path(path)
            if replace or not self._link(temp_path, target_path):
                if not replace and self.has_file(path):
                    raise FileExistsError(self.uri(path))
                self._storage.move(temp_path, target_path)

    def _link(self, source_path: str, target_path: str) -> bool:
        """Try to hard-link a file and return True on success. Unlike a move, never overwrites."""
        if isinstance(self._storage, fs.LocalFileSystem):
            with suppress(OSError):
                os.link(source_path, target_path)
                return True
        return False

    def take(self, source: "Folder", source_path: str, target_path: str) -> None:
        """Transfer a completed file from another folder by renaming it, falling back to a copy.

        This is idempotent, so it is safe under task retries.
        """
        if not source.has_file(source_path) and self.has_file(target_path):
            return
        self.create(posixpath.dirname(target_path))
        if self._storage.equals(source._storage):
            try:
                return self._storage.move(
                    source._path(source_path), self._path(target_path)
                )
            except OSError as error:
                if error.errno != errno.EXDEV:
                    raise
        with source.open(source_path) as content:
            self.write(target_path, content)

    @contextmanager
    def workspace(self) -> Iterator[str]:
        """Create a hidden temporary subfolder and delete it on exit."""
        name = f".work-{uuid.uuid4().hex}"
        self.create(name)
        try:
            yield name
        finally:
            self._storage.delete_dir(self._path(name))
