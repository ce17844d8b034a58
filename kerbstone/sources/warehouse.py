"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before writing the new rows, so an interrupted job loses
the data. Here every write goes to a new directory and is then committed by a small numbered
manifest that lists the table's directories:

    <warehouse>/<table>/<write id>/part-*.parquet
    <warehouse>/<table>/_versions/0000000007.json

Data is never deleted; `unused_folders` lists what a retention job can remove. A table supports any
number of concurrent readers. If two writers conflict, the second to publish fails.
"""

import io
import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbstone.operators.rows import count_rows, dedup_first, union_all
from kerbstone.session import create_local_df, run_concurrently, scratch_folder
from kerbstone.sources.files import Folder

# Normalised column names never contain '-', so these cannot collide with a data column.
_PARTITION_COLUMN = "table-part"
_BATCH_COLUMN = "stream-batch"
_UPSERTS_BEFORE_COMPACTION = 16


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits to a table while a write is in progress."""


class Version(NamedTuple):
    """A table snapshot. For partitioned tables, `folders` is keyed by partition value.

    `batch_id` is the last committed micro-batch, `key` and `order` deduplicate upserted rows, and
    `inputs` records lineage so that a job can check whether the table is up to date.
    Until the snapshot is published, `follows` holds the version number it is based on.
    """

    schema: dict
    folders: dict[str, str]
    external_path: str | None = None
    partition_by: str | None = None
    batch_id: int | None = None
    key: Sequence[str] = ()
    order: Sequence[str] = ()
    inputs: Sequence[str] | None = None
    follows: int | None = None

    def subset(
        self, columns: Collection[str], partitions: Collection[str]
    ) -> "Version":
        """Return a view of the same files, restricted to the given columns and partitions."""
        fields = [field for field in self.schema["fields"] if field["name"] in columns]
        folders = {
            part: path for part, path in self.folders.items() if part in partitions
        }
        return self._replace(schema=self.schema | {"fields": fields}, folders=folders)


class Warehouse:
    """A collection of versioned tables under one root location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._folder = Folder(spark, location)
        self.location = self._folder.location

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch space."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def tables(self) -> list[str]:
        """List the names of all published tables."""
        return [name for name in self._folder.subfolders() if self.exists(name)]

    def exists(self, name: str) -> bool:
        """Return whether the table has been published."""
        return bool(self._version_files(name))

    def version(self, name: str) -> Version:
        """Load the table's current version from its latest manifest."""
        manifests = self._version_files(name)
        if not manifests:
            raise LookupError(f"There is no table {name} in {self.location}.")
        with self._folder.open(f"{name}/_versions/{manifests[-1]}") as manifest:
            return Version(**json.loads(manifest.read()))

    def read(self, name: str, partitions: Collection | None = None) -> DataFrame:
        """Read the table's current version, optionally pruned to the given partitions."""
        return self.scan(self.version(name), partitions)

    def scan(self, version: Version, partitions: Collection | None = None) -> DataFrame:
        """Read a specific table version, whether or not it has been published."""
        selected = (
            version.folders.keys() if partitions is None else set(map(str, partitions))
        )
        paths = [
            self._folder.pattern(path)
            for part, path in version.folders.items()
            if part in selected
        ]
        if version.external_path:
            paths.append(version.external_path)
        schema = StructType.fromJson(version.schema)
        if not paths:
            return create_local_df(self.spark, [], schema)
        df = self.spark.read.schema(schema).parquet(*paths)
        if version.key and len(paths) > 1:
            df = _resolve_upserts(df, version.key, version.order)
        return df.drop(_BATCH_COLUMN) if version.key else df

    def row_counts(self, names: Collection[str]) -> dict[str, int]:
        """Return the row count of each named table."""
        return count_rows({name: self.read(name) for name in names})

    def inputs(self, name: str) -> Sequence[str] | None:
        """Return the table's inputs, or None if it does not exist or has no recorded lineage."""
        return self.version(name).inputs if self.exists(name) else None

    def has_batch(self, name: str, batch_id: int) -> bool:
        """Return whether this micro-batch has already been committed to the table."""
        last_batch_id = self.version(name).batch_id if self.exists(name) else None
        return last_batch_id is not None and last_batch_id >= batch_id

    def unused_folders(self, name: str) -> list[str]:
        """List the directories under a table that no table's current version references."""
        used = {
            path
            for table in self.tables()
            for path in self.version(table).folders.values()
        }
        active_dirs = {"/".join(path.split("/")[:2]) for path in used} | {
            f"{name}/_versions"
        }
        existing_dirs = (f"{name}/{folder}" for folder in self._folder.subfolders(name))
        return [
            self._folder.uri(path) for path in existing_dirs if path not in active_dirs
        ]

    def write(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> Version:
        """Write a table's data files without committing them; see `publish`."""
        path = f"{name}/{uuid.uuid4().hex}"
        schema = rows.schema.jsonValue()
        base_version = self._latest(name)
        if partition_by is None:
            rows.write.parquet(self._folder.uri(path))
            return Version(schema, {path: path}, follows=base_version)
        partitioned = rows.withColumn(_PARTITION_COLUMN, F.col(partition_by))
        partitioned.write.partitionBy(_PARTITION_COLUMN).parquet(self._folder.uri(path))
        folders = {
            unquote(folder.removeprefix(f"{_PARTITION_COLUMN}=")): f"{path}/{folder}"
            for folder in self._folder.subfolders(path)
            if folder.startswith(_PARTITION_COLUMN)
        }
        return Version(schema, folders, partition_by=partition_by, follows=base_version)

    def write_routed(
        self, rows: DataFrame, route: Column, columns: Mapping[str, Sequence[str]]
    ) -> dict[str, Version]:
        """Write several tables in one pass. `route` gives each row's target table in `columns`."""
        latest = {name: self._latest(name) for name in columns}
        written = self.write(
            next(iter(columns)),
            rows.withColumn(_PARTITION_COLUMN, route),
            _PARTITION_COLUMN,
        )
        return {
            name: written.subset(cols, [name])._replace(
                partition_by=None, follows=latest[name]
            )
            for name, cols in columns.items()
        }

    def publish(self, name: str, version: Version) -> None:
        """Commit a version atomically, failing if the table has changed since it was written."""
        next_version = (
            self._latest(name) if version.follows is None else version.follows
        ) + 1
        manifest = io.BytesIO(
            json.dumps(version._replace(follows=None)._asdict()).encode()
        )
        try:
            self._folder.write(
                f"{name}/_versions/{next_version:010d}.json", manifest, replace=False
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(f"Another writer has changed {name}.") from exc

    def extend(self, name: str, written: Version, batch_id: int) -> None:
        """Atomically add a micro-batch's written files as a partition keyed by batch id."""
        version = written._replace(
            folders={str(batch_id): path for path in written.folders.values()},
            batch_id=batch_id,
        )
        if self.exists(name):
            current = self.version(name)
            folders = current.folders | version.folders
            version = version._replace(
                folders=folders, external_path=current.external_path
            )
        self.publish(name, version)

    def attach(self, name: str, path: str) -> None:
        """Register existing Parquet data as an external table, without copying it."""
        schema = self.spark.read.parquet(path).schema
        self.publish(name, Version(schema.jsonValue(), {}, external_path=path))

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        batch_id: int | None = None,
        inputs: Sequence[str] | None = None,
    ) -> None:
        """Overwrite the whole table, skipping micro-batches that are already committed."""
        if batch_id is None or not self.has_batch(name, batch_id):
            written = self.write(name, rows, partition_by)
            self.publish(name, written._replace(batch_id=batch_id, inputs=inputs))

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self.spark, (partial(self.replace, *table) for table in tables.items())
        )

    def replace_partitions(
        self,
        name: str,
        rows: DataFrame,
        partitions: Collection,
        inputs: Sequence[str] | None = None,
    ) -> None:
        """Overwrite the given partitions, leaving all others unchanged."""
        current = self.version(name)
        if current.partition_by is None:
            raise ValueError(f"{name} is not partitioned.")
        replaced = set(map(str, partitions))
        written = self.write(name, rows, current.partition_by)
        if not written.folders.keys() <= replaced:
            raise ValueError(
                f"Some rows for {name} lie outside the partitions to replace."
            )
        unchanged = {
            part: path for part, path in current.folders.items() if part not in replaced
        }
        self.publish(
            name, written._replace(folders=unchanged | written.folders, inputs=inputs)
        )

    def append(self, name: str, rows: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently, so that replaying it has no effect."""
        if not self.has_batch(name, batch_id):
            self.extend(name, self.write(name, rows), batch_id)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        batch_id: int,
        key: Sequence[str],
        order: Sequence[str] = (),
    ) -> None:
        """Upsert a micro-batch, which must have one row per key.

        On a key match, keep the row that sorts first by `order`, or the incoming row if no order
        is given. This is merge-on-read: only the batch is written, and readers deduplicate by key.
        Periodic compaction limits the number of directories they have to merge.
        """
        if self.has_batch(name, batch_id):
            return
        rows = rows.withColumn(_BATCH_COLUMN, F.lit(batch_id).cast("long"))
        current = self.version(name) if self.exists(name) else None
        if current and (
            not current.key or len(current.folders) >= _UPSERTS_BEFORE_COMPACTION
        ):
            existing = self.read(name).withColumn(_BATCH_COLUMN, F.lit(-1))
            compacted = self.write(
                name, _resolve_upserts(union_all([rows, existing]), key, order)
            )
            self.publish(
                name, compacted._replace(batch_id=batch_id, key=key, order=order)
            )
        else:
            self.extend(
                name, self.write(name, rows)._replace(key=key, order=order), batch_id
            )

    def _latest(self, name: str) -> int:
        manifests = self._version_files(name)
        return int(manifests[-1].removesuffix(".json")) if manifests else 0

    def _version_files(self, name: str) -> list[str]:
        return [
            file
            for file in self._folder.files(f"{name}/_versions")
            if file.endswith(".json")
        ]


def _resolve_upserts(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    return dedup_first(rows, key, [*order, -F.col(_BATCH_COLUMN)]).select(*rows.columns)
