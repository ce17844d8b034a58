"""Tests for atomic table writes and shared scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from kerbstone.session import create_local_df, materialize, scratch_folder
from kerbstone.sources import warehouse as warehouse_module
from kerbstone.sources.warehouse import ConcurrentWriteError, Warehouse
from tests.support import assert_rows


def pairs(spark, *rows):
    return create_local_df(spark, rows, "k string, v int").coalesce(1)


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("t", spark.range(3))
    with pytest.raises(PySparkException, match="lost"):
        warehouse.replace(
            "t", spark.range(100).selectExpr("if(id < 99, id, raise_error('lost')) id")
        )
    assert_rows(warehouse.read("t"), [(0,), (1,), (2,)])


def test_reader_keeps_snapshot_and_unused_folders_are_listed_not_deleted(
    spark, warehouse
):
    warehouse.replace("t", spark.range(3))
    snapshot_df = warehouse.read("t")
    warehouse.replace("t", snapshot_df.where("id = 1").selectExpr("id AS renamed"))
    assert (snapshot_df.count(), warehouse.read("t").collect()[0].renamed) == (3, 1)
    (unused_folder,) = warehouse.unused_folders("t")
    assert Path(unused_folder).name == Path(snapshot_df.inputFiles()[0]).parent.name


def test_concurrent_write_fails_instead_of_overwriting_published_version(
    spark, warehouse
):
    stale_version = warehouse.write("t", spark.range(1))
    Warehouse(spark, warehouse.location).replace("t", spark.range(2))
    with pytest.raises(ConcurrentWriteError):
        warehouse.publish("t", stale_version)
    assert warehouse.read("t").count() == 2


def test_reading_unknown_table_raises(warehouse):
    assert warehouse.tables() == []
    with pytest.raises(LookupError, match="no table t"):
        warehouse.read("t")


def test_replace_partitions_leaves_other_partitions_unchanged(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "odd [name] 100%")
    warehouse.replace(
        "t", pairs(spark, ("a/=é [1]", 1), ("b", 2), ("c", 3)), partition_by="k"
    )
    unchanged_files = warehouse.read("t", ["a/=é [1]"]).inputFiles()
    warehouse.replace_partitions(
        "t", pairs(spark, ("b", 20), ("d", 4)), ["b", "c", "d"]
    )
    assert_rows(warehouse.read("t"), [("a/=é [1]", 1), ("b", 20), ("d", 4)])
    assert unchanged_files[0] in warehouse.read("t").inputFiles()
    with pytest.raises(ValueError, match="outside the partitions"):
        warehouse.replace_partitions("t", pairs(spark, ("e", 5)), ["b"])


def test_append_is_idempotent_for_replayed_batch(spark, warehouse):
    for batch_id in (0, 1, 1):
        warehouse.append("t", pairs(spark, ("a", batch_id)), batch_id)
    assert_rows(warehouse.read("t"), [("a", 0), ("a", 1)])


@pytest.mark.parametrize(("order", "winner"), [((), 7), (("v",), 1)])
def test_compaction_preserves_upserts(spark, warehouse, monkeypatch, order, winner):
    monkeypatch.setattr(warehouse_module, "_UPSERTS_BEFORE_COMPACTION", 2)
    for batch_id, value in enumerate([5, 1, 9, 7]):
        batch_df = pairs(spark, (None, value), (f"new {batch_id}", 0))
        warehouse.upsert("t", batch_df, batch_id, ["k"], order)
    assert_rows(
        warehouse.read("t"), [(None, winner), *((f"new {n}", 0) for n in range(4))]
    )
    assert len(warehouse.version("t").folders) == 2


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "anything")
