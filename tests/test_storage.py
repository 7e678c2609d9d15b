"""Tests for scratch storage and incrementally written batch tables."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from orderlens.sources.batch_tables import BatchTable, KeyedTable
from orderlens.sources.parquet import write_parquet
from orderlens.sources.scratch import materialize, get_scratch_root, temporary_folder
from tests.support import get_parquet_mtimes, collect_rows

SCHEMA = "key string, value long"


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), SCHEMA)


def make_fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    assert (
        get_scratch_root(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///work/"})
        )
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_fake_cluster_session({}))


def test_materialize_writes_under_scratch_root(spark, rows):
    root = get_scratch_root(spark).removeprefix("file:")
    assert all(root in path for path in materialize(rows(("a", 1))).inputFiles())


def test_temporary_folder_is_deleted_on_error(spark, rows):
    with pytest.raises(KeyError), temporary_folder(spark, "test") as folder:
        write_parquet(rows(("a", 1)), folder)
        raise KeyError
    assert not Path(folder.removeprefix("file:")).exists()


def test_write_parquet_overwrites_all_partitions_despite_dynamic_mode(
    rows, set_conf, tmp_path
):
    set_conf({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    write_parquet(rows(("a", 1)), str(tmp_path), ["key"])
    assert collect_rows(write_parquet(rows(("b", 2)), str(tmp_path), ["key"])) == [
        ("b", 2)
    ]


def test_append_is_idempotent_and_rejects_out_of_order_batches(spark, rows, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    assert table.read().isEmpty() and table.last_batch() == -1
    table.append(0, rows(("a", 1)))
    table.append(5, rows(("a", 1)))
    table.append(0, rows(("b", 2)))
    assert collect_rows(table.read()) == [("a", 1), ("a", 1)]
    with pytest.raises(ValueError, match="later batch"):
        table.append(3, rows(("c", 3)))


def test_uncommitted_batch_is_ignored_and_overwritten_on_retry(spark, rows, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    table.append(0, rows(("half", 1)))
    (tmp_path / "batch-0" / "_SUCCESS").unlink()
    assert table.read().isEmpty() and not table.has_batch(0)
    with pytest.raises(Exception, match="lost"):
        table.append(
            0, rows(("a", 1)).withColumn("value", raise_error("lost").cast("long"))
        )
    table.append(0, rows(("whole", 2)))
    assert collect_rows(table.read()) == [("whole", 2)]


def test_upsert_updates_and_deletes_rows_without_rewriting_files(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(0, rows(("a", 1), ("b", 1), ("c", 1), (None, 1)))
    initial_df = table.read()
    initial_mtimes = get_parquet_mtimes(tmp_path)
    table.upsert(
        1, rows(("a", 2), (None, 2)), deletes=rows(("a", 0), ("b", 0), ("unknown", 0))
    )
    assert dict(collect_rows(table.read())) == {"a": 2, "c": 1, None: 2}
    assert collect_rows(
        table.read(matching=rows(("a", 0), ("b", 0)).select("key"))
    ) == [("a", 2)]
    assert (
        initial_df.count() == 4
        and initial_mtimes.items() <= get_parquet_mtimes(tmp_path).items()
    )


def test_folders_superseded_by_snapshot_can_be_deleted(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], snapshot_every=2)
    for batch_id in range(6):
        table.upsert(
            batch_id,
            rows(("last", batch_id), (str(batch_id), 0)),
            rows((str(batch_id - 3), 0)),
        )
    for folder in table.superseded_folders():
        shutil.rmtree(folder)
    assert sorted(path.name for path in tmp_path.iterdir()) == ["batch-5", "snapshot-4"]
    assert dict(collect_rows(table.read())) == {"last": 5, "3": 0, "4": 0, "5": 0}
    assert table.has_batch(1) and not table.has_batch(6)
