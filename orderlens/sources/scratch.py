"""Scratch space on shared storage, where intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from orderlens.session import is_local
from orderlens.sources.filesystem import resolve_hadoop_path
from orderlens.sources.parquet import write_parquet


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that is created on first use and removed at process exit."""
    return tempfile.TemporaryDirectory(prefix="orderlens-", ignore_cleanup_errors=True)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names; only local sessions may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{Path(_get_local_temp_dir().name).as_posix()}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path on shared storage without scheduling it for cleanup."""
    return f"{get_scratch_root(spark)}/orderlens/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new scratch path and delete it when the context exits."""
    folder = new_scratch_path(spark, purpose)
    try:
        yield folder
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet for reuse, truncating its lineage and providing size statistics.

    Lazy downstream results may still read the files, so they are deleted only at application exit.
    """
    folder = new_scratch_path(rows.sparkSession, "rows")
    materialized_df = write_parquet(rows, folder)
    fs, hadoop_path = resolve_hadoop_path(rows.sparkSession, folder)
    fs.deleteOnExit(hadoop_path)
    return materialized_df


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the context exits."""
    with temporary_folder(rows.sparkSession, "staged") as folder:
        yield write_parquet(rows, folder)
