"""Parquet folders bucketed by a key, so they can be joined on it without being shuffled.

Spark stores bucketing metadata only in its catalog, so a folder is temporarily registered as an
external table while it is written or opened. Dropping that table does not delete the files.
"""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.filesystem import resolve_hadoop_path

_BUCKET_COUNT_PREFIX = "_buckets-"


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"orderlens_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class BucketedFolders:
    """A folder whose subfolders are all bucketed identically by ``key``.

    The bucket count is ``count``, or Spark's default parallelism if unset. It is recorded in a
    marker file on first use and never changes afterwards.
    """

    def __init__(
        self, spark: SparkSession, folder: str, key: str, count: int | None
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._key = key
        self._pattern = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
        fs, marker_pattern = resolve_hadoop_path(
            spark, f"{self._pattern}/{_BUCKET_COUNT_PREFIX}*"
        )
        if markers := fs.globStatus(marker_pattern):
            self._count = int(
                markers[0].getPath().getName().removeprefix(_BUCKET_COUNT_PREFIX)
            )
        else:
            self._count = count or spark.sparkContext.defaultParallelism
            fs.createNewFile(
                resolve_hadoop_path(
                    spark, f"{folder}/{_BUCKET_COUNT_PREFIX}{self._count}"
                )[1]
            )

    def write(
        self,
        df: DataFrame,
        name: str,
        sort_cols: Sequence[str],
        options: Mapping[str, str],
    ) -> None:
        """Write a subfolder with one file per bucket, sorted by ``sort_cols`` and then the key."""
        writer = df.repartition(self._count, self._key).write.options(**options)
        writer = writer.bucketBy(self._count, self._key).sortBy(*sort_cols, self._key)
        with _temporary_table_name(df.sparkSession) as table_name:
            writer.saveAsTable(
                table_name, "parquet", "overwrite", path=f"{self._folder}/{name}"
            )

    def read(self, names: Sequence[str], schema: str) -> DataFrame:
        """Read one or more subfolders as one bucketed table. ``schema`` is a DDL column list."""
        path_glob = f"{self._pattern}/{{{','.join(names)}}}"
        escaped_glob = path_glob.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table_name(self._spark) as table_name:
            self._spark.sql(
                f"CREATE TABLE {table_name} ({schema}) USING parquet OPTIONS (path '{escaped_glob}')"
                f" CLUSTERED BY ({self._key}) INTO {self._count} BUCKETS"
            )
            return self._spark.table(table_name)
