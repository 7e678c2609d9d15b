"""Parquet tables that are updated incrementally in batches.

Each batch is written to its own folder and becomes visible only once Spark writes its ``_SUCCESS``
marker, so a job can safely be interrupted and rerun. A batch writes only its own rows unless a
snapshot is due, and files that a reader may have open are never overwritten or deleted. A table
supports any number of concurrent readers, but only one writer at a time.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from orderlens.operators.joins import join_aggregated
from orderlens.session import defaults
from orderlens.sources.buckets import BucketedFolders
from orderlens.sources.filesystem import list_committed_subfolders

log = logging.getLogger(__name__)

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Spark's default Parquet timestamp type, INT96, has no statistics for data skipping.
_TIMESTAMP_MICROS_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

SNAPSHOT_INTERVAL = 32


@dataclass(frozen=True)
class TableLayout:
    """Sorting and bucketing options that let a batch look up existing rows efficiently.

    Rows are sorted by ``order``, which enables min/max data skipping on those columns. With a
    ``bucket_key``, joins and merges on that key never shuffle the stored rows.
    """

    order: Sequence[str] = ()
    bucket_key: str | None = None
    buckets: int | None = None


class BatchTable:
    """An append-only table of numbered batches, each committed exactly once.

    ``schema`` is a DDL column list. ``merge`` reduces rows from multiple batches to the current
    state. If ``snapshot_every`` is set, batches are compacted into a snapshot at that interval.
    Readers start from the latest snapshot, so reads do not slow down as batches accumulate.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
        snapshot_every: int | None = None,
        layout: TableLayout = TableLayout(),
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._columns = schema
        self._merge = merge
        self._snapshot_every = snapshot_every
        self._order = layout.order
        self._buckets = None
        if layout.bucket_key:
            self._buckets = BucketedFolders(
                spark, folder, layout.bucket_key, layout.buckets
            )

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 for a new table."""
        return max(map(_parse_batch_number, self._finished()), default=-1)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a batch is committed. Batches must arrive in ascending order."""
        committed_folders = self._finished()
        if (
            f"batch-{batch_id}" in committed_folders
            or batch_id <= _get_last_snapshot_number(committed_folders)
        ):
            return True
        if any(_parse_batch_number(name) > batch_id for name in committed_folders):
            raise ValueError(
                f"batch {batch_id} comes after a later batch of {self._folder}"
            )
        return False

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch unless it is already committed, overwriting any partial write."""
        if self.has_batch(batch_id):
            return
        self._write(df, f"batch-{batch_id}")
        if self._snapshot_every and len(self._live_folders()) > self._snapshot_every:
            self.snapshot()

    def snapshot(self) -> None:
        """Write a snapshot of the merged table so that readers can scan it without merging."""
        live_folders = self._live_folders()
        if not all(map(_is_snapshot, live_folders)):
            self._write(
                self._merge(self._scan(live_folders)),
                f"snapshot-{max(map(_parse_batch_number, live_folders))}",
            )

    def read(
        self, matching: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``matching`` on all of its columns.

        ``where`` is pushed down to the scan, before the merge. If it matches a row, it must also
        match all rows that supersede it. Later batches do not affect the returned DataFrame.
        """
        live_folders = self._live_folders()
        df = (
            self._scan(live_folders)
            if where is None
            else self._scan(live_folders).filter(where)
        )
        if matching is not None:
            df = join_aggregated(df, matching.distinct(), matching.columns, "left_semi")
        return df if all(map(_is_snapshot, live_folders)) else self._merge(df)

    def scan(self) -> DataFrame:
        """Return the unmerged rows of the latest snapshot, if any, and all later batches."""
        return self._scan(self._live_folders())

    def read_batch(self, batch_id: int) -> DataFrame:
        """Return the rows of a single committed batch."""
        return self._scan([f"batch-{batch_id}"])

    def superseded_folders(self) -> list[str]:
        """List the folders that new readers no longer need, for a retention policy to expire."""
        names = set(self._finished()) - set(self._live_folders())
        return [f"{self._folder}/{name}" for name in sorted(names)]

    @cached_property
    def _schema(self) -> StructType:
        return StructType.fromDDL(self._columns)

    def _finished(self) -> list[str]:
        return list_committed_subfolders(self._spark, self._folder)

    def _live_folders(self) -> list[str]:
        committed_folders = self._finished()
        snapshot_id = _get_last_snapshot_number(committed_folders)
        return [
            name
            for name in committed_folders
            if name == f"snapshot-{snapshot_id}"
            or _parse_batch_number(name) > snapshot_id
        ]

    def _scan(self, names: Sequence[str]) -> DataFrame:
        if self._buckets and names:
            return self._buckets.read(names, self._columns)
        paths = [f"{self._folder}/{name}" for name in names]
        df = self._spark.read.schema(self._schema).parquet(*paths)
        # An always-false filter marks the relation as empty, so the optimizer can prune its joins.
        return df if names else df.filter(lit(False))

    def _write(self, df: DataFrame, name: str) -> None:
        df = df.to(self._schema)
        with defaults(
            df.sparkSession, _TIMESTAMP_MICROS_SETTINGS if self._order else {}
        ):
            if self._buckets:
                self._buckets.write(df, name, self._order, _SUCCESS_MARKER_OPTIONS)
            else:
                df = df.sortWithinPartitions(*self._order) if self._order else df
                df.write.options(**_SUCCESS_MARKER_OPTIONS).parquet(
                    f"{self._folder}/{name}", "overwrite"
                )
        log.info("stored %s of %s", name, self._folder)


class KeyedTable(BatchTable):
    """A table with one row per key, where a later batch replaces or deletes earlier rows.

    ``read(matching=...)`` may filter on key columns only.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = SNAPSHOT_INTERVAL,
        layout: TableLayout = TableLayout(),
    ) -> None:
        versioned_schema = f"{schema}, _batch long, _deleted boolean"
        super().__init__(
            spark, folder, versioned_schema, self._newest, snapshot_every, layout
        )
        self._keys = list(keys)

    def upsert(
        self, batch_id: int, df: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Upsert the rows in ``df`` and delete the keys in ``deletes``.

        Keys must be unique within each input. A key present in both is upserted. Non-key columns of
        ``deletes`` are stored in the tombstone so that ``read(where=...)`` can match it on them.
        """
        changes = df.withColumn("_deleted", lit(False))
        if deletes is not None:
            tombstones = deletes.withColumn("_deleted", lit(True))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self.append(batch_id, changes.withColumn("_batch", lit(batch_id)))

    def read(
        self, matching: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Return the current row per key, optionally filtered by ``matching`` and ``where``."""
        return super().read(matching, where).drop("_batch", "_deleted")

    def _newest(self, df: DataFrame) -> DataFrame:
        # A key has at most two rows per live folder, so window partitions stay small.
        newest_first = Window.partitionBy(*self._keys).orderBy(
            desc("_batch"), "_deleted"
        )
        ranked_df = df.withColumn("_age", row_number().over(newest_first))
        return ranked_df.filter((col("_age") == 1) & ~col("_deleted")).drop("_age")


def _parse_batch_number(name: str) -> int:
    return int(name.partition("-")[2])


def _is_snapshot(name: str) -> bool:
    return name.startswith("snapshot-")


def _get_last_snapshot_number(names: Sequence[str]) -> int:
    return max(map(_parse_batch_number, filter(_is_snapshot, names)), default=-1)
