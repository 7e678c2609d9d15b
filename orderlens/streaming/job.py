"""Base classes and helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderlens.session import configure, defaults, is_local
from orderlens.sources.batch_tables import KeyedTable, TableLayout
from orderlens.sources.scratch import temporary_folder

# With no watermark, state grows with the data, so store it on disk rather than on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _stream_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the default streaming config.

    Each shuffle partition keeps a state store open and is never coalesced, so local mode uses one
    partition per core.
    """
    if not is_local(spark):
        return _STATE_DEFAULTS
    cores = spark.sparkContext.defaultParallelism
    return {**_STATE_DEFAULTS, "spark.sql.shuffle.partitions": str(cores)}


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for the duration of the context to avoid recomputing it."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


class StreamingJob(ABC):
    """A streaming query that stores its checkpoint and output tables under one directory.

    Starting a job on a previously used directory resumes from its checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = configure(spark)
        self._checkpoint = f"{folder}/checkpoint"

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process available data and stop, or trigger at interval ``every``, e.g. '1 minute'."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self._changes(*streams).writeStream.outputMode("update").trigger(**trigger)
        )
        with defaults(self._spark, _stream_defaults(self._spark)):
            return writer.foreachBatch(self._handle).start(
                checkpointLocation=self._checkpoint
            )

    def _handle(self, changes: DataFrame, batch: int) -> None:
        if self._is_stored(batch):
            # The last run stopped between write and commit. Evaluate the batch to rebuild state.
            changes.write.format("noop").mode("append").save()
        else:
            self._store(batch, changes)

    @contextmanager
    def _staged(self, changes: DataFrame) -> Iterator[DataFrame]:
        """Stage a micro-batch as Parquet and read it back in the job's own session.

        Adaptive query execution is disabled in the session of a stateful stream.
        """
        with temporary_folder(self._spark, "micro-batch") as folder:
            changes.write.parquet(folder)
            yield self._spark.read.schema(changes.schema).parquet(folder)

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    @abstractmethod
    def _changes(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input streams."""

    @abstractmethod
    def _store(self, batch: int, changes: DataFrame) -> None:
        """Write one micro-batch. May be called again to retry an interrupted batch."""

    @abstractmethod
    def _is_stored(self, batch: int) -> bool:
        """Return whether ``_store`` has completed for the batch."""


class UpsertJob(StreamingJob):
    """A job that upserts each micro-batch into a single table with one row per key."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        layout: TableLayout = TableLayout(),
    ) -> None:
        super().__init__(spark, folder)
        self._table = KeyedTable(spark, f"{folder}/table", schema, keys, layout=layout)

    def result(self) -> DataFrame:
        """Return the current row for each key."""
        return self._table.read()

    def _store(self, batch: int, changes: DataFrame) -> None:
        self._table.upsert(batch, changes)

    def _is_stored(self, batch: int) -> bool:
        return self._table.has_batch(batch)
