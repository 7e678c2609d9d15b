"""Streaming file ingestion.

Both jobs accept either parsed records from the feed readers (with ``streaming=True`` and
``OnMalformed.MARK``) or a stream of raw deliveries in which no file spans multiple batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    sha2,
    struct,
    timestamp_seconds,
    to_json,
    unhex,
)

from orderlens.functions.money import line_amount
from orderlens.functions.times import parse_timestamp
from orderlens.operators.periods import may_overlap_days
from orderlens.schemas import ITEM_SCHEMA
from orderlens.sources.batch_tables import BatchTable, TableLayout
from orderlens.sources.deliveries import parse_item_deliveries, parse_payment_deliveries
from orderlens.sources.feeds import (
    MALFORMED_TEXT,
    STANDARD_CSV,
    CsvFormat,
    malformed,
    well_formed,
)
from orderlens.streaming.job import StreamingJob, cached

_QUARANTINE_SCHEMA = f"arquivo string, {MALFORMED_TEXT} string"
_FLAT_PAYMENT_SCHEMA = """
    id_pedido string, forma_pagamento string, valor_pagamento decimal(18,2), status boolean,
    data_processamento string, fraude boolean, score decimal(5,4)
"""


class _IngestStream(StreamingJob):
    """Appends well-formed records to ``table`` and malformed records to ``quarantine``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        layout: TableLayout = TableLayout(),
    ) -> None:
        super().__init__(spark, folder)
        self.table = BatchTable(spark, f"{folder}/table", schema, layout=layout)
        self.quarantine = BatchTable(spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA)

    def _rows_to_add(self, records: DataFrame) -> DataFrame:
        return records

    def _store(self, batch: int, changes: DataFrame) -> None:
        with cached(changes) as records:
            self.table.append(batch, self._rows_to_add(well_formed(records)))
            self.quarantine.append(batch, malformed(records))

    def _is_stored(self, batch: int) -> bool:
        return self.quarantine.has_batch(batch)


class ItemIngestStream(_IngestStream):
    """Ingests each order file exactly once, keeping the source file name on every parsed row."""

    def __init__(
        self, spark: SparkSession, folder: str, layout: CsvFormat = STANDARD_CSV
    ) -> None:
        super().__init__(spark, folder, f"arquivo string, {ITEM_SCHEMA.toDDL()}")
        self._layout = layout

    def result(self) -> DataFrame:
        """Return the loaded and quarantined record counts and the total loaded value per file."""
        records = self.table.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return records.groupBy("arquivo").agg(
            count_if(col(MALFORMED_TEXT).isNull()).alias("loaded_count"),
            count(MALFORMED_TEXT).alias("quarantined_count"),
            F.sum(line_amount()).alias("loaded_value"),
        )

    def _changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def _store(self, batch: int, changes: DataFrame) -> None:
        if MALFORMED_TEXT in changes.columns:
            super()._store(batch, changes)
            return
        # Header detection needs all of a file's lines, so parse deliveries per micro-batch.
        with cached(changes) as lines:
            super()._store(batch, parse_item_deliveries(lines, self._layout))


class PaymentIngestStream(_IngestStream):
    """Ingests payment records, deduplicating across files however late a duplicate arrives.

    Each batch is deduplicated, then anti-joined with the stored records for the same days. Those
    are split into ``buckets`` by a SHA-256 digest; only the digest is read, and never shuffled.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int | None = None
    ) -> None:
        schema = f"{_FLAT_PAYMENT_SCHEMA}, _time timestamp, _digest binary"
        super().__init__(
            spark, folder, schema, TableLayout(["_time"], "_digest", buckets)
        )

    def result(self) -> DataFrame:
        """Return the deduplicated payment records."""
        return self.table.read().drop("_time", "_digest")

    def _changes(self, stream_df: DataFrame) -> DataFrame:
        is_parsed = MALFORMED_TEXT in stream_df.columns
        return stream_df if is_parsed else parse_payment_deliveries(stream_df)

    def _rows_to_add(self, records: DataFrame) -> DataFrame:
        flat_df = records.select("*", "avaliacao_fraude.*").drop(
            "arquivo", "avaliacao_fraude"
        )
        # Records without a valid timestamp default to the Unix epoch.
        epoch = timestamp_seconds(lit(0))
        ts = coalesce(parse_timestamp(col("data_processamento")), epoch)
        digest = unhex(sha2(to_json(struct(*flat_df.columns)), 256))
        existing_df = self.table.read(
            where=may_overlap_days(flat_df.select(ts, ts), "_time", "_time")
        )
        incoming_df = flat_df.distinct().withColumns({"_time": ts, "_digest": digest})
        return incoming_df.join(existing_df, "_digest", "left_anti")
