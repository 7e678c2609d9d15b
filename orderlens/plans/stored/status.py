"""Current and historical payment status of each order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_micros

from orderlens.functions.outcomes import any_true, fraud_label
from orderlens.operators.payments import get_valid_payments
from orderlens.operators.sequences import with_lead
from orderlens.sources.batch_tables import SNAPSHOT_INTERVAL, BatchTable

_SCHEMA = """
    id_pedido string, last_time timestamp, status boolean, fraude boolean, forma_pagamento string,
    ever_approved boolean
"""


def _to_status_rows(payments: DataFrame) -> DataFrame:
    """Map each valid payment to a row in the status table's schema."""
    return get_valid_payments(payments).select(
        "id_pedido",
        col("processed_at").alias("last_time"),
        "status",
        fraud_label().alias("fraude"),
        "forma_pagamento",
        col("status").alias("ever_approved"),
    )


def _latest_outcome() -> Column:
    """Aggregate a group to its latest outcome, regardless of row order or duplicates."""
    # The minimum is the latest timestamp. Ties are broken by status, then fraud flag (true, false,
    # null), then payment method (ascending, nulls last).
    sort_key = struct(
        -unix_micros("last_time"),
        col("status").isNull(),
        ~col("status"),
        col("fraude").isNull(),
        ~col("fraude"),
        col("forma_pagamento").isNull(),
        struct("last_time", "status", "fraude", "forma_pagamento").alias("outcome"),
    )
    return F.min(sort_key)["outcome"].alias("outcome")


def _get_latest_per_order(outcomes: DataFrame) -> DataFrame:
    return (
        outcomes.groupBy("id_pedido")
        .agg(_latest_outcome(), any_true(col("ever_approved")).alias("ever_approved"))
        .select("id_pedido", "outcome.*", "ever_approved")
    )


def build_status_history(payments: DataFrame) -> DataFrame:
    """Build each order's SCD Type 2 status history; the current row has no ``valid_to``."""
    status_versions = (
        _to_status_rows(payments)
        .groupBy("id_pedido", col("last_time").alias("valid_from"))
        .agg(_latest_outcome())
        .select("id_pedido", "outcome.*", "valid_from")
        .drop("last_time")
    )
    return with_lead(
        status_versions, "id_pedido", "valid_from", [], col("valid_from"), "valid_to"
    )


class PaymentStatusTable:
    """One row per order with its latest payment, and whether any payment was ever approved.

    Conflicts are resolved by row values, never by arrival order, so an upsert does not need to
    read the table. It appends its deduplicated batch, which is merged with the existing rows on
    read or during compaction.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = BatchTable(
            spark, folder, _SCHEMA, _get_latest_per_order, SNAPSHOT_INTERVAL
        )

    def upsert(self, payments: DataFrame) -> None:
        """Upsert a batch of payments idempotently. Older records never overwrite newer ones."""
        self._table.append(
            self._table.last_batch() + 1,
            _get_latest_per_order(_to_status_rows(payments)),
        )

    def compact(self) -> None:
        """Compact to one row per order. This also runs automatically every few dozen upserts."""
        self._table.snapshot()

    def read(self) -> DataFrame:
        """Return the current status row for each order."""
        return self._table.read()
