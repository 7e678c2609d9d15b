"""Alerts for orders that are not paid in time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    timestamp_add,
    when,
)

from orderlens.functions.outcomes import LEGITIMATE_DECLINE
from orderlens.functions.times import timestamp_literal
from orderlens.operators.joins import join_materialized
from orderlens.operators.orders import get_valid_lines
from orderlens.operators.payments import get_valid_payments
from orderlens.operators.periods import may_overlap_days
from orderlens.sources.batch_tables import SNAPSHOT_INTERVAL, BatchTable, TableLayout
from orderlens.streaming.job import UpsertJob

_ALERT_SCHEMA = "id_pedido string, order_time timestamp, decline_count long"
_DECLINE_SCHEMA = "id_pedido string, declined_at timestamp, records long"


def _get_latest_counts(declines: DataFrame) -> DataFrame:
    """Return the latest record count per order and decline time (the max, as counts only grow)."""
    return declines.groupBy("id_pedido", "declined_at").agg(
        F.max("records").alias("records")
    )


class PaymentTimeoutStream(UpsertJob):
    """Tracks orders that have no approved payment within ``hours`` of their first line.

    The state store holds each order's earliest line and approval times. An order stays in the
    output until it has an approval by its deadline, so a late-arriving payment can retract an
    alert, and a late-arriving older line can raise one by moving the deadline earlier.

    The state also counts each order's declines. Stored declines are read only for orders declined
    both before and after their deadline, and only for the days up to that deadline.
    """

    def __init__(self, spark: SparkSession, folder: str, hours: int = 72) -> None:
        super().__init__(spark, folder, _ALERT_SCHEMA, ["id_pedido"])
        self._deadline = timestamp_add("HOUR", lit(hours), "order_time")
        self._declines = BatchTable(
            spark,
            f"{folder}/declines",
            _DECLINE_SCHEMA,
            _get_latest_counts,
            SNAPSHOT_INTERVAL,
            TableLayout(order=["declined_at"]),
        )

    def alerts(self, now: datetime) -> DataFrame:
        """Return the orders overdue as of ``now``; ``result`` treats all deadlines as expired."""
        return self.result().filter(self._deadline < timestamp_literal(now))

    def _changes(self, items: DataFrame, payments: DataFrame) -> DataFrame:
        """Aggregate to one row per order (null ``declined_at``) plus one per decline time."""
        lines = get_valid_lines(items).select(
            "id_pedido", col("data_pedido").alias("order_time")
        )
        processed_at = col("processed_at")
        null_ts = lit(None).cast("timestamp")
        grouping_keys = when(col("status"), array(null_ts)).when(
            LEGITIMATE_DECLINE.matches(), array(null_ts, processed_at)
        )
        payment_events = get_valid_payments(payments).select(
            "id_pedido",
            when(col("status"), processed_at).alias("approved_at"),
            when(~col("status"), processed_at).alias("decline"),
            explode(grouping_keys).alias("declined_at"),
        )
        return (
            lines.unionByName(payment_events, allowMissingColumns=True)
            .groupBy("id_pedido", "declined_at")
            .agg(
                F.min("order_time").alias("order_time"),
                F.min("approved_at").alias("approved_at"),
                F.min("decline").alias("first_decline"),
                F.max("decline").alias("last_decline"),
                F.count("decline").alias("records"),
            )
        )

    def _store(self, batch: int, changes: DataFrame) -> None:
        with self._staged(changes) as staged_df:
            self._declines.append(
                batch, staged_df.filter(col("declined_at").isNotNull())
            )
            orders = staged_df.filter(col("order_time").isNotNull())
            paid_in_time = (col("approved_at") <= self._deadline).eqNullSafe(True)
            alerts = self._count_declines(orders.filter(~paid_in_time))
            self._table.upsert(
                batch, alerts, orders.filter(paid_in_time).select("id_pedido")
            )

    def _count_declines(self, unpaid_df: DataFrame) -> DataFrame:
        all_by_deadline = col("last_decline") <= self._deadline
        to_recount = unpaid_df.filter(
            (col("first_decline") <= self._deadline) & ~all_by_deadline
        )
        ranges = to_recount.select("first_decline", self._deadline)
        declines = self._declines.scan().filter(
            may_overlap_days(ranges, "declined_at", "declined_at")
        )
        deadlines = to_recount.select("id_pedido", self._deadline.alias("deadline"))
        matched_df = join_materialized(
            declines, deadlines, "id_pedido", ["declined_at"]
        )
        recounted_df = (
            _get_latest_counts(matched_df.filter("declined_at <= deadline"))
            .groupBy("id_pedido")
            .agg(F.sum("records").alias("in_time"))
        )
        count = coalesce(when(all_by_deadline, col("records")), "in_time", lit(0))
        return unpaid_df.join(recounted_df, "id_pedido", "left").withColumn(
            "decline_count", count
        )
