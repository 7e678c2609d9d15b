"""Streaming jobs that monitor payment declines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    row_number,
    size,
    timestamp_seconds,
    unix_seconds,
    when,
    window,
)

from orderlens.functions.money import sum_or_zero
from orderlens.functions.outcomes import LEGITIMATE_DECLINE
from orderlens.functions.times import MINUTE
from orderlens.operators.cleaning import drop_null_keys
from orderlens.operators.payments import normalize_payments, get_valid_payments
from orderlens.operators.trailing import assign_overlapping_buckets
from orderlens.streaming.job import UpsertJob

_WINDOW_SCHEMA = """
    window_start timestamp, forma_pagamento string, payment_count long, decline_count long,
    declined_value decimal(38,2)
"""
_BURST_SCHEMA = (
    "id_pedido string, alert_time timestamp, first_time timestamp, decline_count long"
)


class DeclineWindowStream(UpsertJob):
    """Counts payments and legitimate declines per payment method in sliding windows.

    Running counts are kept in the state store, and each micro-batch upserts only changed windows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: str = "1 hour",
        slide: str = "15 minutes",
    ) -> None:
        super().__init__(
            spark, folder, _WINDOW_SCHEMA, ["window_start", "forma_pagamento"]
        )
        self._window = window("processed_at", length, slide)

    def _changes(self, payments: DataFrame) -> DataFrame:
        is_declined = LEGITIMATE_DECLINE.matches()
        return (
            drop_null_keys(normalize_payments(payments), "processed_at")
            .groupBy(self._window, "forma_pagamento")
            .agg(
                count("*").alias("payment_count"),
                count_if(is_declined).alias("decline_count"),
                sum_or_zero(when(is_declined, col("valor_pagamento"))).alias(
                    "declined_value"
                ),
            )
            .withColumn("window_start", col("window.start"))
        )


class DeclineBurstStream(UpsertJob):
    """Alerts on orders declined at least ``min_declines`` times within ``within_seconds``.

    State is keyed by order and time bucket, and holds the distinct epoch seconds of declines in
    that bucket or the previous one. This bounds the state per key even for an endless retry loop.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_declines: int = 3,
        within_seconds: int = 10 * MINUTE,
    ) -> None:
        super().__init__(spark, folder, _BURST_SCHEMA, ["id_pedido", "alert_time"])
        self._min_declines = min_declines
        self._span = within_seconds

    def _changes(self, payments: DataFrame) -> DataFrame:
        declines = get_valid_payments(payments.filter(~col("status")))
        return (
            assign_overlapping_buckets(declines, "processed_at", self._span, self._span)
            .groupBy("id_pedido", "slot")
            .agg(collect_set(unix_seconds("processed_at")).alias("seconds"))
            .filter(size("seconds") >= self._min_declines)
        )

    def _store(self, batch: int, changes: DataFrame) -> None:
        super()._store(batch, self._alerts(changes))

    def _alerts(self, buckets: DataFrame) -> DataFrame:
        epoch_second = col("second")
        desc_window = Window.partitionBy("id_pedido", "slot").orderBy(
            epoch_second.desc()
        )
        # An expanding frame runs in linear time. It also includes later declines, so subtract them.
        expanding_window = desc_window.rangeBetween(
            Window.unboundedPreceding, self._span
        )
        later_count = row_number().over(desc_window) - 1
        return (
            buckets.select("id_pedido", "slot", explode("seconds").alias("second"))
            .withColumns(
                {
                    "alert_time": timestamp_seconds(epoch_second),
                    "first_time": timestamp_seconds(
                        F.min(epoch_second).over(expanding_window)
                    ),
                    "decline_count": count("*").over(expanding_window) - later_count,
                }
            )
            .filter(epoch_second >= col("slot") * self._span)
            .filter(col("decline_count") >= self._min_declines)
        )
