"""Streaming sessionization of customer order lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, make_dt_interval

from orderlens.functions.times import MINUTE, seconds_between, time_bucket
from orderlens.operators.orders import CUSTOMER_ORDER_KEYS, get_valid_lines
from orderlens.operators.periods import may_overlap_days
from orderlens.sources.batch_tables import TableLayout
from orderlens.streaming.job import UpsertJob, cached

_SESSION_SCHEMA = """
    id_cliente long, session_start timestamp, session_end timestamp, line_count long,
    session_value decimal(38,2)
"""


class SessionStream(UpsertJob):
    """Groups each customer's lines into sessions that end after ``gap_seconds`` of inactivity.

    Spark's session windows either drop late data or emit all sessions on every batch. This job
    instead merges each batch with its customers' stored sessions. It reads only sessions within
    the gap of the batch's dates, and writes only those that the batch creates, extends or merges.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap_seconds: int = 30 * MINUTE
    ) -> None:
        keys = ["id_cliente", "session_start"]
        super().__init__(
            spark, folder, _SESSION_SCHEMA, keys, TableLayout(order=["session_start"])
        )
        self._gap = gap_seconds

    def _changes(self, items: DataFrame) -> DataFrame:
        lines = get_valid_lines(items, keys=CUSTOMER_ORDER_KEYS)
        return lines.select("id_cliente", "data_pedido", "valor_item")

    def _store(self, batch: int, changes: DataFrame) -> None:
        with self._staged(self._pieces(changes)) as incoming_df:
            gap = make_dt_interval(secs=lit(self._gap))
            ranges = incoming_df.select(
                col("session_start") - gap, col("session_end") + gap
            )
            # Sessions only grow, so if one matches this filter, any that supersedes it does too.
            overlap_filter = may_overlap_days(ranges, "session_start", "session_end")
            existing_df = self._table.read(
                incoming_df.select("id_cliente"), overlap_filter
            )
            partial_sessions = incoming_df.unionByName(
                existing_df.withColumn("is_new", lit(False))
            )
            with cached(self._changed_sessions(partial_sessions)) as changed_df:
                sessions = changed_df.groupBy("id_cliente", "session").agg(
                    F.min("session_start").alias("session_start"),
                    F.max("session_end").alias("session_end"),
                    F.sum("line_count").alias("line_count"),
                    F.sum("session_value").alias("session_value"),
                )
                self._table.upsert(
                    batch, sessions, deletes=changed_df.filter(~col("is_new"))
                )

    def _pieces(self, lines: DataFrame) -> DataFrame:
        """Pre-aggregate order lines into partial sessions, one per customer and time bucket.

        Buckets are as wide as the gap, so lines in one bucket always share a session. The time
        range bounds a customer's number of partial and merged sessions, regardless of line count.
        """
        return (
            lines.groupBy(
                "id_cliente", time_bucket("data_pedido", self._gap).alias("slot")
            )
            .agg(
                F.min("data_pedido").alias("session_start"),
                F.max("data_pedido").alias("session_end"),
                count("*").alias("line_count"),
                F.sum("valor_item").alias("session_value"),
            )
            .drop("slot")
            .withColumn("is_new", lit(True))
        )

    def _changed_sessions(self, partial_sessions: DataFrame) -> DataFrame:
        """Assign each partial session a ``session`` number and keep the sessions with new data."""
        customer_window = Window.partitionBy("id_cliente").orderBy(
            "session_start", "is_new"
        )
        preceding_window = customer_window.rowsBetween(Window.unboundedPreceding, -1)
        idle_seconds = seconds_between(
            F.max("session_end").over(preceding_window), "session_start"
        )
        has_new_data = bool_or("is_new").over(
            Window.partitionBy("id_cliente", "session")
        )
        return (
            partial_sessions.withColumn("opens", idle_seconds > self._gap)
            .withColumn("session", count_if("opens").over(customer_window))
            .withColumn("has_news", has_new_data)
            .filter("has_news")
        )
