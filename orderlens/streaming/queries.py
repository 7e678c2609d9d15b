"""Queries that replay stored tables through the streaming jobs."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.scratch import new_scratch_path
from orderlens.sources.tables import Tables
from orderlens.streaming.declines import DeclineBurstStream, DeclineWindowStream
from orderlens.streaming.ingest import ItemIngestStream, PaymentIngestStream
from orderlens.streaming.replay import replay
from orderlens.streaming.report import ReportStream
from orderlens.streaming.sessions import SessionStream
from orderlens.streaming.timeouts import PaymentTimeoutStream


def stream_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the report incrementally from the order line and payment streams."""
    tables = Tables(spark, data_dir)
    job = ReportStream(spark, new_scratch_path(spark, "report-stream"))
    return replay(job, tables.items.drop("produto", "id_cliente"), tables.payments)


def stream_ingest_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest order files as they land, and count the loaded and quarantined records per file."""
    job = ItemIngestStream(spark, new_scratch_path(spark, "item-stream"))
    return replay(job, Tables(spark, data_dir).item_deliveries)


def stream_ingest_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest payment files as they land, dropping duplicate records."""
    job = PaymentIngestStream(spark, new_scratch_path(spark, "payment-stream"))
    return replay(job, Tables(spark, data_dir).payment_deliveries)


def stream_decline_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count legitimate declines per payment method in sliding one-hour windows."""
    job = DeclineWindowStream(spark, new_scratch_path(spark, "decline-windows"))
    return replay(job, Tables(spark, data_dir).payments.drop("id_pedido"))


def stream_decline_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on orders declined three or more times within ten minutes."""
    job = DeclineBurstStream(spark, new_scratch_path(spark, "decline-bursts"))
    return replay(job, Tables(spark, data_dir).payments)


def stream_payment_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on orders that have no approved payment within 72 hours."""
    tables = Tables(spark, data_dir)
    job = PaymentTimeoutStream(spark, new_scratch_path(spark, "payment-timeouts"))
    return replay(job, tables.items.drop("produto", "id_cliente"), tables.payments)


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each customer's order lines into purchase sessions as they arrive."""
    job = SessionStream(spark, new_scratch_path(spark, "sessions"))
    return replay(job, Tables(spark, data_dir).items.drop("produto"))
