"""Ingestion jobs that run against a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from orderlens.functions.money import line_amount, sum_or_zero
from orderlens.operators.cleaning import union_with_label
from orderlens.plans.ingest import loading, repair
from orderlens.sources.deliveries import parse_item_deliveries, parse_payment_deliveries
from orderlens.sources.feeds import (
    export_feeds,
    read_items_csv,
    read_payments_json,
    well_formed,
)
from orderlens.sources.parquet import write_parquet
from orderlens.sources.scratch import materialize, new_scratch_path, temporary_folder
from orderlens.sources.tables import Tables


def scan_items_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all delivered CSV files into typed, well-formed order lines with their file name."""
    return well_formed(parse_item_deliveries(Tables(spark, data_dir).item_deliveries))


def scan_payments_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all delivered JSON files into typed, well-formed payments with their file name."""
    return well_formed(
        parse_payment_deliveries(Tables(spark, data_dir).payment_deliveries)
    )


def strict_ingest_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only fully valid order files and return the validation result for each file."""
    deliveries = Tables(spark, data_dir).item_deliveries
    records = parse_item_deliveries(deliveries)
    return loading.load_files_strict(
        records, deliveries, new_scratch_path(spark, "order-files")
    )


def strict_ingest_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only fully valid payment files and return the validation result for each file."""
    deliveries = Tables(spark, data_dir).payment_deliveries
    records = parse_payment_deliveries(deliveries)
    return loading.load_files_strict(
        records, deliveries, new_scratch_path(spark, "payment-files")
    )


def report_from_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report from delivered files, quarantining malformed records."""
    tables = Tables(spark, data_dir)
    return loading.publish_report_with_quarantine(
        parse_item_deliveries(tables.item_deliveries),
        parse_payment_deliveries(tables.payment_deliveries),
        new_scratch_path(spark, "report"),
        new_scratch_path(spark, "quarantine"),
    )


def repaired_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read order lines, fixing column order and decimal commas and dropping duplicate files."""
    return repair.read_repaired_items(Tables(spark, data_dir).item_deliveries)


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid order lines partitioned by month, and quarantine the rest with a reason."""
    items = Tables(spark, data_dir).items
    return loading.write_clean_lines(
        items,
        new_scratch_path(spark, "clean-lines"),
        new_scratch_path(spark, "quarantine"),
    )


def export_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both feeds, read them back in strict mode, and return record counts and totals."""
    tables = Tables(spark, data_dir)

    def compute_totals(records: DataFrame, amount: Column) -> DataFrame:
        return records.agg(
            count("*").alias("record_count"), sum_or_zero(amount).alias("value")
        )

    with temporary_folder(spark, "feeds") as export_dir:
        items_path, payments_path = export_feeds(
            tables.items, tables.payments, export_dir
        )
        items = compute_totals(read_items_csv(spark, items_path), line_amount())
        payments = compute_totals(
            read_payments_json(spark, payments_path), col("valor_pagamento")
        )
        return materialize(
            union_with_label("table_name", pedidos=items, pagamentos=payments)
        )


def order_lines_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the order lines as Snappy Parquet so that multiple jobs can read the same rows."""
    return write_parquet(
        Tables(spark, data_dir).items, new_scratch_path(spark, "order-lines")
    )
