"""Jobs that write and update tables, reading their input tables from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from orderlens.functions.times import LAST_QUARTER, REPORTING_YEAR, Period
from orderlens.operators import orders
from orderlens.operators.payments import filter_processed_before
from orderlens.plans.stored.compaction import compact
from orderlens.plans.stored.documents import (
    build_documents,
    build_pages,
    export_documents,
)
from orderlens.plans.stored.incremental import IncrementalReport, merge_monthly_batches
from orderlens.plans.stored.legacy import MergedOrderTotals
from orderlens.plans.stored.monthly import backfill_months, load_months
from orderlens.plans.stored.retention import (
    erase_inactive_customer_data,
    derive_partition_month,
)
from orderlens.plans.stored.status import PaymentStatusTable, build_status_history
from orderlens.plans.stored.warehouse import SalesWarehouse
from orderlens.sources.month_tables import MonthTable
from orderlens.sources.parquet import write_parquet
from orderlens.sources.scratch import new_scratch_path
from orderlens.sources.tables import Tables

_BACKFILL_PERIOD = Period(date(2025, 9, 1), REPORTING_YEAR.end)
_UPSERT_BATCHES = 3
_SMALL_LOAD_COUNT = 8


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exact total of every order, regardless of year or payment status."""
    totals = orders.order_totals(Tables(spark, data_dir).items)
    return write_parquet(totals, new_scratch_path(spark, "order-totals"))


def report_month_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report as of 1 October, then backfill September through December."""
    tables = Tables(spark, data_dir)
    path = new_scratch_path(spark, "monthly-report")
    load_months(
        tables.items, filter_processed_before(tables.payments, LAST_QUARTER.start), path
    )
    return backfill_months(tables.items, tables.payments, path, _BACKFILL_PERIOD)


def report_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report incrementally by merging monthly batches of order lines and payments."""
    tables = Tables(spark, data_dir)
    report = IncrementalReport(spark, new_scratch_path(spark, "incremental-report"))
    merge_monthly_batches(
        report, tables.items, tables.payments, REPORTING_YEAR.start.year
    )
    return report.folded()


def merge_legacy_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the legacy order totals, then merge in the current orders, which take precedence."""
    tables = Tables(spark, data_dir)
    totals = MergedOrderTotals(spark, new_scratch_path(spark, "merged-totals"))
    totals.load_legacy(tables.legacy_items)
    totals.merge(tables.items)
    return totals.read()


def payment_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each order's latest payment status from out-of-order batches."""
    payments = Tables(spark, data_dir).payments
    table = PaymentStatusTable(spark, new_scratch_path(spark, "payment-status"))
    batch_id_col = pmod(
        xxhash64("id_pedido", "data_processamento"), lit(_UPSERT_BATCHES)
    )
    for batch_id in range(_UPSERT_BATCHES):
        table.upsert(payments.filter(batch_id_col == batch_id))
    table.compact()
    return table.read()


def payment_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each order's status history with validity intervals, for point-in-time queries."""
    history = build_status_history(Tables(spark, data_dir).payments)
    return write_parquet(history, new_scratch_path(spark, "payment-history"))


def order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each order with its lines and payment records as one JSON document."""
    tables = Tables(spark, data_dir)
    documents = build_documents(tables.items, tables.payments)
    return export_documents(documents, new_scratch_path(spark, "order-documents"))


def order_document_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export orders as size-limited JSON pages, to support orders too large for one document."""
    tables = Tables(spark, data_dir)
    pages = build_pages(tables.items, tables.payments)
    return export_documents(pages, new_scratch_path(spark, "order-pages"))


def sales_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load lines before, during and after the reporting year as facts with stable surrogate keys."""
    items = Tables(spark, data_dir).items
    warehouse = SalesWarehouse(spark, new_scratch_path(spark, "sales-warehouse"))
    items_after_year = items.filter(
        col("data_criacao") >= REPORTING_YEAR.end.isoformat()
    )
    warehouse.load(
        1, orders.get_valid_lines(items, Period.before(REPORTING_YEAR.start))
    )
    warehouse.load(2, orders.get_valid_lines(items, REPORTING_YEAR))
    warehouse.load(3, orders.get_valid_lines(items_after_year))
    return warehouse.sales()


def erase_inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the tables and erase from the copies customers last active before the reporting year."""
    tables, copies = Tables(spark, data_dir), []
    for df in (tables.items, tables.legacy_items, tables.payments):
        copies.append(MonthTable(spark, new_scratch_path(spark, "retained"), df.schema))
        copies[-1].append(df, derive_partition_month(df))
    return erase_inactive_customer_data(*copies, REPORTING_YEAR.start)


def compact_order_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order lines in many small batches, then compact each month partition."""
    items = Tables(spark, data_dir).items
    table = MonthTable(spark, new_scratch_path(spark, "order-store"), items.schema)
    batch_id_col = pmod(xxhash64("id_pedido", "produto"), lit(_SMALL_LOAD_COUNT))
    for batch_id in range(_SMALL_LOAD_COUNT):
        table.append(
            items.filter(batch_id_col == batch_id), derive_partition_month(items)
        )
    return compact(table)
