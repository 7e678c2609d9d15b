"""Query entry points for the report and its derived views, run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.times import LAST_QUARTER
from orderlens.plans.report import audit, declined, spread
from orderlens.plans.report.job import publish_report, run_report_job
from orderlens.plans.report.requests import build_requested_reports
from orderlens.plans.report.settings import ReportSettings
from orderlens.sources.feeds import export_feeds
from orderlens.sources.scratch import new_scratch_path, temporary_folder
from orderlens.sources.tables import Tables


def declined_orders_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting year's orders with a declined payment classified as legitimate."""
    tables = Tables(spark, data_dir)
    return declined.build_sorted_report(tables.items, tables.payments)


def report_legacy_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report from the legacy system's order lines."""
    tables = Tables(spark, data_dir)
    return declined.build_sorted_report(tables.legacy_items, tables.payments)


def report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both tables as feed files and run the file-to-file report job on them."""
    tables = Tables(spark, data_dir)
    with temporary_folder(spark, "feeds") as folder:
        items_path, payments_path = export_feeds(tables.items, tables.payments, folder)
        settings = ReportSettings(
            items_path, payments_path, new_scratch_path(spark, "report")
        )
        return run_report_job(spark, settings)


def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full report with global row numbers."""
    tables = Tables(spark, data_dir)
    return declined.add_row_positions(
        declined.build_report(tables.items, tables.payments)
    )


def report_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 rows of the report."""
    tables = Tables(spark, data_dir)
    return declined.preview_deduplicated(
        declined.build_deduplicated_report(tables.items, tables.payments)
    )


def report_by_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each requested report to its own sorted partition."""
    tables = Tables(spark, data_dir)
    reports = build_requested_reports(tables.items, tables.payments, tables.requests)
    return publish_report(
        reports, new_scratch_path(spark, "requested-reports"), "id_solicitacao"
    )


def report_line_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise why order lines are included or excluded, and the amount each filter removes."""
    tables = Tables(spark, data_dir)
    return audit.build_line_funnel(tables.items, tables.payments)


def report_missed_by_time_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report rows lost to unambiguous timestamps in unsupported formats."""
    tables = Tables(spark, data_dir)
    return audit.find_rows_dropped_by_time_format(tables.items, tables.payments)


def report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row-level diff between the current report and the report as of 1 October."""
    tables = Tables(spark, data_dir)
    return audit.find_changes_since(tables.items, tables.payments, LAST_QUARTER.start)


def report_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample for manual review, stratified by state and payment method."""
    tables = Tables(spark, data_dir)
    return audit.draw_audit_sample(tables.items, tables.payments)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quantiles by state, for legitimate declines and all other orders."""
    tables = Tables(spark, data_dir)
    return spread.estimate_order_value_quantiles(tables.items, tables.payments)
