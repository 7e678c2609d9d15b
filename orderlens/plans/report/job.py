"""Batch job that reads the feed directories and publishes a sorted Parquet report."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.ranking import sort_evenly
from orderlens.plans.report.declined import REPORT_ORDER, preview, build_report
from orderlens.plans.report.settings import ReportSettings
from orderlens.session import configure
from orderlens.sources.feeds import OnMalformed, read_items_csv, read_payments_json
from orderlens.sources.filesystem import require_inputs_outside_output
from orderlens.sources.parquet import publish_parquet
from orderlens.sources.scratch import staged

log = logging.getLogger(__name__)


def read_feeds(
    spark: SparkSession,
    settings: ReportSettings,
    on_malformed: OnMalformed | None = None,
    streaming: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Read order lines and payments. If given, ``on_malformed`` overrides the configured policy."""
    configure(spark)
    require_inputs_outside_output(
        spark, settings.output_path, [settings.items_path, settings.payments_path]
    )
    policy = on_malformed or settings.on_malformed
    return (
        read_items_csv(spark, settings.items_path, settings.csv, policy, streaming),
        read_payments_json(spark, settings.payments_path, policy, streaming),
    )


def _write_sorted(report: DataFrame, path: str, *partition_columns: str) -> DataFrame:
    return publish_parquet(
        sort_evenly(report, [*partition_columns, *REPORT_ORDER]),
        path,
        partition_columns,
    )


def publish_report(report: DataFrame, path: str, *partition_columns: str) -> DataFrame:
    """Overwrite ``path`` with the sorted, optionally partitioned report, and read it back.

    The previous report is kept until the new one is complete. Rows are staged in scratch storage
    first, so that the sort samples a small table instead of running the join twice.
    """
    with staged(report) as staged_report:
        return _write_sorted(staged_report, path, *partition_columns)


def log_preview(first_rows: DataFrame) -> None:
    """Log the report's first rows without truncation."""
    for row in first_rows.collect():
        log.info("%s", row)


def run_report_job(
    spark: SparkSession,
    settings: ReportSettings,
    show_preview: Callable[[DataFrame], None] = log_preview,
) -> DataFrame:
    """Read both feeds once, publish the report, preview it, and return it as written.

    A missing path, malformed record or failed write raises an error and leaves the previous report
    unchanged. After any failure, the job can be rerun without manual cleanup.
    """
    items, payments = read_feeds(spark, settings)
    with staged(build_report(items, payments, settings.period)) as report:
        if report.isEmpty():
            # Spark may skip one side of a join when the other is empty, hiding malformed records.
            log.info(
                "no match in %d lines and %d payments", items.count(), payments.count()
            )
        published = _write_sorted(report, settings.output_path)
    log.info("published the report to %s", settings.output_path)
    show_preview(preview(published))
    return published
