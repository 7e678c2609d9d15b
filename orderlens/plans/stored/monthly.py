"""Store the report partitioned by order month, so that individual months can be backfilled."""

from datetime import date

from pyspark.sql import DataFrame

from orderlens.functions.times import REPORTING_YEAR, Period, month_start
from orderlens.operators.ranking import sort_evenly
from orderlens.plans.report.declined import REPORT_ORDER, build_report
from orderlens.plans.report.job import publish_report
from orderlens.sources.parquet import write_parquet
from orderlens.sources.scratch import staged


def _build_monthly_report(
    items: DataFrame, payments: DataFrame, period: Period
) -> DataFrame:
    report = build_report(items, payments, period)
    return report.select(month_start("data_pedido").alias("order_month"), "*")


def _get_full_months(period: Period) -> set[date]:
    bounds = (period.start, period.end)
    if any(bound != date(bound.year, bound.month, 1) for bound in bounds):
        raise ValueError(
            f"a backfill runs between first days of months, not over {period}"
        )
    start, stop = (bound.year * 12 + bound.month - 1 for bound in bounds)
    return {date(month // 12, month % 12 + 1, 1) for month in range(start, stop)}


def load_months(
    items: DataFrame, payments: DataFrame, path: str, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Overwrite the whole table with the report for ``period`` and return the written data."""
    return publish_report(
        _build_monthly_report(items, payments, period), path, "order_month"
    )


def backfill_months(
    items: DataFrame, payments: DataFrame, path: str, period: Period
) -> DataFrame:
    """Overwrite the month partitions in ``period`` and return the whole table.

    Other partitions are left untouched. A month that no longer has any rows is truncated.
    """
    spark = items.sparkSession
    months = _get_full_months(period)
    with staged(_build_monthly_report(items, payments, period)) as rebuilt:
        writer = sort_evenly(rebuilt, ["order_month", *REPORT_ORDER]).write
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            path, mode="overwrite", partitionBy="order_month", compression="snappy"
        )
        written_months = {
            row.order_month
            for row in rebuilt.select("order_month").distinct().collect()
        }
        for month in months - written_months:
            write_parquet(
                rebuilt.drop("order_month").limit(0), f"{path}/order_month={month}"
            )
    return spark.read.schema(rebuilt.schema).parquet(path).select(*rebuilt.columns)
