"""Build the report of orders whose payment was declined despite passing the fraud check.

These declines represent lost legitimate sales. Each row pairs an order total with one qualifying
payment, so an order declined twice appears twice, each time with its full total.

Lines and payments are pre-aggregated, so a heavily skewed order id contributes only a few rows to
the join. The payment counts are then expanded back into rows across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, explode, least, lit

from orderlens.functions.outcomes import LEGITIMATE_DECLINE, PaymentOutcome
from orderlens.functions.times import REPORTING_YEAR, Period
from orderlens.operators.orders import order_totals
from orderlens.operators.payments import filter_outcome, select_payment_methods
from orderlens.operators.ranking import with_global_row_number, sort_evenly, top_rows
from orderlens.operators.repeats import count_duplicates, repeat_rows
from orderlens.schemas import REPORT_COLUMNS

# Ascending, nulls first. The order id is a tiebreaker that keeps previews and pages deterministic.
REPORT_ORDER = ("uf", "forma_pagamento", "data_pedido", "id_pedido")

PREVIEW_ROWS = 100


def count_payments_by_method(
    payments: DataFrame, outcome: PaymentOutcome = LEGITIMATE_DECLINE
) -> DataFrame:
    """Count qualifying payments per order and payment method as ``copies``."""
    return count_duplicates(select_payment_methods(filter_outcome(payments, outcome)))


def join_payments(totals: DataFrame, payments: DataFrame) -> DataFrame:
    """Inner join order totals to ``payments`` on the exact order id.

    Both sides grow with the data, so neither has a broadcast hint.
    """
    return totals.join(payments, "id_pedido")


def build_deduplicated_report(
    items: DataFrame,
    payments: DataFrame,
    period: Period | None = REPORTING_YEAR,
    outcome: PaymentOutcome = LEGITIMATE_DECLINE,
) -> DataFrame:
    """Build the report with identical rows deduplicated and counted in ``copies``."""
    matches = join_payments(
        order_totals(items, period), count_payments_by_method(payments, outcome)
    )
    return matches.select(*REPORT_COLUMNS, "copies")


def build_report(
    items: DataFrame,
    payments: DataFrame,
    period: Period | None = REPORTING_YEAR,
    outcome: PaymentOutcome = LEGITIMATE_DECLINE,
) -> DataFrame:
    """Build the unsorted report for a payment ``outcome`` and orders in ``period``, if set."""
    return repeat_rows(
        build_deduplicated_report(items, payments, period, outcome), "copies"
    )


def build_sorted_report(
    items: DataFrame,
    payments: DataFrame,
    period: Period = REPORTING_YEAR,
    outcome: PaymentOutcome = LEGITIMATE_DECLINE,
) -> DataFrame:
    """Build the report sorted by state, payment method and order time."""
    return sort_evenly(build_report(items, payments, period, outcome), REPORT_ORDER)


def add_row_positions(report: DataFrame) -> DataFrame:
    """Add a global ``row_position`` in report sort order, for pagination and export."""
    return with_global_row_number(report, REPORT_ORDER, "row_position")


def preview(report: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``limit`` report rows with their ``row_position``, without a full sort."""
    return top_rows(report, REPORT_ORDER, limit, "row_position")


def preview_deduplicated(
    deduplicated: DataFrame, limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Compute ``preview`` from ``build_deduplicated_report``, expanding only the first rows."""
    repeats = array_repeat(lit(0), least("copies", lit(limit)).cast("int"))
    first_rows = (
        deduplicated.orderBy(*REPORT_ORDER)
        .limit(limit)
        .withColumn("copies", explode(repeats))
    )
    return preview(first_rows.drop("copies"), limit)
