"""Payment analyses that run against a directory of tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.times import PREVIOUS_YEAR, REPORTING_YEAR
from orderlens.plans.payments import methods, recovery, retries, settlement
from orderlens.plans.payments.allocation import allocate_payments
from orderlens.plans.payments.strays import match_orphan_payments
from orderlens.sources.tables import Tables


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's value with its approved payments."""
    tables = Tables(spark, data_dir)
    return settlement.reconcile(tables.items, tables.payments)


def orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments with no matching order line and classify the likely cause."""
    tables = Tables(spark, data_dir)
    return settlement.classify_orphan_payments(
        tables.payments, tables.items, tables.legacy_items
    )


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders charged the same amount twice within ten minutes."""
    return settlement.find_double_charges(Tables(spark, data_dir).payments)


def unpaid_order_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders still unpaid at the end of the reporting year by state and age."""
    tables = Tables(spark, data_dir)
    last_day = REPORTING_YEAR.end - timedelta(days=1)
    return settlement.age_unpaid_orders(tables.items, tables.payments, last_day)


def monthly_state_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ordered and paid value by state and month, for comparison with declines."""
    tables = Tables(spark, data_dir)
    return settlement.aggregate_revenue_by_state_and_month(
        tables.items, tables.payments
    )


def declined_order_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order in the report with its recovery time and payment method, if any."""
    tables = Tables(spark, data_dir)
    return recovery.trace_recovery(tables.items, tables.payments)


def declined_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily count and value of reported orders that are still unpaid."""
    return recovery.compute_daily_backlog(declined_order_recovery(spark, data_dir))


def recovery_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative recovery rate by days since decline, to help schedule follow-ups."""
    return recovery.estimate_recovery_curve(
        Tables(spark, data_dir).payments, REPORTING_YEAR.end
    )


def retry_method_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retry counts and approval rates by declined method and retry method."""
    return retries.compute_method_transitions(Tables(spark, data_dir).payments)


def eventual_approval_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each declined method's probability of approval after any number of retries."""
    return retries.estimate_approval_probabilities(Tables(spark, data_dir).payments)


def payment_outcome_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate payment status and fraud label by month and method."""
    return methods.build_outcome_matrix(Tables(spark, data_dir).payments)


def decline_rate_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the year-over-year change in the legitimate decline rate by method and amount."""
    payments = Tables(spark, data_dir).payments
    return methods.decompose_decline_rate_change(
        payments, PREVIOUS_YEAR, REPORTING_YEAR
    )


def payment_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the time from order to payment decision."""
    tables = Tables(spark, data_dir)
    return methods.compute_delay_percentiles(tables.items, tables.payments)


def daily_decline_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a method's legitimate decline rate spiked above its baseline."""
    return methods.detect_decline_spikes(Tables(spark, data_dir).payments)


def method_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive days of decline spikes into outages, with their excess declines."""
    return methods.group_spikes_into_outages(daily_decline_spikes(spark, data_dir))


def payment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each order's approved amount to its products, exact to the cent."""
    tables = Tables(spark, data_dir)
    return allocate_payments(tables.items, tables.payments)


def stray_payment_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match payments with a missing or unknown id to the most likely order by amount and time."""
    tables = Tables(spark, data_dir)
    return match_orphan_payments(tables.items, tables.legacy_items, tables.payments)
