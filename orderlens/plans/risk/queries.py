"""Query entry points for fraud analysis, run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.times import PREVIOUS_YEAR
from orderlens.plans.risk import scores, signals
from orderlens.sources.tables import Tables


def fraud_score_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the fraudulent and legitimate payments that each score threshold would block."""
    return scores.evaluate_thresholds(Tables(spark, data_dir).payments)


def fraud_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly score drift against the year before the reporting year."""
    return scores.compute_monthly_psi(
        Tables(spark, data_dir).payments, PREVIOUS_YEAR.start.year
    )


def fraud_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate raw fraud scores to the probability of a payment being labelled as fraud."""
    return scores.calibrate(Tables(spark, data_dir).payments)


def order_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its customer's rolling order counts and spend."""
    return signals.compute_velocity_features(Tables(spark, data_dir).items)


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of customers linked by fraud-flagged orders."""
    tables = Tables(spark, data_dir)
    return signals.find_rings(tables.items, tables.payments)
