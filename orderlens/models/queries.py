"""Entry points that train and apply the models to the tables in a data directory."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.times import REPORTING_YEAR
from orderlens.models import payment_outcomes
from orderlens.models.anomalies import rank_anomalous_orders
from orderlens.models.decline_odds import decline_odds_ratios
from orderlens.models.forecast import forecast_orders
from orderlens.models.payment_outcomes import RECOVERY_DAYS, backtest
from orderlens.models.recommendations import recommend
from orderlens.models.segments import segment_customers
from orderlens.sources.scratch import new_scratch_path
from orderlens.sources.tables import Tables

# Data from this date onwards is held out from training for model evaluation.
HOLDOUT_START = date(2025, 10, 1)


def false_decline_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which legitimate orders will be declined, so another method can be offered first."""
    tables = Tables(spark, data_dir)
    examples = payment_outcomes.build_decline_examples(tables.items, tables.payments)
    model_path = new_scratch_path(spark, "decline-model")
    return backtest(examples, "declined", HOLDOUT_START, HOLDOUT_START, model_path)


def fraud_verdict_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the fraud verdict from order features, including for orders with no assessment."""
    tables = Tables(spark, data_dir)
    examples = payment_outcomes.build_fraud_examples(tables.items, tables.payments)
    model_path = new_scratch_path(spark, "fraud-model")
    return backtest(examples, "fraud", HOLDOUT_START, HOLDOUT_START, model_path)


def recovery_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which legitimate orders will be paid within a week of being declined."""
    tables = Tables(spark, data_dir)
    examples = payment_outcomes.build_recovery_examples(tables.items, tables.payments)
    # Avoid leakage: the outcome of a later decline may not be known when the holdout starts.
    train_end = HOLDOUT_START - timedelta(days=RECOVERY_DAYS)
    model_path = new_scratch_path(spark, "recovery-model")
    return backtest(examples, "recovered", train_end, HOLDOUT_START, model_path)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the reporting year's customers into five segments by recency, frequency and spend."""
    return segment_customers(Tables(spark, data_dir).items)


def daily_order_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily orders per state for the four weeks after the reporting year."""
    tables = Tables(spark, data_dir)
    return forecast_orders(tables.items, tables.states, REPORTING_YEAR.end)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unpurchased products per customer, for win-back offers after a decline."""
    return recommend(Tables(spark, data_dir).items, HOLDOUT_START)


def unusual_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank orders that passed the fraud check by anomalies in basket, amount, hour and retries."""
    tables = Tables(spark, data_dir)
    return rank_anomalous_orders(tables.items, tables.payments)


def decline_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the decline odds ratio for each method, state and hour, and for a doubled amount."""
    tables = Tables(spark, data_dir)
    return decline_odds_ratios(tables.items, tables.payments)
