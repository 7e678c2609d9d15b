"""Transform raw payment records into per-order outcomes and attempt sequences."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct

from orderlens.functions.outcomes import (
    LEGITIMATE_DECLINE,
    PaymentOutcome,
    any_true,
    fraud_label,
)
from orderlens.functions.text import normalize_code
from orderlens.functions.times import Period, timestamp_literal, parse_timestamp
from orderlens.operators.cleaning import drop_null_keys, with_timestamp
from orderlens.operators.joins import join_aggregated
from orderlens.operators.repeats import count_duplicates
from orderlens.operators.sequences import with_lead


def filter_outcome(
    payments: DataFrame, outcome: PaymentOutcome = LEGITIMATE_DECLINE
) -> DataFrame:
    """Keep the payments that have an order id and match ``outcome``."""
    return drop_null_keys(payments, "id_pedido").filter(outcome.matches())


def select_payment_methods(payments: DataFrame) -> DataFrame:
    """Select the order id and normalised payment method, keeping duplicates."""
    method = normalize_code("forma_pagamento")
    return payments.select("id_pedido", method.alias("forma_pagamento"))


def count_outcomes(payments: DataFrame) -> DataFrame:
    """Count payments as ``copies`` per order, normalised method, ``status`` and ``fraude``."""
    method = normalize_code("forma_pagamento").alias("forma_pagamento")
    outcomes = payments.select(
        "id_pedido", method, "status", fraud_label().alias("fraude")
    )
    return count_duplicates(drop_null_keys(outcomes, "id_pedido"))


def normalize_payments(payments: DataFrame) -> DataFrame:
    """Add the timestamp ``processed_at`` (null if invalid) and normalise the payment method."""
    parsed = with_timestamp(payments, "data_processamento", "processed_at")
    return parsed.withColumn("forma_pagamento", normalize_code("forma_pagamento"))


def get_valid_payments(payments: DataFrame) -> DataFrame:
    """Return the normalised payments that have an order id and a valid timestamp."""
    return drop_null_keys(normalize_payments(payments), "id_pedido", "processed_at")


def period_pushdown_predicate(period: Period) -> Column:
    """Build a pushdown predicate on raw payments that keeps at least all those in ``period``."""
    return period.may_contain(col("data_processamento"))


def filter_processed_before(payments: DataFrame, cutoff: date) -> DataFrame:
    """Keep the raw payments with a valid processing timestamp before the start of ``cutoff``."""
    candidates = payments.filter(period_pushdown_predicate(Period.before(cutoff)))
    return candidates.filter(
        parse_timestamp(col("data_processamento")) < timestamp_literal(cutoff)
    )


def distinct_approvals(payments: DataFrame) -> DataFrame:
    """Return the distinct order id, timestamp and method of valid approved payments."""
    approvals = get_valid_payments(payments.filter("status"))
    return approvals.select("id_pedido", "processed_at", "forma_pagamento").distinct()


def first_declines(payments: DataFrame) -> DataFrame:
    """Return ``declined_at`` per legitimately declined order: its earliest valid time, or null."""
    declines = normalize_payments(filter_outcome(payments))
    return declines.groupBy("id_pedido").agg(F.min("processed_at").alias("declined_at"))


def with_payment_flags(
    df: DataFrame, payments: DataFrame, **conditions: Column
) -> DataFrame:
    """Add one boolean per keyword: whether any payment of the row's order meets that condition.

    Payments are aggregated to one row per order first to avoid join fan-out.
    """
    matching = payments.filter(greatest(lit(False), *conditions.values()))
    flags = matching.groupBy("id_pedido").agg(
        *(any_true(condition).alias(name) for name, condition in conditions.items())
    )
    return join_aggregated(df, flags, ["id_pedido"], "left").fillna(
        False, list(conditions)
    )


def declines_with_next_attempt(payments: DataFrame) -> DataFrame:
    """Return each declined attempt with its ``next_status`` (null if last) and ``next_method``.

    Attempts are deduplicated on order, timestamp, non-null status and method, so a record sent
    twice counts once. Ties within a second sort declines before approvals, then by method.
    """
    attempts = (
        drop_null_keys(get_valid_payments(payments), "status")
        .select("id_pedido", "processed_at", "status", "forma_pagamento")
        .distinct()
    )
    next_attempt = struct(
        col("status").alias("next_status"), col("forma_pagamento").alias("next_method")
    )
    tiebreakers = ["status", "forma_pagamento"]
    return (
        with_lead(
            attempts,
            "id_pedido",
            "processed_at",
            tiebreakers,
            next_attempt,
            "following",
        )
        .filter(~col("status"))
        .select("id_pedido", "processed_at", "forma_pagamento", "following.*")
    )
