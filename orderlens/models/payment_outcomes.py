"""Training examples and backtesting for the decline, fraud and recovery models.

Each example has an ``id_pedido``, a ``time``, the features and a label. To avoid label leakage,
features never come from the payments that determine the label, except for the first payment method.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct, when

from orderlens.functions.outcomes import fraud_label
from orderlens.functions.times import DAY, timestamp_literal, seconds_between
from orderlens.models import classifier
from orderlens.models.features import FEATURES, summarize_order_lines, with_features
from orderlens.operators.cleaning import drop_null_keys
from orderlens.operators.joins import join_aggregated
from orderlens.operators.payments import (
    distinct_approvals,
    filter_outcome,
    normalize_payments,
    get_valid_payments,
)
from orderlens.sources.scratch import materialize

RECOVERY_DAYS = 7


def _build_order_examples(
    items: DataFrame, payments: DataFrame, label_col: str, label_expr: Column
) -> DataFrame:
    """Build one example per dated order with payments, labelled by aggregating those payments."""
    processed_at = col("processed_at")
    first_method = F.min(
        struct(processed_at.isNull(), processed_at, "forma_pagamento")
    )["forma_pagamento"]
    outcomes = (
        normalize_payments(payments)
        .groupBy("id_pedido")
        .agg(first_method.alias("forma_pagamento"), label_expr.alias(label_col))
    )
    orders = drop_null_keys(summarize_order_lines(items), "order_time").join(
        outcomes, "id_pedido"
    )
    examples = with_features(orders, col("order_value"), col("order_time"))
    return examples.select(
        "id_pedido", col("order_time").alias("time"), *FEATURES, label_col
    )


def build_decline_examples(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Label orders by whether any legitimate payment was ``declined``, dropping null labels."""
    any_declined = bool_or(when(~fraud_label(), ~col("status")))
    return drop_null_keys(
        _build_order_examples(items, payments, "declined", any_declined), "declined"
    )


def build_fraud_examples(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Label orders by whether any payment was flagged as ``fraud``; null if none has a verdict."""
    return _build_order_examples(items, payments, "fraud", bool_or(fraud_label()))


def build_recovery_examples(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Label each order's first legitimate decline by whether it ``recovered`` within a week."""
    decline = struct(
        col("processed_at").alias("time"), "forma_pagamento", "valor_pagamento"
    )
    first_declines = (
        get_valid_payments(filter_outcome(payments))
        .groupBy("id_pedido")
        .agg(F.min(decline).alias("first"))
        .select("id_pedido", "first.*")
    )
    recoveries = (
        join_aggregated(distinct_approvals(payments), first_declines, ["id_pedido"])
        .filter(seconds_between("time", "processed_at").between(0, RECOVERY_DAYS * DAY))
        .select("id_pedido", lit(True).alias("recovered"))
        .distinct()
    )
    labelled = (
        first_declines.join(summarize_order_lines(items), "id_pedido", "left")
        .join(recoveries, "id_pedido", "left")
        .fillna(False, ["recovered"])
    )
    examples = with_features(
        labelled, coalesce("valor_pagamento", "order_value"), col("time")
    )
    return examples.select("id_pedido", "time", *FEATURES, "recovered")


def backtest(
    examples: DataFrame,
    label_col: str,
    train_end: date,
    holdout_start: date,
    model_path: str,
) -> DataFrame:
    """Train and save a model on examples before ``train_end``; return holdout labels and scores."""
    examples = materialize(examples)
    classifier.train(
        examples.filter(col("time") < timestamp_literal(train_end)),
        label_col,
        model_path,
    )
    holdout = examples.filter(col("time") >= timestamp_literal(holdout_start))
    return classifier.score(holdout, model_path).select(
        "id_pedido", label_col, "probability"
    )
