"""Match payments with a missing or unknown order id to their most likely order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    least,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
)

from orderlens.functions.times import HOUR
from orderlens.operators.cleaning import drop_null_keys
from orderlens.operators.intervals import match_points_to_intervals
from orderlens.operators.joins import join_materialized
from orderlens.operators.orders import get_valid_lines
from orderlens.operators.payments import normalize_payments, get_valid_payments
from orderlens.sources.scratch import materialize

_AMOUNT_COLUMN = "valor_pagamento"


def _find_unmatched_payments(
    items: DataFrame, legacy_items: DataFrame, payments: DataFrame
) -> DataFrame:
    known_ids = (
        items.select("id_pedido").union(legacy_items.select("id_pedido")).distinct()
    )
    unknown_ids = materialize(
        payments.select("id_pedido").distinct().join(known_ids, "id_pedido", "anti")
    )
    valid_payments = drop_null_keys(
        normalize_payments(payments.filter(col(_AMOUNT_COLUMN) > 0)), "processed_at"
    )
    valid_payments = valid_payments.select(
        "id_pedido", _AMOUNT_COLUMN, col("processed_at").alias("paid_at")
    )
    unmatched = join_materialized(
        valid_payments, unknown_ids, "id_pedido", [_AMOUNT_COLUMN, "paid_at"], "semi"
    )
    return materialize(
        unmatched.unionByName(valid_payments.filter(isnull("id_pedido"))).distinct()
    )


def match_orphan_payments(
    items: DataFrame,
    legacy_items: DataFrame,
    payments: DataFrame,
    lookback_hours: int = 72,
) -> DataFrame:
    """Return each distinct orphan payment with its candidate order count and latest candidate.

    An order is a candidate if its value equals the payment amount, it was placed at most
    ``lookback_hours`` before the payment, and it has no earlier approved payment. Ties are broken
    by the lowest order id.
    """
    orphans = _find_unmatched_payments(items, legacy_items, payments).withColumn(
        "point", unix_seconds("paid_at")
    )
    order_value = (
        F.sum("valor_item")
        .try_cast(payments.schema[_AMOUNT_COLUMN].dataType)
        .alias(_AMOUNT_COLUMN)
    )
    orders = materialize(
        get_valid_lines(items)
        .select("id_pedido", "data_pedido", "valor_item")
        .unionByName(
            get_valid_payments(payments.filter("status")).select(
                "id_pedido", "processed_at"
            ),
            allowMissingColumns=True,
        )
        .groupBy("id_pedido")
        .agg(
            order_value,
            unix_seconds(F.min("data_pedido")).alias("first"),
            unix_seconds(F.min("processed_at")).alias("approved"),
        )
    )
    amounts = materialize(orphans.select(_AMOUNT_COLUMN).distinct())
    unpaid_intervals = join_materialized(
        orders, amounts, _AMOUNT_COLUMN, ["id_pedido"], "semi"
    ).withColumns(
        {
            "last": least(col("first") + lookback_hours * HOUR, "approved"),
            "label": struct((-col("first")).alias("age"), "id_pedido"),
        }
    )
    candidates = match_points_to_intervals(
        orphans, unpaid_intervals, _AMOUNT_COLUMN, lookback_hours * HOUR
    )
    return orphans.join(candidates, [_AMOUNT_COLUMN, "point"], "left").select(
        "id_pedido",
        _AMOUNT_COLUMN,
        "paid_at",
        coalesce("count", lit(0)).alias("candidate_count"),
        col("label.id_pedido").alias("suggested_id"),
        timestamp_seconds(-col("label.age")).alias("order_time"),
    )
