"""Feature engineering for linear models, using data available when an order is placed."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_trunc,
    greatest,
    lit,
    log,
    rint,
    when,
)

from orderlens.operators.cleaning import drop_null_keys
from orderlens.operators.orders import normalize_lines

# Amounts are log-scaled and centred on a typical value. Values outside this range are mostly typos,
# so each tail gets its own slope.
_TYPICAL_AMOUNT, _USUAL_LOG_RANGE = 300, 3.5
_LOG_STEP = 0.25
_NIGHT_END_HOUR = 6

FEATURES = (
    "method",
    "state",
    "amount",
    "large_amount",
    "huge_amount",
    "excess_amount",
    "tiny_amount",
    "top_price",
    "excess_price",
    "lines",
    "at_night",
    "date_only",
)


def summarize_order_lines(items: DataFrame) -> DataFrame:
    """Aggregate lines to one row per order id. ``order_time`` is null if no line has a date."""
    return (
        drop_null_keys(normalize_lines(items), "id_pedido")
        .groupBy("id_pedido")
        .agg(
            F.min("data_pedido").alias("order_time"),
            F.min("uf").alias("uf"),
            count("*").alias("line_count"),
            F.max("quantidade").alias("top_quantity"),
            F.max("valor_unitario").alias("top_unit_price"),
            F.sum("valor_item").alias("order_value"),
        )
    )


def hour_of_day(timestamp: Column) -> Column:
    """Extract the hour, or null at exactly midnight, since date-only values parse as midnight."""
    return when(timestamp != date_trunc("day", timestamp), F.hour(timestamp))


def _log_amount(amount: Column) -> Column:
    """Return the centred log amount rounded to ``_LOG_STEP``, or 0 for null or non-positive input."""
    steps = rint((log(amount) - math.log(_TYPICAL_AMOUNT)) / _LOG_STEP)
    return when(amount > 0, steps * _LOG_STEP).otherwise(0.0)


def _hinge(value: Column, knot: float = _USUAL_LOG_RANGE) -> Column:
    return greatest(value - knot, lit(0.0))


def with_features(orders: DataFrame, amount: Column, timestamp: Column) -> DataFrame:
    """Add ``FEATURES`` to order summaries with a ``forma_pagamento`` column. Nulls are allowed."""
    log_amount = _log_amount(amount)
    log_price = _log_amount(col("top_unit_price"))
    hour = hour_of_day(timestamp)
    clipped_log_amount = log_amount - _hinge(log_amount) + _hinge(-log_amount)
    return orders.withColumns(
        {
            "method": col("forma_pagamento"),
            "state": col("uf"),
            "amount": clipped_log_amount,
            "large_amount": _hinge(clipped_log_amount, 1),
            "huge_amount": _hinge(clipped_log_amount, 2),
            "excess_amount": _hinge(log_amount),
            "tiny_amount": _hinge(-log_amount),
            "top_price": log_price - _hinge(log_price),
            "excess_price": _hinge(log_price),
            "lines": log(coalesce("line_count", lit(1))),
            "at_night": (hour < _NIGHT_END_HOUR).cast("double"),
            "date_only": hour.isNull().cast("double"),
        }
    )
