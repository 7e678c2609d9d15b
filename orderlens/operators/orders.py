"""Normalise raw order lines and aggregate them into order totals and customer orders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StringType

from orderlens.functions.money import line_amount
from orderlens.functions.text import normalize_code
from orderlens.functions.times import Period
from orderlens.operators.cleaning import (
    filter_period,
    resolve_column_name,
    drop_null_keys,
    with_timestamp,
)
from orderlens.schemas import ORDER_TOTAL_TYPE

# Order timestamp column names in the current and legacy feeds, in order of precedence.
TIME_COLUMNS = ("data_criacao", "data_pedido")

# Lines of one order with different states or timestamps are aggregated separately.
TOTAL_KEYS = ("id_pedido", "uf", "data_pedido")

CUSTOMER_ORDER_KEYS = ("id_cliente", "id_pedido")


def normalize_lines(items: DataFrame) -> DataFrame:
    """Add the timestamp ``data_pedido`` and line amount ``valor_item``, and normalise ``uf``.

    The timestamp source is chosen by schema, so ``data_criacao`` is used even where it is null.
    """
    parsed = with_timestamp(
        items, resolve_column_name(items, TIME_COLUMNS), "data_pedido"
    )
    return parsed.withColumns({"uf": normalize_code("uf"), "valor_item": line_amount()})


def get_valid_lines(
    items: DataFrame, period: Period | None = None, keys: Sequence[str] = ("id_pedido",)
) -> DataFrame:
    """Return normalised lines with non-null ``keys`` and a valid time, in ``period`` if given."""
    if period is None:
        return drop_null_keys(normalize_lines(items), *keys, "data_pedido")
    time_col = resolve_column_name(items, TIME_COLUMNS)
    if items.schema[time_col].dataType == StringType():
        items = items.filter(period.may_contain(col(time_col)))
    return filter_period(
        drop_null_keys(normalize_lines(items), *keys), "data_pedido", period
    )


def aggregate_order_lines(lines: DataFrame) -> DataFrame:
    """Compute ``line_count`` and the exact ``valor_total_pedido`` per order, state and timestamp.

    The total is null if no line is priced. A line or total overflowing decimal(20,2) fails the job.
    """
    amount = col("valor_item").cast(ORDER_TOTAL_TYPE)
    return lines.groupBy(*TOTAL_KEYS).agg(
        count("*").alias("line_count"),
        F.sum(amount).cast(ORDER_TOTAL_TYPE).alias("valor_total_pedido"),
    )


def order_totals(items: DataFrame, period: Period | None = None) -> DataFrame:
    """Compute order totals from the valid lines, in ``period`` if given."""
    return aggregate_order_lines(get_valid_lines(items, period))


def customer_orders(items: DataFrame, period: Period | None = None) -> DataFrame:
    """Compute ``order_time``, ``last_time`` and ``order_value`` per customer and order."""
    return (
        get_valid_lines(items, period, CUSTOMER_ORDER_KEYS)
        .groupBy(*CUSTOMER_ORDER_KEYS)
        .agg(
            F.min("data_pedido").alias("order_time"),
            F.max("data_pedido").alias("last_time"),
            F.sum("valor_item").alias("order_value"),
        )
    )
