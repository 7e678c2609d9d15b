"""Pro rata allocation of each order's payments to its products, exact to the cent."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    desc,
    expr,
    lit,
    replace,
    row_number,
    split,
    struct,
    when,
)

from orderlens.functions.money import line_amount
from orderlens.operators.cleaning import pushdown_barrier, drop_null_keys
from orderlens.schemas import WIDE_AMOUNT_TYPE

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"
_DIVMOD_TYPE = (
    f"struct<quotient:{_INTEGER_DECIMAL_TYPE},remainder:{_INTEGER_DECIMAL_TYPE}>"
)


def _to_cents(amount: Column) -> Column:
    """Convert an amount to cents by removing the decimal point.

    Multiplying by 100 could overflow even when the result would fit.
    """
    return replace(amount.cast("string"), lit(".")).cast(_INTEGER_DECIMAL_TYPE)


def _prorate_with_remainder(
    amount: Column, weight: Column, total_weight: Column
) -> Column:
    """Return the exact ``quotient`` and ``remainder`` of ``amount * weight / total_weight``.

    Inputs must be integers. The product could overflow a decimal, so this uses long division over
    the digits of ``amount``.
    """

    def accumulate_digit(acc: Column, digit: Column) -> Column:
        dividend = acc["remainder"] * 10 + digit.cast("int") * weight
        quotient = acc["quotient"] * 10 + call_function("div", dividend, total_weight)
        return struct(quotient, dividend % total_weight).cast(_DIVMOD_TYPE)

    initial_value = struct(lit(0), lit(0)).cast(_DIVMOD_TYPE)
    return aggregate(split(amount.cast("string"), ""), initial_value, accumulate_digit)


def allocate_payments(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Allocate each paid order's approved amount to its products in proportion to their value.

    Uses the largest remainder method: shares are rounded down and leftover cents go to the largest
    remainders, so they sum exactly to the approved amount. An order with no positive-value product
    gets its full amount on one row with a null product and value. Lines are pre-aggregated by
    product, so the catalogue size bounds each order's window partition.
    """
    approved_totals = (
        drop_null_keys(payments.filter("status"), "id_pedido", "valor_pagamento")
        .groupBy("id_pedido")
        .agg(F.sum("valor_pagamento").alias("cash"))
    )
    product_totals = (
        items.groupBy("id_pedido", "produto")
        .agg(F.sum(line_amount()).alias("product_value"))
        .filter(col("product_value") > 0)
    )
    order_window = Window.partitionBy("id_pedido")
    weight = coalesce(_to_cents(col("product_value")), lit(1))
    prorated = (
        approved_totals.join(product_totals, "id_pedido", "left")
        .withColumns({"cents": _to_cents(F.abs("cash")), "weight": weight})
        .withColumn("whole", F.sum("weight").over(order_window))
        .withColumn(
            "share",
            pushdown_barrier(
                _prorate_with_remainder(*map(col, ("cents", "weight", "whole")))
            ),
        )
    )
    leftover_cents = col("cents") - F.sum("share.quotient").over(order_window)
    rank = row_number().over(order_window.orderBy(desc("share.remainder"), "produto"))
    cents = (col("share.quotient") + (rank <= leftover_cents).cast("int")).cast(
        "decimal(30,0)"
    )
    signed_cents = when(col("cash") < 0, -cents).otherwise(cents)
    allocated = (
        (signed_cents * expr("0.01")).cast(WIDE_AMOUNT_TYPE).alias("allocated_value")
    )
    return prorated.select("id_pedido", "produto", "product_value", allocated)
