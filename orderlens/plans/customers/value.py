"""Per-customer order totals and value lost to declined payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc_nulls_last

from orderlens.functions.outcomes import LEGITIMATE_DECLINE, any_true, fraud_label
from orderlens.functions.times import REPORTING_YEAR, Period
from orderlens.operators.joins import join_aggregated
from orderlens.operators.orders import (
    CUSTOMER_ORDER_KEYS,
    customer_orders,
    get_valid_lines,
)
from orderlens.operators.payments import with_payment_flags
from orderlens.operators.ranking import top_per_group


def summarize_customers(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate orders and spend per customer, with counts of paid, declined and fraud orders."""
    orders = with_payment_flags(
        customer_orders(items),
        payments,
        paid=col("status"),
        declined=LEGITIMATE_DECLINE.matches(),
        fraud=fraud_label(),
    )
    return orders.groupBy("id_cliente").agg(
        count("*").alias("order_count"),
        F.sum("order_value").alias("order_value"),
        F.min("order_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        *(
            count_if(flag).alias(f"{flag}_orders")
            for flag in ("paid", "declined", "fraud")
        ),
    )


def top_customers_by_lost_value(
    items: DataFrame,
    payments: DataFrame,
    period: Period = REPORTING_YEAR,
    top_n: int = 10,
) -> DataFrame:
    """Return the top customers per state by value of legitimately declined, never-paid orders."""
    orders = (
        get_valid_lines(items, period, CUSTOMER_ORDER_KEYS)
        .groupBy("uf", *CUSTOMER_ORDER_KEYS)
        .agg(F.sum("valor_item").alias("value"))
    )
    is_lost = any_true(LEGITIMATE_DECLINE.matches()) & ~any_true(col("status"))
    lost_orders = (
        payments.groupBy("id_pedido").agg(is_lost.alias("is_lost")).filter("is_lost")
    )
    customer_losses = (
        join_aggregated(orders, lost_orders, ["id_pedido"], "left_semi")
        .groupBy("uf", "id_cliente")
        .agg(count("*").alias("lost_orders"), F.sum("value").alias("lost_value"))
    )
    sort_order = [desc_nulls_last("lost_value"), "id_cliente"]
    return top_per_group(
        customer_losses, ["uf"], sort_order, top_n, "customer_rank"
    ).select("uf", "customer_rank", "id_cliente", "lost_orders", "lost_value")
