"""Customer reorders and retention after a legitimate decline."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    col,
    count,
    explode,
    greatest,
    lead,
    months_between,
    struct,
)

from orderlens.functions.outcomes import LEGITIMATE_DECLINE
from orderlens.functions.times import month_start
from orderlens.operators.cleaning import drop_null_keys
from orderlens.operators.joins import join_aggregated
from orderlens.operators.orders import CUSTOMER_ORDER_KEYS, customer_orders
from orderlens.operators.payments import first_declines, with_payment_flags
from orderlens.operators.ranking import top_per_group
from orderlens.operators.sequences import first_event_after
from orderlens.sources.scratch import materialize


def _first_two_orders_by_second(orders: DataFrame) -> DataFrame:
    """Return the first order and any second one as array ``event``, per customer and ``time``."""
    group_keys = ["id_cliente", "order_time"]
    order = struct(
        col("order_time").alias("next_time"), col("id_pedido").alias("next_order")
    )
    second_order = lead(order).over(
        Window.partitionBy(*group_keys).orderBy("id_pedido")
    )
    return (
        top_per_group(orders, group_keys, ["id_pedido"], 2, "place")
        .withColumn("event", array(order, second_order))
        .filter(col("place") == 1)
        .select("id_cliente", col("order_time").alias("time"), "event")
    )


def next_orders_after_decline(items: DataFrame, payments: DataFrame) -> DataFrame:
    """For each legitimately declined order, find the customer's next other order after the decline.

    A decline may predate its own order, which must not count as a reorder. Such an order is also
    probed at its own timestamp, and the earliest match other than itself is used.
    """
    order_times = customer_orders(items).select(*CUSTOMER_ORDER_KEYS, "order_time")
    orders = materialize(
        join_aggregated(order_times, first_declines(payments), ["id_pedido"], "left")
    )
    probe_times = array_distinct(
        array("declined_at", greatest("declined_at", "order_time"))
    )
    probes = drop_null_keys(orders, "declined_at").withColumn(
        "time", explode(probe_times)
    )
    join_keys = ["id_cliente", "time"]
    next_events = first_event_after(
        probes.select(*join_keys).distinct(),
        _first_two_orders_by_second(orders),
        "id_cliente",
    )
    other_orders = F.filter(
        "event", lambda order: order["next_order"] != col("id_pedido")
    )
    return (
        join_aggregated(probes, next_events, join_keys)
        .groupBy(*CUSTOMER_ORDER_KEYS, "declined_at")
        .agg(F.min(array_min(other_orders)).alias("reorder"))
        .select(
            *CUSTOMER_ORDER_KEYS,
            "declined_at",
            "reorder.next_order",
            "reorder.next_time"
        )
    )


def retention_by_cohort(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute the fraction of each cohort active in each month since its first order.

    Cohorts are defined by the month of a customer's first order and whether that order had a
    legitimate decline. Orders are aggregated to one row per customer and month before any window.
    """
    first_order = F.min(struct("order_time", "id_pedido")).alias("first")
    active_months = (
        customer_orders(items)
        .groupBy("id_cliente", month_start("order_time").alias("month"))
        .agg(first_order)
        .withColumn("first", F.min("first").over(Window.partitionBy("id_cliente")))
        .select(
            "month",
            month_start("first.order_time").alias("cohort_month"),
            "first.id_pedido",
        )
    )
    cohort_keys = ["cohort_month", "first_declined"]
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    active_customers = col("active_customers")
    # Every member is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max(active_customers).over(Window.partitionBy(*cohort_keys))
    return (
        with_payment_flags(
            active_months, payments, first_declined=LEGITIMATE_DECLINE.matches()
        )
        .groupBy(*cohort_keys, months_since)
        .agg(count("*").alias("active_customers"))
        .select(
            *cohort_keys,
            "months_since",
            cohort_size.alias("cohort_size"),
            active_customers
        )
        .withColumn("retention", active_customers / col("cohort_size"))
    )
