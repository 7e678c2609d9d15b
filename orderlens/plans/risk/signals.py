"""Fraud signals derived from order patterns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from orderlens.functions.money import sum_or_zero
from orderlens.functions.outcomes import fraud_label
from orderlens.functions.times import DAY, HOUR, time_bucket
from orderlens.operators.components import connected_components
from orderlens.operators.joins import join_aggregated
from orderlens.operators.orders import (
    CUSTOMER_ORDER_KEYS,
    customer_orders,
    get_valid_lines,
)
from orderlens.operators.trailing import with_rolling_sums
from orderlens.sources.scratch import materialize

_VELOCITY_WINDOWS = {
    "orders_1h": ("orders", HOUR),
    "orders_24h": ("orders", DAY),
    "orders_30d": ("orders", 30 * DAY),
    "value_24h": ("value", DAY),
}


def compute_velocity_features(items: DataFrame) -> DataFrame:
    """Compute the customer's rolling order counts (1h, 24h, 30d) and 24h spend as of each order."""
    orders = materialize(customer_orders(items).drop("last_time"))
    keys = ["id_cliente", "order_time"]
    per_second = orders.groupBy(*keys).agg(
        count("*").alias("orders"), sum_or_zero("order_value").alias("value")
    )
    rolling_sums = with_rolling_sums(
        per_second, "id_cliente", "order_time", _VELOCITY_WINDOWS
    )
    return join_aggregated(orders, rolling_sums, keys).select(
        *CUSTOMER_ORDER_KEYS, "order_time", *_VELOCITY_WINDOWS
    )


def find_rings(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Find customers connected by fraud-flagged orders with the same product, state and hour.

    Linking each customer to the group's minimum customer id yields the same connected components
    as linking all pairs, with only one edge per customer in the group.
    """
    flagged_ids = payments.filter(fraud_label()).select("id_pedido").distinct()
    group_keys = ["produto", "uf", "hour"]
    purchases = (
        get_valid_lines(items, keys=[*CUSTOMER_ORDER_KEYS, "produto", "uf"])
        .withColumn("hour", time_bucket("data_pedido", HOUR))
        .select(*group_keys, *CUSTOMER_ORDER_KEYS)
        .distinct()
    )
    flagged = join_aggregated(purchases, flagged_ids, ["id_pedido"], "left_semi")
    group_members = materialize(flagged.drop("id_pedido").distinct())
    anchors = (
        group_members.groupBy(*group_keys)
        .agg(F.min("id_cliente").alias("anchor"), count("*").alias("customers"))
        .filter(col("customers") > 1)
    )
    components = connected_components(
        join_aggregated(group_members, anchors, group_keys), "id_cliente", "anchor"
    )
    ring_sizes = components.groupBy("component").agg(count("*").alias("ring_size"))
    return join_aggregated(components, ring_sizes, ["component"]).select(
        col("node").alias("id_cliente"), col("component").alias("ring_id"), "ring_size"
    )
