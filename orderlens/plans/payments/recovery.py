"""Payment recovery rates and timing for legitimately declined orders."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    floor,
    least,
    product,
    struct,
    to_date,
    when,
)

from orderlens.functions.money import sum_or_zero
from orderlens.functions.times import (
    DAY,
    REPORTING_YEAR,
    Period,
    timestamp_literal,
    seconds_between,
)
from orderlens.operators.cleaning import drop_null_keys
from orderlens.operators.joins import join_aggregated
from orderlens.operators.orders import get_valid_lines
from orderlens.operators.payments import (
    distinct_approvals,
    filter_outcome,
    first_declines,
    get_valid_payments,
)


def _get_first_approvals(declines: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the time and method of each order's first approval at or after ``declined_at``.

    Orders with no such approval are omitted.
    """
    method = col("forma_pagamento")
    approval = struct(
        col("processed_at").alias("recovered_at"), method.isNull(), method
    )
    approvals = distinct_approvals(payments)
    return (
        join_aggregated(
            approvals, declines.select("id_pedido", "declined_at"), ["id_pedido"]
        )
        .filter(col("processed_at") >= col("declined_at"))
        .groupBy("id_pedido")
        .agg(F.min(approval).alias("first"))
        .select("id_pedido", "first.recovered_at", "first.forma_pagamento")
    )


def trace_recovery(
    items: DataFrame, payments: DataFrame, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Find each reported order's first approval at or after its first legitimate decline."""
    declines = first_declines(payments)
    order_totals = (
        get_valid_lines(items, period)
        .groupBy("id_pedido")
        .agg(F.sum("valor_item").alias("order_value"))
    )
    return (
        order_totals.join(declines, "id_pedido")
        .join(_get_first_approvals(declines, payments), "id_pedido", "left")
        .withColumn("wait_seconds", seconds_between("declined_at", "recovered_at"))
    )


def compute_daily_backlog(declined_orders: DataFrame) -> DataFrame:
    """Compute the end-of-day backlog of declined, unpaid orders from ``trace_recovery`` output.

    Only days with a decline or a recovery have a row. Orders are pre-aggregated by day, so the
    window for the running totals processes at most one row per calendar day.
    """
    events = declined_orders.unpivot(
        "order_value", ["declined_at", "recovered_at"], "move", "time"
    )
    is_decline = col("move") == "declined_at"
    order_value = col("order_value")
    daily_changes = (
        drop_null_keys(events, "time")
        .groupBy(to_date("time").alias("backlog_date"))
        .agg(
            count_if(is_decline).alias("declined_orders"),
            count_if(~is_decline).alias("recovered_orders"),
            sum_or_zero(when(is_decline, order_value).otherwise(-order_value)).alias(
                "net_value"
            ),
        )
    )
    cumulative_window = Window.orderBy("backlog_date")
    net_orders = col("declined_orders") - col("recovered_orders")
    return daily_changes.select(
        "*",
        F.sum(net_orders).over(cumulative_window).alias("open_orders"),
        F.sum("net_value").over(cumulative_window).alias("open_value"),
    ).drop("net_value")


def estimate_recovery_curve(payments: DataFrame, as_of: date) -> DataFrame:
    """Estimate the cumulative recovery rate by first declined method and whole days since decline.

    This is the Kaplan-Meier estimate at the start of ``as_of``: orders still unpaid then are
    right-censored rather than treated as lost. Only days with a recovery have a row.
    """
    cutoff = timestamp_literal(as_of)
    processed_at = col("processed_at")
    declines = (
        get_valid_payments(filter_outcome(payments))
        .filter(processed_at < cutoff)
        .groupBy("id_pedido")
        .agg(
            F.min(struct(processed_at.alias("declined_at"), "forma_pagamento")).alias(
                "first"
            )
        )
        .select("id_pedido", "first.*")
    )
    approvals = _get_first_approvals(declines, payments).select(
        "id_pedido", "recovered_at"
    )
    duration_days = floor(
        seconds_between("declined_at", least("recovered_at", cutoff)) / DAY
    )
    method_window = Window.partitionBy("forma_pagamento")
    at_risk_window = method_window.orderBy(desc("days_waited"))
    survival_prob = product(1 - col("recovered_orders") / col("waiting_orders"))
    return (
        declines.join(approvals, "id_pedido", "left")
        .groupBy("forma_pagamento", duration_days.alias("days_waited"))
        .agg(
            count("*").alias("leaving"),
            count_if(col("recovered_at") < cutoff).alias("recovered_orders"),
        )
        .withColumn("waiting_orders", F.sum("leaving").over(at_risk_window))
        .withColumn(
            "recovered_share",
            1 - survival_prob.over(method_window.orderBy("days_waited")),
        )
        .filter(col("recovered_orders") > 0)
        .drop("leaving")
    )
