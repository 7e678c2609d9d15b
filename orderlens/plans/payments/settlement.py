"""Reconciliation of orders with payments."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lag,
    lit,
    month,
    when,
)

from orderlens.functions.money import line_amount, sum_or_zero
from orderlens.functions.outcomes import LEGITIMATE_DECLINE, any_true
from orderlens.functions.text import normalize_code
from orderlens.functions.times import (
    DAY,
    MINUTE,
    Period,
    timestamp_literal,
    month_start,
    seconds_between,
)
from orderlens.operators.cleaning import drop_null_keys, union_with_label
from orderlens.operators.joins import join_aggregated
from orderlens.operators.orders import get_valid_lines
from orderlens.operators.payments import (
    normalize_payments,
    get_valid_payments,
    with_payment_flags,
)
from orderlens.operators.trailing import assign_overlapping_buckets
from orderlens.sources.scratch import materialize


def reconcile(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the order value, approved amount and ``verdict`` for each order id in either feed.

    The feeds are unioned and aggregated once, which avoids a full outer join.
    """
    entries = items.select(
        "id_pedido", lit(True).alias("is_line"), line_amount().alias("ordered")
    ).unionByName(
        payments.select(
            "id_pedido", lit(False).alias("is_line"), "status", "valor_pagamento"
        ),
        allowMissingColumns=True,
    )
    paid_value = sum_or_zero(when(col("status"), col("valor_pagamento")))
    difference = col("paid_value") - col("order_value")
    reconciliation_status = (
        when(~col("has_line"), "no_order")
        .when(~col("has_payment"), "no_payment")
        .when(~col("approved"), "not_approved")
        .when(difference.isNull(), "unpriced")
        .when(difference == 0, "matched")
        .when(difference < 0, "underpaid")
        .otherwise("overpaid")
    )
    return (
        drop_null_keys(entries, "id_pedido")
        .groupBy("id_pedido")
        .agg(
            F.sum("ordered").cast("decimal(30,2)").alias("order_value"),
            paid_value.cast("decimal(30,2)").alias("paid_value"),
            bool_or("is_line").alias("has_line"),
            bool_or(~col("is_line")).alias("has_payment"),
            any_true(col("status")).alias("approved"),
        )
        .withColumns({"difference": difference, "verdict": reconciliation_status})
        .drop("has_line", "has_payment", "approved")
    )


def classify_orphan_payments(
    payments: DataFrame, items: DataFrame, legacy_items: DataFrame
) -> DataFrame:
    """Find order ids that have payments but no order lines, and classify the likely ``cause``.

    The order may belong to the legacy system, or match a ``suggested_id`` after normalization. One
    aggregation over all three tables finds the orphans; only their normalized ids are looked up.
    """
    order_refs = union_with_label(
        "source",
        payments=payments.select(
            "id_pedido", LEGITIMATE_DECLINE.matches().alias("cleared")
        ),
        items=items.select("id_pedido"),
        legacy=legacy_items.select("id_pedido"),
    )
    source = col("source")
    normalized_id = normalize_code("id_pedido").alias("spelling")
    orphans = materialize(
        drop_null_keys(order_refs, "id_pedido")
        .groupBy("id_pedido")
        .agg(
            count_if(source == "payments").alias("payment_count"),
            count_if("cleared").alias("cleared_declines"),
            bool_or(source == "items").alias("has_line"),
            bool_or(source == "legacy").alias("is_legacy"),
        )
        .filter((col("payment_count") > 0) & ~col("has_line"))
    ).select("*", normalized_id)
    # If there are few enough orphans to broadcast, Spark pushes the semi join below the aggregate.
    suggestions = (
        items.groupBy(normalized_id)
        .agg(F.min("id_pedido").alias("suggested_id"))
        .join(orphans.select("spelling").distinct(), "spelling", "left_semi")
    )
    cause = (
        when(col("is_legacy"), "legacy")
        .when(col("suggested_id").isNotNull(), "spelling")
        .otherwise("unknown")
    )
    return join_aggregated(orphans, suggestions, ["spelling"], "left").select(
        "id_pedido",
        "payment_count",
        "cleared_declines",
        "suggested_id",
        cause.alias("cause"),
    )


def find_double_charges(
    payments: DataFrame, within_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Find approved charges repeating the same order, method and amount within ``within_seconds``.

    A redelivered record has the same timestamp as the original, so it is deduplicated rather than
    counted as a second charge.
    """
    charge_keys = ["id_pedido", "forma_pagamento", "valor_pagamento"]
    charges = (
        get_valid_payments(
            payments.filter(col("status") & (col("valor_pagamento") > 0))
        )
        .select(*charge_keys, col("processed_at").alias("charged_at"))
        .distinct()
    )
    bucket_window = Window.partitionBy(*charge_keys, "slot").orderBy("charged_at")
    gap_seconds = seconds_between("previous_at", "charged_at")
    return (
        assign_overlapping_buckets(
            charges, "charged_at", max(DAY, within_seconds), within_seconds
        )
        .withColumn("previous_at", lag("charged_at").over(bucket_window))
        .filter(col("is_own") & (gap_seconds <= within_seconds))
        .drop("slot", "is_own")
    )


def age_unpaid_orders(
    items: DataFrame, payments: DataFrame, closing_date: date
) -> DataFrame:
    """Aggregate orders still unpaid at the end of ``closing_date`` by state and age in days."""
    period = Period.before(closing_date + timedelta(days=1))
    age = datediff(timestamp_literal(closing_date), "data_pedido")
    band = (
        when(age <= 7, "0-7")
        .when(age <= 30, "8-30")
        .when(age <= 90, "31-90")
        .otherwise("91+")
    )
    orders = (
        get_valid_lines(items, period)
        .groupBy("id_pedido", "uf", band.alias("age_band"))
        .agg(F.sum("valor_item").alias("value"))
    )
    orders_with_flags = with_payment_flags(
        orders,
        normalize_payments(payments),
        paid=col("status") & period.contains(col("processed_at")),
        declined=LEGITIMATE_DECLINE.matches(),
    )
    return (
        orders_with_flags.filter(~col("paid"))
        .groupBy("uf", "age_band")
        .agg(
            count("*").alias("order_count"),
            count_if("declined").alias("declined_orders"),
            F.sum("value").alias("unpaid_value"),
        )
    )


def aggregate_revenue_by_state_and_month(
    items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Sum ordered and paid value by state and month, with year-to-date and prior-year figures."""
    orders = (
        get_valid_lines(items)
        .groupBy("id_pedido", "uf", month_start("data_pedido").alias("order_month"))
        .agg(F.sum("valor_item").alias("value"))
    )
    monthly_totals = (
        with_payment_flags(orders, payments, paid=col("status"))
        .groupBy("uf", "order_month")
        .agg(
            count("*").alias("order_count"),
            sum_or_zero("value").alias("ordered_value"),
            sum_or_zero(when(col("paid"), col("value"))).alias("paid_value"),
        )
    )
    year = F.year("order_month")
    ytd_window = Window.partitionBy("uf", year).orderBy("order_month")
    month_window = Window.partitionBy("uf").orderBy(year * 12 + month("order_month"))
    return monthly_totals.withColumns(
        {
            "paid_year_to_date": F.sum("paid_value").over(ytd_window),
            "paid_year_before": F.max("paid_value").over(
                month_window.rangeBetween(-12, -12)
            ),
        }
    )
