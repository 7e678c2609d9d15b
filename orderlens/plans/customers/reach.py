"""Approximate distinct customer counts using storable, mergeable HyperLogLog sketches."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    to_date,
    when,
)

from orderlens.functions.outcomes import LEGITIMATE_DECLINE
from orderlens.functions.times import REPORTING_YEAR, Period, month_start
from orderlens.operators.orders import CUSTOMER_ORDER_KEYS, get_valid_lines
from orderlens.operators.payments import with_payment_flags

# 2**15 registers: at most 32 KiB per sketch, with a standard error of 0.6%.
_SKETCH_BITS = 15


def _hll_sketch(customer_id: Column) -> Column:
    return hll_sketch_agg(customer_id, _SKETCH_BITS)


def _estimate_distinct_count(sketches: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketches))


def declined_customer_counts(
    items: DataFrame, payments: DataFrame, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Estimate distinct customers, in total and with a legitimate decline, per state and month.

    Rows with a null ``order_month`` are totals for the period, merged from the monthly sketches.
    """
    lines = get_valid_lines(items, period, CUSTOMER_ORDER_KEYS).select(
        *CUSTOMER_ORDER_KEYS, "uf", month_start("data_pedido").alias("order_month")
    )
    customer_id = col("id_cliente")
    return (
        with_payment_flags(
            lines.distinct(), payments, declined=LEGITIMATE_DECLINE.matches()
        )
        .groupBy("uf", "order_month")
        .agg(
            _hll_sketch(customer_id).alias("everyone"),
            _hll_sketch(when(col("declined"), customer_id)).alias("declined"),
        )
        .groupingSets([["uf", "order_month"], ["uf"]], "uf", "order_month")
        .agg(
            _estimate_distinct_count(col("everyone")).alias("customer_count"),
            _estimate_distinct_count(col("declined")).alias("declined_customers"),
        )
    )


def build_daily_sketches(items: DataFrame) -> DataFrame:
    """Build one bounded-size ``sketch`` per ``day`` of the customers who placed an order."""
    return (
        get_valid_lines(items, keys=["id_cliente"])
        .groupBy(to_date("data_pedido").alias("day"))
        .agg(_hll_sketch(col("id_cliente")).alias("sketch"))
    )


def rolling_customer_counts(
    sketches: DataFrame,
    period: Period = REPORTING_YEAR,
    window_days: tuple[int, ...] = (1, 7, 30),
) -> DataFrame:
    """Estimate distinct customers over the trailing ``window_days`` for each day of a period."""
    last_day = period.end - timedelta(days=1)
    date_spine = sketches.sparkSession.range(1).select(
        explode(sequence(lit(period.start), lit(last_day))).alias("activity_date")
    )
    window_end_dates = explode(sequence("day", date_add("day", max(window_days) - 1)))
    exploded_sketches = sketches.withColumn("activity_date", window_end_dates).filter(
        col("activity_date").between(period.start, last_day)
    )
    age = datediff("activity_date", "day")
    count_exprs = (
        _estimate_distinct_count(when(age < days, col("sketch"))).alias(
            f"customers_{days}d"
        )
        for days in window_days
    )
    padded_sketches = date_spine.unionByName(
        exploded_sketches, allowMissingColumns=True
    )
    return padded_sketches.groupBy("activity_date").agg(*count_exprs)
