"""Forecast daily orders per state for the coming weeks, fitting the full history in Spark.

Most states have too few orders to model separately. Trend and yearly and weekly seasonality are
therefore estimated nationally, and the forecast is allocated to states by their historical share.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    date_add,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    sqrt,
    try_divide,
    when,
)

from orderlens.functions.times import Period
from orderlens.operators.orders import get_valid_lines
from orderlens.sources.scratch import materialize

_WEEKS_PER_YEAR = 52
_REFITS = 4

# Ridge penalty added to the variance of the week index, to shrink the slope for short histories.
_SLOPE_PENALTY = 8.0

# Typical relative deviation of a week from the trend, beyond sampling noise.
_RESIDUAL_SCALE = 0.1

# A seasonal effect gets half weight when the trend for that week in past years totals this many
# orders.
_SEASON_PRIOR_ORDERS = 1000


def _sum_over_weeks(value: Column, *partition_cols: Column) -> Column:
    """Sum over all weeks in a deterministic order. The calendar range bounds the window size."""
    window = Window.partitionBy(*partition_cols).orderBy("week")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.sum(value).over(unbounded_window)


def _fit_and_reweight(weeks: DataFrame) -> DataFrame:
    """Fit a linear trend by weighted least squares, then reduce the ``weight`` of outlier weeks."""
    week, orders, weight, trend = map(col, ("week", "orders", "weight", "trend"))
    moments = {"x": week, "y": orders, "xx": week * week, "xy": week * orders}
    means = {
        name: try_divide(_sum_over_weeks(weight * m), _sum_over_weeks(weight))
        for name, m in moments.items()
    }
    linear_fit = expr(
        f"y + (week - x) * (xy - x * y) / (xx - x * x + {_SLOPE_PENALTY})"
    )
    tolerance = 2 * sqrt(trend + 1) + _RESIDUAL_SCALE * trend
    return (
        weeks.withColumns(means)
        .withColumn("trend", greatest(linear_fit, lit(0.0)))
        .withColumn(
            "weight", col("recency") / (1 + ((orders - trend) / tolerance) ** 4)
        )
    )


def _forecast_national_orders(
    history: DataFrame, days: int, half_life_weeks: float
) -> DataFrame:
    """Forecast ``national`` orders per ``day`` from 0, treating weeks without orders as missing."""
    week, orders, weight = map(col, ("week", "orders", "weight"))
    weekday_sums = (
        expr(f"sum(if(pmod(day, 7) = {d}, actual_orders, 0))") for d in range(7)
    )
    weekly_history = history.groupBy(floor(col("day") / 7).alias("week")).agg(
        F.sum("actual_orders").alias("orders"), array(*weekday_sums).alias("by_weekday")
    )
    future_weeks = history.sparkSession.range(-(-days // 7), numPartitions=1).toDF(
        "week"
    )
    recency = when(week < 0, 2.0 ** (week / half_life_weeks))
    weeks = weekly_history.unionByName(future_weeks, allowMissingColumns=True)
    weeks = weeks.withColumns({"recency": recency, "weight": recency})
    for _ in range(_REFITS):
        weeks = _fit_and_reweight(weeks)

    seasonal_week = pmod(week, lit(_WEEKS_PER_YEAR))
    observed, expected = (
        coalesce(_sum_over_weeks(col("recency") * value, seasonal_week), lit(0))
        + _SEASON_PRIOR_ORDERS
        for value in (orders, col("trend"))
    )
    weekday_shares = (
        (_sum_over_weeks(weight * col("by_weekday")[d]) + 1)
        / (_sum_over_weeks(weight * orders) + 7)
        for d in range(7)
    )
    level = col("trend") * observed / expected
    return (
        weeks.select(
            "week", level.alias("level"), array(*weekday_shares).alias("rhythm")
        )
        .filter(week >= 0)
        .select("*", posexplode("rhythm").alias("weekday", "part"))
        .selectExpr("int(7 * week + weekday) AS day", "level * part AS national")
    )


def forecast_orders(
    items: DataFrame,
    states: DataFrame,
    start: date,
    days: int = 28,
    half_life_weeks: float = 52,
) -> DataFrame:
    """Return forecast and actual orders per state and day from ``start``, fitted to earlier lines.

    A week's weight halves every ``half_life_weeks``, so lines misdated by decades are negligible.
    Sales peaks barely affect the trend and are captured by yearly seasonality instead.
    """
    day = col("day")
    daily_orders = materialize(
        get_valid_lines(items, Period.before(start + timedelta(days)))
        .withColumn("day", datediff("data_pedido", lit(start)))
        .groupBy("uf", "day")
        .agg(count_distinct("id_pedido").alias("actual_orders"))
        .join(states, "uf", "left_semi")
    )
    history = daily_orders.filter(day < 0)
    state_share = col("orders") / history.agg(F.sum("actual_orders")).scalar()
    state_totals = history.groupBy("uf").agg(F.sum("actual_orders").alias("orders"))
    return (
        states.join(state_totals.select("uf", state_share.alias("share")), "uf", "left")
        .withColumn("day", explode(sequence(lit(0), lit(days - 1))))
        .join(_forecast_national_orders(history, days, half_life_weeks), "day")
        .join(daily_orders, ["uf", "day"], "left")
        .fillna(0, ["share", "national", "actual_orders"])
        .select(
            "uf",
            date_add(lit(start), day).alias("order_date"),
            "actual_orders",
            (col("share") * col("national")).alias("forecast_orders"),
        )
    )
