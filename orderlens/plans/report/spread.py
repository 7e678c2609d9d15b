"""Compare the value distribution of declined orders with that of other orders."""

from pyspark.sql import DataFrame

from orderlens.functions.outcomes import LEGITIMATE_DECLINE
from orderlens.functions.times import REPORTING_YEAR, Period
from orderlens.operators.cleaning import drop_null_keys
from orderlens.operators.orders import order_totals
from orderlens.operators.payments import with_payment_flags
from orderlens.operators.quantiles import approx_percentiles


def estimate_order_value_quantiles(
    items: DataFrame, payments: DataFrame, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Estimate percentiles of non-null order totals, grouped by state and decline flag."""
    totals = drop_null_keys(order_totals(items, period), "valor_total_pedido")
    flagged = with_payment_flags(
        totals, payments, declined=LEGITIMATE_DECLINE.matches()
    )
    percentiles = {"p50": 50, "p90": 90, "p99": 99}
    estimates = approx_percentiles(
        flagged, ["uf", "declined"], "valor_total_pedido", percentiles
    )
    return estimates.withColumnRenamed("value_count", "total_count")
