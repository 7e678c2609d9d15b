"""Build multiple reports in one pass, each for a requested period and payment outcome."""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    expr,
    least,
    lit,
    sequence,
    to_date,
)

from orderlens.functions.outcomes import PaymentOutcome
from orderlens.functions.times import Period, month_start
from orderlens.operators.orders import order_totals
from orderlens.operators.payments import count_outcomes
from orderlens.operators.repeats import repeat_rows
from orderlens.plans.report.declined import join_payments
from orderlens.schemas import REPORT_COLUMNS

_OUTCOME_COLUMNS = ["status", "fraude"]


def _explode_request_months(requests: DataFrame) -> DataFrame:
    """Return one row per request and month it overlaps, dropping empty or reversed periods."""
    bounds = {name: col(name).cast("timestamp") for name in ("inicio", "fim")}
    months = sequence(
        month_start("inicio"), month_start("fim"), expr("INTERVAL 1 MONTH")
    )
    return (
        requests.withColumns(bounds)
        .filter(col("inicio") < col("fim"))
        .withColumn("order_month", explode(months))
    )


def _get_combined_filters(request_months: DataFrame) -> tuple[Period, Column]:
    """Return a date range covering all requests and a predicate for their payment outcomes."""
    # Grouping by two booleans yields at most four rows, so collecting is safe.
    date_ranges = (
        request_months.groupBy(*_OUTCOME_COLUMNS)
        .agg(
            to_date(F.min("inicio")).alias("start"),
            date_add(F.max("fim"), 1).alias("end"),
        )
        .select(*_OUTCOME_COLUMNS, "start", least("end", lit(date.max)).alias("end"))
        .collect()
    )
    period = Period(
        min((row.start for row in date_ranges), default=date.max),
        max((row.end for row in date_ranges), default=date.max),
    )
    predicates = (
        PaymentOutcome(row.status, row.fraude).matches() for row in date_ranges
    )
    return period, reduce(or_, predicates, lit(False))


def build_requested_reports(
    items: DataFrame, payments: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the report rows for every request, labelled with ``id_solicitacao``.

    Orders are aggregated and joined to payments once, regardless of the number of requests. The
    combined request filters are pushed down to the scans. The result is then joined to the
    requests on month and payment outcome.
    """
    request_months = _explode_request_months(requests)
    period, has_requested_outcome = _get_combined_filters(request_months)
    outcome_counts = count_outcomes(payments.filter(has_requested_outcome))
    placed_at = col("data_pedido")
    deduplicated = (
        join_payments(order_totals(items, period), outcome_counts)
        .withColumn("order_month", month_start(placed_at))
        .join(request_months, ["order_month", *_OUTCOME_COLUMNS])
        .filter((placed_at >= col("inicio")) & (placed_at < col("fim")))
        .select("id_solicitacao", *REPORT_COLUMNS, "copies")
    )
    return repeat_rows(deduplicated, "copies")
