"""Performance metrics for each payment method."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    min_by,
    row_number,
    to_date,
    try_divide,
    unix_date,
    when,
)

from orderlens.functions.outcomes import PaymentOutcome, fraud_label
from orderlens.functions.times import Period, month_start, seconds_between
from orderlens.operators.cleaning import drop_null_keys
from orderlens.operators.joins import join_aggregated
from orderlens.operators.orders import get_valid_lines
from orderlens.operators.payments import (
    period_pushdown_predicate,
    normalize_payments,
    get_valid_payments,
)
from orderlens.operators.quantiles import exact_percentiles
from orderlens.operators.repeats import count_duplicates
from orderlens.sources.scratch import materialize

_OUTCOMES = {
    "approved_clear": PaymentOutcome(approved=True, fraud=False),
    "approved_fraud": PaymentOutcome(approved=True, fraud=True),
    "declined_clear": PaymentOutcome(approved=False, fraud=False),
    "declined_fraud": PaymentOutcome(approved=False, fraud=True),
}


def build_outcome_matrix(payments: DataFrame) -> DataFrame:
    """Cross-tabulate status and fraud label by month and method, with the false decline rate."""
    counts = [
        count_if(outcome.matches()).alias(name) for name, outcome in _OUTCOMES.items()
    ]
    undecided_count = count_if(col("status").isNull() | fraud_label().isNull())
    legitimate_count = col("declined_clear") + col("approved_clear")
    return (
        normalize_payments(payments)
        .groupBy(month_start("processed_at").alias("payment_month"), "forma_pagamento")
        .agg(*counts, undecided_count.alias("undecided"))
        .withColumn(
            "false_decline_rate", try_divide("declined_clear", legitimate_count)
        )
    )


def decompose_decline_rate_change(
    payments: DataFrame, old: Period, new: Period
) -> DataFrame:
    """Decompose the change in the decline rate of legitimate payments between two periods.

    For each method and amount band, ``rate_effect`` comes from the change in its decline rate and
    ``mix_effect`` from the change in its share of payments. All effects sum to the overall change.
    """
    amount = col("valor_pagamento")
    processed_at = col("processed_at")
    band = (
        when(amount < 100, "<100")
        .when(amount < 1000, "100-999")
        .when(amount >= 1000, "1000+")
    )
    counts = []
    for period_name, period in {"old": old, "new": new}.items():
        in_period = period.contains(processed_at)
        counts.append(count_if(in_period).alias(f"{period_name}_payments"))
        counts.append(
            count_if(in_period & ~col("status")).alias(f"{period_name}_declines")
        )
    candidates = payments.filter(
        period_pushdown_predicate(old) | period_pushdown_predicate(new)
    )
    segments = materialize(
        normalize_payments(drop_null_keys(candidates, "status").filter(~fraud_label()))
        .filter(old.contains(processed_at) | new.contains(processed_at))
        .groupBy("forma_pagamento", band.alias("amount_band"))
        .agg(*counts)
    )

    def compute_payment_share(period_name: str) -> Column:
        total = segments.agg(F.sum(f"{period_name}_payments")).scalar()
        return col(f"{period_name}_payments") / greatest(total, lit(1))

    def compute_decline_rate(*period_names: str) -> Column:
        """Return the decline rate for the first listed period in which the segment has payments."""
        return coalesce(
            *(try_divide(f"{n}_declines", f"{n}_payments") for n in period_names)
        )

    old_rate = compute_decline_rate("old", "new")
    new_rate = compute_decline_rate("new", "old")
    old_share = compute_payment_share("old")
    new_share = compute_payment_share("new")
    return segments.withColumns(
        {
            "rate_effect": (new_rate - old_rate) * (old_share + new_share) / 2,
            "mix_effect": (new_share - old_share) * (old_rate + new_rate) / 2,
        }
    )


def compute_delay_percentiles(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute exact percentiles of seconds from an order's first line to each payment decision."""
    group_keys = ["forma_pagamento", "status"]
    order_times = (
        get_valid_lines(items)
        .groupBy("id_pedido")
        .agg(F.min("data_pedido").alias("placed_at"))
    )
    decisions = count_duplicates(
        get_valid_payments(payments).select("id_pedido", "processed_at", *group_keys)
    )
    histogram = materialize(
        join_aggregated(decisions, order_times, ["id_pedido"])
        .groupBy(
            *group_keys, seconds_between("placed_at", "processed_at").alias("delay")
        )
        .agg(F.sum("copies").alias("occurrences"))
    )
    negative_count = when(col("delay") < 0, col("occurrences")).otherwise(0)
    counts = histogram.groupBy(*group_keys).agg(
        F.sum("occurrences").alias("payment_count"),
        F.sum(negative_count).alias("negative_count"),
    )
    percents = {f"p{percent}_seconds": percent for percent in (50, 90, 99)}
    percentiles = exact_percentiles(histogram, group_keys, "delay", percents).drop(
        "value_count"
    )
    return join_aggregated(counts, percentiles, group_keys, null_is_key=True)


def _widen_count(count: Column) -> Column:
    """Cast a count to decimal so that the product of two counts cannot overflow."""
    return count.cast("decimal(18,0)")


def detect_decline_spikes(
    payments: DataFrame, baseline_days: int = 28, min_declines: int = 5, factor: int = 2
) -> DataFrame:
    """Compare each method's daily decline rate for legitimate payments with a trailing baseline.

    A ``spike`` has at least ``min_declines`` declines and over ``factor`` times the baseline rate.
    """
    legitimate_payments = normalize_payments(payments.filter(~fraud_label()))
    daily_counts = (
        drop_null_keys(legitimate_payments, "status", "processed_at")
        .groupBy("forma_pagamento", to_date("processed_at").alias("payment_date"))
        .agg(
            F.count("*").alias("payment_count"),
            count_if(~col("status")).alias("decline_count"),
        )
    )
    lookback = (
        Window.partitionBy("forma_pagamento")
        .orderBy(unix_date("payment_date"))
        .rangeBetween(-baseline_days, -1)
    )
    total = col("payment_count")
    declines = col("decline_count")
    baseline_total = F.sum(total).over(lookback)
    baseline_declines = F.sum(declines).over(lookback)
    exceeds_threshold = (
        _widen_count(declines) * baseline_total
        > _widen_count(baseline_declines) * total * factor
    )
    return daily_counts.withColumns(
        {
            "decline_rate": declines / total,
            "baseline_rate": baseline_declines / baseline_total,
            "spike": (declines >= min_declines) & exceeds_threshold.eqNullSafe(True),
        }
    )


def group_spikes_into_outages(spikes: DataFrame) -> DataFrame:
    """Group each method's consecutive spike days from ``detect_decline_spikes`` into outages.

    ``excess_declines`` is measured against the first day's baseline, which the outage itself has
    not yet inflated.
    """
    day = col("payment_date")
    # Gaps and islands: the date minus the row number is constant across consecutive spike days.
    run_id = unix_date(day) - row_number().over(
        Window.partitionBy("forma_pagamento").orderBy(day)
    )
    expected_declines = col("baseline_rate") * col("payment_count")
    return (
        spikes.filter("spike")
        .withColumn("run", run_id)
        .groupBy("forma_pagamento", "run")
        .agg(
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
            F.sum("payment_count").alias("payment_count"),
            F.sum("decline_count").alias("decline_count"),
            min_by("baseline_rate", day).alias("baseline_rate"),
        )
        .withColumn("excess_declines", col("decline_count") - expected_declines)
        .drop("run")
    )
