"""Evaluate fraud scores against fraud labels.

Each job first aggregates payments into a histogram whose size is bounded by the score's data type
or the number of months. Only that histogram is passed to an unpartitioned window or a model.
"""

from decimal import Decimal

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count_if,
    desc,
    floor,
    greatest,
    least,
    lit,
    log,
    transform,
    try_divide,
    when,
    year,
    zip_with,
)

from orderlens.functions.money import sum_or_zero
from orderlens.functions.outcomes import fraud_score, fraud_label
from orderlens.functions.times import month_start
from orderlens.operators.cleaning import drop_null_keys
from orderlens.operators.payments import normalize_payments
from orderlens.sources.scratch import materialize

_THRESHOLD_STEPS = 100
_DRIFT_BINS = 10


def _filter_assessed_payments(payments: DataFrame) -> DataFrame:
    """Return the payments that have both a ``score`` and a ``fraude`` label."""
    flattened = payments.withColumns({"score": fraud_score(), "fraude": fraud_label()})
    return drop_null_keys(flattened, "score", "fraude")


def _bin_score(num_bins: int, min_bin: int, max_bin: int) -> Column:
    """Bin the score at width ``1 / num_bins``, clamping the index to ``[min_bin, max_bin]``."""
    return least(greatest(floor(fraud_score() * num_bins), lit(min_bin)), lit(max_bin))


def evaluate_thresholds(payments: DataFrame) -> DataFrame:
    """Compute the confusion matrix, precision, recall and lost sales at thresholds 0.00 to 1.00."""
    is_fraud = col("fraude")
    step = _bin_score(_THRESHOLD_STEPS, -1, _THRESHOLD_STEPS).cast("long").alias("step")
    all_steps = payments.sparkSession.range(_THRESHOLD_STEPS + 1).toDF("step")
    histogram = (
        _filter_assessed_payments(payments)
        .select(step, is_fraud, "valor_pagamento")
        .unionByName(all_steps, allowMissingColumns=True)
        .groupBy("step")
        .agg(
            count_if(is_fraud).alias("fraud"),
            count_if(~is_fraud).alias("clear"),
            sum_or_zero(when(~is_fraud, col("valor_pagamento"))).alias("clear_value"),
        )
    )
    at_or_above = Window.orderBy(desc("step"))
    full_window = at_or_above.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    fraud_blocked = F.sum("fraud").over(at_or_above)
    total_fraud = F.sum("fraud").over(full_window)
    legit_blocked = F.sum("clear").over(at_or_above)
    total_legit = F.sum("clear").over(full_window)
    return histogram.select(
        (col("step") * (Decimal(1) / _THRESHOLD_STEPS))
        .cast("decimal(3,2)")
        .alias("threshold"),
        fraud_blocked.alias("fraud_blocked"),
        (total_fraud - fraud_blocked).alias("fraud_passed"),
        legit_blocked.alias("clear_blocked"),
        (total_legit - legit_blocked).alias("clear_passed"),
        try_divide(fraud_blocked, fraud_blocked + legit_blocked).alias(
            "block_precision"
        ),
        try_divide(fraud_blocked, total_fraud).alias("block_recall"),
        F.sum("clear_value").over(at_or_above).alias("clear_blocked_value"),
    ).filter(col("threshold") >= 0)


def compute_monthly_psi(payments: DataFrame, baseline_year: int) -> DataFrame:
    """Compute the monthly population stability index (PSI) of scores against a baseline year.

    Add-one smoothing prevents an empty bin from making the index infinite.
    """
    scored = normalize_payments(payments.filter(fraud_score().isNotNull()))
    monthly_counts = (
        drop_null_keys(scored, "processed_at")
        .withColumn("bin", _bin_score(_DRIFT_BINS, 0, _DRIFT_BINS - 1).cast("int"))
        .groupBy(month_start("processed_at").alias("payment_month"))
        .pivot("bin", list(range(_DRIFT_BINS)))
        .count()
        .fillna(0)
    )
    in_baseline = (year("payment_month") == baseline_year).cast("int")
    counts = [col(str(bin_index)) for bin_index in range(_DRIFT_BINS)]
    baseline_counts = [
        F.sum(count * in_baseline).over(Window.partitionBy()) for count in counts
    ]
    histograms = monthly_counts.select(
        "payment_month",
        array(*counts).alias("counts"),
        array(*baseline_counts).alias("usual"),
    )

    def sum_array(values: Column | str, zero: Column) -> Column:
        return aggregate(values, zero, lambda acc, x: acc + x)

    def sum_counts(name: str) -> Column:
        return sum_array(name, lit(0).cast("long"))

    def normalize(name: str) -> Column:
        return transform(
            name, lambda count: (count + 1) / (sum_counts(name) + _DRIFT_BINS)
        )

    terms = zip_with(
        normalize("counts"), normalize("usual"), lambda p, q: (p - q) * log(p / q)
    )
    return histograms.select(
        "payment_month",
        sum_counts("counts").alias("payment_count"),
        sum_array(terms, lit(0.0)).alias("stability_index"),
    )


def calibrate(payments: DataFrame) -> DataFrame:
    """Estimate each score's ``probability`` of being labelled as fraud by isotonic regression."""
    score_counts = materialize(
        _filter_assessed_payments(payments)
        .groupBy("score")
        .agg(
            F.count("*").alias("payment_count"), count_if("fraude").alias("fraud_count")
        )
    )
    if score_counts.isEmpty():
        return score_counts.withColumn("probability", lit(None).cast("double"))
    train_df = score_counts.withColumns(
        {
            "features": col("score").cast("double"),
            "label": col("fraud_count") / col("payment_count"),
        }
    )
    model = IsotonicRegression(
        weightCol="payment_count", predictionCol="probability"
    ).fit(train_df)
    return model.transform(train_df).select(*score_counts.columns, "probability")
