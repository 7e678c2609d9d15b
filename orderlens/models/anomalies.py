"""Anomaly detection for orders that passed the fraud check.

Uses the histogram-based outlier score (HBOS; Goldstein and Dengel, KI 2012): each feature is
binned, and an order scores higher the rarer its bins are among cleared orders. The method is
unsupervised, is robust to extreme values, and identifies the feature that contributes most.
"""

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    desc,
    floor,
    greatest,
    lit,
    log2,
    map_from_arrays,
    signum,
    struct,
    when,
)

from orderlens.functions.outcomes import fraud_label
from orderlens.models.features import summarize_order_lines, hour_of_day
from orderlens.operators.ranking import with_global_row_number
from orderlens.sources.scratch import staged

_OUTPUT_COLUMNS = (
    "id_pedido",
    "order_time",
    "line_count",
    "top_quantity",
    "order_value",
    "payment_count",
)


def _log2_bin(col_name: str) -> Column:
    """Return a column's signed log2 bin. Even 38-digit values need fewer than 300 bins."""
    value = col(col_name).cast("double")
    return (signum(value) * floor(log2(1 + F.abs(value)))).cast("int")


def _feature_bins() -> dict[str, Column]:
    return {
        "basket": _log2_bin("line_count"),
        "quantity": _log2_bin("top_quantity"),
        "amount": _log2_bin("order_value"),
        "hour": hour_of_day(col("order_time")),
        "retries": _log2_bin("payment_count"),
    }


def _feature_anomaly_scores(orders: DataFrame) -> dict[str, Column]:
    """Score each feature as log(largest bin count / order's bin count), or 0 for an unknown bin."""
    bins = _feature_bins()
    binned_values = (
        orders.withColumns(bins).unpivot([], list(bins), "trait", "bin").dropna()
    )
    histograms = defaultdict(dict)
    for feature, bin_id, count in (
        binned_values.groupBy("trait", "bin").count().collect()
    ):
        histograms[feature][bin_id] = count
    scores = dict.fromkeys(bins, lit(0.0))
    for feature, bin_counts in histograms.items():
        bin_scores = [
            math.log(max(bin_counts.values()) / count) for count in bin_counts.values()
        ]
        score_by_bin = map_from_arrays(lit(list(bin_counts)), lit(bin_scores))
        scores[feature] = coalesce(score_by_bin[bins[feature]], lit(0.0))
    return scores


def rank_anomalous_orders(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Rank orders whose fraud verdicts are all 'legitimate' by descending anomaly score.

    ``main_reason`` is the feature contributing most to ``anomaly_score``, or null if the score is 0.
    """
    cleared_orders = (
        payments.groupBy("id_pedido")
        .agg(
            F.count("*").alias("payment_count"), bool_or(fraud_label()).alias("flagged")
        )
        .filter(~col("flagged"))
    )
    with staged(
        summarize_order_lines(items)
        .join(cleared_orders, "id_pedido")
        .select(*_OUTPUT_COLUMNS)
    ) as orders:
        scores = _feature_anomaly_scores(orders)
        contributions = (
            struct(col(c).alias("size"), lit(c).alias("trait")) for c in scores
        )
        total_score = sum(col(feature) for feature in scores)
        scored_orders = orders.withColumns(scores).select(
            *_OUTPUT_COLUMNS,
            total_score.alias("anomaly_score"),
            when(total_score > 0, greatest(*contributions)["trait"]).alias(
                "main_reason"
            ),
        )
        return with_global_row_number(
            scored_orders, [desc("anomaly_score"), "id_pedido"], "unusual_rank"
        )
