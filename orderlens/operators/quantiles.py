"""Exact and approximate percentiles for groups of any size."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    exists,
    log2,
    percentile_approx,
    signum,
    when,
)

from orderlens.operators.joins import join_aggregated
from orderlens.sources.scratch import materialize

_BINS_PER_DOUBLING = 256

# Number of decimal digits a double can represent without losing precision.
_DOUBLE_DIGITS = 15


def _log_bin(value: Column) -> Column:
    """Return an order-preserving log-scale bin index. 64-bit numbers span under 33,000 bins."""
    as_double = value.cast("double")
    return (
        signum(as_double) * ceil(log2(1 + F.abs(as_double)) * _BINS_PER_DOUBLING)
    ).cast("int")


def _reaches_percentile(rank: Column, percent: int) -> Column:
    return rank * 100 >= col("value_count") * percent


def value_histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the ``occurrences`` of each non-null value in each group."""
    non_null = df.filter(col(value_col).isNotNull())
    return non_null.groupBy(*keys, value_col).agg(count("*").alias("occurrences"))


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute ``value_count`` and the named percentiles for each group of a ``value_histogram``.

    Uses the nearest-rank method: percentile p of n values is at ascending rank ceil(p * n / 100).
    Cumulative bin counts locate the bin containing that rank, and only that bin is sorted.
    """
    binned = histogram.withColumn("_band", _log_bin(col(value_col)))
    group_window = Window.partitionBy(*keys)
    bin_counts = (
        binned.groupBy(*keys, "_band")
        .agg(F.sum("occurrences").alias("_size"))
        .withColumn("_through", F.sum("_size").over(group_window.orderBy("_band")))
        .withColumn("_before", col("_through") - col("_size"))
        .withColumn("value_count", F.sum("_size").over(group_window))
    )
    contains_rank = (
        _reaches_percentile(col("_through"), percent)
        & ~_reaches_percentile(col("_before"), percent)
        for percent in percentiles.values()
    )
    target_bins = bin_counts.filter(reduce(or_, contains_rank))
    bin_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    percentile_exprs = (
        F.min(
            when(_reaches_percentile(col("_position"), percent), col(value_col))
        ).alias(name)
        for name, percent in percentiles.items()
    )
    return (
        join_aggregated(binned, target_bins, [*keys, "_band"], null_is_key=True)
        .withColumn("_position", col("_before") + F.sum("occurrences").over(bin_window))
        .groupBy(*keys, "value_count")
        .agg(*percentile_exprs)
    )


def approx_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute ``value_count`` and approximate percentiles of a decimal column for each group.

    Each estimate is one of the group's n values, within n / ``accuracy`` of the exact rank.
    The sketch is built in one pass and stores doubles, so if an estimate exceeds double precision,
    a second pass looks up the original decimal value.
    """
    fractions = [percent / 100 for percent in percentiles.values()]
    as_double = col(value_col).cast("double")
    decimal_type = df.schema[value_col].dataType
    approx_df = materialize(
        df.groupBy(*keys).agg(
            count(value_col).alias("value_count"),
            percentile_approx(as_double, fractions, accuracy).alias("_estimates"),
        )
    )
    estimates = {
        name: col("_estimates")[index] for index, name in enumerate(percentiles)
    }
    exceeds_precision = exists(
        "_estimates", lambda x: F.abs(x) >= 10 ** (_DOUBLE_DIGITS - decimal_type.scale)
    )
    if approx_df.filter(exceeds_precision).isEmpty():
        decimal_exprs = (
            estimate.cast(decimal_type).alias(name)
            for name, estimate in estimates.items()
        )
        return approx_df.select(*keys, "value_count", *decimal_exprs)
    lookup_exprs = (
        F.min(when(as_double == x, col(value_col))).alias(name)
        for name, x in estimates.items()
    )
    return (
        join_aggregated(df, approx_df, keys, null_is_key=True)
        .groupBy(*keys, "value_count")
        .agg(*lookup_exprs)
    )
