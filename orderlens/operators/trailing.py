"""Trailing window aggregations, partitioned by key and time bucket."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    sequence,
    unix_seconds,
)

from orderlens.functions.times import time_bucket


def assign_overlapping_buckets(
    df: DataFrame, time_col: str, bucket_seconds: int, lookback_seconds: int
) -> DataFrame:
    """Assign rows to time buckets that each also include the preceding ``lookback_seconds``.

    Each row goes to its own bucket (``slot``) with ``is_own`` true. If it falls within the next
    bucket's lookback, it is replicated there with ``is_own`` false. ``lookback_seconds`` must not
    exceed ``bucket_seconds``.
    """
    if lookback_seconds > bucket_seconds:
        raise ValueError(
            f"slots of {bucket_seconds} seconds cannot look back {lookback_seconds} seconds"
        )
    own_bucket = time_bucket(time_col, bucket_seconds)
    last_bucket = floor((unix_seconds(time_col) + lookback_seconds) / bucket_seconds)
    bucketed = df.withColumn("slot", explode(sequence(own_bucket, last_bucket)))
    return bucketed.withColumn("is_own", col("slot") == own_bucket)


def with_rolling_sums(
    df: DataFrame, key: str, time_col: str, sum_specs: Mapping[str, tuple[str, int]]
) -> DataFrame:
    """Add rolling sums per key. ``sum_specs`` maps output names to (column, duration in seconds).

    A row at time t sums the column, which must have no nulls, over (t - duration, t]. ``df`` has
    one row per key and second, so the longest duration bounds the window partition size. Each sum
    is the difference of two running totals, which takes linear time, whereas a sliding frame would
    recompute the whole window for every row.
    """
    max_duration = max(duration for _, duration in sum_specs.values())
    bucket_window = Window.partitionBy(key, "slot").orderBy(unix_seconds(time_col))
    sum_exprs = {}
    for name, (value_col, duration) in sum_specs.items():
        expired_sum = F.sum(value_col).over(
            bucket_window.rangeBetween(Window.unboundedPreceding, -duration)
        )
        sum_exprs[name] = F.sum(value_col).over(bucket_window) - coalesce(
            expired_sum, lit(0)
        )
    bucketed = assign_overlapping_buckets(df, time_col, max_duration, max_duration)
    return bucketed.withColumns(sum_exprs).filter("is_own").drop("slot", "is_own")
