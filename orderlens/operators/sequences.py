"""Skew-resistant lead and forward as-of join that avoid moving a key's history into one task.

Both operators partition each key by day, resolve what they can within a day, and link days using
one or two boundary rows each. Callers first reduce their input to a few rows per key and second,
so even for hot keys, partition sizes are bounded by the seconds in a day or the number of days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, desc, lead, row_number, when

from orderlens.functions.times import DAY, time_bucket


def with_lead(
    df: DataFrame,
    key: str,
    time_col: str,
    tiebreakers: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the non-null ``value`` of the key's next row, ordered by ``time_col``, ``tiebreakers``.

    The result equals ``lead(value)`` over the key's whole history; it is null on the last row.
    """
    day_window = Window.partitionBy(key, "_day").orderBy(time_col, *tiebreakers)
    intraday = df.withColumn("_day", time_bucket(time_col, DAY)).withColumns(
        {
            output_col: lead(value).over(day_window),
            "_opens_day": row_number().over(day_window) == 1,
        }
    )
    # The first and last rows of all days share one partition; the rest stay partitioned by day.
    interior_day = when(~col("_opens_day") & col(output_col).isNotNull(), col("_day"))
    cross_day_window = Window.partitionBy(key, interior_day).orderBy(
        time_col, *tiebreakers
    )
    filled = intraday.withColumn(
        output_col, coalesce(output_col, lead(value).over(cross_day_window))
    )
    return filled.drop("_day", "_opens_day")


def first_event_after(probes: DataFrame, events: DataFrame, key: str) -> DataFrame:
    """Return the minimum event with the same key strictly after each probe, or null if none.

    ``probes`` has the columns ``key`` and ``time``. ``events`` also has ``event``, a value that
    sorts by that time. Keys and times must be non-null. The result has the columns of ``events``.
    """
    is_probe = col("_is_probe")
    is_first_of_day = col("_opens_day")
    timeline = probes.unionByName(events, allowMissingColumns=True).withColumns(
        {"_day": time_bucket("time", DAY), "_is_probe": col("event").isNull()}
    )
    day_window = Window.partitionBy(key, "_day")
    # In descending time order, probes sort before simultaneous events, so the frame excludes them.
    desc_window = day_window.orderBy(desc("time"), is_probe.desc())
    running_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    intraday = timeline.withColumns(
        {
            "_on_same_day": F.min("event").over(running_window),
            "_is_asked": bool_or(is_probe).over(running_window),
            "_opens_day": lead("time").over(desc_window).isNull(),
        }
    )
    # Each day's first row summarises that day. Only those rows share a partition across days.
    later_days_window = (
        Window.partitionBy(key, when(~is_first_of_day, col("_day")))
        .orderBy(desc("_day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intraday.filter(is_probe | is_first_of_day)
        .withColumn(
            "_on_later_day",
            when(is_first_of_day, F.min("_on_same_day").over(later_days_window)),
        )
        .filter("_is_asked")
        .withColumn(
            "event", coalesce("_on_same_day", F.min("_on_later_day").over(day_window))
        )
        .filter(is_probe)
        .select(key, "time", "event")
    )
