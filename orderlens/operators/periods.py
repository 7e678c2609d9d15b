"""Date range predicates that prune stored rows to those a batch can affect."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds

from orderlens.functions.times import DAY, time_bucket

_MAX_DATE_RANGES = 16


def may_overlap_days(intervals: DataFrame, start_col: str, end_col: str) -> Column:
    """Build a predicate for whether ``start_col`` to ``end_col`` may share a day with an interval.

    ``intervals`` has two columns, a start and an end timestamp. The predicate is a short list of
    literal ranges, which Parquet scans use to skip files and row groups. To keep it short, ranges
    are merged across the smallest gaps, so it may have false positives but no false negatives.
    """
    by_start_day = intervals.toDF("first", "last").groupBy(time_bucket("first", DAY))
    ranges = []
    # The collect is bounded to one row per calendar day.
    for first_day, last_day in sorted(
        by_start_day.agg(F.max(time_bucket("last", DAY))).collect()
    ):
        if ranges and first_day <= ranges[-1][1] + 1:
            ranges[-1][1] = max(ranges[-1][1], last_day)
        else:
            ranges.append([first_day, last_day])
    if not ranges:
        return lit(False)

    gaps = [(previous[1], current[0]) for previous, current in zip(ranges, ranges[1:])]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_DATE_RANGES - 1]
    )
    bounds = [ranges[0][0], *(day for gap in widest_gaps for day in gap), ranges[-1][1]]

    def start_of_day(day: int) -> Column:
        return timestamp_seconds(lit(day * DAY))

    predicates = (
        (col(end_col) >= start_of_day(first_day))
        & (col(start_col) < start_of_day(last_day + 1))
        for first_day, last_day in zip(bounds[::2], bounds[1::2])
    )
    return reduce(lambda acc, predicate: acc | predicate, predicates)
