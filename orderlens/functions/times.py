"""Timestamp parsing and bucketing."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    floor,
    lit,
    regexp_replace,
    trim,
    trunc,
    try_to_timestamp,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The three timestamp formats allowed in the feeds, and a regex that matches all of them.
TIME_FORMATS = ("yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd")
_STRICT_TIME_PATTERN = r"\A\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d)?\z"

# Other formats that are unambiguous, assuming Brazil's day-first date convention.
_LENIENT_TIME_PATTERN = r"\A\d{4}-\d\d?-\d\d?(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?)?)?\z"
_DAY_FIRST_PATTERN = r"\A(\d\d?)/(\d\d?)/(\d{4})\z"


def parse_timestamp(text: Column, extra_formats: Sequence[str] = ()) -> Column:
    """Parse a valid timestamp that exactly matches one of ``TIME_FORMATS``, or return null.

    Fractional seconds, time zones, padding and invalid dates such as 30 February yield null. A
    regex check and cast is several times faster than trying each format, where every mismatch
    throws a JVM exception. ``extra_formats`` are Spark datetime patterns to try as fallbacks.
    """
    parsed = when(text.rlike(_STRICT_TIME_PATTERN), text.try_cast("timestamp"))
    return coalesce(
        parsed, *(try_to_timestamp(text, lit(fmt)) for fmt in extra_formats)
    )


def parse_loose_timestamp(text: Column) -> Column:
    """Parse like ``parse_timestamp``, but also accept other unambiguous formats.

    Accepts padding, single-digit months and days, missing or fractional seconds, time zones and
    day-first dates such as 31/12/2025. Invalid dates and words still yield null.
    """
    year_first = regexp_replace(trim(text), _DAY_FIRST_PATTERN, "$3-$2-$1")
    return when(
        year_first.rlike(_LENIENT_TIME_PATTERN), year_first.try_cast("timestamp")
    )


def timestamp_literal(value: date) -> Column:
    """Convert a date or naive datetime to a timestamp in the session time zone, not the host's."""
    return lit(value.isoformat()).cast("timestamp")


def month_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(timestamp, "month")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_seconds(end) - unix_seconds(start)


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of a timestamp's fixed-width bucket, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / seconds)


@dataclass(frozen=True)
class Period:
    """A half-open interval ``[start, end)`` whose bounds are dates or naive datetimes."""

    start: date
    end: date

    @classmethod
    def year(cls, year: int) -> Period:
        """Return the period covering one calendar year."""
        return cls(date(year, 1, 1), date(year + 1, 1, 1))

    @classmethod
    def before(cls, end: date) -> Period:
        """Return the period before ``end``, with no lower bound."""
        return cls(date.min, end)

    def contains(self, timestamp: Column) -> Column:
        """Return whether a timestamp falls within the period, or null for a null timestamp."""
        is_before_end = timestamp < timestamp_literal(self.end)
        if self.start == date.min:
            return is_before_end
        return (timestamp >= timestamp_literal(self.start)) & is_before_end

    def may_contain(self, text: Column) -> Column:
        """Match every ``TIME_FORMATS`` string within the period, with few false positives.

        These strings sort by date, so the filter needs no parsing and supports predicate pushdown.
        """
        first_day, last_day = (
            bound.isoformat()[:10] for bound in (self.start, self.end)
        )
        return text.between(
            "" if self.start == date.min else first_day, f"{last_day}T23:59:59"
        )


REPORTING_YEAR = Period.year(2025)
PREVIOUS_YEAR = Period.year(2024)
LAST_QUARTER = Period(date(2025, 10, 1), REPORTING_YEAR.end)
