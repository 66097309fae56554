"""Parse and format ISO 8601 timestamps and extract UTC calendar fields.

Spark's calendar functions depend on the session time zone. These helpers use microseconds since the Unix
epoch instead, so a comment gets the same date regardless of which cluster runs the job.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodlake.functions.numbers import floor_div

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

SUNDAY, SATURDAY = 1, 7

_DATE_PATTERN = r"^\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_ZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 date or datetime, assuming UTC if it has no offset. Return null for invalid input."""
    text = F.trim(text)
    with_zone = (
        F.when(text.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}{_ZONE_PATTERN}\z"), text)
        .when(
            text.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}\z"), F.concat(text, F.lit("Z"))
        )
        .when(text.rlike(rf"{_DATE_PATTERN}\z"), F.concat(text, F.lit("T00:00:00Z")))
    )
    return with_zone.try_cast("timestamp")


def format_iso_timestamp(timestamp: Column) -> Column:
    """Like 2026-01-05T09:03:07.250000Z, without the fraction when it is zero."""
    time_us = F.pmod(F.unix_micros(timestamp), F.lit(DAY))
    time_str = F.format_string(
        "T%02d:%02d:%02d",
        floor_div(time_us, HOUR),
        floor_div(time_us, MINUTE) % 60,
        floor_div(time_us, SECOND) % 60,
    )
    fraction = F.when(time_us % SECOND == 0, "").otherwise(
        F.format_string(".%06d", time_us % SECOND)
    )
    return F.concat(utc_date(timestamp).cast("string"), time_str, fraction, F.lit("Z"))


def period_index(timestamp: Column, period_us: int) -> Column:
    """Return the index of the period containing the timestamp, in steps of `period_us` microseconds from the epoch."""
    return floor_div(F.unix_micros(timestamp), period_us)


def periods_between(start: Column, end: Column, period_us: int) -> Column:
    """Return the elapsed time from `start` to `end` in periods of `period_us` microseconds, rounded down."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), period_us)


def utc_date(timestamp: Column) -> Column:
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column) -> Column:
    return F.pmod(period_index(timestamp, HOUR), F.lit(24)).cast("int")


def week_start(date: Column) -> Column:
    """Return the Monday on or before the date."""
    return F.date_sub(date, F.weekday(date))


def is_weekend(date: Column) -> Column:
    """Return true for Saturday and Sunday, and false for other days or null."""
    return F.coalesce(F.dayofweek(date).isin(SUNDAY, SATURDAY), F.lit(False))


def run_timestamp(run_time: datetime | None = None) -> Column:
    """Return a timestamp literal shared by all rows of a run, defaulting to the current time."""
    return F.lit(run_time or datetime.now(timezone.utc))
