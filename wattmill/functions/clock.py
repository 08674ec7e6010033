"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

``date_trunc``, ``timestamp_diff`` and ``unix_timestamp`` convert through the session time zone, which
shifts readings near daylight saving transitions. These functions are independent of the time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattmill.config import Period
from wattmill.functions.text import string_array_literal

ENGLISH_DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_EPOCH = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def minutes_interval(minutes: int) -> Column:
    """Return an interval literal that can be added to a timestamp or compared with a timestamp difference."""
    return F.expr(f"INTERVAL '{minutes:d}' MINUTE")


def month_start(day: Column | str) -> Column:
    return F.trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Return the Monday of the ISO week."""
    return F.trunc(day, "week")


def minute_of_day(ts: Column | str) -> Column:
    """Return the minute of the day (0 to 1439), the join key for the time dimension. Seconds are ignored."""
    return F.hour(ts) * 60 + F.minute(ts)


def is_whole_minute(ts: Column | str) -> Column:
    return F.extract(F.lit("SECOND"), ts) == 0


def is_midnight(ts: Column | str) -> Column:
    return (minute_of_day(ts) == 0) & is_whole_minute(ts)


def is_weekend(ts: Column | str) -> Column:
    return F.weekday(ts) >= 5


def english_day_name(ts: Column | str) -> Column:
    return F.get(string_array_literal(ENGLISH_DAY_NAMES), F.weekday(ts))


def is_in_period(ts: Column | str, period: Period) -> Column:
    """Check whether a timestamp or date falls in ``period``. Spark pushes this down as a range predicate."""
    return F.to_date(ts).between(period.first, period.last)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed wall-clock seconds, including fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def time_since_epoch(ts: str) -> Column:
    """Return the wall-clock time since 0001-01-01 as an interval, which uses plain integer arithmetic."""
    return F.expr(f"`{ts}` - {_EPOCH}")


def count_whole_intervals(duration: Column | str, interval_minutes: int) -> Column:
    return F.call_function("div", duration, minutes_interval(interval_minutes))


def interval_number(ts: str, interval_minutes: int) -> Column:
    """Return the sequential index of the metering interval that contains the timestamp."""
    return count_whole_intervals(time_since_epoch(ts), interval_minutes)


def interval_start(interval_index: Column, interval_minutes: int) -> Column:
    """Return the start timestamp of the interval with the given index."""
    return F.expr(_EPOCH) + minutes_interval(interval_minutes) * interval_index
