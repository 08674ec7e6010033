"""Column expressions for mapping timestamps to shifts and looking up shift attributes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattmill.config import Rules, Shift
from wattmill.functions import clock
from wattmill.functions.text import string_array_literal


def shift_of_hour(hour: Column, rules: Rules) -> Column:
    return F.get(
        string_array_literal(
            rules.shift_at(hour_of_day).name for hour_of_day in range(24)
        ),
        hour,
    )


def star_schema_shift(ts: Column | str, rules: Rules) -> Column:
    """Return the shift, or null if ``ts`` is not a whole minute, matching the star schema's exact time-of-day join."""
    return F.when(clock.is_whole_minute(ts), shift_of_hour(F.hour(ts), rules))


def shift_day(ts: str, rules: Rules) -> Column:
    """Return the date the shift started, so hours after midnight in an overnight shift map to the previous day."""
    return F.to_date(
        F.col(ts) - clock.minutes_interval(60 * rules.shifts[0].start_hour)
    )


def shift_attribute(
    shift_name: Column, rules: Rules, getter: Callable[[Shift], object]
) -> Column:
    """Return the attribute that ``getter`` selects from the named shift, or null if the shift is unknown."""
    return F.coalesce(
        *[
            F.when(shift_name == shift.name, F.lit(getter(shift)))
            for shift in rules.shifts
        ]
    )


def shift_target(shift_name: Column, rules: Rules) -> Column:
    return shift_attribute(shift_name, rules, lambda shift: float(shift.target_kwh))
