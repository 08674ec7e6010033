from datetime import date

import pytest

from wattmill import DEFAULT_RULES, Period, Rules, Shift


def test_period_bounds_are_inclusive():
    week = Period.trailing(date(2018, 1, 1), 7)
    assert (week.first, week.days) == (date(2017, 12, 26), 7)
    assert week.days_shared_with(DEFAULT_RULES.calendar) == 1
    assert Period.month_of(date(2020, 2, 10)).days == 29
    assert Period.day(date(2016, 1, 1)).days_shared_with(week) == 0


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError):
        Period(date(2018, 1, 2), date(2018, 1, 1))


def test_last_shift_spans_midnight():
    assert (
        "".join(DEFAULT_RULES.shift_at(hour).name[-1] for hour in range(24))
        == "C" * 6 + "A" * 8 + "B" * 8 + "CC"
    )
    assert [DEFAULT_RULES.shift_hours(shift) for shift in DEFAULT_RULES.shifts] == [
        8,
        8,
        8,
    ]
    assert DEFAULT_RULES.daily_target_kwh == 980


@pytest.mark.parametrize(
    "changes",
    [
        {"shifts": ()},
        {"shifts": (Shift("Day", "d", 6, 1), Shift("Night", "n", 6, 1))},
        {"shifts": (Shift("Day", "d", 6, 1), Shift("Day", "n", 18, 1))},
        {"interval_minutes": 7},
        {"trend_days": 0},
        {"financial_divisor": 0},
    ],
)
def test_rejects_invalid_rules(changes):
    with pytest.raises(ValueError):
        Rules(**changes)
