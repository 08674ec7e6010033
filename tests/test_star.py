from datetime import date

import pytest
from tests.rows import make_reading, readings, values
from wattmill.operators import dimensions


def test_shift_boundaries(spark):
    expected = {
        "00:00:00": (0, "Turno C"),
        "05:59:00": (359, "Turno C"),
        "06:00:00": (360, "Turno A"),
        "06:00:30": (360, None),
        "13:59:00": (839, "Turno A"),
        "14:00:00": (840, "Turno B"),
        "21:59:00": (1319, "Turno B"),
        "22:00:00": (1320, "Turno C"),
    }
    fact_df = dimensions.build_fact_view(
        readings(
            spark,
            [
                *(make_reading(f"2018-11-04 {time}") for time in expected),
                make_reading(None),
            ],
        )
    )
    dimension_keys = [
        row[1:] for row in values(fact_df, "reading_id", "time_key", "shift_name")
    ]
    assert dimension_keys == [*expected.values(), (None, None)]


def test_dim_date_ends_in_iso_week_one(spark):
    days = values(dimensions.build_dim_date(spark))
    assert (len(days), sum(day[-1] for day in days)) == (365, 104)
    assert days[-1] == (
        date(2018, 12, 31),
        2018,
        12,
        "dezembro",
        31,
        "segunda-feira",
        1,
        0,
    )
