"""Test data quality checks, costs and production metrics on small synthetic inputs with hand-calculated results."""

from datetime import date, datetime, timedelta

import pytest
from tests.rows import make_reading, readings, table, values
from wattmill import Rules
from wattmill.operators import (
    cleaning,
    dimensions,
    parity,
    power_factor,
    production,
    quality,
    tariffs,
)
from wattmill.operators.reliability import compute_reliability

MONDAY = date(2018, 1, 1)


def make_reading_series(start, interval_minutes, usages, **columns):
    return [
        make_reading(
            start + timedelta(minutes=interval_minutes * step), usage, **columns
        )
        for step, usage in enumerate(usages)
    ]


def test_stuck_run_ends_when_value_changes(spark):
    start_ts = datetime(2018, 1, 1, 23)
    rows = make_reading_series(start_ts, 5, [5.0, 70.0] * 20, meter_id=1)
    rows += make_reading_series(
        start_ts, 15, [3.0] * 8 + [4.0] + [3.0] * 7 + [0.0] * 9, meter_id=2
    )
    rows += make_reading_series(start_ts, 30, [3.0] * 9, meter_id=3)
    assert values(quality.find_stuck_runs(readings(spark, rows))) == [
        (2, 3, start_ts, datetime(2018, 1, 2, 0, 45), 8)
    ]


def test_reports_only_noncanonical_label_spellings(spark):
    rows = [
        make_reading(None, load_type=label)
        for label in ("Light_Load", " light_load", " light_load", "NA", None)
    ]
    assert values(cleaning.count_label_spellings(readings(spark, rows))) == [
        ("load_type", " light_load", "Light_Load", 2),
        ("load_type", "NA", None, 1),
    ]


def test_counts_failures_per_plausibility_check(spark):
    rows = [
        make_reading("2018-01-01", -1.0, lagging_current_power_factor=100.5),
        make_reading("2018-01-02", -2.0, lagging_current_power_factor=100.0),
        make_reading("2018-01-03", 0.0, co2tco2=0.1),
        make_reading("2018-01-06"),
        make_reading("2019-01-02", None, co2tco2=-0.1),
    ]
    assert dict(
        values(
            quality.find_implausible_readings(readings(spark, rows)),
            "check_name",
            "readings",
        )
    ) == {
        "negative_usage": 2,
        "power_factor_out_of_range": 1,
        "co2_without_usage": 1,
        "wrong_week_status": 1,
        "negative_co2": 1,
        "received_before_taken": 1,
    }


def test_computes_excess_reactive_energy_below_power_factor_floor(spark):
    # At power factors of 0.6 and 0.8, reactive energy is 4/3 and 3/4 of the active energy.
    rows = make_reading_series(
        datetime(2018, 1, 1), 15, [12.0, 24.0], lagging_current_power_factor=60.0
    )
    rows += [make_reading("2018-01-02", 99.0, lagging_current_power_factor=80.0)]
    (monthly_row,) = values(
        power_factor.compute_required_correction(
            readings(spark, rows), Rules(power_factor_floor=80)
        )
    )
    assert monthly_row[2:] == pytest.approx((2, 7 + 14, 14 * 4))


def test_savings_are_measured_against_regression_baseline(spark):
    baseline_rows = [
        (1, date(2018, 1, day), 100.0 + 10 * day, float(day)) for day in range(1, 6)
    ]
    reporting_rows = [
        (1, date(2018, 2, 1), 110.0, 2.0),
        (1, date(2018, 2, 1), 125.0, 3.0),
        (1, date(2018, 2, 2), 104.0, 0.0),
    ]
    shifts_df = spark.createDataFrame(
        baseline_rows + reporting_rows,
        ["meter_id", "shift_day", "shift_kwh", "total_tonnes"],
    )
    daily_savings = [
        row[2:]
        for row in values(
            production.compute_cumulative_savings(shifts_df, date(2018, 1, 31))
        )
    ]
    assert daily_savings == [
        pytest.approx((235, 250, 15, 15)),
        pytest.approx((104, 100, -4, 11)),
    ]


def test_time_of_use_cost_uses_effective_tariff_period(spark):
    periods = [
        (1, 1, MONDAY, "Weekday", 18, 21, True, 2.0),
        (2, 1, MONDAY, "Weekday", 22, 6, False, 0.25),
        (3, 1, date(2018, 1, 2), "Weekday", 18, 19, True, 3.0),
    ]
    usage = {
        "01 18:30": 10.0,
        "01 19:00": -2.0,
        "02 18:00": 1.0,
        "02 12:00": 4.0,
        "06 18:00": 8.0,
    }
    readings_df = readings(
        spark, [make_reading(f"2018-01-{time}", kwh) for time, kwh in usage.items()]
    )
    plants_df = table(spark, "plants", [(1, "North", None, 0.5, None)])
    assert values(
        tariffs.compute_time_of_use_cost(
            readings_df, table(spark, "tariff_periods", periods), plants_df
        )
    ) == [(1, MONDAY, 9, 12, 8 * 2 + 3, 12 * 0.5, 10 * 1.75 + 2.75)]


def test_allocates_energy_to_product_scrap_and_idle_shifts(spark):
    usage = {"01 07:00": 100.0, "01 15:00": 20.0, "02 03:00": 7.0, "02 07:00": 3.0}
    tonnes = [
        ("Turno A", 9.0, 9.0),
        ("Turno A", 8.0, 6.0),
        ("Turno B", 0.0, 0.0),
        ("Turno C", 1.0, 2.0),
    ]
    reports = [
        (report_id, 1, MONDAY, shift, 1, 1, 1.0, total, good)
        for report_id, (shift, total, good) in enumerate(tonnes)
    ]
    readings_df = readings(
        spark, [make_reading(f"2018-01-{time}", kwh) for time, kwh in usage.items()]
    )
    footprint_df = production.compute_production_footprint(
        readings_df, table(spark, "shift_output", reports)
    )
    columns = [
        "product_kwh",
        "scrap_kwh",
        "idle_kwh",
        "untraced_kwh",
        "good_tonnes",
        "kwh_per_good_tonne",
    ]
    assert values(footprint_df, *columns) == [(75, 25, 20, 10, 6, 20)]


def test_time_between_faults_counts_only_running_intervals(spark):
    readings_df = readings(
        spark,
        make_reading_series(datetime(2018, 1, 1), 15, [1.0] * 4 + [0.0] + [1.0] * 95),
    )
    fault_minutes = [0, 0, 16, 20, 30, 24 * 60]
    tickets = [
        (i, 1, datetime(2018, 1, 1) + timedelta(minutes=minute), None, None)
        for i, minute in enumerate(fault_minutes)
    ]
    meters_df = table(
        spark,
        "meters",
        [
            (meter_id, 1, None, area, None, None)
            for meter_id, area in [(1, None), (2, "Roll")]
        ],
    )
    assert values(
        compute_reliability(readings_df, table(spark, "fault_log", tickets), meters_df)
    ) == [
        (1, None, 1, 24.75, 5, 4.95, 4, 0.25),
        (1, "Roll", 1, 0, 0, None, 0, None),
    ]


def test_dashboard_reconciliation_tolerates_only_rounding_differences(spark):
    fact_df = dimensions.build_fact_view(
        readings(
            spark,
            [
                make_reading("2018-01-01 07:00", 10.26),
                make_reading("2018-01-01 15:00", 4.0),
            ],
        )
    )
    dashboard_rows = [
        (MONDAY, None, "total_kwh", 14.3, 1),
        (MONDAY, None, "total_kwh", 14.3, 2),
        (MONDAY, "Turno B", "peak_kwh", None, 0),
        (MONDAY, "Turno C", "peak_kwh", 4.0, 0),
        (MONDAY, "Turno C", "monitored_hours", 0.0, 2),
        (date(2018, 1, 7), "Turno A", "weekly_trend", 10.0, 0),
    ]
    dashboard_df = table(
        spark,
        "dashboard_values",
        [(value_id, 1, *row) for value_id, row in enumerate(dashboard_rows)],
    )
    findings = values(
        parity.find_dashboard_mismatches(dashboard_df, fact_df), "value_id", "finding"
    )
    assert findings == [(1, "differs"), (2, "blank"), (3, "no_readings")]
