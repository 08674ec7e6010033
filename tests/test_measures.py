"""Test the dashboard measures against hand-calculated expected values."""

from datetime import date, datetime, timedelta

import pytest

from tests.rows import get_query_plan, make_reading, readings, values
from wattmill import Period, Rules, Shift
from wattmill.functions.measures import MEASURE_NAMES, Measures
from wattmill.jobs.load import overwrite_readings
from wattmill.operators import (
    coverage,
    dashboard,
    dimensions,
    parity,
    quality,
    targets,
    trends,
)
from wattmill.operators.summaries import summarize

NEW_YEAR = Period.day(date(2018, 1, 1))


@pytest.fixture(scope="module")
def full_day(spark):
    """Return 96 readings, with 42 below the power factor floor, one exactly at it and one exactly at the usage limit."""

    def make_interval_reading(index):
        usage = {0: 500.0, 40: 480.0, 60: 490.0}.get(index, 10.0 + index)
        power_factor = 85.0 if index < 42 else 92.0 if index == 42 else 98.0
        ts = datetime(2018, 1, 1) + timedelta(minutes=15 * index)
        return make_reading(
            ts, usage, lagging_current_power_factor=power_factor, co2tco2=usage / 2000
        )

    return readings(spark, map(make_interval_reading, range(96)))


@pytest.fixture(scope="module")
def sparse_days(spark):
    usage_by_day = {
        "01-01": 1000,
        "01-02": 2000,
        "01-07": 600,
        "01-08": 400,
        "02-01": 93170,
        "03-01": 132350,
        "05-01": 500,
    }
    return readings(
        spark,
        [
            make_reading(f"2018-{day} 23:45", float(kwh))
            for day, kwh in usage_by_day.items()
        ],
    )


def test_validation_measures_for_full_day(full_day):
    assert dashboard.compute_validation_measures(
        full_day
    ).first().asDict() == pytest.approx(
        {
            "meter_id": 1,
            "readings": 96,
            "monitored_hours": 24,
            "total_kwh": 6860,
            "avg_daily_kwh": 6860,
            "min_kwh": 11,
            "avg_kwh": 6860 / 96,
            "peak_kwh": 500,
            "co2_tonnes": 3.43,
            "avg_power_factor": 0.9225,
            "hours_off_target": 10.5,
            "inefficiency_co2": 0.315,
            "performance_index": 0.890625,
            "financial_deviation": -39.48,
            "dynamic_target": 980,
            "calendar_target": 980,
            "midnight_peaks": 1,
            "worst_shift": "Turno B",
            "weekly_trend": 6860,
            "target_deviation": 5880,
            "change_thousand_kwh": None,
        }
    )


def test_corrected_measures_are_available_alongside_dashboard_measures(full_day):
    corrected_df = summarize(
        full_day, ["time_in_target_share", "readings_above_limit"], period=NEW_YEAR
    )
    assert values(corrected_df) == [(0.5625, 2)]


def test_quartiles_are_interpolated(full_day):
    stats_df = quality.describe(full_day, ["usage_kwh"])
    assert values(stats_df, "std_value", "p25", "p50", "p75") == [
        pytest.approx((80.388257, 34.75, 59.5, 84.25))
    ]


def test_empty_period_returns_zero_counts_and_null_amounts(full_day):
    row = summarize(
        full_day, MEASURE_NAMES, period=Period.day(date(2018, 6, 1))
    ).first()
    assert (
        row.readings,
        row.monitored_hours,
        row.hours_off_target,
        row.readings_above_limit,
    ) == (0, 0, 0, 0)
    assert {
        row.total_kwh,
        row.avg_daily_kwh,
        row.target_deviation,
        row.performance_index,
    } == {None}


def test_days_without_readings_count_only_toward_calendar_target(sparse_days):
    period = Period(date(2018, 1, 1), date(2018, 2, 1))
    measures = ["total_kwh", "avg_daily_kwh", "target_deviation", "dynamic_target"]
    assert values(summarize(sparse_days, measures, period=period)) == [
        (97170, 19434, 92270, 4900)
    ]
    assert targets.calendar_target(period) == 31360


def test_weekly_trend_lookback_includes_calendar_days_before_anchor_period(sparse_days):
    anchor_period = Period(date(2018, 1, 3), date(2018, 1, 20))
    trend_by_day = dict(
        values(
            trends.weekly_trend(sparse_days, anchors=anchor_period),
            "anchor_day",
            "weekly_trend_kwh",
        )
    )
    assert len(trend_by_day) == anchor_period.days
    assert [trend_by_day[date(2018, 1, day)] for day in (3, 7, 8, 20)] == [
        1500,
        1200,
        1000,
        None,
    ]


def test_month_over_month_compares_only_consecutive_months(sparse_days):
    changes_by_month = {
        row.month_start.month: row
        for row in trends.compute_month_over_month(sparse_days).collect()
    }
    assert (
        changes_by_month[3].change_thousand_kwh,
        changes_by_month[3].change_ratio,
    ) == pytest.approx((39.18, 0.4205216))
    assert (
        changes_by_month[1].previous_kwh is None
        and changes_by_month[5].previous_kwh is None
    )


def test_worst_shift_is_ranked_by_target_ratio_not_mean_usage(spark):
    rows = [
        make_reading("2018-01-01 07:00", 300.0),
        make_reading("2018-01-01 15:00", 310.0),
        make_reading("2018-01-01 23:00", 240.0),
    ]
    assert values(targets.worst_shift(readings(spark, rows))) == [
        ("Turno C", 240, 250, 0.96)
    ]


def test_measures_use_custom_rules_and_dates(full_day):
    rules = Rules(
        interval_minutes=30,
        shifts=(Shift("Day's {1}", "day", 0, 10.0), Shift("Night", "night", 12, 90.0)),
        power_factor_floor=95,
    )
    dates = dashboard.ValidationDates(target_period=Period.day(date(2018, 1, 2)))
    measures_df = dashboard.compute_validation_measures(
        full_day, "plant_id", dates, rules
    )
    assert values(
        measures_df,
        "hours_off_target",
        "dynamic_target",
        "worst_shift",
        "target_deviation",
    ) == [(21.5, 100, "Day's {1}", None)]
    assert values(
        coverage.compute_daily_coverage(full_day, rules=rules),
        "covered_intervals",
        "coverage",
    ) == [(48, 1)]
    assert set(values(dimensions.build_fact_view(full_day, rules), "shift_name")) == {
        "Day's {1}",
        "Night",
    }


def test_unknown_measure_error_includes_measure_name(full_day):
    with pytest.raises(ValueError, match="total_mwh"):
        summarize(full_day, ["total_mwh"])


def test_parity_check_detects_mismatched_missing_and_extra_values(spark, full_day):
    dashboard_df = spark.createDataFrame(
        [("Turno A", 32, 62.9375), ("Turno B", 32, 90.0), ("Turno D", 1, None)],
        "shift_name string, readings long, avg_kwh double",
    )
    mismatches_df = parity.find_measure_mismatches(
        dashboard_df, dimensions.build_fact_view(full_day), ["shift_name"]
    )
    assert values(mismatches_df, "shift_name", "measure", "finding", "difference") == [
        ("Turno B", "avg_kwh", "differs", -4.625),
        ("Turno C", "avg_kwh", "not_on_dashboard", None),
        ("Turno C", "readings", "not_on_dashboard", None),
        ("Turno D", "avg_kwh", "not_in_fact_view", None),
        ("Turno D", "readings", "not_in_fact_view", None),
    ]


def test_audit_detects_stale_value_and_incorrect_formula(full_day, monkeypatch):
    def find_audit_differences(source_df):
        daily_df = summarize(
            source_df, dashboard.DAILY_MEASURES, ["meter_id", "reading_day"]
        )
        audit_df = parity.audit_stored_measures(
            daily_df, dashboard.cube(full_day), dimensions.build_fact_view(full_day)
        )
        return [
            row
            for row in values(audit_df, "table_name", "measure", "differences")
            if row[2]
        ]

    assert find_audit_differences(full_day) == []
    assert find_audit_differences(
        full_day.withColumn("co2tco2", full_day.co2tco2 + 1)
    ) == [("daily_kpi_table", "co2_tonnes", 1)]
    monkeypatch.setattr(Measures, "performance_index", Measures.time_in_target_share)
    assert find_audit_differences(full_day) == [
        ("daily_kpi_table", "performance_index", 1)
    ]


def test_period_summary_prunes_partitions_and_columns_and_pushes_down_filter(
    sparse_days, tmp_path
):
    plan = get_query_plan(
        summarize(
            overwrite_readings(sparse_days, str(tmp_path)).read(),
            ["total_kwh"],
            period=NEW_YEAR,
        )
    )
    plan_details = dict(
        line.split(": ", 1) for line in plan.splitlines() if ": " in line
    )
    assert "2018-01-01" in plan_details["PartitionFilters"]
    assert "GreaterThanOrEqual(reading_ts" in plan_details["PushedFilters"]
    assert (
        plan_details["ReadSchema"]
        == "struct<reading_ts:timestamp_ntz,usage_kwh:double>"
    )


def test_all_daily_measures_share_one_shuffle(full_day):
    plan = get_query_plan(
        summarize(full_day, dashboard.DAILY_MEASURES, ["meter_id", "reading_day"])
    )
    assert plan.count(") Exchange") == 1
