"""Queries for the dashboard's measures: consumption, targets, power factor, peaks, shifts, CO2 and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.config import DEFAULT_RULES, Period
from wattmill.functions import clock
from wattmill.operators import (
    dashboard,
    dimensions,
    parity,
    power_factor,
    selection,
    summaries,
    targets,
    trends,
)
from wattmill.operators.dashboard import DEFAULT_DATES
from wattmill.operators.summaries import summarize
from wattmill.sources.stored import StoredTable
from wattmill.sources.tables import read_readings, read_table
from wattmill.workspace import generate_unique_path


def kpi_validation_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all twenty dashboard validation measures for each meter, using the default dates."""
    return dashboard.compute_validation_measures(read_readings(spark, data_dir))


def daily_kpi_table(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all daily measures per meter and day to a table, then read it back."""
    daily = summarize(
        read_readings(spark, data_dir),
        dashboard.DAILY_MEASURES,
        ["meter_id", "reading_day"],
    )
    table = StoredTable(
        spark, folder or generate_unique_path(spark, "daily_kpi_table"), "reading_month"
    )
    return (
        table.replace(
            daily.withColumn("reading_month", clock.month_start("reading_day"))
        )
        .read()
        .select(daily.columns)
    )


def dashboard_cube(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write a cube of measures covering every filter combination of plant, month, shift and load type."""
    table = StoredTable(spark, folder or generate_unique_path(spark, "dashboard_cube"))
    return table.replace(dashboard.cube(read_readings(spark, data_dir))).read()


def dashboard_measure_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dashboard values that do not match the same measure recomputed from the fact view."""
    fact = dimensions.build_fact_view(read_readings(spark, data_dir))
    return parity.find_dashboard_mismatches(
        read_table(spark, data_dir, "dashboard_values"), fact
    )


def stored_measure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every value in the stored daily table and cube against independent SQL on the fact view."""
    fact = dimensions.build_fact_view(read_readings(spark, data_dir))
    return parity.audit_stored_measures(
        daily_kpi_table(spark, data_dir), dashboard_cube(spark, data_dir), fact
    )


def filter_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings for the validation day, the week ending on that day, and the target period."""
    periods = {
        "day": Period.day(DEFAULT_DATES.day),
        "range": DEFAULT_DATES.target_period,
        "trailing": Period.trailing(DEFAULT_DATES.day, DEFAULT_RULES.trend_days),
    }
    period_readings = selection.explode_periods(read_readings(spark, data_dir), periods)
    return period_readings.select(
        "period_name", "reading_id", "meter_id", "reading_ts", "usage_kwh"
    )


def threshold_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings above the peak limit or below the minimum power factor, one row per violated rule."""
    breaches = selection.find_threshold_breaches(read_readings(spark, data_dir))
    return breaches.select(
        "rule_name", "reading_id", "meter_id", "reading_ts", "measured", "threshold"
    )


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reading count and total energy per meter and calendar day."""
    return summaries.compute_daily_totals(read_readings(spark, data_dir))


def avg_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily consumption per meter and month, counting only days with usage."""
    return summarize(
        read_readings(spark, data_dir),
        ["days_with_usage", "avg_daily_kwh"],
        ["meter_id", "month_start"],
    )


def usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total, minimum, mean and peak consumption per plant and day, with the time of the peak."""
    return summaries.summarize_usage(
        read_readings(spark, data_dir), ["plant_id", "reading_day"]
    )


def financial_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's monthly deviation from the financial target at the standard and plant tariffs."""
    return targets.financial_deviation(
        read_readings(spark, data_dir), read_table(spark, data_dir, "plants")
    )


def target_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each meter's consumption with its cumulative target, for the validation period and all time."""
    periods = {"validation": DEFAULT_DATES.target_period, "all": None}
    return targets.target_deviation(
        read_readings(spark, data_dir), periods, ["meter_id"]
    )


def period_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's monthly target, based on days with readings and on calendar days."""
    return targets.compute_monthly_targets(read_readings(spark, data_dir), ["meter_id"])


def avg_power_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted and energy-weighted mean power factor by plant, process area and month."""
    return power_factor.power_factor_by_area(
        read_readings(spark, data_dir), read_table(spark, data_dir, "meters")
    )


def inefficiency_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hours below the minimum power factor and their attributed CO2 by plant, month and load type."""
    measures = ["low_readings", "hours_off_target", "inefficiency_co2"]
    return summarize(
        read_readings(spark, data_dir),
        measures,
        ["plant_id", "month_start", "load_type"],
    )


def performance_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's performance index and the actual share of time on target per meter and week."""
    measures = [
        "readings",
        "hours_off_target",
        "performance_index",
        "time_in_target_share",
    ]
    return summarize(
        read_readings(spark, data_dir), measures, ["meter_id", "week_start"]
    )


def peak_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings and days above the peak limit and total the excess energy per meter and month."""
    group_cols = ["meter_id", "month_start"]
    measures = [
        "readings_above_limit",
        "midnight_readings_above_limit",
        "days_above_limit",
        "excess_kwh",
    ]
    limit = F.lit(DEFAULT_RULES.peak_limit_kwh).alias("peak_limit_kwh")
    return summarize(read_readings(spark, data_dir), measures, group_cols).select(
        *group_cols, limit, *measures
    )


def shift_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each shift's mean reading with its target, per meter and month."""
    return targets.compare_shifts(
        read_readings(spark, data_dir), ["meter_id", "month_start"]
    )


def worst_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shift with the highest usage relative to its target for each meter and day."""
    return targets.worst_shift(
        read_readings(spark, data_dir), ["meter_id", "reading_day"]
    )


def shift_target_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the energy used in each worked shift with the planned target effective on that day."""
    versions = targets.build_target_versions(
        read_table(spark, data_dir, "shift_targets")
    )
    return targets.compute_shift_attainment(read_readings(spark, data_dir), versions)


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven-day moving average of daily consumption for every day in each meter's date range."""
    return trends.weekly_trend(read_readings(spark, data_dir))


def trend_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of the seven-day moving average as a day-ahead forecast for each meter."""
    return trends.compute_trend_forecast_error(read_readings(spark, data_dir))


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each meter's monthly consumption with the previous month."""
    return trends.compute_month_over_month(read_readings(spark, data_dir))


def month_to_date_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each plant's month-to-date consumption with its cumulative target and project the monthly total."""
    return trends.compute_month_to_date(read_readings(spark, data_dir))


def carbon_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plant's monthly and year-to-date CO2, carbon intensity and share of its grid region."""
    return summaries.compute_carbon_footprint(
        read_readings(spark, data_dir), read_table(spark, data_dir, "plants")
    )
