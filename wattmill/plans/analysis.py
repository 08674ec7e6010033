"""Analytical queries for demand, consumption attribution, production and equipment wear."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattmill.operators import (
    attribution,
    demand,
    outliers,
    power_factor,
    production,
    summaries,
    tariffs,
    wear,
)
from wattmill.operators.reliability import compute_reliability
from wattmill.sources.tables import read_readings, read_table
from wattmill.workspace import materialize

BASELINE_UNTIL = date(2018, 1, 31)


def peak_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive readings above the peak limit, with their length, peak and excess energy."""
    return demand.find_peak_episodes(read_readings(spark, data_dir))


def coincident_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each plant's monthly peak demand across all meters, with its load factor and top contributing meter."""
    return demand.find_coincident_peaks(read_readings(spark, data_dir))


def top_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest readings per plant and month."""
    return demand.top_peaks(read_readings(spark, data_dir))


def peak_shaving_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the limit that leaves only one percent of the energy above it, per plant and month."""
    return demand.compute_peak_shaving_limit(read_readings(spark, data_dir))


def load_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the usage that each meter reached or exceeded 0, 5, 10, ..., 100 percent of the time."""
    return demand.load_duration_curve(read_readings(spark, data_dir))


def typical_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plant's typical weekday and weekend load profile in 15-minute intervals."""
    return summaries.compute_typical_load_profile(
        read_readings(spark, data_dir), ["plant_id"]
    )


def largest_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each plant's meters by consumption, with cumulative shares."""
    return attribution.rank_consumers(read_readings(spark, data_dir))


def cost_center_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up consumption and CO2 for each cost center, including all its descendants."""
    meters = read_table(spark, data_dir, "meters")
    cost_centers = read_table(spark, data_dir, "cost_centers")
    return attribution.roll_up_cost_centers(
        read_readings(spark, data_dir), meters, cost_centers
    )


def usage_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings whose usage is an outlier for their meter, hour and day type."""
    return outliers.usage_outliers(read_readings(spark, data_dir))


def clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline consumption per meter and load type after clipping outliers."""
    return outliers.clipped_baseline(read_readings(spark, data_dir))


def shift_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute availability, performance, quality and overall equipment effectiveness (OEE) by line, month and shift."""
    return production.compute_shift_effectiveness(
        read_table(spark, data_dir, "shift_output")
    )


def energy_baseline_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each line's fixed energy per shift and energy per tonne to its production reports."""
    observations = production.join_energy_and_output(
        read_readings(spark, data_dir), read_table(spark, data_dir, "shift_output")
    )
    return production.fit_energy_baseline(observations)


def energy_savings(
    spark: SparkSession, data_dir: str, baseline_until: date = BASELINE_UNTIL
) -> DataFrame:
    """Compute each line's daily and cumulative energy savings against its production-adjusted baseline."""
    observations = production.join_energy_and_output(
        read_readings(spark, data_dir), read_table(spark, data_dir, "shift_output")
    )
    return production.compute_cumulative_savings(
        materialize(observations), baseline_until
    )


def production_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each line's monthly energy and CO2 to good product, scrap and idle shifts, and report both per good tonne."""
    return production.compute_production_footprint(
        read_readings(spark, data_dir), read_table(spark, data_dir, "shift_output")
    )


def time_of_use_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plant's monthly peak and off-peak energy cost, and the potential savings from load shifting."""
    tariff_periods = read_table(spark, data_dir, "tariff_periods")
    plants = read_table(spark, data_dir, "plants")
    return tariffs.compute_time_of_use_cost(
        read_readings(spark, data_dir), tariff_periods, plants
    )


def equipment_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median uptime between equipment faults per plant and process area."""
    tickets = read_table(spark, data_dir, "fault_log")
    meters = read_table(spark, data_dir, "meters")
    return compute_reliability(read_readings(spark, data_dir), tickets, meters)


def power_factor_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's monthly excess reactive energy and the capacitor rating needed to compensate for it."""
    return power_factor.compute_required_correction(read_readings(spark, data_dir))


def power_factor_wear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each meter's long-term power factor drift per day. The estimate is robust to a few outlier days."""
    return wear.estimate_power_factor_drift(read_readings(spark, data_dir))
