"""Multivariate anomaly detection on each meter's daily usage, power factor and CO2."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattmill.functions import clock
from wattmill.functions.numbers import clamp, rounded_sort_key
from wattmill.operators.selection import filter_timestamped
from wattmill.sources.tables import NUMBER_COLUMNS

# Signal -> prior daily standard deviation, which dominates until a meter has enough history.
_SIGNALS = {"usage": 0.1, "power_factor": 1.0, "co2_intensity": 0.05}
_PRIOR_DAYS = 3
_MAD_TO_DEVIATION = 1.4826


def detect_unusual_days(readings: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Return every meter-day with its ``anomaly_score``, ``meter_rank`` and most anomalous signal.

    The score is the Mahalanobis distance of the day's three deviations from baseline, so it detects
    unusual combinations even when no single signal is extreme. Scales and correlations are estimated
    per meter, using medians and clipping to prevent outlier masking. The estimates shrink toward a
    prior for meters with little history, as reported by ``days_observed``.
    """
    meter_window = Window.partitionBy("meter_id")
    days_observed = F.col("days_observed")

    def standardize(signal: str) -> Column:
        deviation = F.col(f"{signal}_departure")
        observed_scale = (
            F.median(F.abs(deviation)).over(meter_window) * _MAD_TO_DEVIATION
        )
        scale = (observed_scale * days_observed + _SIGNALS[signal] * _PRIOR_DAYS) / (
            days_observed + _PRIOR_DAYS
        )
        return F.coalesce(deviation / scale, F.lit(0.0))

    def estimate_correlation(first: str, second: str) -> Column:
        x = clamp(F.col(first), -3.0, 3.0)
        y = clamp(F.col(second), -3.0, 3.0)
        sums_of_squares = [
            F.sum(value * value).over(meter_window) + _PRIOR_DAYS for value in (x, y)
        ]
        return F.sum(x * y).over(meter_window) / F.sqrt(
            sums_of_squares[0] * sums_of_squares[1]
        )

    correlations = {
        f"{first}_with_{second}": estimate_correlation(first, second)
        for first, second in combinations(_SIGNALS, 2)
    }
    top_signal = F.greatest(
        *[
            F.struct(F.abs(signal).alias("size"), F.lit(signal).alias("name"))
            for signal in _SIGNALS
        ]
    )
    score = F.col("anomaly_score")
    return (
        _compute_daily_deviations(readings)
        .withColumn("days_observed", F.count("*").over(meter_window))
        .withColumns({signal: standardize(signal) for signal in _SIGNALS})
        .withColumns(correlations)
        .withColumn(
            "anomaly_score", _mahalanobis(*map(F.col, [*_SIGNALS, *correlations]))
        )
        .select(
            "meter_id",
            "reading_day",
            "anomaly_score",
            F.row_number()
            .over(meter_window.orderBy(rounded_sort_key(score).desc(), "reading_day"))
            .alias("meter_rank"),
            (score > threshold).alias("is_unusual"),
            F.when(score > 0, top_signal["name"]).alias("main_signal"),
            *[f"{signal}_departure" for signal in _SIGNALS],
            "days_observed",
        )
    )


def _compute_daily_deviations(readings: DataFrame) -> DataFrame:
    """Compute each meter-day's deviations from the meter's medians for the same hours and day type.

    Hourly baselines keep partially covered days from appearing anomalous. The power factor deviation is
    in percentage points. The usage deviation is relative to the mean of the actual and baseline values,
    so it ranges from -2 to 2. CO2 is highly correlated with usage, so only its residual deviation is used.
    """
    hourly_means = (
        filter_timestamped(readings)
        .groupBy(
            "meter_id",
            F.to_date("reading_ts").alias("reading_day"),
            F.hour("reading_ts").alias("hour"),
        )
        .agg(*[F.avg(column).alias(column) for column in NUMBER_COLUMNS])
    )
    hour_window = Window.partitionBy("meter_id", "weekend", "hour")
    baselines = {
        f"normal_{name}": F.when(F.isnotnull(name), F.median(name).over(hour_window))
        for name in NUMBER_COLUMNS
    }

    def deviation(column: str) -> Column:
        return F.avg(column) - F.avg(f"normal_{column}")

    def relative_deviation(column: str) -> Column:
        mean_magnitude = (F.abs(F.avg(column)) + F.abs(F.avg(f"normal_{column}"))) / 2
        return deviation(column) / F.greatest(mean_magnitude, F.lit(1e-9))

    return (
        hourly_means.withColumn("weekend", clock.is_weekend("reading_day"))
        .withColumns(baselines)
        .groupBy("meter_id", "reading_day")
        .agg(
            relative_deviation("usage_kwh").alias("usage_departure"),
            deviation("lagging_current_power_factor").alias("power_factor_departure"),
            (relative_deviation("co2tco2") - relative_deviation("usage_kwh")).alias(
                "co2_intensity_departure"
            ),
        )
    )


def _mahalanobis(
    x: Column, y: Column, z: Column, r_xy: Column, r_xz: Column, r_yz: Column
) -> Column:
    """Compute the Mahalanobis distance of (x, y, z) from pairwise correlations, using sequential residuals."""
    y_variance = 1 - r_xy * r_xy
    y_residual = y - r_xy * x
    beta_zy = (r_yz - r_xy * r_xz) / y_variance
    z_variance = 1 - r_xz * r_xz - beta_zy * beta_zy * y_variance
    z_residual = z - r_xz * x - beta_zy * y_residual
    return F.sqrt(
        x * x
        + y_residual * y_residual / y_variance
        + z_residual * z_residual / z_variance
    )
