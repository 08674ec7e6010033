"""A week-ahead forecast of each meter's daily consumption."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattmill.config import DEFAULT_RULES, Period, Rules
from wattmill.functions import clock
from wattmill.functions.numbers import clamp, safe_divide
from wattmill.operators.selection import filter_not_null, filter_period
from wattmill.operators.summaries import compute_daily_totals
from wattmill.workspace import materialize

_SETTLING_DAYS = 5


def forecast_demand(
    readings: DataFrame,
    origin: date,
    horizon_days: int = 7,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Forecast daily usage after ``origin`` for each meter with usage in the trend window ending on that date.

    The moving average, returned as ``trend_kwh``, mixes weekdays with weekends and treats missing
    readings as low usage. The forecast instead scales each day to the meter's usual reading count,
    estimates its weekend-to-weekday ratio from the full history, and uses the median deseasonalized
    recent usage as the level. Meters lacking weekday or weekend data fall back to the median ratio across
    meters. New meters, whose first days are partial, are assumed to report at least once per interval.
    """
    history = filter_not_null(
        readings.filter(F.to_date("reading_ts") <= origin), "usage_kwh"
    )
    scaled_kwh = F.greatest(
        F.col("total_kwh") / F.col("readings") * F.col("usual_readings"), F.lit(0.0)
    )
    is_weekend = clock.is_weekend("reading_day")
    window = Window.partitionBy("meter_id")
    ratio = safe_divide(
        F.median(F.when(is_weekend, scaled_kwh)).over(window),
        F.median(F.when(~is_weekend, scaled_kwh)).over(window),
    )
    new_meter_min_readings = F.when(
        F.count("*").over(window) < _SETTLING_DAYS, rules.intervals_per_day
    )
    recent = materialize(
        compute_daily_totals(history)
        .withColumn(
            "usual_readings",
            F.greatest(F.median("readings").over(window), new_meter_min_readings),
        )
        .withColumn("own_ratio", clamp(ratio, 0.01, 100.0))
        .filter(
            clock.is_in_period("reading_day", Period.trailing(origin, rules.trend_days))
        )
    )
    # Rounding limits the ratios to 10,000 distinct values, so the exact median needs little memory.
    fallback_ratio = recent.agg(F.median(F.round("own_ratio", 2))).first()[0] or 1.0

    def seasonal_factor(day_col: str) -> Column:
        return F.when(
            clock.is_weekend(day_col), F.coalesce("own_ratio", F.lit(fallback_ratio))
        ).otherwise(1.0)

    forecast_days = F.sequence(
        F.lit(origin + timedelta(days=1)), F.lit(origin + timedelta(days=horizon_days))
    )
    return (
        recent.groupBy("meter_id", "own_ratio")
        .agg(
            F.avg("total_kwh").alias("trend_kwh"),
            F.median(scaled_kwh / seasonal_factor("reading_day")).alias("level"),
        )
        .withColumn("forecast_day", F.explode(forecast_days))
        .withColumn("forecast_kwh", F.col("level") * seasonal_factor("forecast_day"))
        .select("meter_id", "forecast_day", "trend_kwh", "forecast_kwh")
    )


def with_actuals(
    forecasts: DataFrame, readings: DataFrame, period: Period
) -> DataFrame:
    """Left-join actual daily usage in ``period`` onto the forecasts. ``actual_kwh`` is null where not yet available."""
    actuals = compute_daily_totals(filter_period(readings, period)).selectExpr(
        "meter_id", "reading_day AS forecast_day", "total_kwh AS actual_kwh"
    )
    return forecasts.join(actuals, ["meter_id", "forecast_day"], "left").select(
        "meter_id", "forecast_day", "trend_kwh", "actual_kwh", "forecast_kwh"
    )
