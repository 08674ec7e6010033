"""Consumption trends. All window functions here run over daily or monthly totals, never over raw readings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wattmill.config import DEFAULT_RULES, Period, Rules
from wattmill.functions import clock
from wattmill.functions.measures import change_in_mwh
from wattmill.functions.numbers import safe_divide
from wattmill.operators.selection import filter_not_null, filter_period
from wattmill.operators.summaries import compute_daily_totals, summarize


def day_window(by: Sequence[str], date_col: str, start: int, end: int) -> WindowSpec:
    """Build a range window from ``start`` to ``end`` calendar days relative to each row's date, regardless of gaps."""
    return (
        Window.partitionBy(*by).orderBy(F.unix_date(date_col)).rangeBetween(start, end)
    )


def fill_calendar(
    totals: DataFrame,
    by: Sequence[str],
    date_col: str,
    unit: str,
    end_date: Column | None = None,
) -> DataFrame:
    """Add a row of nulls for each missing ``unit`` (DAY or MONTH) between the first and last row of each series.

    If ``end_date`` is given, every series is extended through that date.
    """
    step = F.expr(f"INTERVAL 1 {unit}")
    gap_end = F.lead(date_col).over(Window.partitionBy(*by).orderBy(date_col)) - step
    filled = totals.withColumn(
        "__until",
        F.coalesce(gap_end, F.col(date_col) if end_date is None else end_date),
    )
    filled = filled.withColumn(
        "__filled", F.explode(F.sequence(date_col, "__until", step))
    )
    value_cols = [name for name in totals.columns if name not in (*by, date_col)]
    is_original = F.col("__filled") == F.col(date_col)
    return filled.select(
        *by,
        F.col("__filled").alias(date_col),
        *[F.when(is_original, F.col(c)).alias(c) for c in value_cols],
    )


def weekly_trend(
    readings: DataFrame,
    by: Sequence[str] = ("meter_id",),
    anchors: Period | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the moving average of daily totals over the trend window ending on each ``anchor_day``.

    Days without usage data still get a trend value, and do not count as zero. Anchors run from a series' first
    day to its last or, if ``anchors`` is given, over that period from the first day that has a trend.
    """
    lookback = rules.trend_days - 1
    if anchors:
        readings = filter_period(
            readings, Period(anchors.first - timedelta(days=lookback), anchors.last)
        )
    daily = compute_daily_totals(readings, by).select(
        *by, F.col("reading_day").alias("anchor_day"), "total_kwh"
    )
    window = day_window(by, "anchor_day", -lookback, 0)
    trend = fill_calendar(
        daily, by, "anchor_day", "DAY", F.lit(anchors.last) if anchors else None
    ).withColumns(
        {
            "days_in_window": F.count("total_kwh").over(window),
            "weekly_trend_kwh": F.avg("total_kwh").over(window),
        }
    )
    return trend.filter(clock.is_in_period("anchor_day", anchors)) if anchors else trend


def compute_trend_forecast_error(
    readings: DataFrame, by: Sequence[str] = ("meter_id",), rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute error metrics for forecasting each daily total with the moving average of the preceding days."""
    forecast = F.avg("total_kwh").over(
        day_window(by, "reading_day", -rules.trend_days, -1)
    )
    scored = filter_not_null(
        compute_daily_totals(readings, by).withColumn(
            "error", forecast - F.col("total_kwh")
        ),
        "error",
    )
    return scored.groupBy(*by).agg(
        F.count("*").alias("scored_days"),
        F.avg("error").alias("mean_error_kwh"),
        F.avg(F.abs("error")).alias("mean_abs_error_kwh"),
        safe_divide(F.sum(F.abs("error")), F.sum(F.abs("total_kwh"))).alias(
            "relative_error"
        ),
    )


def compute_month_over_month(
    readings: DataFrame, by: Sequence[str] = ("meter_id",)
) -> DataFrame:
    """Compute the absolute and relative change in each monthly total from the previous calendar month."""
    month_number = F.year("month_start") * 12 + F.month("month_start")
    previous_month_window = (
        Window.partitionBy(*by).orderBy(month_number).rangeBetween(-1, -1)
    )
    total = F.col("total_kwh")
    previous = F.col("previous_kwh")
    return (
        summarize(readings, ["total_kwh"], [*by, "month_start"])
        .withColumn("previous_kwh", F.max("total_kwh").over(previous_month_window))
        .withColumn("change_thousand_kwh", change_in_mwh(total, previous))
        .withColumn("change_ratio", safe_divide(total - previous, previous))
    )


def compute_month_to_date(
    readings: DataFrame, by: Sequence[str] = ("plant_id",), rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare month-to-date usage with a target accrued daily per reporting meter, and project the monthly total."""
    mtd_window = Window.partitionBy(*by, clock.month_start("reading_day")).orderBy(
        "reading_day"
    )
    running_totals = summarize(
        readings, ["total_kwh", "meters"], [*by, "reading_day"]
    ).select(
        *by,
        "reading_day",
        F.sum("total_kwh").over(mtd_window).alias("running_kwh"),
        (F.sum("meters").over(mtd_window) * rules.daily_target_kwh).alias(
            "running_target_kwh"
        ),
    )
    return running_totals.withColumns(
        {
            "running_deviation_kwh": F.col("running_kwh") - F.col("running_target_kwh"),
            "projected_kwh": F.col("running_kwh")
            / F.day("reading_day")
            * F.day(F.last_day("reading_day")),
        }
    )
