"""Generic aggregation of measures by grouping keys, plus specialized summary reports."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from wattmill.config import DEFAULT_RULES, Period, Rules
from wattmill.functions import clock, shifts
from wattmill.functions.measures import Measures
from wattmill.functions.numbers import safe_divide
from wattmill.operators.selection import filter_period, filter_timestamped

# Grouping keys derived from the reading timestamp, available in addition to the input columns.
TIME_ATTRIBUTES: dict[str, Callable[[Rules], Column]] = {
    "reading_day": lambda rules: F.to_date("reading_ts"),
    "week_start": lambda rules: clock.week_start(F.to_date("reading_ts")),
    "month_start": lambda rules: clock.month_start(F.to_date("reading_ts")),
    "is_weekend": lambda rules: clock.is_weekend("reading_ts").cast("int"),
    "time_key": lambda rules: clock.minute_of_day("reading_ts"),
    "shift_name": lambda rules: shifts.star_schema_shift("reading_ts", rules),
}


def group_readings(
    readings: DataFrame, by: Sequence[str], rules: Rules = DEFAULT_RULES
) -> GroupedData:
    """Group by columns and ``TIME_ATTRIBUTES``. Grouping by the latter drops readings with a null timestamp."""
    derived = {
        name: TIME_ATTRIBUTES[name](rules)
        for name in by
        if name in TIME_ATTRIBUTES.keys() - readings.columns
    }
    if derived or "reading_day" in by:
        readings = filter_timestamped(readings)
    return readings.groupBy(
        *[derived[name].alias(name) if name in derived else name for name in by]
    )


def summarize(
    readings: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
    period: Period | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate the named ``Measures`` for each group in a single scan. Without ``by``, return a single row."""
    filtered = filter_period(readings, period) if period else readings
    return group_readings(filtered, by, rules).agg(
        *Measures(rules, single_day="reading_day" in by).named(*measures)
    )


def compute_daily_totals(
    readings: DataFrame, by: Sequence[str] = ("meter_id",)
) -> DataFrame:
    return summarize(readings, ["readings", "total_kwh"], [*by, "reading_day"])


def summarize_usage(readings: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute total, minimum, mean and peak usage for each group, with the earliest timestamp of the peak."""
    peak = F.min(
        F.when(F.isnotnull("usage_kwh"), F.struct(-F.col("usage_kwh"), "reading_ts"))
    )
    per_meter = group_readings(readings, list(dict.fromkeys([*by, "meter_id"]))).agg(
        *Measures().named("readings", "total_kwh", "min_kwh", "peak_kwh"),
        F.count("usage_kwh").alias("values"),
        peak.alias("peak"),
    )
    return per_meter.groupBy(*by).agg(
        F.sum("readings").alias("readings"),
        F.count("*").alias("meters"),
        F.sum("total_kwh").alias("total_kwh"),
        F.min("min_kwh").alias("min_kwh"),
        F.try_divide(F.sum("total_kwh"), F.sum("values")).alias("avg_kwh"),
        F.max("peak_kwh").alias("peak_kwh"),
        F.min("peak")["reading_ts"].alias("peak_ts"),
    )


def compute_typical_load_profile(
    readings: DataFrame, by: Sequence[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute usage and the share of low power factor readings per interval of the day, for weekdays and weekends."""
    minute = clock.minute_of_day("reading_ts")
    binned = readings.withColumn("time_key", minute - minute % rules.interval_minutes)
    measures = ["readings", "avg_kwh", "peak_kwh", "low_factor_share"]
    return summarize(binned, measures, [*by, "is_weekend", "time_key"], rules=rules)


def compute_carbon_footprint(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Compute each plant's monthly CO2 emissions, year-to-date total, carbon intensity and share of its grid region."""
    is_paired = F.isnotnull("co2tco2") & F.isnotnull("usage_kwh")
    paired_tonnes, paired_kwh = (
        F.sum(F.when(is_paired, F.col(column))) for column in ("co2tco2", "usage_kwh")
    )
    monthly = group_readings(readings, ["plant_id", "month_start"]).agg(
        F.sum("co2tco2").alias("co2_tonnes"),
        safe_divide(paired_tonnes * 1000, paired_kwh).alias("kg_per_kwh"),
    )
    ytd_window = Window.partitionBy("plant_id", F.year("month_start")).orderBy(
        "month_start"
    )
    region_window = Window.partitionBy("grid_region", "month_start")
    return monthly.join(
        plants.select("plant_id", "grid_region"), "plant_id", "left"
    ).select(
        "plant_id",
        "month_start",
        "grid_region",
        "co2_tonnes",
        F.sum("co2_tonnes").over(ytd_window).alias("year_to_date_tonnes"),
        "kg_per_kwh",
        safe_divide(F.col("co2_tonnes"), F.sum("co2_tonnes").over(region_window)).alias(
            "region_share"
        ),
    )
