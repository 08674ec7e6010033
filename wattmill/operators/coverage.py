"""Metering interval coverage, gap detection and interpolation of short gaps.

Covered intervals are aggregated into 64-bit bitmaps, which reduces shuffle volume and deduplicates
readings at no extra cost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattmill.config import DEFAULT_RULES, MINUTES_PER_DAY, Rules
from wattmill.distributed.sequences import build_bitmap, explode_range, with_successor
from wattmill.functions import clock
from wattmill.operators.selection import filter_not_null, filter_timestamped
from wattmill.operators.trends import fill_calendar
from wattmill.operators.versions import READING_VERSION, latest

_INTERVALS_PER_BLOCK = 1024


def _with_interval(readings: DataFrame, rules: Rules) -> DataFrame:
    return filter_timestamped(readings).withColumn(
        "interval", clock.interval_number("reading_ts", rules.interval_minutes)
    )


def compute_daily_coverage(
    readings: DataFrame,
    late_minutes: int = MINUTES_PER_DAY,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute daily monitored hours, coverage and late arrivals, zero-filled over each meter's date range."""
    base, bits = build_bitmap("interval")
    is_late = F.col("received_at") - F.col("reading_ts") > clock.minutes_interval(
        late_minutes
    )
    daily_counts = (
        _with_interval(readings, rules)
        .groupBy("meter_id", F.to_date("reading_ts").alias("reading_day"), base)
        .agg(bits, F.count("*").alias("rows"), F.count_if(is_late).alias("late"))
        .groupBy("meter_id", "reading_day")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum(F.bit_count("bits")).alias("covered"),
            F.sum("late").alias("late"),
        )
    )
    return (
        fill_calendar(daily_counts, ["meter_id"], "reading_day", "DAY")
        .fillna(0, ["rows", "covered", "late"])
        .select(
            "meter_id",
            "reading_day",
            F.col("rows").alias("readings"),
            (F.col("rows") * rules.interval_hours).alias("monitored_hours"),
            F.col("covered").alias("covered_intervals"),
            (F.col("covered") / rules.intervals_per_day).alias("coverage"),
            F.col("late").alias("late_readings"),
        )
    )


def find_reading_gaps(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find runs of consecutive missing intervals between each meter's first and last reading."""
    base, bits = build_bitmap("interval")
    offsets = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda offset: F.getbit("bits", offset) == 1
    )
    first_interval, last_interval = (
        F.col("base") + F.element_at("offsets", index) for index in (1, -1)
    )
    bitmaps = (
        _with_interval(readings, rules)
        .groupBy("meter_id", base)
        .agg(bits)
        .withColumn("offsets", offsets)
        .withColumn(
            "before",
            F.coalesce(
                F.lag(last_interval).over(
                    Window.partitionBy("meter_id").orderBy("base")
                ),
                first_interval,
            ),
        )
    )
    previous_interval = F.coalesce(
        F.col("base") + F.get("offsets", F.col("place") - 1), F.col("before")
    )
    gaps = (
        bitmaps.select("*", F.posexplode("offsets").alias("place", "offset"))
        .select(
            "meter_id",
            (previous_interval + 1).alias("start"),
            (F.col("base") + F.col("offset")).alias("end"),
        )
        .filter(F.col("end") > F.col("start"))
    )
    return gaps.select(
        "meter_id",
        clock.interval_start(F.col("start"), rules.interval_minutes).alias("gap_start"),
        clock.interval_start(F.col("end"), rules.interval_minutes).alias("gap_end"),
        (F.col("end") - F.col("start")).alias("missing_intervals"),
    )


def resample_readings(
    readings: DataFrame, max_gap_intervals: int = 4, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Resample to one row per meter and interval, with an ``origin`` of measured, estimated or missing.

    Gaps of up to ``max_gap_intervals`` intervals are linearly interpolated; longer gaps stay null.
    """
    usage_df = _with_interval(readings, rules).select(
        "meter_id", "interval", "usage_kwh", *READING_VERSION
    )
    measured_df = latest(
        filter_not_null(usage_df, "usage_kwh"),
        ["meter_id", "interval"],
        READING_VERSION,
    )
    blocks = measured_df.withColumn(
        "block", F.floor(F.col("interval") / _INTERVALS_PER_BLOCK)
    )
    adjacent_pairs = with_successor(
        blocks.repartition("meter_id", "block"),
        ["meter_id"],
        "block",
        ["interval", "usage_kwh"],
    )

    start = F.col("this.interval")
    end = F.col("next.interval")
    interval_grid = explode_range(
        adjacent_pairs, start, F.coalesce(end - 1, start), "interval"
    )
    is_measured = F.col("interval") == start
    is_short_gap = end - start - 1 <= max_gap_intervals
    delta = (
        (F.col("next.usage_kwh") - F.col("this.usage_kwh"))
        * (F.col("interval") - start)
        / (end - start)
    )
    return interval_grid.select(
        "meter_id",
        clock.interval_start(F.col("interval"), rules.interval_minutes).alias(
            "interval_start"
        ),
        F.when(is_measured, F.col("this.usage_kwh"))
        .when(is_short_gap, F.col("this.usage_kwh") + delta)
        .alias("usage_kwh"),
        F.when(is_measured, "measured")
        .when(is_short_gap, "estimated")
        .otherwise("missing")
        .alias("origin"),
    )
