"""Demand analysis: peak episodes, coincident peaks, load duration curves and peak shaving."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattmill.config import DEFAULT_RULES, Rules
from wattmill.distributed import quantiles
from wattmill.distributed.ordering import with_running_sums
from wattmill.distributed.sequences import merge_intervals
from wattmill.distributed.skew import join_lookup, transform_groups
from wattmill.functions import clock
from wattmill.functions.numbers import rounded_sort_key
from wattmill.operators.selection import filter_timestamped
from wattmill.operators.versions import (
    READING_KEY,
    get_current_usage,
    deduplicate_by_id,
)
from wattmill.workspace import materialize


def find_peak_episodes(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find each meter's runs of consecutive readings whose current version exceeds the peak limit.

    Versions are resolved only for readings with at least one version above the limit.
    """
    exceeds_limit = F.col("usage_kwh") > rules.peak_limit_kwh
    candidate_keys = (
        filter_timestamped(readings)
        .filter(exceeds_limit)
        .select(*READING_KEY)
        .distinct()
    )
    peak_readings = get_current_usage(
        join_lookup(readings, candidate_keys, READING_KEY, "left_semi")
    ).filter(exceeds_limit)
    intervals = peak_readings.select(
        "meter_id",
        F.col("reading_ts").alias("start_ts"),
        F.col("reading_ts").alias("end_ts"),
        F.lit(1).alias("readings"),
        F.col("usage_kwh").alias("peak_kwh"),
        (F.col("usage_kwh") - rules.peak_limit_kwh).alias("excess_kwh"),
    )
    agg_funcs = {"readings": F.sum, "peak_kwh": F.max, "excess_kwh": F.sum}
    return merge_intervals(
        intervals,
        ["meter_id"],
        clock.minutes_interval(rules.interval_minutes),
        agg_funcs,
    )


def find_coincident_peaks(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find each plant's monthly peak interval, the top-consuming meter in it, and the load factor.

    Meters are compared in a second pass that shuffles only the readings of the peak intervals.
    """
    interval = clock.interval_number("reading_ts", rules.interval_minutes)
    interval_start = clock.interval_start(F.col("interval"), rules.interval_minutes)
    desc_sort_key = -rounded_sort_key(F.col("kwh"))
    total_usage = F.sum("usage_kwh").alias("kwh")
    peaks = materialize(
        get_current_usage(readings, "plant_id")
        .groupBy("plant_id", interval.alias("interval"))
        .agg(total_usage)
        .groupBy(
            "plant_id",
            clock.month_start(F.to_date(interval_start)).alias("month_start"),
        )
        .agg(
            F.min(F.struct(desc_sort_key, "interval", "kwh")).alias("peak"),
            F.avg("kwh").alias("mean_kwh"),
        )
        .select("plant_id", "month_start", "peak.interval", "peak.kwh", "mean_kwh")
    )
    peak_readings = join_lookup(
        readings.withColumn("interval", interval),
        peaks.select("interval").distinct(),
        ["interval"],
    )
    top_meters = (
        get_current_usage(peak_readings, "plant_id", "interval")
        .groupBy("plant_id", "interval", "meter_id")
        .agg(total_usage)
        .groupBy("plant_id", "interval")
        .agg(
            F.min(F.struct(desc_sort_key, "meter_id"))["meter_id"].alias("top_meter_id")
        )
    )
    return peaks.join(top_meters, ["plant_id", "interval"]).select(
        "plant_id",
        "month_start",
        interval_start.alias("peak_start"),
        F.col("kwh").alias("peak_kwh"),
        "top_meter_id",
        F.when(
            rounded_sort_key(F.col("kwh")) > 0, F.col("mean_kwh") / F.col("kwh")
        ).alias("load_factor"),
    )


def top_peaks(readings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` highest current readings per plant and month. Each task emits only its local top rows."""
    rank_window = Window.partitionBy("plant_id", "month_start").orderBy(
        F.desc("usage_kwh"), "reading_ts", "meter_id"
    )
    return (
        get_current_usage(readings, "plant_id", "load_type")
        .withColumn("month_start", clock.month_start(F.to_date("reading_ts")))
        .withColumn("peak_rank", F.row_number().over(rank_window))
        .filter(F.col("peak_rank") <= top_n)
        .select(
            "plant_id",
            "month_start",
            "peak_rank",
            "meter_id",
            "reading_ts",
            "usage_kwh",
            "load_type",
        )
    )


def load_duration_curve(readings: DataFrame, step_percent: int = 5) -> DataFrame:
    """Compute the usage that each meter reached or exceeded for each percentage of the time."""

    def build_curve(rank_values: Callable[..., DataFrame], df: DataFrame) -> DataFrame:
        return _compute_duration_points(
            rank_values(get_current_usage(df), ["meter_id"], -F.col("usage_kwh")),
            step_percent,
        )

    single_task_func = partial(build_curve, quantiles.placed_values_in_task)
    distributed_func = partial(build_curve, quantiles.placed_values)
    return transform_groups(readings, ["meter_id"], single_task_func, distributed_func)


def _compute_duration_points(ranked_df: DataFrame, step_percent: int) -> DataFrame:
    """Map each value with ranks (a, b] out of n to the percentage steps in (100 a / n, 100 b / n]."""
    steps_before = F.expr(
        f"(running_count - count) * 100 DIV (group_count * {step_percent:d})"
    )
    first_step = F.when(F.col("running_count") == F.col("count"), 0).otherwise(
        steps_before + 1
    )
    last_step = F.expr(f"running_count * 100 DIV (group_count * {step_percent:d})")
    return (
        ranked_df.filter(first_step <= last_step)
        .withColumn("step", F.explode(F.sequence(first_step, last_step)))
        .select(
            "meter_id",
            (F.col("step") * step_percent).cast("int").alias("time_percent"),
            (0 - F.col("value")).alias("usage_kwh"),
        )
    )


def compute_peak_shaving_limit(
    readings: DataFrame, shaved_share: float = 0.01
) -> DataFrame:
    """Compute the usage limit that leaves ``shaved_share`` of each plant's monthly energy above it.

    Shaving that energy from only the top k readings gives a candidate limit of (their sum - energy) / k.
    Every candidate is a lower bound on the true limit and one equals it, so the limit is their maximum.
    """
    keys = ["plant_id", "month_start"]
    month = clock.month_start(F.to_date("reading_ts")).alias("month_start")
    usage_counts = (
        deduplicate_by_id(
            filter_timestamped(readings).filter("usage_kwh > 0"),
            "plant_id",
            month,
            "usage_kwh",
        )
        .groupBy(*keys, "usage_kwh")
        .count()
        .withColumn("kwh", F.col("usage_kwh") * F.col("count"))
    )
    candidate_limit = (
        F.col("running_kwh") - F.col("group_kwh") * shaved_share
    ) / F.col("running_count")
    return (
        with_running_sums(usage_counts, keys, [F.desc("usage_kwh")], ["count", "kwh"])
        .groupBy(*keys)
        .agg(
            F.sum("kwh").alias("total_kwh"),
            F.max("usage_kwh").alias("peak_kwh"),
            F.max(candidate_limit).alias("limit_kwh"),
        )
    )
