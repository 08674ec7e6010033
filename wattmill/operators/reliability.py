"""Equipment reliability metrics: running time between faults."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattmill.config import DEFAULT_RULES, Rules
from wattmill.distributed.ordering import with_running_sums
from wattmill.distributed.quantiles import quantile
from wattmill.distributed.sequences import build_bitmap
from wattmill.functions import clock
from wattmill.operators.selection import filter_not_null, filter_timestamped
from wattmill.workspace import materialize


def compute_reliability(
    readings: DataFrame,
    tickets: DataFrame,
    meters: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute uptime, fault count, and mean and exact median uptime between faults per plant and process area.

    A meter counts as running in every interval with positive usage. Tickets are deduplicated by meter and timestamp,
    and a *spell* is the uptime between two consecutive faults. Only meters listed in ``meters`` are included.
    """
    meter_areas = meters.select(
        "meter_id", F.struct("plant_id", "process_area").alias("area")
    )
    history = materialize(
        meter_areas.join(
            _build_uptime_history(readings, tickets, rules), "meter_id", "left"
        )
    )
    # Multiple faults assigned to the same interval produce zero-length spells.
    spell_counts = (
        history.selectExpr(
            "area", "stack(2, spell, 1L, 0L, faults - 1) AS (intervals, spells)"
        )
        .filter("intervals IS NOT NULL AND spells > 0")
        .groupBy("area", (F.col("intervals") * rules.interval_hours).alias("value"))
        .agg(F.sum("spells").alias("count"))
    )
    medians = (
        with_running_sums(spell_counts, ["area"], ["value"], ["count"])
        .groupBy("area")
        .agg(F.sum("count").alias("spells"), quantile(0.5).alias("median_spell_hours"))
    )
    totals = (
        history.fillna(0, ["running", "faults"])
        .groupBy("area")
        .agg(
            F.count_distinct("meter_id").alias("listed_meters"),
            (F.sum("running") * rules.interval_hours).alias("running_hours"),
            F.sum("faults").alias("faults"),
        )
    )
    return totals.join(medians, "area", "left").select(
        *("area.*", "listed_meters", "running_hours", "faults"),
        F.try_divide("running_hours", "faults").alias("mean_hours_between_faults"),
        F.coalesce("spells", F.lit(0)).alias("spells"),
        "median_spell_hours",
    )


def _build_uptime_history(
    readings: DataFrame, tickets: DataFrame, rules: Rules
) -> DataFrame:
    """Build each meter's history of ``running`` interval counts and ``faults`` with the preceding ``spell`` in intervals.

    Readings are packed into 64-interval bitmaps before the shuffle. Each fault is assigned to the first interval that
    starts at or after it, so a meter's row count is bounded by the number of calendar intervals.
    """
    base, bits = build_bitmap("interval")
    uptime_bitmaps = (
        filter_timestamped(readings)
        .filter("usage_kwh > 0")
        .select(
            "meter_id",
            clock.interval_number("reading_ts", rules.interval_minutes).alias(
                "interval"
            ),
        )
        .groupBy("meter_id", base)
        .agg(bits)
    )
    floor_interval = clock.interval_number("failed_at", rules.interval_minutes)
    ceil_interval = floor_interval + (
        clock.interval_start(floor_interval, rules.interval_minutes)
        < F.col("failed_at")
    ).cast("long")
    faults = (
        filter_not_null(tickets, "failed_at")
        .groupBy("meter_id", ceil_interval.alias("interval"))
        .agg(F.count_distinct("failed_at").alias("faults"))
        .select("*", base)
    )
    meter_window = Window.partitionBy("meter_id").orderBy(
        "base", F.asc_nulls_first("interval")
    )
    remaining_in_bitmap = F.expr(
        "if(last.base = base, bit_count(shiftrightunsigned(last.bits, int(`interval` - base))), 0)"
    )
    return (
        uptime_bitmaps.unionByName(faults, allowMissingColumns=True)
        .withColumn("running", F.coalesce(F.bit_count("bits"), F.lit(0)))
        .withColumn(
            "last",
            F.max(F.when(F.isnotnull("bits"), F.struct("base", "bits"))).over(
                meter_window
            ),
        )
        .withColumn(
            "run_before",
            F.when(
                F.isnotnull("faults"),
                F.sum("running").over(meter_window) - remaining_in_bitmap,
            ),
        )
        .withColumn(
            "previous",
            F.max("run_before").over(
                meter_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .select(
            "meter_id",
            "running",
            "faults",
            (F.col("run_before") - F.col("previous")).alias("spell"),
        )
    )
