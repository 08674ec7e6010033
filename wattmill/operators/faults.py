"""Enrich fault tickets with metrics from the meter readings preceding each fault."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattmill.config import DEFAULT_RULES, Rules
from wattmill.distributed.skew import join_lookup
from wattmill.functions import clock
from wattmill.functions.measures import Measures
from wattmill.operators.selection import filter_not_null, filter_timestamped
from wattmill.operators.versions import deduplicate_by_id

_AGGREGATIONS = {
    "readings": F.sum,
    "hours_off_target": F.sum,
    "peak_kwh": F.max,
    "factors": F.sum,
    "factor_values": F.sum,
}


def with_fault_context(
    tickets: DataFrame, readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add metrics to each ticket from its meter's readings, deduplicated by id, in the 24 hours before ``failed_at``.

    The lookback spans the end of the previous day and the start of the fault day. A marker row inserted
    into each day picks up running aggregates, in descending time order for the previous day and ascending
    for the fault day. This avoids a range join between tickets and readings.
    """
    power_factor_column = "lagging_current_power_factor"
    fault_times = (
        filter_not_null(tickets, "failed_at").select("meter_id", "failed_at").distinct()
    )
    markers = fault_times.withColumn(
        "reading_ts",
        F.explode(
            F.array("failed_at", F.col("failed_at") - clock.minutes_interval(24 * 60))
        ),
    ).withColumn("day", F.to_date("reading_ts"))
    dated_readings = filter_timestamped(readings).withColumn(
        "day", F.to_date("reading_ts")
    )
    candidates = join_lookup(
        dated_readings,
        markers.select("meter_id", "day").distinct(),
        ["meter_id", "day"],
        "left_semi",
    )
    metrics_by_timestamp = (
        deduplicate_by_id(
            candidates,
            "meter_id",
            "day",
            "reading_ts",
            "usage_kwh",
            power_factor_column,
        )
        .groupBy("meter_id", "day", "reading_ts")
        .agg(
            *Measures(rules).named("readings", "hours_off_target", "peak_kwh"),
            F.sum(power_factor_column).alias("factors"),
            F.count(power_factor_column).alias("factor_values"),
        )
    )

    # A marker sorts before a reading with the same timestamp, so the lookback includes its start but not its end.
    meter_day_window = Window.partitionBy("meter_id", "day")
    is_reading = F.isnull("failed_at")
    ascending_window = meter_day_window.orderBy("reading_ts", is_reading)
    descending_window = meter_day_window.orderBy(
        F.desc("reading_ts"), is_reading.desc()
    )
    on_fault_day = F.col("reading_ts") == F.col("failed_at")
    partial_aggregates = {
        name: F.when(on_fault_day, agg_func(name).over(ascending_window)).otherwise(
            agg_func(name).over(descending_window)
        )
        for name, agg_func in _AGGREGATIONS.items()
    }
    fault_metrics = (
        metrics_by_timestamp.unionByName(markers, allowMissingColumns=True)
        .withColumns(partial_aggregates)
        .filter(~is_reading)
        .groupBy("meter_id", "failed_at")
        .agg(*[agg_func(name).alias(name) for name, agg_func in _AGGREGATIONS.items()])
    )
    return tickets.join(fault_metrics, ["meter_id", "failed_at"], "left").select(
        *tickets.columns,
        F.coalesce("readings", F.lit(0)).alias("readings"),
        F.coalesce("hours_off_target", F.lit(0.0)).alias("hours_off_target"),
        "peak_kwh",
        (F.try_divide("factors", "factor_values") / 100).alias("avg_power_factor"),
    )
