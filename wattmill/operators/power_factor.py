"""Power factor summaries and power factor correction requirements."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmill.config import DEFAULT_RULES, Rules
from wattmill.operators.summaries import group_readings
from wattmill.operators.versions import get_current_usage


def power_factor_by_area(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Compute the unweighted and energy-weighted mean power factor per plant, process area and month.

    Readings are pre-aggregated by meter and month to keep the join with the meter dimension small.
    """
    power_factor = F.col("lagging_current_power_factor")
    usage = F.col("usage_kwh")
    weight = F.when(power_factor.isNotNull() & (usage > 0), usage)
    per_meter = group_readings(readings, ["plant_id", "meter_id", "month_start"]).agg(
        F.count(power_factor).alias("values"),
        F.sum(power_factor).alias("factors"),
        F.sum(weight).alias("weights"),
        F.sum(weight * power_factor).alias("weighted"),
    )
    return (
        per_meter.join(meters.select("meter_id", "process_area"), "meter_id", "left")
        .groupBy("plant_id", "process_area", "month_start")
        .agg(
            F.sum("values").alias("readings_with_factor"),
            (F.try_divide(F.sum("factors"), F.sum("values")) / 100).alias(
                "avg_power_factor"
            ),
            (F.try_divide(F.sum("weighted"), F.sum("weights")) / 100).alias(
                "weighted_power_factor"
            ),
        )
    )


def compute_required_correction(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the excess reactive energy and the capacitor rating needed to offset it, per meter and month.

    Reactive energy is active energy times tan(arccos(power factor)); the excess is the amount beyond what the power
    factor floor allows. ``capacitor_kvar`` is the rating that would have raised the month's worst interval to the floor.
    """
    power_factor = F.col("lagging_current_power_factor")
    min_power_factor = rules.power_factor_floor
    excess_kvarh = F.col("usage_kwh") * (
        F.tan(F.acos(power_factor / 100)) - math.tan(math.acos(min_power_factor / 100))
    )
    low_factor_readings = get_current_usage(
        readings, "lagging_current_power_factor"
    ).filter(
        (F.col("usage_kwh") > 0)
        & (power_factor > 0)
        & (power_factor < min_power_factor)
    )
    return group_readings(low_factor_readings, ["meter_id", "month_start"]).agg(
        F.count("*").alias("low_readings"),
        F.sum(excess_kvarh).alias("excess_kvarh"),
        (F.max(excess_kvarh) / rules.interval_hours).alias("capacitor_kvar"),
    )
