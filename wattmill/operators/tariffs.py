"""Time-of-use energy pricing with versioned tariffs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattmill.config import DEFAULT_RULES, Rules
from wattmill.functions import clock
from wattmill.operators.selection import filter_not_null
from wattmill.operators.versions import get_current_usage

_HOURS = 24


def compute_time_of_use_cost(
    readings: DataFrame,
    tariff_periods: DataFrame,
    plants: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute each plant's monthly peak and off-peak usage and cost from the latest version of each reading.

    ``load_move_saving`` is the potential saving from shifting peak load to the cheapest off-peak hour of the same
    day. Hours outside any tariff period are off-peak and use the plant's flat tariff, falling back to the standard
    tariff. Readings are aggregated by plant and hour before prices are joined.
    """
    flat_price = F.coalesce("tariff_per_kwh", F.lit(rules.tariff_per_kwh))
    is_peak = F.col("is_peak")
    price = F.col("price")
    kwh = F.col("kwh")
    priced_hours = (
        _with_tariff_period(_compute_hourly_usage(readings), tariff_periods)
        .join(plants.select("plant_id", "tariff_per_kwh"), "plant_id", "left")
        .withColumn("is_peak", F.coalesce("period.is_peak", F.lit(False)))
        .withColumn("price", F.coalesce("period.price_per_kwh", flat_price))
        .withColumn(
            "cheapest",
            F.min(F.when(~is_peak, price)).over(Window.partitionBy("plant_id", "day")),
        )
    )

    def sum_if(condition: Column, amount: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0.0))

    saving_per_kwh = price - F.col("cheapest")
    return priced_hours.groupBy(
        "plant_id", clock.month_start("day").alias("month_start")
    ).agg(
        sum_if(is_peak, kwh).alias("on_peak_kwh"),
        sum_if(~is_peak, kwh).alias("off_peak_kwh"),
        sum_if(is_peak, kwh * price).alias("on_peak_cost"),
        sum_if(~is_peak, kwh * price).alias("off_peak_cost"),
        sum_if(
            is_peak & (saving_per_kwh > 0), F.col("movable_kwh") * saving_per_kwh
        ).alias("load_move_saving"),
    )


def _explode_hours() -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(_HOURS - 1)))


def _compute_hourly_usage(readings: DataFrame) -> DataFrame:
    """Return all 24 hours of each plant-day with usage data, with total ``kwh`` and positive-only ``movable_kwh``."""
    usage = F.struct(
        F.sum("usage_kwh").alias("kwh"),
        F.sum(F.greatest("usage_kwh", F.lit(0.0))).alias("movable_kwh"),
    )
    return (
        get_current_usage(readings, "plant_id")
        .groupBy(
            "plant_id",
            F.to_date("reading_ts").alias("day"),
            F.hour("reading_ts").alias("hour"),
        )
        .agg(usage.alias("usage"))
        .groupBy("plant_id", "day")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "usage"))).alias(
                "by_hour"
            )
        )
        .withColumn("hour", _explode_hours())
        .withColumn("usage", F.try_element_at("by_hour", "hour"))
        .select("plant_id", "day", "hour", "usage.*")
    )


def _with_tariff_period(
    hourly_usage: DataFrame, tariff_periods: DataFrame
) -> DataFrame:
    """Add the tariff ``period`` in effect for each hour, forward-filling revisions across days to avoid a range join."""
    after_start = F.col("hour") >= F.col("start_hour")
    before_end = F.col("hour") < F.col("end_hour")
    wraps_midnight = F.col("end_hour") <= F.col("start_hour")
    revision = F.struct("valid_from", "period_id", "is_peak", "price_per_kwh").alias(
        "revision"
    )
    hourly_revisions = (
        filter_not_null(tariff_periods, *tariff_periods.columns)
        .withColumn("hour", _explode_hours())
        .filter(
            F.when(wraps_midnight, after_start | before_end).otherwise(
                after_start & before_end
            )
        )
        .select(
            "plant_id", "day_kind", "hour", F.col("valid_from").alias("day"), revision
        )
    )
    as_of_window = Window.partitionBy("plant_id", "day_kind", "hour").orderBy("day")
    return (
        hourly_usage.withColumn(
            "day_kind", F.when(clock.is_weekend("day"), "Weekend").otherwise("Weekday")
        )
        .unionByName(hourly_revisions, allowMissingColumns=True)
        .withColumn("period", F.max("revision").over(as_of_window))
        .filter(F.isnull("revision"))
    )
