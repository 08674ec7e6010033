"""Streaming alerts for usage peaks, periods of low power factor and daily target crossings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.config import DEFAULT_RULES, Rules
from wattmill.distributed.sequences import merge_intervals
from wattmill.distributed.skew import join_lookup
from wattmill.functions import clock
from wattmill.jobs.load import with_reading_day
from wattmill.operators.selection import filter_not_null, filter_timestamped
from wattmill.operators.targets import find_target_crossings
from wattmill.sources.revised import KeyedTable
from wattmill.sources.stored import StoredTable
from wattmill.streaming.job import StreamJob, append_new_readings, read_existing_records
from wattmill.workspace import materialize

_METER_DAY_KEY = ["meter_id", "reading_day"]
_MAX_DAYS_IN_MONTH = 31
_ALERT_COLUMNS = ["reading_id", "meter_id", "plant_id", "reading_ts", "usage_kwh"]


class PeakAlerts(StreamJob):
    """Appends one alert per reading above its plant's limit, falling back to the default limit if none is set.

    Readings are deduplicated against the stored alerts after filtering, so the job needs no streaming state.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        plants: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, folder)
        self.limits = plants.select("plant_id", "peak_limit_kwh")
        self.rules = rules
        self.alerts = StoredTable(spark, f"{folder}/alerts", "received_month")

    def prepare(self, readings: DataFrame) -> DataFrame:
        return readings.select(*_ALERT_COLUMNS, "received_at")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        limit = F.coalesce("peak_limit_kwh", F.lit(self.rules.peak_limit_kwh)).alias(
            "limit_kwh"
        )
        month = clock.month_start(F.to_date("received_at")).alias("received_month")
        readings_with_limits = join_lookup(
            batch_df, self.limits, ["plant_id"], "left"
        ).select(*_ALERT_COLUMNS, limit, month)
        append_new_readings(
            self.alerts, readings_with_limits.filter("usage_kwh > limit_kwh"), batch_id
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("received_month")


class PowerFactorSpells(StreamJob):
    """Tracks the intervals during which a meter's power factor stayed below the configured floor.

    Low readings are append-only, so intervals can only grow or merge. Each batch is merged with the nearby
    stored intervals of the same meters. Short intervals are stored too, since later batches may extend them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_hours: float = 1.0,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, folder)
        self.min_hours = min_hours
        self.rules = rules
        self.low_times = StoredTable(spark, f"{folder}/low_times", "reading_day")
        self.spells = KeyedTable(
            spark, f"{folder}/spells", "end_month", ["meter_id", "start_ts", "end_ts"]
        )

    def prepare(self, readings: DataFrame) -> DataFrame:
        power_factor = F.col("lagging_current_power_factor")
        low_readings = filter_timestamped(readings).filter(
            power_factor < self.rules.power_factor_floor
        )
        return with_reading_day(
            low_readings.select("meter_id", "reading_ts", power_factor.alias("factor"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        intervals = self._record(batch_df, batch_id).selectExpr(
            "meter_id",
            "reading_ts AS start_ts",
            "reading_ts AS end_ts",
            "low_times",
            "min_power_factor",
        )
        max_gap = clock.minutes_interval(self.rules.interval_minutes)
        neighbours = None
        if self.spells.exists:
            neighbours = materialize(self._neighbours(intervals, max_gap, batch_id))
            intervals = intervals.unionByName(neighbours.select(intervals.columns))
        merged = merge_intervals(
            intervals,
            ["meter_id"],
            max_gap,
            {"low_times": F.sum, "min_power_factor": F.min},
        )
        self.spells.revise(
            merged.withColumn("end_month", clock.month_start(F.to_date("end_ts"))),
            batch_id,
            neighbours,
        )

    def _neighbours(
        self, intervals: DataFrame, max_gap: Column, batch_id: int
    ) -> DataFrame:
        """Return earlier batches' intervals that are within ``max_gap`` of their meter's time range in this batch."""
        meter_ranges = intervals.groupBy("meter_id").agg(
            F.min("start_ts").alias("since"), F.max("end_ts").alias("until")
        )
        first_day = min(self.low_times.partitions(batch_id), default=date.max)
        months = {
            month
            for month in self.spells.versions.partitions()
            if (first_day - month).days <= _MAX_DAYS_IN_MONTH
        }
        stored_versions = self.spells.versions.read(months, before_batch=batch_id)
        overlaps = (F.col("end_ts") + max_gap >= F.col("since")) & (
            F.col("start_ts") - max_gap <= F.col("until")
        )
        candidates = join_lookup(
            stored_versions, materialize(meter_ranges), ["meter_id"]
        ).filter(overlaps)
        return self.spells.resolved(candidates.select(stored_versions.columns))

    def _record(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Append and return the batch's low readings, one per meter and timestamp.

        A previously stored timestamp gets weight 0, so it can lower the minimum without being counted twice.
        """
        keys = [*_METER_DAY_KEY, "reading_ts"]
        low_readings = batch_df.groupBy(*keys).agg(
            F.min("factor").alias("min_power_factor")
        )
        weight = F.lit(1)
        if self.low_times.exists:
            existing = read_existing_records(self.low_times, batch_df, keys, batch_id)
            low_readings = low_readings.join(
                existing.filter("low_times = 1").select(*keys, "low_times"),
                keys,
                "left",
            )
            weight = F.isnull("low_times").cast("int")
        return self.low_times.append(
            low_readings.withColumn("low_times", weight), batch_id
        ).read_batch(batch_id)

    def result(self) -> DataFrame:
        hours = (F.col("low_times") * self.rules.interval_hours).alias(
            "hours_off_target"
        )
        intervals = self.spells.read().select(
            "meter_id", "start_ts", "end_ts", hours, "min_power_factor"
        )
        return intervals.filter(F.col("hours_off_target") >= self.min_hours)


class TargetCrossings(StreamJob):
    """Tracks when each meter's cumulative usage crossed its daily target.

    A late reading can shift or invalidate a crossing, so each meter-day affected by a batch is
    recomputed from all of its readings.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, folder)
        self.rules = rules
        self.usage = StoredTable(spark, f"{folder}/usage", "reading_day", salted=True)
        self.crossings = KeyedTable(
            spark, f"{folder}/crossings", "reading_month", _METER_DAY_KEY
        )

    def prepare(self, readings: DataFrame) -> DataFrame:
        valid_readings = filter_not_null(readings, "reading_ts", "usage_kwh")
        return with_reading_day(
            valid_readings.select("reading_id", "meter_id", "reading_ts", "usage_kwh")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.usage.append(batch_df, batch_id)
        partition_cols = {"reading_month": clock.month_start("reading_day")}
        affected_meter_days = materialize(batch_df.select(*_METER_DAY_KEY).distinct())
        crossings = self.usage.summarize_groups(
            affected_meter_days, lambda usage: find_target_crossings(usage, self.rules)
        )
        self.crossings.revise(
            crossings.withColumns(partition_cols),
            batch_id,
            affected_meter_days.withColumns(partition_cols),
        )

    def result(self) -> DataFrame:
        return self.crossings.read().drop("reading_month")
