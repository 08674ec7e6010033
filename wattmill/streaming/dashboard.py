"""End-to-end streaming job that upserts the raw feed into current readings and computes per-shift dashboard metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.config import DEFAULT_RULES, Rules
from wattmill.functions import clock
from wattmill.functions.measures import Measures
from wattmill.jobs.upsert import CurrentReadings
from wattmill.operators.summaries import group_readings
from wattmill.sources.revised import KeyedTable
from wattmill.streaming.job import StreamJob
from wattmill.workspace import materialize

_METER_DAY_KEY = ["meter_id", "reading_day"]
_PLANT_SHIFT_KEY = ["plant_id", "reading_day", "shift_name"]
_HISTORY_BATCH_ID = -1

# Measures that can be rolled up across meters, mapped to their aggregate functions.
_ROLLUP_AGGREGATIONS = {
    "readings": F.sum,
    "total_kwh": F.sum,
    "peak_kwh": F.max,
    "co2_tonnes": F.sum,
    "hours_off_target": F.sum,
}


class FeedDashboard(StreamJob):
    """Maintains the current readings, ``subtotals`` per meter and shift, and metrics (``figures``) per plant and shift.

    A correction can lower a peak or move a reading to another plant, so the job does not keep running totals. Each
    batch recomputes the affected meter-days, then rolls up the subtotals for their current and previous plant shifts.
    ``figures`` is committed last; a batch that fails before that commit is replayed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, folder)
        self.rules = rules
        self.current = CurrentReadings(spark, folder)
        self.subtotals = KeyedTable(
            spark, f"{folder}/subtotals", "reading_day", ["meter_id", *_PLANT_SHIFT_KEY]
        )
        self.figures = KeyedTable(
            spark, f"{folder}/figures", "reading_month", _PLANT_SHIFT_KEY
        )

    def start_from(self, history: DataFrame) -> FeedDashboard:
        """Bootstrap the tables from historical readings, unless ``figures`` already exists."""
        if not self.figures.exists:
            self.current.start_from(history)
            self.subtotals.revise(
                self._subtotals(self.current.readings.current()), _HISTORY_BATCH_ID
            )
            self.figures.revise(
                _roll_up_subtotals(self.subtotals.read()), _HISTORY_BATCH_ID
            )
        return self

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.current.add(batch_df, batch_id)
        affected_meter_days = materialize(
            self.current.readings.read_batch(batch_id)
            .select(*_METER_DAY_KEY)
            .distinct()
        )
        outdated = (
            self.subtotals.read_groups(affected_meter_days, before_batch=batch_id)
            if self.subtotals.exists
            else None
        )
        self.subtotals.revise(
            self.current.summarize_days(affected_meter_days, self._subtotals),
            batch_id,
            outdated,
        )
        affected_shifts = materialize(
            self.subtotals.versions.read_batch(batch_id)
            .select(*_PLANT_SHIFT_KEY)
            .distinct()
        )
        self.figures.revise(
            _roll_up_subtotals(self.subtotals.read_groups(affected_shifts)),
            batch_id,
            _with_month(affected_shifts),
        )

    def result(self) -> DataFrame:
        return self.figures.read().drop("reading_month")

    def _subtotals(self, readings: DataFrame) -> DataFrame:
        return group_readings(
            readings, ["meter_id", *_PLANT_SHIFT_KEY], self.rules
        ).agg(
            *Measures(self.rules).named(*_ROLLUP_AGGREGATIONS),
            F.sum("lagging_current_power_factor").alias("factors"),
            F.count("lagging_current_power_factor").alias("factor_values"),
        )


def _roll_up_subtotals(subtotals: DataFrame) -> DataFrame:
    *other_aggs, hours_off_target = (
        agg_func(name).alias(name) for name, agg_func in _ROLLUP_AGGREGATIONS.items()
    )
    power_factor = (F.try_divide(F.sum("factors"), F.sum("factor_values")) / 100).alias(
        "avg_power_factor"
    )
    return _with_month(
        subtotals.groupBy(*_PLANT_SHIFT_KEY).agg(
            *other_aggs, power_factor, hours_off_target
        )
    )


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("reading_month", clock.month_start("reading_day"))
