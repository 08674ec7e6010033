"""Streaming jobs that compute KPIs per plant and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.config import DEFAULT_RULES, Rules
from wattmill.functions import clock
from wattmill.operators.selection import filter_not_null, filter_timestamped
from wattmill.operators.summaries import summarize
from wattmill.sources.stored import StoredTable
from wattmill.sources.tables import NUMBER_COLUMNS
from wattmill.streaming.job import StreamJob, append_new_readings

_PLANT_DAY_KEYS = ["plant_id", "reading_day"]

# Maps each daily KPI to the aggregate function that merges its partial results.
_DAILY_AGGREGATIONS = {
    "readings": F.sum,
    "total_kwh": F.sum,
    "peak_kwh": F.max,
    "co2_tonnes": F.sum,
    "hours_off_target": F.sum,
    "readings_above_limit": F.sum,
}


class DailyKpisJob(StreamJob):
    """Updates daily KPIs per plant, counting each reading once even with late or duplicate data.

    Duplicates share the same ``received_at``, so each batch is deduplicated only against the matching
    ``received_day`` partitions. That is usually just today's, even for readings taken last month.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, base_dir)
        self.rules = rules
        self.counted = StoredTable(spark, f"{base_dir}/counted", "received_day")
        self.figures = StoredTable(spark, f"{base_dir}/figures", "reading_month")

    def prepare(self, readings: DataFrame) -> DataFrame:
        received_day = F.to_date("received_at").alias("received_day")
        return filter_timestamped(readings).select(
            "reading_id", "plant_id", "reading_ts", *NUMBER_COLUMNS, received_day
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.figures.notes.get("batch") == batch_id:
            return
        new_readings = append_new_readings(self.counted, batch_df, batch_id)
        batch_kpis = summarize(
            new_readings, list(_DAILY_AGGREGATIONS), _PLANT_DAY_KEYS, rules=self.rules
        )
        agg_exprs = [
            agg_func(name).alias(name) for name, agg_func in _DAILY_AGGREGATIONS.items()
        ]
        self.figures.merge(
            batch_kpis.withColumn("reading_month", clock.month_start("reading_day")),
            _PLANT_DAY_KEYS,
            lambda df: df.groupBy(*_PLANT_DAY_KEYS, "reading_month").agg(*agg_exprs),
            batch=batch_id,
        )

    def result(self) -> DataFrame:
        return self.figures.read().drop("reading_month")


class WeeklyTrendJob(StreamJob):
    """Maintains each plant's moving average of daily consumption.

    The streaming state holds one sum per plant and day. These daily totals, rather than individual
    readings, are exploded into the sliding windows that contain them.
    """

    output_mode = "complete"

    def __init__(
        self, spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, base_dir)
        self.rules = rules
        self.trend = StoredTable(spark, f"{base_dir}/trend")

    def prepare(self, readings: DataFrame) -> DataFrame:
        return summarize(
            filter_not_null(readings, "usage_kwh"), ["total_kwh"], _PLANT_DAY_KEYS
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        anchor_days = F.sequence(
            "reading_day", F.date_add("reading_day", self.rules.trend_days - 1)
        )
        trend_df = (
            batch_df.withColumn("anchor_day", F.explode(anchor_days))
            .groupBy("plant_id", "anchor_day")
            .agg(
                F.sum("total_kwh").alias("window_kwh"),
                F.count("*").alias("days_in_window"),
                F.avg("total_kwh").alias("weekly_trend_kwh"),
            )
        )
        self.trend.replace(trend_df)

    def result(self) -> DataFrame:
        return self.trend.read()
