"""Incrementally refresh daily totals from late-arriving readings, keeping a history of every restatement."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattmill.functions import clock
from wattmill.operators.summaries import summarize
from wattmill.operators.versions import latest
from wattmill.sources.stored import StoredTable
from wattmill.workspace import discarding_scratch, materialize

_METER_DAY_KEY = ["meter_id", "reading_day"]


class DailyTotals:
    """Manages the ``totals`` and ``history`` tables under ``base_path``. A *load* is the data received on one day.

    Each table records its last applied load in its metadata. The history is written first and then merged
    into the totals, so the next run recovers from a failure between the two writes.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.totals = StoredTable(spark, f"{base_path}/totals", "reading_month")
        self.history = StoredTable(spark, f"{base_path}/history")

    @property
    def last_load(self) -> date | None:
        day = self.history.notes.get("last_load")
        return date.fromisoformat(day) if day else None

    @discarding_scratch()
    def apply_loads(self, readings: DataFrame, end_date: date | None = None) -> None:
        """Apply the loads after ``last_load``, up to and including ``end_date``. These loads must be complete."""
        self._catch_up()
        loads = readings.withColumn("load_day", F.to_date("received_at"))
        if self.last_load:
            loads = loads.filter(F.col("load_day") > self.last_load)
        if end_date:
            loads = loads.filter(F.col("load_day") <= end_date)
        increments = summarize(
            loads, ["readings", "total_kwh"], [*_METER_DAY_KEY, "load_day"]
        )
        increments = materialize(
            increments.withColumn("reading_month", clock.month_start("reading_day"))
        )
        max_load_day, months = increments.agg(
            F.max("load_day").cast("string"), F.collect_set("reading_month")
        ).first()
        if max_load_day or not self.history.exists:
            run_id = self.history.notes.get("runs", 0) + 1
            self.history.append(
                self._restate(increments, months),
                run_id,
                runs=run_id,
                last_load=max_load_day,
            )
            self._catch_up()

    def _restate(self, increments: DataFrame, months: list[date]) -> DataFrame:
        """Compute running totals for the affected meter-days, starting from their stored totals."""
        entries = increments.withColumns(
            {"revision": F.lit(1), "added_readings": F.col("readings")}
        )
        if self.totals.exists:
            stored_totals = self.totals.read(months).join(
                increments, _METER_DAY_KEY, "left_semi"
            )
            entries = entries.unionByName(stored_totals, allowMissingColumns=True)
        window = Window.partitionBy(*_METER_DAY_KEY).orderBy("load_day")
        running_totals = {
            name: F.sum(name).over(window)
            for name in ("revision", "readings", "total_kwh")
        }
        running_totals["revision"] = running_totals["revision"].cast("int")
        return entries.withColumns(running_totals).filter(F.isnotnull("added_readings"))

    def _catch_up(self) -> None:
        if self.totals.notes != self.history.notes:
            restated = self.history.read_batch(self.history.notes["runs"]).drop(
                "added_readings"
            )
            get_latest_revision = partial(
                latest, keys=_METER_DAY_KEY, version=["revision"]
            )
            self.totals.merge(
                restated, _METER_DAY_KEY, get_latest_revision, **self.history.notes
            )
