"""Streaming jobs for plant maintenance that detect inactive meters and enrich faults with preceding readings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.config import DEFAULT_RULES, MINUTES_PER_DAY, Rules
from wattmill.functions import clock
from wattmill.jobs.load import with_reading_day
from wattmill.operators.faults import with_fault_context
from wattmill.operators.selection import filter_not_null, filter_timestamped
from wattmill.operators.versions import READING_VERSION, latest
from wattmill.sources.revised import KeyedTable
from wattmill.sources.stored import StoredTable, distinct_days
from wattmill.streaming.job import StreamJob
from wattmill.workspace import materialize

_READING_COLUMNS = (
    "meter_id",
    "reading_id",
    "reading_ts",
    "usage_kwh",
    "lagging_current_power_factor",
)
_TICKET_COLUMNS = ("fault_id", "meter_id", "failed_at")


class MeterStatusJob(StreamJob):
    """Tracks each meter's latest reading and flags meters inactive for more than ``silent_minutes``.

    Each batch writes only the meters that reported in it. Inactivity is computed at read time against the latest
    arrival across all meters, which is stored in the commit metadata. Streaming state is one row per meter.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, silent_minutes: int = MINUTES_PER_DAY
    ) -> None:
        super().__init__(spark, folder)
        self.silent_minutes = silent_minutes
        self.board = KeyedTable(spark, f"{folder}/board", None, ["meter_id"])

    def prepare(self, readings: DataFrame) -> DataFrame:
        last_received_at = F.max("received_at").alias("last_heard_at")
        order_cols = ["reading_ts", *READING_VERSION]
        latest_readings = latest(
            readings.select(*_READING_COLUMNS, "received_at"),
            ["meter_id"],
            order_cols,
            last_received_at,
        )
        return latest_readings.select(*_READING_COLUMNS, "last_heard_at")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = materialize(batch_df)
        latest_arrival = updates.agg(
            F.greatest(F.max("last_heard_at"), self._latest_arrival()).cast("string")
        ).first()[0]
        self.board.revise(updates, batch_id, latest_arrival=latest_arrival)

    def result(self) -> DataFrame:
        inactive_duration = self._latest_arrival() - F.col("last_heard_at")
        return self.board.read().withColumn(
            "is_silent", inactive_duration > clock.minutes_interval(self.silent_minutes)
        )

    def _latest_arrival(self) -> Column:
        return F.lit(self.board.versions.notes.get("latest_arrival")).cast(
            "timestamp_ntz"
        )


class FaultContextJob(StreamJob):
    """Enriches each fault ticket with its meter's measurements from the 24 hours before the fault.

    Tickets and readings can arrive in either order. Each batch processes its new tickets and recomputes
    stored tickets whose meter has new readings for the day of the fault or the day before.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, folder)
        self.rules = rules
        self.readings = StoredTable(
            spark, f"{folder}/readings", "reading_day", salted=True
        )
        self.tickets = StoredTable(spark, f"{folder}/tickets", "failed_month")

    def prepare(self, tickets: DataFrame, readings: DataFrame) -> DataFrame:
        return tickets.select(*_TICKET_COLUMNS).unionByName(
            filter_timestamped(readings).select(*_READING_COLUMNS),
            allowMissingColumns=True,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.readings.append(
            with_reading_day(
                filter_not_null(batch_df, "reading_id").select(*_READING_COLUMNS)
            ),
            batch_id,
        )
        pending_tickets = filter_not_null(batch_df, "fault_id").select(*_TICKET_COLUMNS)
        if self.tickets.exists:
            pending_tickets = pending_tickets.unionByName(self._outdated(batch_id))
        pending_tickets = materialize(
            pending_tickets.distinct().withColumn(
                "failed_month", clock.month_start(F.to_date("failed_at"))
            )
        )

        fault_days = distinct_days(
            filter_not_null(pending_tickets, "failed_at"), F.to_date("failed_at")
        )
        readings = self.readings.read(
            fault_days | {day - timedelta(days=1) for day in fault_days}
        )
        self.tickets.replace_groups(
            pending_tickets.select("fault_id", "failed_month"),
            with_fault_context(pending_tickets, readings, self.rules),
        )

    def _outdated(self, batch_id: int) -> DataFrame:
        days = self.readings.partitions(batch_id)
        months = {
            (day + timedelta(days=offset)).replace(day=1)
            for day in days
            for offset in (0, 1)
        }
        affected_meter_days = (
            self.readings.read_batch(batch_id)
            .select("meter_id", "reading_day")
            .distinct()
        )
        affected_meter_days = affected_meter_days.withColumn(
            "day", F.explode(F.array("reading_day", F.date_add("reading_day", 1)))
        )
        stored_tickets = self.tickets.read(months).withColumn(
            "day", F.to_date("failed_at")
        )
        return stored_tickets.join(
            affected_meter_days, ["meter_id", "day"], "left_semi"
        ).select(*_TICKET_COLUMNS)

    def result(self) -> DataFrame:
        return self.tickets.read().drop("failed_month")
