"""Queries that replay the input tables through a streaming job, with one restart, and return its final table."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.functions.measures import Measures
from wattmill.sources.archive import restore_exports
from wattmill.sources.tables import NUMBER_COLUMNS, read_table
from wattmill.streaming.alerts import PeakAlerts, PowerFactorSpells, TargetCrossings
from wattmill.streaming.dashboard import FeedDashboard
from wattmill.streaming.ingest import (
    CsvExportIngestJob,
    FeedUpsertJob,
    read_csv_export_stream,
)
from wattmill.streaming.job import StreamJob
from wattmill.streaming.maintenance import FaultContextJob, MeterStatusJob
from wattmill.streaming.plant_figures import DailyKpisJob, WeeklyTrendJob
from wattmill.streaming.replay import split_backlog_and_last_day, replay
from wattmill.workspace import generate_unique_path

_ARRIVAL_COLUMNS = {
    "energy_readings": "received_at",
    "meter_feed": "arrived_at",
    "fault_log": "failed_at",
}


def _run_replay(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[SparkSession, str], StreamJob],
    *tables: str,
) -> DataFrame:
    inputs = {
        table: (read_table(spark, data_dir, table), _ARRIVAL_COLUMNS[table])
        for table in tables
    }
    return replay(spark, job, generate_unique_path(spark, "stream"), inputs)


def stream_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files as they land in a folder, then aggregate the readings by meter and load type."""
    folder = generate_unique_path(spark, "stream")
    for export_batch in split_backlog_and_last_day(
        read_table(spark, data_dir, "csv_exports"), "delivered_at"
    ):
        job = CsvExportIngestJob(spark, folder)
        job.catch_up(
            read_csv_export_stream(
                spark, restore_exports(export_batch, f"{folder}/inbox")
            )
        )
    measures = Measures().named("readings", "total_kwh", "first_ts", "last_ts")
    return (
        job.result()
        .groupBy("meter_id", "load_type")
        .agg(F.count_distinct("file_id").alias("files"), *measures)
    )


def stream_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the live feed by meter and timestamp, so that corrections replace earlier values."""
    latest = _run_replay(
        spark, data_dir, FeedUpsertJob, "meter_feed"
    ).withColumnRenamed("source_id", "record_id")
    return latest.select(
        "meter_id", "reading_ts", "record_id", "arrived_at", *NUMBER_COLUMNS
    )


def stream_feed_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the dashboard measures by plant, day and shift as the feed adds and corrects readings."""

    def create_job(spark: SparkSession, folder: str) -> FeedDashboard:
        return FeedDashboard(spark, folder).start_from(
            read_table(spark, data_dir, "energy_readings")
        )

    return _run_replay(spark, data_dir, create_job, "meter_feed")


def stream_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each plant's daily consumption, peak, CO2 and off-target hours as readings arrive."""
    return _run_replay(spark, data_dir, DailyKpisJob, "energy_readings")


def stream_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each plant's seven-day moving average of daily consumption as readings arrive."""
    return _run_replay(spark, data_dir, WeeklyTrendJob, "energy_readings")


def stream_peak_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each incoming reading above its plant's peak limit."""
    create_job = partial(PeakAlerts, plants=read_table(spark, data_dir, "plants"))
    return _run_replay(spark, data_dir, create_job, "energy_readings")


def stream_power_factor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sessions in which a meter's power factor stayed below the minimum for at least an hour."""
    return _run_replay(spark, data_dir, PowerFactorSpells, "energy_readings")


def stream_target_crossing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when each meter's cumulative usage crossed its daily target, updating as late readings arrive."""
    return _run_replay(spark, data_dir, TargetCrossings, "energy_readings")


def stream_meter_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each meter's latest reading and flag meters that have stopped reporting."""
    return _run_replay(spark, data_dir, MeterStatusJob, "energy_readings")


def stream_fault_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each fault ticket with its meter's measurements from the 24 hours before the fault."""
    return _run_replay(spark, data_dir, FaultContextJob, "fault_log", "energy_readings")
