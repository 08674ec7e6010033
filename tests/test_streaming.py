"""Check that streaming results match batch results regardless of arrival order, micro-batching and restarts."""

import os
import random
import time
from contextlib import nullcontext
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests.compare import assert_matches_sql
from tests.rows import assign_reading_ids, make_reading, readings, values
from wattmill.plans.catalog import load_expected_sql
from wattmill.sources.tables import NUMBER_COLUMNS, read_table
from wattmill.streaming.alerts import PeakAlerts, PowerFactorSpells, TargetCrossings
from wattmill.streaming.dashboard import FeedDashboard
from wattmill.streaming.ingest import (
    CsvExportIngestJob,
    FeedUpsertJob,
    read_csv_export_stream,
)
from wattmill.streaming.job import read_parquet_stream
from wattmill.streaming.maintenance import FaultContextJob, MeterStatusJob
from wattmill.streaming.plant_figures import DailyKpisJob, WeeklyTrendJob

EXPECTED_SQL = load_expected_sql()
READINGS = ["energy_readings"]


def expect_injected_failure():
    return pytest.raises(StreamingQueryException, match="on purpose")


def write_to_inbox(job_dir, table, rows):
    inbox = job_dir / "inbox" / table
    inbox.mkdir(parents=True, exist_ok=True)
    pq.write_table(awkward.make_arrow_table(table, rows), inbox / ".landing")
    (inbox / ".landing").rename(inbox / f"{len(list(inbox.iterdir()))}.parquet")


def run(job, tables=READINGS):
    job.catch_up(
        *[
            read_parquet_stream(job.spark, f"{job.folder}/inbox/{table}", table)
            for table in tables
        ]
    )
    return job.result()


def delete_checkpoint_commit(job_dir, batch_id):
    """Simulate a crash after the batch is written but before it is committed to the checkpoint."""
    for commit_file in (job_dir / "checkpoint" / "commits").glob(f"*{batch_id}*"):
        commit_file.unlink()


@pytest.fixture
def rough_ride(spark, tmp_path, stop_at, configure):
    """Run a job on shuffled edge-case rows in three batches, replaying the first and failing the second midway."""
    configure("spark.sql.shuffle.partitions", 2)

    def run_with_failures(job_factory, tables, failing_table, **options):
        rows_by_table = {
            table: random.Random(1).sample(rows, len(rows))
            for table, rows in awkward.tables().items()
        }
        for batch_index in range(3):
            for table in tables:
                write_to_inbox(tmp_path, table, rows_by_table[table][batch_index::3])
            if batch_index == 1:
                stop_at(failing_table)
            with expect_injected_failure() if batch_index == 1 else nullcontext():
                result_df = run(job_factory(spark, str(tmp_path), **options), tables)
            if batch_index == 0:
                delete_checkpoint_commit(tmp_path, 0)
        return result_df

    return run_with_failures


@pytest.mark.parametrize(
    "job, tables, failing_table, expected",
    [
        (DailyKpisJob, READINGS, "figures", "stream_daily_kpis"),
        (WeeklyTrendJob, READINGS, "trend", "stream_weekly_trend"),
        (PowerFactorSpells, READINGS, "spells", "stream_power_factor_sessions"),
        (TargetCrossings, READINGS, "crossings", "stream_target_crossing"),
        (MeterStatusJob, READINGS, "board", "stream_meter_status"),
        (FaultContextJob, ["fault_log", *READINGS], "tickets", "stream_fault_context"),
    ],
)
def test_stream_matches_batch_result(
    rough_ride, awkward_dir, job, tables, failing_table, expected
):
    assert_matches_sql(
        rough_ride(job, tables, failing_table), EXPECTED_SQL[expected], awkward_dir
    )


def test_alerts_are_emitted_exactly_once(spark, rough_ride, awkward_dir):
    alerts_df = rough_ride(
        PeakAlerts, READINGS, "alerts", plants=read_table(spark, awkward_dir, "plants")
    )
    assert_matches_sql(alerts_df, EXPECTED_SQL["stream_peak_alerts"], awkward_dir)


def test_upsert_keeps_latest_record_when_out_of_order(rough_ride, awkward_dir):
    latest_df = rough_ride(FeedUpsertJob, ["meter_feed"], "readings")
    records_df = latest_df.selectExpr(
        "meter_id",
        "reading_ts",
        "source_id AS record_id",
        "arrived_at",
        *NUMBER_COLUMNS,
    )
    assert_matches_sql(records_df, EXPECTED_SQL["stream_feed_upsert"], awkward_dir)


def test_late_reading_merges_sessions_across_month_boundary(spark, tmp_path):
    timestamps = [
        "01-31 23:15",
        "01-31 23:30",
        "02-01 00:00",
        "02-01 00:15",
        "01-31 23:45",
    ]
    rows = assign_reading_ids(
        make_reading(f"2018-{ts}", lagging_current_power_factor=80.0)
        for ts in timestamps
    )
    write_to_inbox(tmp_path, "energy_readings", rows[:4])
    assert run(PowerFactorSpells(spark, str(tmp_path))).isEmpty()
    write_to_inbox(tmp_path, "energy_readings", rows[3:])
    assert values(run(PowerFactorSpells(spark, str(tmp_path)))) == [
        (1, datetime(2018, 1, 31, 23, 15), datetime(2018, 2, 1, 0, 15), 1.25, 80)
    ]


def test_late_negative_reading_retracts_crossing_in_running_stream(spark, tmp_path):
    first_row, late_row = assign_reading_ids(
        [
            make_reading("2018-01-01 12:00", 1000.0),
            make_reading("2018-01-01 08:00", -20.0),
        ]
    )
    write_to_inbox(tmp_path, "energy_readings", [first_row])
    job = TargetCrossings(spark, str(tmp_path))
    query = job.start(
        read_parquet_stream(
            spark, f"{tmp_path}/inbox/energy_readings", "energy_readings"
        ),
        every="1 second",
    )
    try:
        query.processAllAvailable()
        assert values(job.result(), "kwh_at_crossing") == [1000]
        write_to_inbox(tmp_path, "energy_readings", [late_row])
        query.processAllAvailable()
        assert job.result().isEmpty()
    finally:
        query.stop()


def test_live_dashboard_matches_batch_result_after_restarts(
    spark, rough_ride, awkward_dir
):
    def make_job(spark, job_dir):
        return FeedDashboard(spark, job_dir).start_from(
            read_table(spark, awkward_dir, "energy_readings")
        )

    assert_matches_sql(
        rough_ride(make_job, ["meter_feed"], "figures"),
        EXPECTED_SQL["stream_feed_to_dashboard"],
        awkward_dir,
    )


def make_feed_record(record_id, meter, plant, usage):
    return (
        record_id,
        meter,
        plant,
        datetime(2018, 1, 2),
        "1/1/2018 7:00",
        usage,
        "",
        "",
        "a",
        "b",
        "c",
    )


def test_corrections_lower_peak_and_remove_empty_plant_shift(spark, tmp_path):
    history = [
        make_reading("2018-01-01 07:00", 900.0),
        make_reading("2018-01-01 07:00", 5.0, meter_id=2, plant_id=2),
    ]
    job = FeedDashboard(spark, str(tmp_path)).start_from(readings(spark, history))
    write_to_inbox(
        tmp_path,
        "meter_feed",
        [
            make_feed_record(1, meter=1, plant=1, usage="9"),
            make_feed_record(2, meter=2, plant=1, usage="6"),
        ],
    )
    assert values(
        run(job, ["meter_feed"]), "plant_id", "readings", "total_kwh", "peak_kwh"
    ) == [(1, 2, 15, 9)]


def backdate(path, days):
    os.utime(path, (time.time() - days * 86_400,) * 2)


def test_month_old_parquet_file_is_processed_once(spark, tmp_path):
    first_row, late_row = assign_reading_ids(
        [make_reading("2018-01-01 12:00"), make_reading("2018-01-01 08:00")]
    )
    write_to_inbox(tmp_path, "energy_readings", [first_row])
    run(DailyKpisJob(spark, str(tmp_path)))
    write_to_inbox(tmp_path, "energy_readings", [late_row])
    backdate(tmp_path / "inbox" / "energy_readings" / "2.parquet", 30)
    assert values(run(DailyKpisJob(spark, str(tmp_path))), "readings") == [2]


def test_month_old_and_empty_exports_are_processed_once(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    files = [
        ("new", 0, f"{awkward.HEADER}\n,1"),
        ("old", 30, f"{awkward.HEADER}\n,2"),
        ("empty", 0, ""),
    ]
    for name, age_days, text in files:
        (inbox / f"{name}.csv").write_text(text)
        backdate(inbox / f"{name}.csv", age_days)
        job = CsvExportIngestJob(spark, str(tmp_path))
        job.catch_up(read_csv_export_stream(spark, str(inbox)))
    assert values(job.result(), "usage_kwh") == [1, 2]
    assert values(job.quarantine.read(), "file_name", "reason") == [
        ("empty.csv", "no header")
    ]


@pytest.mark.parametrize(
    "job", [FeedUpsertJob, PowerFactorSpells, TargetCrossings, MeterStatusJob]
)
def test_late_record_writes_rows_only_for_affected_meter(spark, tmp_path, job):
    meters = [*range(50), 7]
    low_power_factor_rows = [
        make_reading(
            "2018-01-01 07:00", 999.0, meter_id=meter, lagging_current_power_factor=80.0
        )
        for meter in meters
    ]
    table = "energy_readings"
    rows = assign_reading_ids(low_power_factor_rows)
    if job is FeedUpsertJob:
        table = "meter_feed"
        rows = [
            make_feed_record(record_id, meter, 1, "5")
            for record_id, meter in enumerate(meters)
        ]
    write_to_inbox(tmp_path, table, rows[:-1])
    run(job(spark, str(tmp_path)), [table])
    existing_files = set(tmp_path.glob("*/data/**/*.parquet"))
    write_to_inbox(tmp_path, table, rows[-1:])
    run(job(spark, str(tmp_path)), [table])
    new_files = set(tmp_path.glob("*/data/**/*.parquet")) - existing_files
    assert {
        meter
        for file in new_files
        for meter in pq.ParquetFile(file).read()["meter_id"].to_pylist()
    } == {7}
