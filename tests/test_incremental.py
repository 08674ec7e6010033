"""Test that incremental jobs produce the same tables regardless of input batching or interruptions."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import values
from wattmill.jobs.compact import compact_readings
from wattmill.jobs.upsert import CurrentReadings
from wattmill.operators import targets
from wattmill.operators.summaries import compute_daily_totals
from wattmill.plans.catalog import load_expected_sql
from wattmill.sources.tables import NUMBER_COLUMNS, read_readings, read_table

EXPECTED_SQL = load_expected_sql()


def expect_injected_failure():
    return pytest.raises(RuntimeError, match="on purpose")


def test_merge_after_appended_batches_keeps_only_latest_readings(
    spark, awkward_dir, tmp_path
):
    feed_df = read_table(spark, awkward_dir, "meter_feed")
    upsert_job = CurrentReadings(spark, str(tmp_path))
    upsert_job.add(feed_df.filter("meter_id <> 1 AND day(arrived_at) = 1"), 0)
    upsert_job.add(feed_df.filter("meter_id <> 1 AND day(arrived_at) > 1"), 1)
    upsert_job.merge(feed_df.filter("meter_id = 1"))
    columns = [
        "meter_id",
        "reading_ts",
        "source_id AS record_id",
        "arrived_at",
        *NUMBER_COLUMNS,
    ]
    assert_matches_sql(
        upsert_job.readings.current().selectExpr(*columns),
        EXPECTED_SQL["stream_feed_upsert"],
        awkward_dir,
    )


def test_compaction_accounts_for_every_row(spark, awkward_dir, tmp_path):
    readings_df = read_readings(spark, awkward_dir)
    compacted_df, removed_df = (
        table.read() for table in compact_readings(readings_df, str(tmp_path))
    )
    removed_copies_df = removed_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    assert_same_rows(
        compacted_df.select(readings_df.columns).union(
            removed_copies_df.select(readings_df.columns)
        ),
        readings_df,
    )
    assert set(values(removed_df, "reason")) == {"no_time", "redelivered", "superseded"}


def test_invalid_targets_are_rejected_with_reason(spark, awkward_dir):
    targets_df = read_table(spark, awkward_dir, "shift_targets")
    invalid_df = targets.find_invalid_targets(targets_df)
    assert set(values(invalid_df, "reason")) == {
        "unknown_shift",
        "no_valid_from",
        "no_target",
    }
    assert invalid_df.join(
        targets.build_target_versions(targets_df), "revision_id"
    ).isEmpty()
