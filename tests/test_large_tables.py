"""Test the optimizations that bound shuffle and task sizes on large tables, using small inputs and low thresholds."""

from collections import defaultdict
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql
from tests.rows import get_query_plan, make_reading, readings, table, values
from wattmill.distributed import skew
from wattmill.jobs.upsert import CurrentReadings
from wattmill.operators.dashboard import cube
from wattmill.operators.outliers import clipped_baseline
from wattmill.operators.quality import count_duplicates
from wattmill.operators.targets import find_target_crossings
from wattmill.plans.catalog import load_expected_sql, get_named_queries
from wattmill.session import small_splits
from wattmill.sources.csv_files import read_lines
from wattmill.sources.stored import StoredTable
from wattmill.streaming.dashboard import FeedDashboard

MONDAY = date(2018, 1, 1)
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture(autouse=True)
def small_tasks(configure):
    configure("spark.sql.shuffle.partitions", 2)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(skew.TASK_ROWS_KEY, 100)


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames written to Parquet, keyed by table name or ``scratch``."""
    original_parquet = DataFrameWriter.parquet
    dfs_by_table = defaultdict(list)

    def parquet_spy(writer, path, **options):
        table_path, separator, _ = path.rpartition("/data/write__id=")
        dfs_by_table[table_path.rsplit("/", 1)[-1] if separator else "scratch"].append(
            writer._df
        )
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return dfs_by_table


@pytest.fixture
def shuffled_rows(spark, monkeypatch):
    """Capture the row count of each DataFrame that is rebalanced or joined on a salt column."""
    dataframe_cls = type(spark.range(0))
    row_counts = []
    original_hint = dataframe_cls.hint
    original_join = dataframe_cls.join

    def hint_spy(df, name, *parameters):
        row_counts.append(df.count())
        return original_hint(df, name, *parameters)

    def join_spy(df, other, on, how):
        if "__salt" in on:
            row_counts.append(df.count())
        return original_join(df, other, on, how)

    monkeypatch.setattr(dataframe_cls, "hint", hint_spy)
    monkeypatch.setattr(dataframe_cls, "join", join_spy)
    return row_counts


@pytest.fixture
def history(spark):
    """Return ten readings of 100 kWh for each of 300 meters."""
    rows = [
        make_reading(f"2018-01-01 0{hour}:00", 100.0, meter_id=meter_id)
        for hour in range(10)
        for meter_id in range(300)
    ]
    return readings(spark, rows)


@pytest.fixture
def numbers(spark, tmp_path):
    df = spark.range(5000).select("id", F.lit(MONDAY).alias("day"), F.lit(0).alias("x"))
    return StoredTable(spark, f"{tmp_path}/numbers", "day").replace(df)


@pytest.fixture
def check_without_broadcasts(spark, awkward_dir, configure):
    def check_query(name):
        configure(skew.BROADCAST_BYTES_KEY, 64)
        assert (
            assert_matches_sql(
                get_named_queries()[name](spark, awkward_dir),
                load_expected_sql()[name],
                awkward_dir,
            )
            > 0
        )

    return check_query


def get_shuffle_partitionings(df):
    """Return the query plan lines that describe each shuffle's partitioning."""
    return [
        line
        for line in get_query_plan(df).splitlines()
        if line.startswith("Arguments:") and "partitioning(" in line
    ]


def test_history_is_deduplicated_and_written_with_one_shuffle(
    spark, tmp_path, history, written
):
    upsert_job = CurrentReadings(spark, str(tmp_path))
    upsert_job.start_from(history.union(history))
    (shuffle,) = get_shuffle_partitionings(*written["readings"])
    assert f", {max(60, spark.sparkContext.defaultParallelism)})" in shuffle
    assert upsert_job.readings.read().count() == 3000


@pytest.mark.parametrize("broadcast_bytes", [640, 2**20])
def test_merge_avoids_shuffling_most_unchanged_rows(
    numbers, configure, shuffled_rows, broadcast_bytes
):
    configure(skew.BROADCAST_BYTES_KEY, broadcast_bytes)
    updates_df = numbers.read().filter("id < 100").withColumn("x", F.lit(1))
    numbers.merge(
        updates_df,
        ["id"],
        lambda df: df.groupBy("id", "day").agg(F.max("x").alias("x")),
    )
    assert 100 <= max(shuffled_rows) < 1000
    assert values(numbers.read(), "id", "x") == [
        (row_id, int(row_id < 100)) for row_id in range(5000)
    ]


def test_bloom_filter_matches_null_keys_and_narrower_key_types(spark):
    df = spark.range(1000).selectExpr("nullif(id, 0) AS key")
    candidates_df, unmatched_df = skew.split_by_bloom_filter(
        df, spark.range(10).selectExpr("int(nullif(id, 0)) AS key")
    )
    assert (values(candidates_df), values(unmatched_df)) == (
        [None, *range(1, 10)],
        list(range(10, 1000)),
    )


def test_small_splits_restores_config_on_exit_and_keeps_smaller_setting(
    spark, configure
):
    configure(MAX_PARTITION_BYTES_KEY, "64m")
    with small_splits(spark), small_splits(spark):
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == str(16 * 2**20)
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "64m"
    configure(MAX_PARTITION_BYTES_KEY, "1m")
    with small_splits(spark):
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "1m"
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "1m"


def test_target_crossings_partition_count_scales_with_input_size(history):
    meters_per_partition = values(
        find_target_crossings(history).groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(meters_per_partition) == 300 and max(meters_per_partition) < 30


def test_target_crossings_match_sql_when_meter_days_exceed_broadcast_limit(
    check_without_broadcasts,
):
    check_without_broadcasts("stream_target_crossing")


def test_dashboard_pre_aggregates_before_joining_many_meter_days(
    spark, tmp_path, history, configure, shuffled_rows
):
    configure(skew.BROADCAST_BYTES_KEY, 64)
    records = [
        (meter_id, meter_id, 1, datetime(2018, 1, 2), "1/1/2018 7:00", "1", *[""] * 5)
        for meter_id in range(200)
    ]
    job = FeedDashboard(spark, str(tmp_path)).start_from(history)
    job.apply(table(spark, "meter_feed", records), 0)
    assert max(shuffled_rows) <= 1000
    assert values(job.result(), "readings", "total_kwh") == [
        (1200, 120_000 - 200 * 99),
        (1800, 180_000),
    ]


def test_baseline_partition_count_scales_with_input_size(history, written):
    assert (
        values(clipped_baseline(history), "kept", "baseline_kwh") == [(10, 100)] * 300
    )
    meters_per_partition = values(
        written["scratch"][-1].groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(meters_per_partition) == 300 and max(meters_per_partition) < 30


@pytest.mark.parametrize("broadcast_bytes", [640, 2**20])
def test_replace_groups_does_not_shuffle_rest_of_day_partition(
    numbers, configure, shuffled_rows, broadcast_bytes
):
    configure(skew.BROADCAST_BYTES_KEY, broadcast_bytes)
    group_keys_df = numbers.read().filter("id < 100").drop("x")
    numbers.replace_groups(
        group_keys_df, group_keys_df.filter("id >= 50").withColumn("x", F.lit(1))
    )
    assert 50 <= max(shuffled_rows) < 1000
    assert values(numbers.read(), "id", "x") == [
        (row_id, int(row_id < 100)) for row_id in range(50, 5000)
    ]


def test_replace_groups_compacts_small_files(numbers, configure):
    configure(skew.TASK_ROWS_KEY, 500_000)
    replacement_df = numbers.read().filter("id = 7")
    assert (
        len(
            numbers.replace_groups(replacement_df.drop("x"), replacement_df)
            .read()
            .inputFiles()
        )
        == 1
    )


def test_large_export_files_are_distributed_across_partitions(
    spark, tmp_path, configure
):
    configure("spark.sql.files.minPartitionNum", 8)
    for file_index in range(96):
        (tmp_path / f"{file_index}.csv").write_text(
            "date,usage\n" + "1/1/2018 7:00,1.5\n" * (20_000 if file_index < 8 else 1)
        )
    lines_per_partition = values(
        read_lines(spark, str(tmp_path)).groupBy(F.spark_partition_id()).count(),
        "count",
    )
    assert max(lines_per_partition) < 0.3 * sum(lines_per_partition)


def test_cube_aggregates_meter_days_with_bounded_partition_size(spark, history):
    cube_df = cube(history)
    (meter_day_shuffle,) = [
        shuffle
        for shuffle in get_shuffle_partitionings(cube_df)
        if "meter_id" in shuffle
    ]
    assert f", {max(48, spark.sparkContext.defaultParallelism)})" in meter_day_shuffle
    assert values(cube_df.filter("rolled_up = 15"), "readings", "meter_days") == [
        (3000, 300)
    ]


@pytest.mark.parametrize("hot_rows", [200, 200_000])
def test_counts_duplicates_with_bounded_partition_size(
    spark, history, configure, written, hot_rows
):
    configure(skew.HOT_GROUP_ROWS_KEY, hot_rows)
    duplicates_df = readings(
        spark,
        [make_reading(None, usage) for usage in [0.0, -0.0, None, float("nan")] * 250],
    )
    assert values(
        count_duplicates(history.union(duplicates_df), ["meter_id"]).filter(
            "duplicates > 0"
        )
    ) == [(1, 1010, 997)]
    expected_partitions = max(40, spark.sparkContext.defaultParallelism)
    assert any(
        f", {expected_partitions})" in shuffle
        for shuffle in get_shuffle_partitionings(written["scratch"][-1])
    )
