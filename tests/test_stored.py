from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.rows import values
from wattmill import workspace
from wattmill.session import run_in_parallel
from wattmill.sources.revised import KeyedTable
from wattmill.sources.stored import StoredTable

MONDAY = date(2018, 1, 1)
TUESDAY = date(2018, 1, 2)


@pytest.fixture
def days(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "day date, x int")


@pytest.fixture
def table(spark, tmp_path, days):
    return StoredTable(spark, f"{tmp_path}/table", "day").replace(
        days((MONDAY, 1), (TUESDAY, 2), (None, 3))
    )


def reopen_table(table):
    return StoredTable(table.spark, table.path)


def test_replace_overwrites_data_and_schema(table, days):
    table.replace(days((TUESDAY, 5)).selectExpr("day", "string(x) AS y"), loads=4)
    assert [row.asDict() for row in reopen_table(table).read().collect()] == [
        {"day": TUESDAY, "y": "5"}
    ]
    assert reopen_table(table).notes == {"loads": 4}


def test_retried_batch_overwrites_previous_attempt(table, days):
    table.append(days((MONDAY, 10)), batch=0).append(
        days((MONDAY, 11)), batch=1
    ).append(days((None, 12)), batch=1)
    assert values(table.read(), "x") == [1, 2, 3, 10, 12]
    assert values(table.read([MONDAY, None], before_batch=1), "x") == [1, 3, 10]


def test_small_batches_are_compacted(table, days):
    table.fold_batches = 3
    for batch_id in [0, 1, 2, 3, 3, 4]:
        table.append(days((MONDAY, 10 + batch_id)), batch_id)
    assert values(reopen_table(table).read([MONDAY]), "x") == [1, 10, 11, 12, 13, 14]
    assert len(table.read([MONDAY]).inputFiles()) == 4


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path):
    def make_df(*rows):
        values_sql = ", ".join(map(str, rows))
        return spark.sql(
            f"SELECT DATE '2018-01-01' AS day, * FROM VALUES {values_sql} AS given (meter_id, x)"
        )

    table = KeyedTable(spark, str(tmp_path), "day", ["meter_id"])
    table.versions.fold_batches = 2
    table.revise(make_df((1, 10), (2, 20), (3, 30)), 0)
    table.revise(make_df((3, 99)), 1)
    table.revise(make_df((1, 11)), 1, outdated=make_df((1, 0), (2, 0)))
    assert values(table.read(), "x") == [11, 30]
    table.revise(make_df((2, 22)), 2)
    assert (
        values(table.read(), "x") == values(table.versions.read(), "x") == [11, 22, 30]
    )
    assert values(
        table.read_groups(make_df((2, 0), (3, 0)).drop("x"), before_batch=2), "x"
    ) == [30]


def test_merge_rewrites_only_affected_partitions(table, days):
    unaffected_files = table.read([TUESDAY]).inputFiles()
    replaced_files = table.read([MONDAY, None]).inputFiles()
    table.merge(
        days((MONDAY, 1), (MONDAY, 7), (None, 8)),
        ["day", "x"],
        lambda df: df.distinct(),
    )
    assert values(table.read(), "x") == [1, 2, 3, 7, 8]
    assert table.read([TUESDAY]).inputFiles() == unaffected_files
    assert {f"file://{folder}" for folder in table.unused_folders()} == {
        file.rsplit("/", 1)[0] for file in replaced_files
    }


def test_replace_groups_deletes_groups_without_new_rows(table, days):
    table.replace_groups(days((MONDAY, 1), (None, 3)), days((MONDAY, 9)))
    assert values(table.read()) == [(MONDAY, 9), (TUESDAY, 2)]


def test_failed_merge_leaves_table_unchanged(table, days, stop_at):
    stop_at("table")
    with pytest.raises(RuntimeError, match="on purpose"):
        table.merge(days((MONDAY, 7)), ["day"], lambda df: df)
    assert values(reopen_table(table).read(), "x") == [1, 2, 3]


def test_conflicting_write_is_rejected(table, days):
    stale_writer = reopen_table(table)
    table.append(days((MONDAY, 4)), batch=1)
    with pytest.raises(FileExistsError):
        stale_writer.append(days((MONDAY, 5)), batch=2)


def test_append_rejects_schema_mismatch(table, days):
    with pytest.raises(ValueError, match="has the columns"):
        table.append(days().withColumnRenamed("x", "y"), batch=1)


def test_compaction_excludes_deleted_partitions(spark, table, days):
    table.replace_partitions(days(), [MONDAY])
    assert values(spark.read.parquet(table.compact()), "x") == [2, 3]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def test_materialize_writes_to_shared_folder(spark):
    (file,) = workspace.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert workspace.get_shared_folder(spark).removeprefix("file:") in file


def test_job_deletes_only_its_own_scratch_files(spark):
    def create_scratch_file():
        (file,) = workspace.materialize(spark.range(1, numPartitions=1)).inputFiles()
        return Path(file.removeprefix("file://"))

    existing_file = create_scratch_file()
    with workspace.discarding_scratch():
        job_files = [
            create_scratch_file(),
            *run_in_parallel(spark, create_scratch_file),
        ]
        assert all(file.exists() for file in job_files)
    assert existing_file.exists() and not any(file.exists() for file in job_files)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
