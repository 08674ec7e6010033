"""Check that writes are idempotent when every task fails once after processing its rows and is retried."""

from pyspark import TaskContext

from tests.compare import assert_same_rows
from tests.rows import values
from wattmill.jobs.load import overwrite_readings
from wattmill.sources import csv_files
from wattmill.sources.archive import restore_exports
from wattmill.sources.tables import read_readings, read_table


def inject_transient_failure(df):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_overwrite_readings_is_idempotent_on_retry(spark, awkward_dir, tmp_path):
    readings_df = read_readings(spark, awkward_dir)
    assert_same_rows(
        overwrite_readings(inject_transient_failure(readings_df), str(tmp_path))
        .read()
        .drop("reading_day"),
        readings_df,
    )


def test_restore_exports_is_idempotent_on_retry(spark, awkward_dir, tmp_path):
    exports_df = read_table(spark, awkward_dir, "csv_exports")
    restored_df = csv_files.ExportFolder(
        spark, restore_exports(inject_transient_failure(exports_df), str(tmp_path))
    ).files()
    assert values(restored_df.drop("file_name")) == values(
        exports_df.drop("file_name", "csv_text")
    )
