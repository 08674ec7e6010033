"""Streaming ingestion jobs that clean raw input and store it as readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattmill.jobs.load import with_reading_day
from wattmill.jobs.upsert import CurrentReadings
from wattmill.operators import exports
from wattmill.sources import csv_files
from wattmill.sources.stored import StoredTable
from wattmill.sources.tables import SCHEMAS
from wattmill.streaming.job import StreamJob, create_file_stream_reader
from wattmill.workspace import materialize


def read_csv_export_stream(
    spark: SparkSession, folder: str, files_per_batch: int = 100_000
) -> DataFrame:
    """Stream the raw text of CSV files landing in ``folder``. A file is never split across batches."""
    return csv_files.scan_splits(
        create_file_stream_reader(spark, files_per_batch), folder
    )


class CsvExportIngestJob(StreamJob):
    """Appends the cleaned rows of each valid file from ``read_csv_export_stream`` and quarantines invalid files."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.readings = StoredTable(
            spark, f"{folder}/readings", "reading_day", salted=True
        )
        self.quarantine = StoredTable(spark, f"{folder}/quarantine")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_lines = materialize(
            exports.parse_lines(
                csv_files.read_split_lines(batch_df, self.files_of(batch_id))
            )
        )
        rejected_files = self.quarantine.append(
            exports.find_rejected_files(parsed_lines), batch_id
        ).read_batch(batch_id)
        self.readings.append(
            with_reading_day(exports.get_valid_readings(parsed_lines, rejected_files)),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return the stored readings, or an empty DataFrame if no file has been ingested yet."""
        if self.readings.exists:
            return self.readings.read()
        empty_df = csv_files.read_archive_lines(
            self.spark.createDataFrame([], SCHEMAS["csv_exports"])
        )
        return with_reading_day(exports.get_data_lines(exports.parse_lines(empty_df)))


class FeedUpsertJob(StreamJob):
    """Upserts each batch of raw feed records into the current readings without rewriting existing rows.

    An older record never supersedes a newer one.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.current = CurrentReadings(spark, folder)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.current.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.current.readings.current()
