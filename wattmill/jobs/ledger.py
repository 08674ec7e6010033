"""Incremental, exactly-once ingestion of CSV exports, with a ledger that tracks each file's status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.distributed.skew import join_lookup
from wattmill.jobs.load import with_reading_day
from wattmill.operators import exports
from wattmill.session import run_in_parallel
from wattmill.sources import csv_files
from wattmill.sources.stored import StoredTable
from wattmill.workspace import discarding_scratch, materialize


class IncrementalLoader:
    """Appends new exports to the ``readings``, ``quarantine`` and ``ledger`` tables under ``base_path``.

    The ledger is written last. A run that fails before then is retried with the same run ID, and
    overwrites any rows written by the failed attempt.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.spark = spark
        self.readings = StoredTable(
            spark, f"{base_path}/readings", "reading_day", salted=True
        )
        self.quarantine = StoredTable(spark, f"{base_path}/quarantine")
        self.ledger = StoredTable(spark, f"{base_path}/ledger")

    @discarding_scratch()
    def run(self, source: str) -> int:
        """Process the files in ``source`` that are not yet in the ledger and return their count.

        Files delivered before the earliest pending file are never opened.
        """
        export_folder = csv_files.ExportFolder(self.spark, source)
        pending_df = export_folder.files()
        if self.ledger.exists:
            pending_df = pending_df.join(
                self.ledger.read().select("file_id"), "file_id", "left_anti"
            )
        pending_df = materialize(pending_df)
        file_count, min_delivered_at = pending_df.agg(
            F.count("*"), F.min("delivered_at").cast("string")
        ).first()
        if not file_count and self.ledger.exists:
            return 0

        is_recent = F.coalesce(
            F.col("delivered_at") >= F.lit(min_delivered_at).cast("timestamp_ntz"),
            F.lit(True),
        )
        lines_df = _filter_by_files(export_folder.lines(only=is_recent), pending_df)
        parsed_df, fingerprints_df = run_in_parallel(
            self.spark,
            lambda: materialize(exports.parse_lines(lines_df)),
            lambda: materialize(exports.fingerprint_files(lines_df)),
        )
        entries_df = materialize(
            self._entries(
                _with_content_key(pending_df.join(fingerprints_df, "file_id", "left")),
                parsed_df,
            )
        )
        readings_df = _filter_by_files(
            exports.get_data_lines(parsed_df), entries_df.filter("status = 'loaded'")
        )
        run_id = self.ledger.notes.get("runs", 0) + 1
        run_in_parallel(
            self.spark,
            lambda: self.readings.append(with_reading_day(readings_df), run_id),
            lambda: self.quarantine.append(
                exports.find_rejected_files(parsed_df), run_id
            ),
        )
        self.ledger.append(entries_df, run_id, runs=run_id)
        return file_count

    def _originals(self, files_df: DataFrame) -> DataFrame:
        """Return the original file for each duplicated ``content`` key: the one already loaded, else the earliest."""
        candidates_df = files_df.select(
            "content", "delivered_at", "file_id", F.lit(True).alias("is_new")
        )
        if self.ledger.exists:
            loaded_df = _with_content_key(
                self.ledger.read().filter("status = 'loaded'")
            )
            candidates_df = candidates_df.union(
                loaded_df.select("content", "delivered_at", "file_id", F.lit(False))
            )
        original_id = F.min_by(
            "file_id", F.struct("is_new", "delivered_at", "file_id")
        ).alias("original")
        return (
            candidates_df.groupBy("content")
            .agg(original_id, F.count("*").alias("copies"))
            .filter("copies > 1")
        )

    def _entries(self, files_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
        """Build the ledger entries for new files."""
        valid_files_df = (
            parsed_df.groupBy("file_id")
            .agg(
                F.count_if("is_data").alias("lines"),
                F.count("problem").alias("problems"),
            )
            .filter("problems = 0")
        )
        is_duplicate = F.col("original") != F.col("file_id")
        return (
            join_lookup(
                files_df, materialize(self._originals(files_df)), ["content"], "left"
            )
            .join(valid_files_df, "file_id", "left")
            .withColumn(
                "status",
                F.when(F.isnull("lines"), "rejected")
                .when(is_duplicate, "duplicate")
                .otherwise("loaded"),
            )
            .selectExpr(
                *csv_files.FILE_COLUMNS,
                "fingerprint",
                "status",
                "if(status = 'duplicate', original, NULL) AS duplicate_of",
                "if(status = 'loaded', lines, 0) AS rows_loaded",
            )
        )


def _filter_by_files(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    return join_lookup(lines_df, files_df.select("file_id"), ["file_id"], "left_semi")


def _with_content_key(files_df: DataFrame) -> DataFrame:
    """Add the deduplication key ``content``. Files with the same meter and text are duplicates regardless of name."""
    return files_df.withColumn("content", F.concat_ws(":", "meter_id", "fingerprint"))
