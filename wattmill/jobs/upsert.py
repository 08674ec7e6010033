"""Upsert new, late and corrected feed records, keeping one current reading per meter and timestamp."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.distributed.skew import transform_groups, reduce_by_key_range
from wattmill.functions import clock
from wattmill.jobs.load import with_reading_day
from wattmill.operators.cleaning import clean_records, rejected_records
from wattmill.operators.selection import filter_timestamped
from wattmill.operators.versions import READING_KEY, latest
from wattmill.session import run_in_parallel
from wattmill.sources.revised import MergeOnReadTable
from wattmill.sources.stored import StoredTable
from wattmill.sources.tables import SOURCE_COLUMNS
from wattmill.workspace import discarding_scratch, materialize

_UPSERT_KEY = ("reading_day", *READING_KEY)


def quarantine_records(
    feed: DataFrame,
    quarantine: StoredTable,
    need_time: bool = False,
    strict: bool = False,
) -> StoredTable:
    """Merge the malformed records of ``feed`` into a table partitioned by ``arrival_month``, deduplicating by ID.

    With ``strict``, an unparseable timestamp fails the job and leaves the table unchanged.
    """
    return quarantine.merge(
        _get_quarantine_records(feed, need_time, strict),
        ["record_id"],
        _deduplicate_records,
    )


class CurrentReadings:
    """Manages the ``readings`` and ``quarantine`` tables under ``base_path``.

    Feed records take precedence over historical rows; ties are broken by latest arrival, then by highest ID.
    Each row stores these ordering fields, so merges are idempotent and order-independent. ``outcome`` is ``kept``
    if the meter and timestamp appear only in the history, ``inserted`` if only in the feed, and ``updated`` if in both.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.spark = spark
        self.readings = MergeOnReadTable(
            spark, f"{base_path}/readings", "reading_day", _resolve_versions
        )
        self.quarantine = MergeOnReadTable(
            spark, f"{base_path}/quarantine", "arrival_month", _deduplicate_records
        )

    @discarding_scratch()
    def start_from(self, history: DataFrame) -> None:
        """Overwrite the table with the latest version of each timestamped reading in ``history``."""
        versions = _versions(history, "reading_id", "received_at", "kept")
        self.readings.replace(_resolve_versions_by_day(versions), arranged=True)

    @discarding_scratch()
    def merge(self, feed: DataFrame) -> None:
        """Upsert a large batch of raw records, atomically rewriting only the affected day partitions."""
        changes = _versions(clean_records(feed), "record_id", "arrived_at", "inserted")
        run_in_parallel(
            self.spark,
            lambda: self.readings.merge(changes, READING_KEY, _resolve_versions_by_day),
            lambda: quarantine_records(feed, self.quarantine, need_time=True),
        )

    @discarding_scratch()
    def add(self, feed: DataFrame, batch_id: int) -> None:
        """Append a streaming micro-batch of raw records as new versions, without reading or rewriting stored rows."""
        changes = _versions(clean_records(feed), "record_id", "arrived_at", "inserted")
        run_in_parallel(
            self.spark,
            lambda: self.readings.append(
                _resolve_versions_by_day(materialize(changes)), batch_id, arranged=True
            ),
            lambda: self.quarantine.append(
                _get_quarantine_records(feed, need_time=True), batch_id
            ),
        )

    def summarize_days(
        self, meter_days: DataFrame, summarize: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``summarize`` to the current readings for ``meter_days``; see ``StoredTable.summarize_groups``."""

        def resolve_and_summarize(versions: DataFrame) -> DataFrame:
            return transform_groups(
                versions,
                meter_days.columns,
                lambda df: summarize(_resolve_versions(df)),
            )

        return self.readings.summarize_groups(meter_days, resolve_and_summarize)


def _get_quarantine_records(
    feed: DataFrame, need_time: bool, strict: bool = False
) -> DataFrame:
    month = clock.month_start(F.to_date("arrived_at"))
    return rejected_records(feed, need_time, strict).withColumn("arrival_month", month)


def _deduplicate_records(records: DataFrame) -> DataFrame:
    return records.dropDuplicates(["record_id"])


def _versions(
    df: DataFrame, id_column: str, arrival_column: str, outcome: str
) -> DataFrame:
    return with_reading_day(filter_timestamped(df)).select(
        "meter_id",
        "plant_id",
        *SOURCE_COLUMNS,
        F.col(id_column).alias("source_id"),
        F.col(arrival_column).alias("arrived_at"),
        F.lit(outcome).alias("outcome"),
        "reading_day",
    )


def _resolve_versions_by_day(versions: DataFrame) -> DataFrame:
    """Resolve versions in a single shuffle that also arranges the rows in the table's storage layout."""
    return reduce_by_key_range(versions, _UPSERT_KEY, _resolve_versions)


def _resolve_versions(versions: DataFrame) -> DataFrame:
    in_history = F.bool_or(F.col("outcome") != "inserted").alias("in_history")
    flagged_versions = versions.withColumn("from_feed", F.col("outcome") != "kept")
    latest_versions = latest(
        flagged_versions,
        _UPSERT_KEY,
        ["from_feed", "arrived_at", "source_id"],
        in_history,
    )
    outcome = (
        F.when(~F.col("from_feed"), "kept")
        .when(F.col("in_history"), "updated")
        .otherwise("inserted")
    )
    return latest_versions.withColumn("outcome", outcome).select(versions.columns)
