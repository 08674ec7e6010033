"""Base class and shared helpers for streaming jobs, covering table and checkpoint locations and query startup."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from wattmill.distributed.skew import join_lookup
from wattmill.session import bulk_listing, small_splits
from wattmill.sources.folders import Folder
from wattmill.sources.stored import StoredTable, distinct_days
from wattmill.sources.tables import SCHEMAS
from wattmill.workspace import discarding_scratch


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a stream reader that accepts files of any age.

    By default, Spark skips files more than a week older than the newest file it has seen.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="3650000d"
    )


def read_parquet_stream(
    spark: SparkSession, folder: str, table_name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the Parquet files landing in ``folder`` using the declared schema of ``table_name``."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table_name])
        .parquet(folder)
    )


def read_existing_records(
    table: StoredTable, df: DataFrame, keys: Sequence[str], batch_id: int
) -> DataFrame:
    """Read the records from earlier batches that match ``df`` on ``keys``.

    Only the partitions present in ``df`` are scanned, and a small batch's keys are broadcast to avoid a shuffle.
    """
    existing = table.read(distinct_days(df, table.partition_by), before_batch=batch_id)
    return join_lookup(existing, df.select(*keys).distinct(), keys, "left_semi")


def append_new_readings(
    table: StoredTable, readings: DataFrame, batch_id: int
) -> DataFrame:
    """Append and return the distinct readings whose ``reading_id`` was not stored by an earlier batch."""
    new_readings = readings.distinct()
    if table.exists:
        new_readings = new_readings.join(
            read_existing_records(table, readings, ["reading_id"], batch_id),
            "reading_id",
            "left_anti",
        )
    return table.append(new_readings, batch_id).read_batch(batch_id)


class StreamJob(ABC):
    """A resumable streaming job that stores its tables and checkpoint together under ``folder``.

    On restart, Spark replays the unfinished batch with the same batch ID and rows. ``apply`` must
    therefore be idempotent, even if the previous attempt only partially completed.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``apply``."""
        (stream,) = streams
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    def files_of(self, batch_id: int) -> DataFrame:
        """Return the ``path`` of every file in a batch, including empty files. Assumes a single file source."""
        log_folder = f"{self.folder}/checkpoint/sources/0"
        log_file = (
            str(batch_id)
            if Folder(self.spark, log_folder).has(str(batch_id))
            else f"{batch_id}.compact"
        )
        entries = self.spark.read.schema("path string, batchId long").json(
            f"{log_folder}/{log_file}"
        )
        return entries.filter(F.col("batchId") == batch_id).select("path")

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``'1 minute'``), or ``availableNow`` by default."""
        writer = self.prepare(*streams).writeStream.outputMode(self.output_mode)
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        writer = writer.foreachBatch(discarding_scratch()(self.apply))
        # The query copies the session config at startup, so it keeps these settings after the block exits.
        with small_splits(self.spark):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all currently available input, then stop."""
        with bulk_listing(self.spark):
            self.start(*streams).awaitTermination()
