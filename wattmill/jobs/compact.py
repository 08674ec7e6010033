"""Jobs that deduplicate readings to their latest version or rewrite them in timestamp order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.distributed.ordering import (
    with_running_sums,
    sort_with_balanced_partitions,
)
from wattmill.distributed.skew import join_lookup
from wattmill.operators.versions import get_discarded_rows, get_latest_versions
from wattmill.sources.stored import StoredTable
from wattmill.workspace import materialize


def compact_readings(
    readings_df: DataFrame, path: str
) -> tuple[StoredTable, StoredTable]:
    """Write the latest version of each reading to ``<path>/readings`` and all other rows to ``<path>/set_aside``."""
    spark = readings_df.sparkSession
    compacted = StoredTable(spark, f"{path}/readings").replace(
        get_latest_versions(readings_df)
    )
    return compacted, StoredTable(spark, f"{path}/set_aside").replace(
        get_discarded_rows(readings_df, compacted.read())
    )


def write_in_time_order(readings_df: DataFrame, path: str) -> None:
    """Write to a new directory, sorted by timestamp across the numbered part files, with null timestamps last."""
    sort_with_balanced_partitions(
        readings_df, [F.asc_nulls_last("reading_ts"), "reading_id"]
    ).write.parquet(path)


def read_with_row_index(spark: SparkSession, path: str) -> DataFrame:
    """Read a sorted directory and add a global 0-based ``row_index``. Only one count per file is shuffled."""
    stored_df = spark.read.parquet(path)
    df = stored_df.select(
        "*",
        F.col("_metadata.file_name").alias("__file"),
        F.col("_metadata.row_index").alias("__row"),
    )
    file_sort_keys = [
        F.regexp_extract("__file", r"^part-(\d+)-.*-c(\d+)\.", group).cast("int")
        for group in (1, 2)
    ]
    file_counts_df = with_running_sums(
        df.groupBy("__file").count(), [], file_sort_keys, ["count"]
    )
    offsets_df = materialize(
        file_counts_df.select(
            "__file", (F.col("running_count") - F.col("count")).alias("__start")
        )
    )
    row_index = (F.col("__start") + F.col("__row")).alias("row_index")
    return join_lookup(df, offsets_df, ["__file"]).select(row_index, *stored_df.columns)
