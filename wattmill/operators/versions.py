"""Deduplicate redelivered readings and resolve corrections to the latest version.

Deduplication uses plain aggregations, so even heavily duplicated readings are combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmill.distributed.skew import join_lookup, transform_groups
from wattmill.operators.selection import filter_not_null, filter_timestamped

READING_KEY = ("meter_id", "reading_ts")
READING_VERSION = ("received_at", "reading_id")


def latest(
    rows: DataFrame, keys: Sequence[str], version: Sequence[str], *extra: Column
) -> DataFrame:
    """Return the full row with the highest ``version`` for each key, along with any ``extra`` aggregates."""
    value_cols = [column for column in rows.columns if column not in (*keys, *version)]
    latest_rows = rows.groupBy(*keys).agg(
        F.max(F.struct(*version, *value_cols)).alias("__row"), *extra
    )
    return latest_rows.select("*", "__row.*").drop("__row")


def deduplicate_by_id(readings: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``reading_id`` and the given columns, one row per ID. Assumes rows with the same ID are identical."""
    return readings.select("reading_id", *columns).distinct()


def get_current_usage(readings: DataFrame, *columns: str) -> DataFrame:
    """Return the latest version of each timestamped reading, dropping the reading if that version has null usage."""
    projected = filter_timestamped(readings).select(
        *READING_KEY, *READING_VERSION, "usage_kwh", *columns
    )
    return filter_not_null(latest(projected, READING_KEY, READING_VERSION), "usage_kwh")


def get_latest_versions(readings: DataFrame) -> DataFrame:
    """Return the latest row for each meter and timestamp, with counts of ``versions`` and ``deliveries``."""
    counts = F.count("*").alias("versions"), F.sum("__copies").alias("deliveries")

    def deduplicate(df: DataFrame) -> DataFrame:
        copy_counts = (
            filter_timestamped(df)
            .groupBy(*readings.columns)
            .agg(F.count("*").alias("__copies"))
        )
        return latest(copy_counts, READING_KEY, READING_VERSION, *counts)

    return transform_groups(readings, ["meter_id"], deduplicate).select(
        *readings.columns, "versions", "deliveries"
    )


def get_discarded_rows(readings: DataFrame, latest_readings: DataFrame) -> DataFrame:
    """Return the distinct rows dropped by ``get_latest_versions``, with a ``reason`` and the number of dropped ``copies``."""
    duplicated_keys = latest_readings.filter("deliveries > 1").select(
        *READING_KEY, F.col("reading_id").alias("__winner")
    )
    candidates = join_lookup(readings, duplicated_keys, READING_KEY).unionByName(
        readings.filter(F.isnull("reading_ts")), allowMissingColumns=True
    )
    is_latest = F.col("reading_id").eqNullSafe(F.col("__winner"))
    return (
        candidates.groupBy(*readings.columns, "__winner")
        .count()
        .select(
            *readings.columns,
            F.when(F.isnull("reading_ts"), "no_time")
            .when(is_latest, "redelivered")
            .otherwise("superseded")
            .alias("reason"),
            (F.col("count") - is_latest.cast("long")).alias("copies"),
        )
        .filter("copies > 0")
    )
