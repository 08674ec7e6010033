"""Time series gaps, interval merging and range expansion, without sorting a whole series in one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattmill.config import MINUTES_PER_DAY
from wattmill.functions import clock
from wattmill.session import get_shuffle_partitions

_RANGE_CHUNK_SIZE = 4096


def build_bitmap(col_name: str) -> tuple[Column, Column]:
    """Return a grouping column ``base`` and an aggregate ``bits``, where bit i is set if ``base`` + i is present."""
    return F.expr(f"`{col_name}` & -64 AS base"), F.expr(
        f"bit_or(shiftleft(1L, int(`{col_name}` & 63))) AS bits"
    )


def compute_time_gaps(
    df: DataFrame, keys: Sequence[str], ts: str, interval_minutes: int
) -> DataFrame:
    """Return each ``gap`` between consecutive non-null timestamps per series, with ``occurrences`` not yet summed.

    A duplicate timestamp is a gap of zero. Timestamps with the same offset into their intervals are shuffled
    as one bitmap, so a regular series shuffles two or three rows per day. Irregular series are still exact.
    """
    base, bits = build_bitmap("number")
    interval_start = clock.minutes_interval(interval_minutes) * F.col("number")
    day = clock.count_whole_intervals("time", MINUTES_PER_DAY).alias("day")
    # Fix the partition count, or AQE would size partitions by the bitmaps rather than the exploded rows.
    times_df = (
        df.filter(F.isnotnull(ts))
        .select(*keys, clock.time_since_epoch(ts).alias("time"))
        .withColumn("number", clock.count_whole_intervals("time", interval_minutes))
        .groupBy(*keys, day, base, (F.col("time") - interval_start).alias("phase"))
        .agg(
            bits,
            F.count("*").alias("rows"),
            F.min("number").alias("first"),
            F.max("number").alias("last"),
        )
        .repartition(get_shuffle_partitions(df.sparkSession), *keys, "day")
        .withColumn("number", F.explode(F.sequence("first", "last")))
        .filter("getbit(bits, int(number - base)) = 1")
        .withColumn("time", interval_start + F.col("phase"))
        .withColumn("repeats", F.expr("if(number = first, rows - bit_count(bits), 0)"))
    )
    gaps_expr = "stack(2, next.time - this.time, 1L, this.time - this.time, this.repeats) AS (gap, occurrences)"
    pairs_df = with_successor(times_df, keys, "day", ["time", "repeats"])
    return pairs_df.selectExpr(*keys, gaps_expr).filter(
        "gap IS NOT NULL AND occurrences > 0"
    )


def with_successor(
    df: DataFrame, keys: Sequence[str], bucket_col: str, struct_cols: Sequence[str]
) -> DataFrame:
    """Pair each row of a series with the next one, as the structs ``this`` and ``next``.

    ``struct_cols`` lists the struct fields. The first is the sort key, which must be unique within a
    series, and ``bucket_col`` must be non-decreasing in it. Each bucket is sorted separately; only its
    first and last rows are used to link buckets. The last row of a series has a null ``next``.
    Input already partitioned by ``keys`` and ``bucket_col`` is not shuffled again.
    """
    order_col = struct_cols[0]
    window = Window.partitionBy(*keys, bucket_col).orderBy(order_col)
    within_bucket_df = df.select(
        *keys,
        F.struct(*struct_cols).alias("this"),
        F.lead(F.struct(*struct_cols)).over(window).alias("next"),
    )
    first, last = (
        F.struct(*[agg_func(name, order_col).alias(name) for name in struct_cols])
        for agg_func in (F.min_by, F.max_by)
    )
    cross_bucket_df = (
        df.groupBy(*keys, bucket_col)
        .agg(first.alias("first"), last.alias("this"))
        .select(
            *keys,
            "this",
            F.lead("first")
            .over(Window.partitionBy(*keys).orderBy(bucket_col))
            .alias("next"),
        )
    )
    return within_bucket_df.filter(F.isnotnull("next")).unionByName(cross_bucket_df)


def merge_intervals(
    intervals_df: DataFrame,
    keys: Sequence[str],
    max_gap: Column,
    aggregations: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge intervals from ``start_ts`` to ``end_ts`` that overlap or are at most ``max_gap`` apart.

    ``aggregations`` maps each additional column to an aggregate such as ``sum`` or ``max``. Intervals are
    merged within each day first, so the pass over a whole series only sees pre-merged intervals.
    """

    def merge_within(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy("start_ts", "end_ts")
        merge_cutoff = (
            F.max("end_ts").over(window.rowsBetween(Window.unboundedPreceding, -1))
            + max_gap
        )
        return (
            df.withColumn("__breaks", F.col("start_ts") > merge_cutoff)
            .withColumn("__chain", F.count_if("__breaks").over(window))
            .groupBy(*partition_cols, "__chain")
            .agg(*[agg_func(name).alias(name) for name, agg_func in agg_by_col.items()])
            .select(*keys, *agg_by_col)
        )

    agg_by_col = {"start_ts": F.min, "end_ts": F.max, **aggregations}
    return merge_within(
        merge_within(
            intervals_df.withColumn("__day", F.to_date("start_ts")), [*keys, "__day"]
        ),
        keys,
    )


def explode_range(
    df: DataFrame, first: Column, last: Column, output_col: str
) -> DataFrame:
    """Generate one row for each integer from ``first`` to ``last`` inclusive.

    Short ranges are exploded without a shuffle. Long ranges are split into chunks and repartitioned first.
    """
    chunk_start = F.col("__chunk")
    is_long = last - first >= _RANGE_CHUNK_SIZE
    chunks_df = df.filter(is_long).withColumn(
        "__chunk", F.explode(F.sequence(first, last, F.lit(_RANGE_CHUNK_SIZE)))
    )
    return (
        df.filter(~is_long)
        .withColumn("__chunk", first)
        .unionByName(chunks_df.repartition(get_shuffle_partitions(df.sparkSession)))
        .withColumn(
            output_col,
            F.explode(
                F.sequence(
                    chunk_start, F.least(chunk_start + (_RANGE_CHUNK_SIZE - 1), last)
                )
            ),
        )
        .drop("__chunk")
    )
