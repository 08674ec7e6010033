"""Exact quantiles that, unlike ``percentile``, do not hold a group's values in memory.

Values are first aggregated into counts. A running count then gives each distinct value its range of
ranks within the sorted group, and a quantile is a regular aggregate over those ranges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmill.distributed.ordering import (
    with_running_sums,
    with_window_running_sums,
    with_adaptive_running_sums,
)
from wattmill.distributed.skew import fits_broadcast, join_lookup
from wattmill.workspace import materialize

# The sketch's relative rank error is at most 1 / accuracy; quantile bounds allow five times that on each side.
_SKETCH_ACCURACY = 1000
_QUANTILE_MARGIN = 5 / _SKETCH_ACCURACY


def placed_values(rows: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return each distinct non-null ``value`` per group with its ``count``, ``running_count`` and ``group_count``."""
    counts_df = (
        rows.filter(value.isNotNull()).groupBy(*keys, value.alias("value")).count()
    )
    return with_running_sums(counts_df, keys, ["value"], ["count"])


def placed_values_in_task(
    rows: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Rank values with a single shuffle. Use instead of ``placed_values`` when every group fits in one task."""
    values_df = rows.filter(value.isNotNull()).select(
        *keys, value.alias("value"), F.lit(1).alias("count")
    )
    return with_window_running_sums(values_df, keys, ["value"], ["count"])


def value_at_rank(rank: Column) -> Column:
    """Aggregate ``placed_values`` output to the value at the 1-based ``rank`` in ascending order."""
    return F.min(F.when(F.col("running_count") >= rank, F.col("value")))


def quantile(probability: float) -> Column:
    """Aggregate ``placed_values`` output to a quantile, interpolating linearly between the two nearest values."""
    rank = (F.col("group_count") - 1) * probability + 1
    lower = value_at_rank(F.floor(rank))
    upper = value_at_rank(F.ceil(rank))
    weight = F.max(rank - F.floor(rank))
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - weight) + upper * weight
    )


def compute_summary_stats(
    rows: DataFrame, keys: Sequence[str], value: Column, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the exact count, mean, sample standard deviation, min, max and named quantiles per group.

    The first pass computes the moments and uses a bounded-error sketch to find narrow bounds around each quantile.
    The second keeps distinct values only within those bounds and counts the rest in buckets. Nulls are ignored, but
    an all-null group still gets an output row.
    """
    values_df = rows.select(*keys, F.struct(*keys).alias("__key"), value.alias("value"))
    edge_probs = [
        min(max(q + sign * _QUANTILE_MARGIN, 0.0), 1.0)
        for q in sorted(quantiles.values())
        for sign in (-1, 1)
    ]
    # In a small group, the margin is too narrow to cover the values on both sides of a quantile's rank.
    approx_bounds = F.when(
        F.count("value") > _SKETCH_ACCURACY,
        F.percentile_approx("value", edge_probs, _SKETCH_ACCURACY),
    )
    moments_df = materialize(
        values_df.groupBy(*keys).agg(
            F.struct(*keys).alias("__key"),
            F.count("value").alias("value_count"),
            F.avg("value").alias("mean_value"),
            F.stddev_samp("value").alias("std_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            approx_bounds.otherwise(
                F.array(*[F.min("value"), F.max("value")] * len(quantiles))
            ).alias("edges"),
        )
    )
    bounds_df = moments_df.select(
        "__key", *[F.col("edges")[i].alias(f"edge_{i}") for i in range(len(edge_probs))]
    )
    # Round out-of-bounds values up to the next lower bound, or to infinity if there is none. Quantiles are unaffected.
    bucketed_values = [
        F.when(
            F.col("value") <= F.col(f"edge_{i + 1}"), F.greatest("value", f"edge_{i}")
        )
        for i in range(0, len(edge_probs), 2)
    ]
    can_broadcast = fits_broadcast(bounds_df.select("__key.*", *bounds_df.columns[1:]))
    counts_df = (
        join_lookup(
            values_df.filter(F.isnotnull("value")),
            bounds_df,
            ["__key"],
            small=can_broadcast,
        )
        .groupBy(
            "__key", F.coalesce(*bucketed_values, F.lit(float("inf"))).alias("value")
        )
        .count()
    )
    ranked_df = with_adaptive_running_sums(counts_df, ["__key"], ["value"], ["count"])
    quantiles_df = ranked_df.groupBy("__key").agg(
        *[quantile(q).alias(name) for name, q in quantiles.items()]
    )
    stats_df = moments_df.join(quantiles_df, "__key", "left")
    return stats_df.select(
        "__key.*",
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        *quantiles,
        "max_value",
    )
