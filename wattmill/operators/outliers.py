"""Detect usage outliers and compute per-meter baselines that exclude extreme readings.

Each statistic has two equivalent implementations: a fast one for groups that fit in a single task,
and a distributed multi-pass one for larger groups.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattmill.distributed import quantiles
from wattmill.distributed.skew import fits_broadcast, join_lookup, transform_groups
from wattmill.functions import clock
from wattmill.functions.numbers import TOLERANCE
from wattmill.operators.selection import filter_not_null
from wattmill.session import small_splits
from wattmill.workspace import materialize

_PEER_GROUP_KEY = ["meter_id", "hour", "weekend"]
_LOAD_GROUP_KEY = ["meter_id", "load_type"]
_BASELINE_SCHEMA = (
    "kept bigint, discarded bigint, baseline_kwh double, min_kwh double, max_kwh double"
)


def usage_outliers(
    readings: DataFrame, mad_threshold: float = 6.0, min_peers: int = 12
) -> DataFrame:
    """Return readings more than ``mad_threshold`` median absolute deviations (MAD) from their peer group's median.

    Peer groups are defined by meter, hour of day, and weekday versus weekend.
    """
    valid = filter_not_null(readings, "reading_ts", "usage_kwh").select(
        "reading_id", "meter_id", "reading_ts", "usage_kwh"
    )
    values = valid.withColumns(
        {"hour": F.hour("reading_ts"), "weekend": clock.is_weekend("reading_ts")}
    )
    with_peer_stats = transform_groups(
        values, _PEER_GROUP_KEY, _compute_mad_in_task, _compute_mad_distributed
    )
    abs_deviation = F.abs(F.col("usage_kwh") - F.col("median_kwh"))
    return with_peer_stats.where(
        (F.col("peers") >= min_peers)
        & (F.col("spread_kwh") > TOLERANCE)
        & (abs_deviation > F.col("spread_kwh") * mad_threshold + TOLERANCE)
    ).select(*valid.columns, "median_kwh", "spread_kwh")


def _compute_mad_in_task(values: DataFrame) -> DataFrame:
    peer_window = Window.partitionBy(*_PEER_GROUP_KEY)
    return (
        values.distinct()
        .withColumns(
            {
                "peers": F.count("*").over(peer_window),
                "median_kwh": F.median("usage_kwh").over(peer_window),
            }
        )
        .withColumn(
            "spread_kwh",
            F.median(F.abs(F.col("usage_kwh") - F.col("median_kwh"))).over(peer_window),
        )
    )


def _compute_mad_distributed(values: DataFrame) -> DataFrame:
    values = materialize(values.distinct())
    medians = quantiles.placed_values(
        values, _PEER_GROUP_KEY, F.col("usage_kwh")
    ).groupBy(*_PEER_GROUP_KEY)
    medians = materialize(
        medians.agg(
            F.sum("count").alias("peers"), quantiles.quantile(0.5).alias("median_kwh")
        )
    )
    with_medians = join_lookup(values, medians, _PEER_GROUP_KEY)
    abs_deviations = quantiles.placed_values(
        with_medians, _PEER_GROUP_KEY, F.abs(F.col("usage_kwh") - F.col("median_kwh"))
    )
    mad_by_group = materialize(
        abs_deviations.groupBy(*_PEER_GROUP_KEY).agg(
            quantiles.quantile(0.5).alias("spread_kwh")
        )
    )
    return join_lookup(with_medians, mad_by_group, _PEER_GROUP_KEY)


def clipped_baseline(readings: DataFrame, sigma_threshold: float = 3.0) -> DataFrame:
    """Compute mean usage per meter and load type after sigma clipping at ``sigma_threshold`` until convergence."""
    if sigma_threshold < 1:
        raise ValueError("fewer than one deviation could discard a whole group")
    baselines = transform_groups(
        filter_not_null(readings, "usage_kwh", "load_type").select(
            "reading_id", *_LOAD_GROUP_KEY, "usage_kwh"
        ),
        _LOAD_GROUP_KEY,
        lambda values: _sigma_clip_in_task(values.distinct(), sigma_threshold),
        lambda values: _sigma_clip_distributed(
            values.distinct().drop("reading_id"), sigma_threshold
        ),
    )
    # Use small splits because a shuffle into many partitions sorts each input split in memory.
    with small_splits(readings.sparkSession):
        return materialize(baselines)


def _sigma_clip_in_task(values: DataFrame, sigma_threshold: float) -> DataFrame:
    def sigma_clip(group: np.ndarray) -> tuple:
        inliers = group
        while len(inliers) > 1:
            is_inlier = (
                np.abs(inliers - inliers.mean())
                <= sigma_threshold * inliers.std(ddof=1) + TOLERANCE
            )
            if is_inlier.all():
                break
            inliers = inliers[is_inlier]
        return (
            len(inliers),
            len(group) - len(inliers),
            inliers.mean(),
            inliers.min(),
            inliers.max(),
        )

    @F.pandas_udf(_BASELINE_SCHEMA)
    def compute_baselines(groups: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([sigma_clip(group) for group in groups], columns=range(5))

    groups = values.groupBy(*_LOAD_GROUP_KEY).agg(
        F.collect_list("usage_kwh").alias("values")
    )
    return groups.withColumn("baseline", compute_baselines("values")).select(
        *_LOAD_GROUP_KEY, "baseline.*"
    )


def _sigma_clip_distributed(values: DataFrame, sigma_threshold: float) -> DataFrame:
    """Sigma-clip by narrowing each group's bounds on every pass, as its inliers always form a contiguous range."""
    values = materialize(values)
    usage = F.col("usage_kwh")
    mean = F.col("baseline_kwh")
    aggregates = [
        F.count("*").alias("kept"),
        F.avg(usage).alias("baseline_kwh"),
        F.min(usage).alias("min_kwh"),
        F.max(usage).alias("max_kwh"),
        (
            F.coalesce(F.stddev_samp(usage), F.lit(0.0)) * sigma_threshold + TOLERANCE
        ).alias("reach"),
    ]
    has_outliers = F.greatest(F.col("max_kwh") - mean, mean - F.col("min_kwh")) > F.col(
        "reach"
    )
    is_inlier = usage.between(F.col("min_kwh"), F.col("max_kwh")) & (
        F.abs(usage - mean) <= F.col("reach")
    )

    group_stats = materialize(
        values.groupBy(*_LOAD_GROUP_KEY).agg(F.count("*").alias("values"), *aggregates)
    )
    can_broadcast = fits_broadcast(group_stats)
    while not group_stats.where(has_outliers).isEmpty():
        inliers = join_lookup(
            values,
            group_stats.where(has_outliers),
            _LOAD_GROUP_KEY,
            small=can_broadcast,
        ).where(is_inlier)
        updated_stats = inliers.groupBy(*_LOAD_GROUP_KEY, "values").agg(*aggregates)
        group_stats = materialize(
            group_stats.where(~has_outliers).unionByName(updated_stats)
        )
    discarded_count = (F.col("values") - F.col("kept")).alias("discarded")
    return group_stats.select(
        *_LOAD_GROUP_KEY, "kept", discarded_count, "baseline_kwh", "min_kwh", "max_kwh"
    )
