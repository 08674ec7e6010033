"""Estimate long-term power factor drift, an indicator of equipment wear."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmill.operators.selection import filter_not_null
from wattmill.operators.summaries import group_readings

# Pickle this module by value so the UDF runs on executors that do not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def estimate_power_factor_drift(readings: DataFrame, min_days: int = 7) -> DataFrame:
    """Estimate each meter's drift as the median pairwise slope of its daily mean power factors (Theil-Sen estimator).

    The UDF receives one value per calendar day for each meter, and pairs of days are never materialized as rows.
    """

    @F.pandas_udf("double")
    def estimate_drift(days: pd.Series, values: pd.Series) -> pd.Series:
        return pd.Series(
            [median_slope(x, y) for x, y in zip(days, values)], dtype="float64"
        )

    daily = group_readings(
        filter_not_null(readings, "lagging_current_power_factor"),
        ["meter_id", "reading_day"],
    ).agg(F.avg("lagging_current_power_factor").alias("value"))
    series = daily.groupBy("meter_id").agg(
        F.count("*").alias("days_with_factor"),
        F.min("reading_day").alias("first_day"),
        F.max("reading_day").alias("last_day"),
        F.sort_array(
            F.collect_list(F.struct(F.unix_date("reading_day").alias("day"), "value"))
        ).alias("points"),
    )
    eligible_series = series.where(F.col("days_with_factor") >= max(min_days, 2))
    return eligible_series.withColumn(
        "drift_per_day", estimate_drift("points.day", "points.value")
    ).drop("points")


def median_slope(x: np.ndarray, y: np.ndarray, at_once: int = 2**20) -> float:
    """Return the median pairwise slope for strictly increasing ``x``, holding about ``at_once`` slopes in memory."""
    num_pairs = len(x) * (len(x) - 1) // 2
    median_ranks = {(num_pairs - 1) // 2, num_pairs // 2}
    return sum(
        _quickselect_slopes(x, y, median_ranks, -np.inf, np.inf, num_pairs, at_once)
    ) / len(median_ranks)


def _quickselect_slopes(
    x: np.ndarray,
    y: np.ndarray,
    ranks: set[int],
    low: float,
    high: float,
    num_slopes: int,
    at_once: int,
) -> list[float]:
    """Quickselect ``ranks`` from the ``num_slopes`` slopes between ``low`` and ``high``, recomputing them on each pass."""
    if not ranks:
        return []
    iter_blocks = partial(_iter_slopes, x, y, low, high, at_once)
    lower_median = partial(np.quantile, q=0.5, method="lower")
    if num_slopes <= at_once:
        return list(np.sort(np.concatenate(list(iter_blocks())))[list(ranks)])
    pivot = lower_median([lower_median(block) for block in iter_blocks() if len(block)])
    num_lt, num_le = sum(
        np.array([(block < pivot).sum(), (block <= pivot).sum()])
        for block in iter_blocks()
    )
    left_ranks = {rank for rank in ranks if rank < num_lt}
    right_ranks = {rank - num_le for rank in ranks if rank >= num_le}
    return [
        *_quickselect_slopes(x, y, left_ranks, low, pivot, num_lt, at_once),
        *[pivot] * (len(ranks) - len(left_ranks) - len(right_ranks)),
        *_quickselect_slopes(
            x, y, right_ranks, pivot, high, num_slopes - num_le, at_once
        ),
    ]


def _iter_slopes(
    x: np.ndarray, y: np.ndarray, low: float, high: float, at_once: int
) -> Iterator[np.ndarray]:
    """Yield blocks of slopes from each point to all later points, keeping those strictly between ``low`` and ``high``."""
    points_per_block = max(at_once // len(x), 1)
    for start in range(0, len(x), points_per_block):
        dx, dy = (
            values[start:] - values[start : start + points_per_block, None]
            for values in (x, y)
        )
        is_later = dx > 0
        slopes = dy[is_later] / dx[is_later]
        yield slopes[(slopes > low) & (slopes < high)]
