"""K-means clustering of daily load shapes, normalized by total usage."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmill.operators.selection import filter_timestamped
from wattmill.workspace import materialize

_HOURS = 24
# A fit has converged when an iteration reassigns at most this fraction of meter-days to another cluster.
_CONVERGENCE_TOLERANCE = 0.005

Center = list[float]


@dataclass(frozen=True)
class ShapeClusters:
    """Clustering result: each meter-day's ``cluster_id`` and ``distance`` to its center, plus the cluster means."""

    members: DataFrame
    centers: list[Center]

    def center_table(self) -> DataFrame:
        """Return the centers as a DataFrame of ``usage_share`` by ``cluster_id`` and ``hour``."""
        shapes = F.posexplode(_centers_literal(self.centers)).alias(
            "cluster_id", "shape"
        )
        clusters = self.members.sparkSession.range(1, numPartitions=1).select(shapes)
        return clusters.select(
            "cluster_id", F.posexplode("shape").alias("hour", "usage_share")
        )


def compute_daily_shapes(readings: DataFrame) -> DataFrame:
    """Return the 24 hourly means of each complete meter-day, normalized to sum to 1. Negative usage is ignored."""
    hourly = (
        filter_timestamped(readings)
        .filter("usage_kwh >= 0")
        .groupBy(
            "meter_id",
            F.to_date("reading_ts").alias("reading_day"),
            F.hour("reading_ts").alias("hour"),
        )
        .agg(F.avg("usage_kwh").alias("kwh"))
    )
    daily = hourly.groupBy("meter_id", "reading_day").agg(
        F.sort_array(F.collect_list(F.struct("hour", "kwh")))["kwh"].alias("hours"),
        F.sum("kwh").alias("total"),
    )
    shape = F.transform("hours", lambda kwh: kwh / F.col("total")).alias("shape")
    return daily.filter((F.size("hours") == _HOURS) & (F.col("total") > 0)).select(
        "meter_id", "reading_day", shape
    )


def cluster_shapes(
    shapes: DataFrame, n_clusters: int = 4, n_init: int = 5
) -> ShapeClusters:
    """Cluster shapes with k-means. No cluster is empty if there are at least ``n_clusters`` distinct shapes."""
    shapes = materialize(shapes)
    centers = _fit_best_centers(
        materialize(shapes.groupBy("shape").count()), n_clusters, n_init
    )
    assigned = shapes.withColumn("distances", _distances(centers)).withColumn(
        "cluster_id",
        (F.array_position("distances", F.array_min("distances")) - 1).cast("int"),
    )
    mean_shape = F.array(*[F.avg(F.get("shape", hour)) for hour in range(_HOURS)])
    for cluster_id, mean in assigned.groupBy("cluster_id").agg(mean_shape).collect():
        centers[cluster_id] = mean
    distance = _distance(F.get(_centers_literal(centers), "cluster_id")).alias(
        "distance"
    )
    return ShapeClusters(
        assigned.select("meter_id", "reading_day", "cluster_id", distance), centers
    )


def _fit_best_centers(
    shape_counts: DataFrame, n_clusters: int, n_init: int
) -> list[Center]:
    """Run ``n_init`` k-means fits on distinct shapes weighted by ``count`` and return the lowest-cost centers.

    All fits share each pass over the data. Centers are initialized from random shapes, because distance-based
    seeding would waste clusters on single days with a spike. An empty cluster is reseeded with the shape
    farthest from its nearest center.
    """
    centers = [row.shape for row in shape_counts.take(n_clusters + 1)]
    if len(centers) <= n_clusters:
        return centers
    seeds = [
        row.shape
        for row in shape_counts.orderBy(F.xxhash64("shape")).take(n_clusters * n_init)
    ]
    fit_centers = np.resize(seeds, (n_init, n_clusters, _HOURS))
    prev_centers = np.zeros_like(fit_centers)
    while True:
        sums, sizes, costs, reassigned = np.split(
            _run_lloyd_iteration(shape_counts, fit_centers, prev_centers),
            [_HOURS, -2, -1],
            axis=2,
        )
        prev_centers = fit_centers
        fit_centers = np.where(sizes > 0, sums / np.maximum(sizes, 1), fit_centers)
        if (reassigned.sum(axis=1) <= _CONVERGENCE_TOLERANCE * sizes.sum(axis=1)).all():
            break
    best_fit = costs.sum(axis=1).argmin()
    centers = fit_centers[best_fit][sizes[best_fit, :, 0] > 0].tolist()
    while len(centers) < n_clusters:
        centers.append(
            shape_counts.agg(
                F.max_by("shape", F.array_min(_distances(centers)))
            ).first()[0]
        )
    return centers


def _run_lloyd_iteration(
    shape_counts: DataFrame, fit_centers: np.ndarray, prev_centers: np.ndarray
) -> np.ndarray:
    """Run one Lloyd iteration for all fits in a single pass over the shapes.

    For each fit and cluster, return the sum of the member shapes, the member count, the sum of squared distances, and
    the number of members that were assigned to a different cluster under ``prev_centers``.
    """
    stats_shape = (*fit_centers.shape[:2], fit_centers.shape[2] + 3)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(stats_shape)
        for batch in batches:
            shapes, counts = (
                batch["shape"].flatten().to_numpy().reshape(len(batch), -1),
                batch["count"].to_numpy(),
            )
            for total, *center_sets in zip(totals, fit_centers, prev_centers):
                sq_dists, prev_sq_dists = (
                    ((shapes[:, None] - centers) ** 2).sum(axis=2)
                    for centers in center_sets
                )
                reassigned = sq_dists.argmin(axis=1) != prev_sq_dists.argmin(axis=1)
                weights = (
                    sq_dists.argmin(axis=1) == np.arange(len(total))[:, None]
                ) * counts
                total += weights @ np.column_stack(
                    [shapes, np.ones(len(batch)), sq_dists.min(axis=1), reassigned]
                )
        yield pa.record_batch(
            {"place": np.arange(totals.size), "total": totals.ravel()}
        )

    sums = (
        shape_counts.mapInArrow(aggregate_partition, "place long, total double")
        .groupBy("place")
        .sum("total")
        .collect()
    )
    return np.reshape([total for _, total in sorted(sums)], stats_shape)


def _centers_literal(centers: list[Center]) -> Column:
    return F.from_json(F.lit(json.dumps(centers)), "array<array<double>>")


def _distance(center: Column) -> Column:
    squared_diffs = F.zip_with("shape", center, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def _distances(centers: list[Center]) -> Column:
    return F.transform(_centers_literal(centers), _distance)
