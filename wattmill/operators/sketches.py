"""Approximate aggregations using bounded-size sketches, for when exact results are too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmill.operators.summaries import group_readings
from wattmill.sources.tables import NUMBER_COLUMNS

_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# 2**14 HyperLogLog buckets: a standard error of 0.8 % in at most 16 KB.
_SKETCH_BITS = 14


def approx_quantiles(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str] = NUMBER_COLUMNS,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate the quartiles and 99th percentile of each column, each within ``rank_error`` of its true rank."""

    def summarize_column(column: str) -> Column:
        estimates = F.percentile_approx(
            column, list(_QUANTILES.values()), round(1 / rank_error)
        )
        return F.struct(
            F.lit(column).alias("column_name"),
            F.count(column).alias("value_count"),
            *[estimates[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )

    summaries = df.groupBy(*by).agg(
        F.array(*map(summarize_column, columns)).alias("summaries")
    )
    return summaries.select(*by, F.inline("summaries")).filter("value_count > 0")


def build_daily_sketches(readings: DataFrame) -> DataFrame:
    """Build row counts and mergeable HyperLogLog sketches of distinct meters and readings per plant and day."""
    return group_readings(readings, ["plant_id", "reading_day"]).agg(
        F.count("*").alias("readings"),
        F.hll_sketch_agg("meter_id", _SKETCH_BITS).alias("meter_sketch"),
        F.hll_sketch_agg(F.xxhash64("meter_id", "reading_ts"), _SKETCH_BITS).alias(
            "reading_sketch"
        ),
    )


def estimate_reporting_coverage(
    sketches: DataFrame, by: Sequence[Column | str]
) -> DataFrame:
    """Merge daily sketches to estimate distinct counts at a coarser grain, without rescanning the readings."""
    return sketches.groupBy(*by).agg(
        F.sum("readings").alias("readings"),
        F.hll_sketch_estimate(F.hll_union_agg("meter_sketch")).alias("approx_meters"),
        F.hll_sketch_estimate(F.hll_union_agg("reading_sketch")).alias(
            "approx_distinct_readings"
        ),
    )
