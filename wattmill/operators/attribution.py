"""Attribute energy consumption to each plant's meters and to cost centers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmill.distributed.hierarchy import compute_subtree_sums
from wattmill.distributed.ordering import with_running_sums
from wattmill.functions.numbers import rounded_sort_key
from wattmill.operators.summaries import summarize


def rank_consumers(readings: DataFrame) -> DataFrame:
    """Rank each plant's meters with positive usage, highest first, with individual and cumulative shares."""
    rounded_kwh = rounded_sort_key(F.col("total_kwh"))
    totals = (
        summarize(readings, ["total_kwh"], ["plant_id", "meter_id"])
        .filter(rounded_kwh > 0)
        .withColumn("meters", F.lit(1))
    )
    return with_running_sums(
        totals, ["plant_id"], [rounded_kwh.desc(), "meter_id"], ["meters", "total_kwh"]
    ).select(
        "plant_id",
        "meter_id",
        "total_kwh",
        F.col("running_meters").cast("int").alias("consumer_rank"),
        (F.col("total_kwh") / F.col("group_total_kwh")).alias("usage_share"),
        (F.col("running_total_kwh") / F.col("group_total_kwh")).alias(
            "cumulative_share"
        ),
    )


def roll_up_cost_centers(
    readings: DataFrame, meters: DataFrame, centers: DataFrame
) -> DataFrame:
    """Return each cost center's root and its subtree totals (itself included) of centers, meters, energy and CO2."""
    center_totals = (
        meters.select("meter_id", "center_id")
        .join(
            summarize(readings, ["total_kwh", "co2_tonnes"], ["meter_id"]),
            "meter_id",
            "left",
        )
        .groupBy("center_id")
        .agg(
            F.count("*").alias("covered_meters"),
            F.sum("total_kwh").alias("total_kwh"),
            F.sum("co2_tonnes").alias("co2_tonnes"),
        )
    )
    measure_cols = ["covered_centers", "covered_meters", "total_kwh", "co2_tonnes"]
    nodes = (
        centers.join(center_totals, "center_id", "left")
        .withColumn("covered_centers", F.lit(1).cast("long"))
        .fillna(0, measure_cols)
        .withColumnsRenamed({"center_id": "node", "parent_center_id": "parent"})
    )
    return compute_subtree_sums(nodes, measure_cols).withColumnsRenamed(
        {"node": "center_id", "root": "root_center_id"}
    )
