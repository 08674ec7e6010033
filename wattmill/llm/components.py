"""Connected components using only DataFrame operations.

Large-star and small-star steps alternate until every component is a star around its smallest node (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014). Long chains converge in a logarithmic number of steps. To avoid
skew, high-degree nodes are only processed by aggregations or salted joins.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmill.distributed.skew import join_lookup
from wattmill.llm.blocks import settled
from wattmill.workspace import materialize


@settled
def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node reachable from it. Component roots are omitted.

    ``links`` has two columns of the same orderable type. Edge direction, duplicates, self-loops and nulls are ignored.
    """
    edges = materialize(_orient_edges(links.dropna()))
    steps = cycle([_large_star, _small_star])
    while not _is_star_forest(edges):
        lowest = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
        edges = materialize(_orient_edges(next(steps)(edges, lowest)))
    return edges.toDF("node", "component")


def _orient_edges(links: DataFrame) -> DataFrame:
    edges = links.select(
        F.greatest(*links.columns).alias("node"),
        F.least(*links.columns).alias("parent"),
    )
    return edges.filter(F.col("node") != F.col("parent")).distinct()


def _large_star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    joined = join_lookup(
        edges,
        lowest.withColumnRenamed("node", "parent"),
        ["parent"],
        "left",
        small=False,
    )
    return joined.select("node", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node and all of its parents to its smallest parent."""
    return (
        join_lookup(edges, lowest, ["node"], small=False)
        .select("parent", "lowest")
        .union(lowest)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select("node", F.lit(True).alias("is_child")).union(
        edges.select("parent", F.lit(False))
    )
    nodes = endpoints.groupBy("node").agg(
        F.bool_or("is_child").alias("is_child"), F.count("*").alias("edges")
    )
    return nodes.filter("is_child and edges > 1").isEmpty()
