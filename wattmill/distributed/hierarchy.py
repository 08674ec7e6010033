"""Subtree sums over a parent-child hierarchy of any depth, with support for cycles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmill.distributed.skew import fits_broadcast, join_lookup
from wattmill.workspace import materialize


def compute_subtree_sums(nodes_df: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    """Return each ``node`` with its ``root`` and the sums of ``sum_cols`` over itself and its descendants.

    A node with a null or unknown ``parent`` is a root. Nodes in or leading into a cycle have a null
    ``root``. Each cycle node sums the whole cycle and everything leading into it, counting each node once.

    Uses pointer doubling: after k iterations a node points to its ancestor 2**k levels up and holds the
    sums of the nodes fewer than 2**k levels below it. The state keeps one row per node throughout,
    and a chain of a million nodes takes twenty iterations.
    """
    state_df = initial_df = materialize(_init_ancestor_pointers(nodes_df, sum_cols))
    can_broadcast = fits_broadcast(state_df)
    hops, prev_active_count = 1, None
    while active_count := state_df.filter(F.isnotnull("ancestor")).count():
        if active_count == prev_active_count and hops >= active_count:
            return _resolve_cycles(state_df, initial_df, sum_cols)
        state_df = materialize(_double_pointers(state_df, sum_cols, can_broadcast))
        hops, prev_active_count = hops * 2, active_count
    return state_df.select("node", F.col("furthest").alias("root"), *sum_cols)


def _init_ancestor_pointers(nodes_df: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    """Point each node's ``ancestor`` at its parent, or null if the parent is unknown.

    ``furthest`` and ``smallest`` track the last node and the minimum node ID visited before ``ancestor``.
    """
    parent_lookup_df = nodes_df.selectExpr("node AS parent", "node AS ancestor")
    return join_lookup(nodes_df, parent_lookup_df, ["parent"], "left").select(
        "node",
        "ancestor",
        F.col("node").alias("furthest"),
        F.col("node").alias("smallest"),
        *sum_cols,
    )


def _double_pointers(
    state_df: DataFrame, sum_cols: Sequence[str], can_broadcast: bool
) -> DataFrame:
    next_hop_df = state_df.select(
        F.col("node").alias("ancestor"),
        F.struct("ancestor", "furthest", "smallest").alias("onward"),
    )
    active_df = state_df.filter(F.isnotnull("ancestor"))
    advanced_df = join_lookup(
        active_df, next_hop_df, ["ancestor"], small=can_broadcast
    ).select(
        "node",
        "onward.ancestor",
        "onward.furthest",
        F.least("smallest", "onward.smallest").alias("smallest"),
        *sum_cols,
    )
    contributions_df = active_df.select(F.col("ancestor").alias("node"), *sum_cols)
    return (
        state_df.filter(F.isnull("ancestor"))
        .unionByName(advanced_df)
        .unionByName(contributions_df, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *[
                F.max(pointer).alias(pointer)
                for pointer in ("ancestor", "furthest", "smallest")
            ],
            *[F.sum(column).alias(column) for column in sum_cols],
        )
    )


def _resolve_cycles(
    state_df: DataFrame, initial_df: DataFrame, sum_cols: Sequence[str]
) -> DataFrame:
    """Replace the overcounted sums of cycle nodes with the total for their connected component.

    At this point every remaining ancestor is in a cycle and has traversed all of it, so ``smallest``
    identifies the cycle.
    """
    cycle_nodes_df = state_df.join(
        state_df.select(F.col("ancestor").alias("node")).distinct(), "node"
    ).select("node", F.col("smallest").alias("loop"))
    sum_exprs = [F.sum(column).alias(column) for column in sum_cols]
    contributions_df = initial_df.select("node", *sum_cols).join(
        state_df.select("node", "ancestor").dropna(), "node"
    )
    cycle_sums_df = materialize(
        contributions_df.groupBy(F.col("ancestor").alias("node"))
        .agg(*sum_exprs)
        .join(cycle_nodes_df, "node")
        .groupBy("loop")
        .agg(*[F.sum(column).alias(f"loop_{column}") for column in sum_cols])
    )
    return state_df.join(
        join_lookup(cycle_nodes_df, cycle_sums_df, ["loop"]), "node", "left"
    ).select(
        "node",
        F.when(F.isnull("ancestor"), F.col("furthest")).alias("root"),
        *[F.coalesce(f"loop_{column}", column).alias(column) for column in sum_cols],
    )
