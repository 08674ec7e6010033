"""Partition arbitrarily large candidate groups into tiles that each fit in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmill.distributed.skew import join_lookup


def random_chunk(n_chunks: Column, seed: Column | int = 0) -> Column:
    """Hash each member to one of its group's ``n_chunks`` chunks. Different seeds give independent assignments."""
    return F.pmod(F.xxhash64("doc_id", "circle", F.lit(seed)), n_chunks)


def assign_tiles(members: DataFrame, chunk_size: int) -> DataFrame:
    """Replicate the members of each candidate group (``circle``) so every cross-component pair shares a ``tile``.

    Members have a ``doc_id``, a ``size`` and a ``component``; pairs within a component need no comparison. A tile is
    a pair of chunks or a single chunk, and each row holds the member's own ``chunk`` and its ``partner`` chunk. If a
    group's largest component exceeds ``chunk_size``, it gets dedicated chunks that are never paired with each other,
    which keeps its cost linear.
    """
    component_sizes = members.groupBy("circle", "component").agg(
        F.sum("size").alias("size")
    )
    main_size = F.when(F.max("size") > chunk_size, F.max("size")).otherwise(0)
    chunk_counts = component_sizes.groupBy("circle").agg(
        F.when(
            main_size > 0, F.max_by("component", F.struct("size", "component"))
        ).alias("main"),
        F.ceil(main_size / chunk_size).alias("mains"),
        F.ceil((F.sum("size") - main_size) / chunk_size).alias("others"),
    )
    is_main = F.col("component") == F.col("main")
    n_main_chunks = F.col("mains")
    n_other_chunks = F.col("others")
    return (
        join_lookup(
            members, chunk_counts.filter(n_other_chunks > 0), ["circle"], small=False
        )
        .withColumn(
            "chunk",
            F.when(is_main, n_other_chunks + random_chunk(n_main_chunks)).otherwise(
                random_chunk(n_other_chunks)
            ),
        )
        .withColumn(
            "partner",
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(is_main, n_other_chunks).otherwise(
                        n_other_chunks + n_main_chunks
                    )
                    - 1,
                )
            ),
        )
        .select(
            *members.columns,
            "chunk",
            "partner",
            F.sort_array(F.array("chunk", "partner")).alias("tile"),
        )
    )
