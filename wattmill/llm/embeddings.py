"""Group near-duplicate embeddings using Euclidean p-stable locality-sensitive hashing (LSH; Datar et al., 2004).

For unit vectors, cosine similarity ``c`` corresponds to distance ``sqrt(2 - 2c)``. Each hash table projects the vectors
onto several Gaussian directions and bins each projection; nearby vectors are likely to share all bins of some table.

Only the hash keys are shuffled at first. Vectors that share a key are then assigned to a *bucket* (the ``circle``
column), identified by the first vector with that key, so each is shuffled a few times rather than once per table.
Exact cosine similarities are computed for each pair of chunks in a bucket, and tasks emit only counts and spanning links.

By the triangle inequality, vectors within half the threshold angle of a *pivot* are all linked to each other. Links
within such a *core* are counted without pairwise comparison, so even a huge group of near-duplicates has linear cost.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmill.distributed.skew import join_lookup
from wattmill.llm.arrays import (
    enumerate_groups,
    flatten,
    make_list_array,
    mix64,
    run_offsets,
)
from wattmill.llm.blocks import (
    Columns,
    map_groups,
    settled,
    with_computed_columns,
    join_findings,
)
from wattmill.llm.census import (
    KEY_TOTAL_FIELDS,
    Fingerprints,
    map_duplicate_fingerprints,
    propagate_key_totals,
)
from wattmill.llm.components import connected_components
from wattmill.llm.tiles import assign_tiles
from wattmill.workspace import materialize

# A bin width of this multiple of the threshold distance minimizes the number of tables for a given selectivity.
_BUCKET_WIDTH = 6
_FALSE_CANDIDATES_PER_VECTOR = 4
_ROUNDING_TOLERANCE = 1e-9


def group_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    unrelated_cosine: float = 0.1,
    chunk_vectors: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Link and group rows, keyed by ``vec_id``, whose ``embedding`` cosine similarity is at least ``threshold``.

    Similarities are computed in double precision, and no pair below the threshold is linked. A pair exactly at the
    threshold is found with probability ``recall``, and closer pairs with higher probability. ``unrelated_cosine`` is
    the typical similarity of unrelated rows and affects only performance. Vectors that are null, empty or zero, or
    contain a null or non-finite value, are never linked; neither are vectors of different dimensions.

    Adds ``n_links`` (number of other vectors linked directly), ``component_id`` (the smallest ``vec_id`` in the
    connected component) and ``kept``, which is true only for that vector in each group.
    """
    if not (-1 <= unrelated_cosine < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "the threshold must lie above the unrelated cosine, and the recall between 0 and 1"
        )
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    valid_vectors = vectors.filter(
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    valid_vectors = valid_vectors.select(
        F.col("vec_id").cast("long").alias("doc_id"), "embedding"
    )
    linked = _link_similar_vectors(
        valid_vectors, threshold, recall, unrelated_cosine, chunk_vectors, seed
    )
    grouped = join_findings(
        vectors, linked.withColumnRenamed("doc_id", "vec_id"), "vec_id"
    )
    grouped = grouped.withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "component_id": F.coalesce("component_id", "vec_id"),
        }
    )
    return grouped.withColumn("kept", F.col("component_id").eqNullSafe(F.col("vec_id")))


@dataclass(frozen=True)
class LSHTables:
    """Hashes a vector to ``tables`` keys, each combining ``projections`` random projections binned by ``width``."""

    tables: int
    projections: int
    width: float
    seed: int

    @classmethod
    def sized_for(
        cls,
        n_vectors: int,
        threshold: float,
        recall: float,
        unrelated_cosine: float,
        seed: int,
    ) -> LSHTables:
        """Choose the fewest projections that keep false positives per vector low, and enough tables for ``recall``."""
        near_distance, far_distance = (
            math.sqrt(max(2 - 2 * cosine, 1e-12))
            for cosine in (threshold, unrelated_cosine)
        )
        width = _BUCKET_WIDTH * near_distance
        for n_projections in count(1):
            n_tables = math.ceil(
                math.log(1 - recall)
                / math.log1p(
                    -_collision_probability(width / near_distance) ** n_projections
                )
            )
            false_positives = (
                n_vectors
                * n_tables
                * _collision_probability(width / far_distance) ** n_projections
            )
            if false_positives <= max(_FALSE_CANDIDATES_PER_VECTOR, n_tables / 32):
                return cls(n_tables, n_projections, width, seed)

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return hash keys with one row per unit vector and one column per table."""
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        keys = np.empty((len(unit_vectors), self.tables), np.uint64)
        for table in range(self.tables):
            directions = rng.standard_normal((unit_vectors.shape[1], self.projections))
            bins = np.floor(
                unit_vectors @ directions / self.width + rng.random(self.projections)
            ).astype(np.int64)
            salts = rng.integers(2**63, size=self.projections + 1)
            keys[:, table] = mix64(bins @ salts[1:] + salts[0])
        return keys

    def mark(self, block: pa.RecordBatch) -> Fingerprints:
        keys = np.empty((len(block), self.tables), np.uint64)
        dims = flatten(block["embedding"])[1]
        for dim in np.unique(dims):
            keys[dims == dim] = self.keys(
                _to_unit_vectors(block["embedding"].filter(dims == dim))
            )
        doc_id = block["doc_id"].to_numpy().repeat(self.tables)
        return {
            "key": keys.ravel(),
            "doc_id": doc_id,
            "start": np.zeros(keys.size, np.int32),
        }


def _collision_probability(ratio: float) -> float:
    """Return the probability that one projection puts two vectors in the same bin, given the width/distance ``ratio``."""
    return math.erf(ratio / math.sqrt(2)) + math.sqrt(2 / math.pi) / ratio * math.expm1(
        -(ratio**2) / 2
    )


def _rescale_vectors(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors into a matrix, scaling each row by a power of two so squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = _rescale_vectors(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@settled
def _link_similar_vectors(
    usable: DataFrame,
    threshold: float,
    recall: float,
    unrelated_cosine: float,
    chunk_vectors: int,
    seed: int,
) -> DataFrame:
    usable = usable.withColumn(
        "digest", F.unhex(F.sha2(F.col("embedding").cast("string"), 256))
    )
    usable = materialize(usable.dropDuplicates(["doc_id"]))
    # Deduplicate identical vectors; the one with the smallest id represents all copies.
    dedup_aggs = F.min("doc_id").alias("doc_id"), F.first("embedding").alias(
        "embedding"
    )
    distinct_vectors = materialize(
        usable.groupBy("digest").agg(*dedup_aggs, F.count("*").alias("copies"))
    )
    n_vectors = distinct_vectors.count()
    tables = LSHTables.sized_for(n_vectors, threshold, recall, unrelated_cosine, seed)
    members = materialize(
        _with_representatives(
            distinct_vectors,
            _assign_buckets(distinct_vectors, n_vectors, tables),
            threshold,
        )
    )
    assignments = members.drop("digest").withColumnRenamed("core", "component")
    assignments = assignments.withColumn("size", F.lit(1)).withColumn(
        "circle", F.explode("circles")
    )
    tiles = assign_tiles(assignments, chunk_vectors).withColumn(
        "length", F.size("embedding")
    )
    schema = "doc_id bigint, parent bigint, n_links bigint"
    links = materialize(
        map_groups(
            tiles,
            ["circle", "tile", "length"],
            lambda tile: _compare_tile_vectors(tile, threshold),
            schema,
        )
    )

    components = connected_components(
        links.select("doc_id", "parent").union(members.select("doc_id", "core"))
    )
    core_sizes = members.groupBy("core").agg(F.sum("copies").alias("core_size"))
    results = (
        join_lookup(
            members.select("doc_id", "digest", "core"),
            core_sizes,
            ["core"],
            small=False,
        )
        .join(
            links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links")),
            "doc_id",
            "left",
        )
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select(
            "digest",
            (F.coalesce("n_links", F.lit(0)) + F.col("core_size") - 1).alias("n_links"),
            F.coalesce("component", "doc_id").alias("component_id"),
        )
    )
    linked = join_lookup(
        usable.select("doc_id", "digest"),
        results.filter("n_links > 0"),
        ["digest"],
        small=False,
    )
    return linked.drop("digest")


def _assign_buckets(
    distinct_vectors: DataFrame, n_vectors: int, tables: LSHTables
) -> DataFrame:
    """Return each colliding vector's buckets (``circles``) and the bucket where it shares the most keys (``pivot``)."""

    def collect_buckets(fingerprints: Fingerprints) -> Columns:
        fingerprints = propagate_key_totals(fingerprints)
        order = np.lexsort([fingerprints["first_doc"], fingerprints["doc_id"]])
        pair_offsets = run_offsets(
            fingerprints["doc_id"][order], fingerprints["first_doc"][order]
        )
        doc_id = fingerprints["doc_id"][order[pair_offsets[:-1]]]
        bucket = fingerprints["first_doc"][order[pair_offsets[:-1]]]
        bucket = bucket[np.lexsort([-np.diff(pair_offsets), doc_id])]
        offsets = run_offsets(doc_id)
        return {
            "doc_id": doc_id[offsets[:-1]],
            "pivot": bucket[offsets[:-1]],
            "circles": make_list_array(bucket, offsets),
        }

    weighted_vectors = distinct_vectors.select(
        "doc_id",
        "embedding",
        (8 * (F.size("embedding") + tables.tables)).alias("weight"),
    )
    fields = ["doc_id", *KEY_TOTAL_FIELDS]
    schema = "doc_id bigint, pivot bigint, circles array<bigint>"
    return materialize(
        map_duplicate_fingerprints(
            weighted_vectors,
            tables.mark,
            {},
            n_vectors * tables.tables,
            fields,
            collect_buckets,
            schema,
        )
    )


def _with_representatives(
    distinct_vectors: DataFrame, buckets: DataFrame, threshold: float
) -> DataFrame:
    """Add each vector's buckets (``circles``) and representative (``core``): its pivot if close enough, else itself."""
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE

    def check_pivot_similarity(block: pa.RecordBatch) -> Columns:
        is_close = np.zeros(len(block), bool)
        dims = flatten(block["own"])[1]
        for dim in np.unique(dims):
            vectors, pivots = (
                _to_unit_vectors(block[name].filter(dims == dim))
                for name in ("own", "pivots")
            )
            is_close[dims == dim] = (vectors * pivots).sum(axis=1) >= half_angle_cosine
        return {"is_close": is_close}

    pivots = distinct_vectors.selectExpr("doc_id AS pivot", "embedding AS pivots")
    members = distinct_vectors.join(
        join_lookup(buckets, pivots, ["pivot"], small=False), "doc_id", "left"
    )
    vector_columns = {
        "own": F.col("embedding"),
        "pivots": F.coalesce("pivots", "embedding"),
    }
    members = with_computed_columns(
        members,
        check_pivot_similarity,
        "is_close boolean",
        **vector_columns,
        weight=16 * F.size("embedding"),
    )
    representative = F.coalesce(F.when(F.col("is_close"), F.col("pivot")), "doc_id")
    return members.select(
        *distinct_vectors.columns, "circles", representative.alias("core")
    )


def _compare_tile_vectors(tile: pa.RecordBatch, threshold: float) -> Columns:
    """Return each linked vector's component root within the tile and its number of links to other cores."""
    tile = tile.sort_by("doc_id")
    matrix = _rescale_vectors(tile["embedding"])
    dot_products = matrix @ matrix.T
    adjacency = (
        dot_products
        / np.sqrt(np.outer(dot_products.diagonal(), dot_products.diagonal()))
        >= threshold
    )
    adjacency &= tile["partner"].to_numpy()[:, None] == tile["chunk"].to_numpy()
    adjacency &= tile["component"].to_numpy()[:, None] != tile["component"].to_numpy()
    linked_rows = np.flatnonzero(adjacency.any(axis=1))
    if not len(linked_rows):
        return dict.fromkeys(("doc_id", "parent", "n_links"), linked_rows)
    tile = tile.take(linked_rows)
    adjacency = adjacency[np.ix_(linked_rows, linked_rows)]

    root = np.arange(len(tile), dtype=np.int32)
    while (
        (min_root := np.where(adjacency, root, root[:, None]).min(axis=1)) != root
    ).any():
        root = min_root[min_root]

    # Count a pair that shares several buckets only in the one with the smallest id.
    buckets, counts = flatten(tile["circles"])
    member = enumerate_groups(counts)[0]
    buckets = buckets.to_numpy()
    for bucket in np.unique(buckets[buckets < tile["circle"][0].as_py()]):
        bucket_rows = member[buckets == bucket]
        adjacency[np.ix_(bucket_rows, bucket_rows)] = False
    n_links = adjacency @ tile["copies"].to_numpy()
    return {
        "doc_id": tile["doc_id"],
        "parent": tile["doc_id"].take(root),
        "n_links": n_links,
    }
