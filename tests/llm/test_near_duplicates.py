"""Test the Jaccard similarity join, vector clustering and connected components against brute-force references."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    collect_sorted,
    generate_text,
)
from wattmill.distributed.skew import HOT_GROUP_ROWS_KEY
from wattmill.llm.components import connected_components
from wattmill.llm.embeddings import LSHTables, group_similar_vectors
from wattmill.llm.jaccard import group_near_duplicates, build_parity_sketches
from wattmill.llm.tiles import assign_tiles


def test_connected_components_handles_long_chains_and_hub_node(spark, configure):
    configure(HOT_GROUP_ROWS_KEY, 20)
    nodes = Random(0).sample(range(150), 150)
    edges = [
        (src, dst) for i, (src, dst) in enumerate(zip(nodes, nodes[1:100])) if i % 40
    ]
    edges += [(node, nodes[100]) for node in nodes[100:]] * 2 + [(None, 3), (4, None)]
    expected = brute_force.find_connected_components(
        150, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    actual = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).collect()
    assert sorted(actual) == [
        (node, label) for node, label in enumerate(expected) if label != node
    ]


def test_tiles_cover_cross_component_pairs_without_self_joining_large_component(spark):
    members_df = spark.range(5000).selectExpr(
        "id AS doc_id", "0 AS circle", "least(id, 30) AS component", "1 AS size"
    )
    tiles = [
        set(row[1])
        for row in assign_tiles(members_df, 20)
        .groupBy("tile")
        .agg({"doc_id": "collect_list"})
        .collect()
    ]
    assert max(map(len, tiles)) < 4 * 20 and sum(map(len, tiles)) < 4 * 5000
    assert all(
        len(set().union(*(tile for tile in tiles if doc_id in tile))) == 5000
        for doc_id in range(30)
    )


def make_texts_near_threshold() -> list[str | None]:
    rng = Random(3)
    texts = [
        None,
        "",
        " ",
        " ",
        "One",
        "oNE ",
        "one two",
        "É",
        "é",
        "a a a a a a a a",
        "a a a a a",
    ]
    for num_words in (4, 8, 9, 12, 21, 33, 60, 95, 140, 400):
        original = generate_text(rng, num_words)
        texts += [
            original,
            *(
                f"{original} {generate_text(rng, num_added)}"
                for num_added in {1, num_words // 6, num_words // 4}
            ),
        ]
    base_text, boilerplate, chained_text = (
        generate_text(rng, 100),
        generate_text(rng, 80),
        generate_text(rng, 150),
    )
    texts += [apply_random_edits(rng, base_text, rng.randrange(5)) for _ in range(70)]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(5, 40))}" for _ in range(40)
    ]
    texts += [
        chained_text := apply_random_edits(rng, chained_text, 2) for _ in range(15)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "words, threshold, chunk_bytes",
    [(4, "0.85", 2**20), (5, "0.8", 6000), (1, "0.5", 2**20)],
)
def test_jaccard_clusters_match_brute_force_across_chunk_sizes(
    spark, words, threshold, chunk_bytes
):
    texts = make_texts_near_threshold()
    rows = collect_sorted(
        group_near_duplicates(
            make_documents_df(spark, texts), words, float(threshold), chunk_bytes
        )
    )
    assert [
        (row.n_shingles, row.component_id) for row in rows
    ] == brute_force.find_jaccard_groups(texts, words, threshold)
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)


@pytest.mark.parametrize("chunk_bytes", [2**20, 12_000])
def test_counts_each_edge_once_across_chunk_sizes(spark, chunk_bytes):
    texts = make_texts_near_threshold()
    texts += texts[:40] * 2
    edge_cases_df = spark.createDataFrame(
        [(7, texts[7]), (None, texts[7])], "doc_id bigint, text string"
    ).coalesce(1)
    docs = (
        make_documents_df(spark, texts)
        .union(edge_cases_df)
        .selectExpr("*", "'mine' AS N_LINKS", "'mine' AS copies")
    )
    rows = group_near_duplicates(
        docs, chunk_bytes=chunk_bytes, count_links=True
    ).collect()
    neighbor_counts = brute_force.count_jaccard_neighbors(texts, 5, "0.8")
    groups = brute_force.find_jaccard_groups(texts, 5, "0.8")
    expected = [
        (doc_id, neighbor_counts[doc_id], groups[doc_id][1])
        for doc_id in [*range(len(texts)), 7]
    ] + [(None, 0, None)]
    assert Counter(
        (row.doc_id, row.n_links, row.component_id) for row in rows
    ) == Counter(expected)


def test_jaccard_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{prefix}{i}" for i in range(num_words))
        for prefix, num_words in zip("aabb", [20, 23, 19, 22])
    ]
    rows = collect_sorted(
        group_near_duplicates(make_documents_df(spark, texts), 4, 0.85)
    )
    assert [(row.n_shingles, row.component_id) for row in rows] == [
        (17, 0),
        (20, 0),
        (16, 2),
        (19, 3),
    ]


def test_sketch_distance_is_tight_lower_bound():
    shingles = np.random.default_rng(0).integers(2**64, size=1100, dtype=np.uint64)
    left, right = build_parity_sketches(
        np.concatenate([shingles[:1000], shingles[100:]]), np.array([1000, 1000])
    )
    assert 190 <= np.bitwise_count(left ^ right).sum() <= 200


def make_vectors_near_threshold() -> list[list[float]]:
    rng = np.random.default_rng(4)
    centroids = rng.normal(size=(30, 24))
    noise = rng.normal(size=(140, 24)) * rng.uniform(0, 0.35, (140, 1))
    vectors = centroids[[0] * 50 + list(range(30)) * 3] + noise
    return rng.permutation(
        np.vstack([vectors, vectors[[0] * 20 + [60, 61]], 3 * vectors[70:72]])
    ).tolist()


@pytest.mark.parametrize("chunk_vectors", [512, 9])
def test_vector_clusters_and_neighbor_counts_match_brute_force(spark, chunk_vectors):
    vectors = make_vectors_near_threshold()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors)), "vec_id bigint, embedding array<double>"
    )
    rows = collect_sorted(
        group_similar_vectors(vectors_df, chunk_vectors=chunk_vectors), "vec_id"
    )
    assert [row.n_links for row in rows] == list(adjacency.sum(axis=1) - 1)
    assert [row.component_id for row in rows] == brute_force.find_connected_components(
        len(vectors), lambda a, b: adjacency[a, b]
    )


def test_invalid_vectors_have_no_neighbors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    large_vector = [1e300, 1e300]
    small_vector = [1e-300, 1e-300]
    rows = [
        *enumerate([*invalid_vectors, [1.0, 1.0, 0.0], large_vector, small_vector]),
        (13, large_vector),
        (None, [1.0, 1.0]),
    ]
    vectors_df = spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>"
    ).selectExpr("*", "7 kept", "8 doc_id")
    result = (
        group_similar_vectors(vectors_df)
        .select("vec_id", "n_links", "component_id", "kept", "doc_id")
        .collect()
    )
    singletons = [(vec_id, 0, vec_id, True, 8) for vec_id in [None, *range(13)]]
    assert Counter(map(tuple, result)) == Counter(
        [*singletons, *[(13, 1, 13, True, 8)] * 2, (14, 1, 13, False, 8)]
    )
    assert group_similar_vectors(vectors_df.limit(0)).collect() == []


@pytest.mark.parametrize("table_size", [10**3, 10**7])
def test_lsh_tables_meet_target_recall_at_threshold(table_size):
    planes = np.linalg.qr(np.random.default_rng(5).normal(size=(2000, 64, 2)))[0]
    tables = LSHTables.sized_for(table_size, 0.95, 0.99, 0.1, seed=0)
    query_keys, similar_keys, orthogonal_keys = (
        tables.keys(planes @ [cosine, np.sqrt(1 - cosine**2)])
        for cosine in (1, 0.95, 0)
    )
    assert (query_keys == similar_keys).any(axis=1).mean() > 0.98
    assert (query_keys == orthogonal_keys).any(axis=1).mean() < 0.01
