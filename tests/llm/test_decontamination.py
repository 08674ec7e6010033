"""Tests for benchmark contamination detection. All benchmark items and contaminated documents are synthetic."""

from __future__ import annotations

from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    collect_sorted,
    generate_text,
)
from wattmill.llm.cgk import find_best_match
from wattmill.llm.decontamination import (
    find_leaks,
    flag_contaminated,
    get_skipped_items,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=70),
    st.lists(st.integers(0, 4), max_size=90),
)
def test_edit_distance_matches_brute_force(pattern, text):
    edits, end = find_best_match(pattern, text)
    assert (
        edits
        == brute_force.min_substring_edit_distance(pattern, text)
        == brute_force.min_substring_edit_distance(pattern, text[:end])
    )


def test_finds_fuzzy_matches_with_exact_edit_distances(spark):
    rng = Random(6)
    items = [generate_text(rng, rng.randint(10, 60)) for _ in range(40)]
    # Apply the maximum allowed number of edits to each copy; every seventh copy gets more.
    injected_leaks = [
        (doc_id % 40, len(items[doc_id % 40].split()) // 5 + 4 * (doc_id % 7 == 0))
        for doc_id in range(400)
    ]
    texts = [
        f"{generate_text(rng, rng.randrange(20))} {apply_random_edits(rng, items[item_id], edits)}"
        for item_id, edits in injected_leaks
    ]
    distances = [
        brute_force.min_substring_edit_distance(items[item_id].split(), text.split())
        for (item_id, _), text in zip(injected_leaks, texts)
    ]
    expected = {
        (doc_id, item_id, edits)
        for doc_id, ((item_id, _), edits) in enumerate(zip(injected_leaks, distances))
        if edits <= len(items[item_id].split()) // 5
    }
    benchmark_df = spark.createDataFrame(list(enumerate(items)), BENCHMARK_SCHEMA)
    leaks_df = find_leaks(
        make_documents_df(spark, texts), benchmark_df, slice_bytes=3000
    )
    actual = set(map(tuple, leaks_df.select("doc_id", "item_id", "edits").collect()))
    assert actual <= expected
    assert len(actual) >= 0.98 * len(expected) > 300


def test_handles_case_punctuation_long_items_and_edge_cases(spark):
    rng = Random(7)
    item = generate_text(rng, 20)
    long_item = generate_text(rng, 500)
    null_id_item = generate_text(rng, 12)
    rows = [
        (1, item),
        (1, item),
        (2, item),
        (3, long_item),
        (None, null_id_item),
        (4, None),
        (5, ""),
        (6, "ba be"),
    ]
    texts = [
        item.upper().replace(" ", ",\n"),
        " ".join(long_item.split()[100:260]),
        f"ba be {null_id_item}",
        f"ba be {generate_text(rng, 300)}",
        " ".join(item.split()[:10]),
        " ".join(item.split()[10:]),
    ]
    benchmark_df = spark.createDataFrame(rows, BENCHMARK_SCHEMA)
    result = collect_sorted(
        flag_contaminated(make_documents_df(spark, texts), benchmark_df)
    )
    expected = [(True, [1, 2], 0), (True, [3], 0), (True, [], 0)] + [
        (False, [], None)
    ] * 3
    assert [
        (row.contaminated, row.item_ids, row.min_edits) for row in result
    ] == expected
    assert (
        flag_contaminated(make_documents_df(spark, texts), benchmark_df.limit(0))
        .filter("contaminated")
        .isEmpty()
    )


def test_handles_short_items_and_cjk_text(spark):
    items = [
        "Who repaired the northern furnace?",
        "Lichtbogenofenelektrode",
        "北方的电炉昨天夜里用了多少电？",
        "電気炉の温度",
        "yes",
        "?",
    ]
    texts = [
        "They asked: “who repaired the NORTHERN furnace”",
        "who repaired the southern furnace? yes",
        "eine Lichtbogenofenelektrode",
        "请问北方的电炉昨天夜里用了多少电呢",
        "请问北方的电炉，今天夜里用了多少电呢",
        "これは電気炉の温度です",
        "これは電気炉の速度です",
    ]
    benchmark_df = spark.createDataFrame(list(enumerate(items)), BENCHMARK_SCHEMA)
    with pytest.warns(UserWarning, match="too short to be sought: 2"):
        leaks_df = find_leaks(make_documents_df(spark, texts), benchmark_df)
    actual = sorted(map(tuple, leaks_df.select("doc_id", "item_id", "edits").collect()))
    assert actual == [(0, 0, 0), (2, 1, 0), (3, 2, 0), (4, 2, 1), (5, 3, 0)]
    assert sorted(row.item_id for row in get_skipped_items(benchmark_df).collect()) == [
        4,
        5,
    ]


def test_large_benchmark_finds_same_leaks_within_two_corpus_scans(spark):
    rng = Random(8)
    items = [
        *(generate_text(rng, 20) for _ in range(30)),
        generate_text(rng, 100),
        "Lichtbogenofenelektrode",
        "電気炉の温度",
    ]
    texts = [
        f"{generate_text(rng, 10)} {apply_random_edits(rng, item, len(item.split()) // 10)} {item[:9]}"
        for item in items
    ]
    rows = [*enumerate(texts), (0, texts[0]), (1, texts[2])]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(2)
    benchmark_df = spark.createDataFrame(
        [*enumerate(items), (None, items[3])], BENCHMARK_SCHEMA
    )
    actual = set(
        find_leaks(
            docs.mapInArrow(count_rows_read, docs.schema), benchmark_df, slice_bytes=500
        ).collect()
    )
    assert rows_read.value <= 2 * len(rows)
    assert actual == set(find_leaks(docs, benchmark_df).collect())
    expected = {(doc_id, doc_id) for doc_id in range(len(items))} | {(1, 2), (3, None)}
    assert {(row.doc_id, row.item_id) for row in actual} == expected
