"""Test passage, byte-string and line deduplication against brute-force implementations."""

from __future__ import annotations

from os.path import commonprefix
from random import Random

import numpy as np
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
from tests.test_retries import inject_transient_failure
from wattmill.distributed.skew import BROADCAST_BYTES_KEY, HOT_GROUP_ROWS_KEY
from wattmill.llm.lines import remove_common_lines, find_candidate_duplicate_lines
from wattmill.llm.substrings import get_window_lengths, remove_repeated_passages
from wattmill.llm.suffixes import longest_previous_factors, remove_repeated_bytes


def make_repetitive_texts() -> list[str | None]:
    rng = Random(1)
    passage = generate_text(rng, 60)
    original = generate_text(rng, 300)
    return [
        *(
            generate_text(
                rng, rng.randrange(80), ["a", "é\t", "b\n"][: rng.randint(1, 3)]
            )
            for _ in range(20)
        ),
        *(
            f"{generate_text(rng, 30)} {passage[: rng.randrange(400)]} {generate_text(rng, 9)}"
            for _ in range(60)
        ),
        *(apply_random_edits(rng, original, n_edits) for n_edits in (3, 0, 0, 1, 12)),
        *(
            None,
            "",
            " \n",
            original.upper(),
            original.replace(" ", " \r\n"),
            "x" * 3000,
            "\0" * 250,
        ),
        generate_text(rng, 70) * 3,
    ]


@pytest.mark.parametrize("window, first_window", [(20, 5), (7, 1)])
def test_passage_dedup_keeps_first_occurrence(spark, many_slices, window, first_window):
    texts = make_repetitive_texts()
    words = [tuple(brute_force.split_words(text)) for text in texts]
    rows = collect_sorted(
        remove_repeated_passages(make_documents_df(spark, texts), window, first_window)
    )
    for row, original, expected in zip(
        rows,
        words,
        brute_force.remove_repeated_windows(words, window, keep_first=True),
        strict=True,
    ):
        assert brute_force.split_words(row.kept_text) == expected
        assert (row.n_words, row.n_removed) == (
            len(original),
            len(original) - len(expected),
        )
        assert row.n_removed or row.kept_text == (row.text or "")


def test_task_retries_do_not_change_results(spark):
    texts = make_repetitive_texts()
    expected = brute_force.remove_repeated_windows(
        [tuple(brute_force.split_words(text)) for text in texts], 8, keep_first=True
    )
    rows = collect_sorted(
        remove_repeated_passages(
            inject_transient_failure(make_documents_df(spark, texts)), window=8
        )
    )
    assert [brute_force.split_words(row.kept_text) for row in rows] == expected


def test_window_doubling_stops_when_no_candidates_remain(spark):
    texts = [generate_text(Random(seed), 50) for seed in range(5)]
    assert [
        row.kept_text
        for row in collect_sorted(
            remove_repeated_passages(make_documents_df(spark, texts))
        )
    ] == texts


def test_window_lengths_double_up_to_target():
    assert [get_window_lengths(window, 5) for window in (20, 50, 3)] == [
        [5, 10, 20],
        [7, 13, 25, 50],
        [3],
    ]


@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=60), st.integers(1, 8)
)
def test_longest_previous_factors_match_brute_force(symbols, depth):
    data = bytes(symbols + [7] * depth)
    lengths, source_offsets = longest_previous_factors(
        np.frombuffer(data, np.uint8), np.arange(len(symbols)), depth
    )
    for i, length in enumerate(lengths):
        assert length == max(
            (len(commonprefix([data[j:], data[i : i + depth]])) for j in range(i)),
            default=0,
        )
        assert not length or (
            source_offsets[i] < i
            and data[source_offsets[i] :].startswith(data[i : i + length])
        )


@pytest.mark.parametrize(
    "min_bytes, keep_first, bucket_bytes",
    [
        (200, False, 2**26),
        (200, True, 200 * 50),
        (23, False, 23 * 30),
        (3, True, 2**26),
    ],
)
def test_removes_repeated_bytes_regardless_of_bucket_size(
    spark, min_bytes, keep_first, bucket_bytes
):
    texts = make_repetitive_texts()
    encoded = [(text or "").encode() for text in texts]
    rows = collect_sorted(
        remove_repeated_bytes(
            make_documents_df(spark, texts), min_bytes, keep_first, bucket_bytes
        )
    )
    for row, original, expected in zip(
        rows,
        encoded,
        brute_force.remove_repeated_windows(encoded, min_bytes, keep_first),
        strict=True,
    ):
        assert (row.kept_bytes, row.n_bytes, row.n_removed) == (
            bytes(expected),
            len(original),
            len(original) - len(expected),
        )
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.removed_spans, row.removed_spans[1:])
        )


def make_texts_with_boilerplate() -> list[str | None]:
    rng = Random(2)
    line_pool = [generate_text(rng, rng.randint(3, 9)) for _ in range(150)] + [
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
    ] * 5
    formatters = [str, str.upper, " \t{}\r".format, "\xa0{}".format]
    lines = [
        [
            rng.choice(formatters)(line)
            for line in rng.choices(line_pool, k=rng.randrange(12))
        ]
        for _ in range(90)
    ]
    hot_line = "A line that every other document holds twice"
    return [
        None,
        "",
        "\n\n",
        *(
            "\n".join(doc_lines + [hot_line, hot_line] * (i % 2))
            for i, doc_lines in enumerate(lines)
        ),
    ]


@pytest.mark.parametrize(
    "keep, bits_per_line, broadcast_bytes", [("first", 16, 2**26), ("last", 0.5, 0)]
)
def test_line_dedup_keeps_common_lines_in_one_document(
    spark, configure, keep, bits_per_line, broadcast_bytes
):
    configure(BROADCAST_BYTES_KEY, broadcast_bytes)
    configure(HOT_GROUP_ROWS_KEY, 20)
    texts = make_texts_with_boilerplate()
    rows = collect_sorted(
        remove_common_lines(make_documents_df(spark, texts), 20, 3, keep, bits_per_line)
    )
    for row, expected in zip(
        rows,
        brute_force.kept_lines(texts, 20, 3, min if keep == "first" else max),
        strict=True,
    ):
        assert (row.kept_text, row.n_lines - row.n_dropped) == (
            "\n".join(expected),
            len(expected),
        )
        assert row.n_lines == (row.text or "").count("\n") + 1


def test_duplicate_line_candidates_have_low_false_positive_rate(spark):
    texts = [
        "\n".join(f"line {line} of document number {doc_id}" for line in range(100))
        for doc_id in range(100)
    ]
    assert (
        find_candidate_duplicate_lines(make_documents_df(spark, texts), 20, 16).count()
        < 200
    )
