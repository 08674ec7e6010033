"""Contract tests for all document operators: nulls, duplicates, long texts, passthrough columns and empty inputs."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import generate_text
from wattmill.llm.decontamination import flag_contaminated
from wattmill.llm.jaccard import group_near_duplicates
from wattmill.llm.likelihood import fit_masked_model, score_likelihood
from wattmill.llm.lines import remove_common_lines
from wattmill.llm.pieces import encode_pieces
from wattmill.llm.quality import fit_quality_model, score_quality
from wattmill.llm.queries import default_piece_model_path
from wattmill.llm.substrings import remove_repeated_passages
from wattmill.llm.suffixes import remove_repeated_bytes
from wattmill.workspace import materialize

REPEATED = generate_text(Random(1), 80)
ENDING = generate_text(Random(2), 80)
LONG_TEXT = f"{generate_text(Random(3), 500_000)}\n{ENDING}"
ROWS = [
    (1, None),
    (2, ""),
    *[(3, REPEATED)] * 9,
    (None, ENDING),
    (-(2**63), ENDING),
    (4, ENDING),
    (2**63 - 1, LONG_TEXT),
]
INTERNAL_COLUMN_NAMES = [
    "spare",
    "weight",
    "key",
    "start",
    "spans",
    "dropped",
    "__salt",
    "a.b",
]
RESULT_COLUMN_NAMES = [
    "N_TOKENS",
    "n_removed",
    "kept",
    "score",
    "item_ids",
    "kept_text",
]


def quality(docs):
    labels_df = docs.sparkSession.createDataFrame(
        [(1, 0), (2, 0), (3, 1), (4, 1)], "doc_id bigint, quality int"
    )
    return score_quality(docs, fit_quality_model(docs, labels_df, features=64))


def contamination(docs):
    return flag_contaminated(
        docs,
        docs.sparkSession.createDataFrame([(7, ENDING)], "item_id bigint, text string"),
    )


# Operator, output column, and expected values for the empty text, duplicate row, null-ID row and long text.
CASES = {
    "passages": (remove_repeated_passages, "n_removed", [0, 0, 0, 80]),
    "bytes": (remove_repeated_bytes, "n_removed", [0, 0, 0, len(ENDING.encode())]),
    "lines": (remove_common_lines, "n_dropped", [0, 0, 0, 1]),
    "jaccard": (group_near_duplicates, "component_id", [2, 3, None, 2**63 - 1]),
    "contamination": (contamination, "item_ids", [[], [], [], [7]]),
    "quality": (quality, "predicted", [0, 1, 1]),
    "likelihood": (
        lambda docs: score_likelihood(docs, fit_masked_model(docs)),
        "n_tokens",
        [0, 80, 80, 500_080],
    ),
    "pieces": (
        lambda docs: encode_pieces(docs, default_piece_model_path()),
        "lossless",
        [True] * 4,
    ),
}


@pytest.fixture(scope="module")
def odd_docs(spark):
    docs = spark.createDataFrame(ROWS, "doc_id bigint, text string")
    return materialize(
        docs.withColumns(
            {
                name: F.lit("mine")
                for name in INTERNAL_COLUMN_NAMES + RESULT_COLUMN_NAMES
            }
        )
    )


@pytest.mark.parametrize("name", CASES)
def test_edge_case_rows_return_expected_results(odd_docs, name):
    operator, output_col, expected = CASES[name]
    result_df = operator(odd_docs)
    rows = result_df.toArrow().to_pylist()
    approx_rows = [
        {
            key: pytest.approx(value) if isinstance(value, float) else value
            for key, value in row.items()
        }
        for row in rows
    ]
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(approx_rows) == len(ROWS) and all(
        row == rows_by_id[row["doc_id"]] for row in approx_rows
    )
    assert [rows_by_id[doc_id][output_col] for doc_id in (2, 3, None, 2**63 - 1)][
        : len(expected)
    ] == expected
    assert all(
        rows_by_id[1][column] == rows_by_id[2][column]
        for column in set(result_df.columns) - {"doc_id", "text", "component_id"}
    )
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    assert all(
        row[column] == "mine" for row in approx_rows for column in INTERNAL_COLUMN_NAMES
    )


@pytest.mark.parametrize("name", CASES)
def test_empty_input_returns_empty_result(odd_docs, name):
    operator, output_col, _ = CASES[name]
    assert operator(odd_docs.filter("doc_id = 99")).select(output_col).collect() == []


@pytest.mark.parametrize("name", CASES)
def test_handles_input_with_only_null_and_empty_text(odd_docs, name):
    operator, output_col, expected = CASES[name]
    assert (
        operator(odd_docs.filter("doc_id in (1, 2)"))
        .filter("doc_id = 2")
        .first()[output_col]
        == expected[0]
    )


@pytest.mark.parametrize("name", ["passages", "bytes", "lines", "jaccard"])
def test_preserves_rows_with_duplicate_id_and_different_text(spark, name):
    rows = [
        (1, REPEATED),
        (2, REPEATED),
        (3, f"{ENDING}\n{REPEATED}"),
        (3, "short"),
        (3, ENDING),
        (3, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id int, text string").coalesce(1)
    assert len(CASES[name][0](docs).collect()) == len(rows)
