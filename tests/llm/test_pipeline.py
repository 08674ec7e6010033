"""Test the corpus pipeline on a synthetic corpus that exercises every stage."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpora import apply_random_edits, generate_text
from wattmill.llm.queries import default_piece_model_path
from wattmill.workspace import materialize

RANDOM = Random(10)
FOOTER = generate_text(RANDOM, 60)
ORIGINAL = generate_text(RANDOM, 200)
ITEM = generate_text(RANDOM, 30)
CLEAN_DOCS = {
    doc_id: generate_text(RANDOM, RANDOM.randint(50, 250)) + "\n" * (doc_id % 2)
    for doc_id in range(40)
}
LOW_QUALITY_DOCS = {
    doc_id: generate_text(RANDOM, 100).upper().replace(" ", "!! ")
    for doc_id in range(40, 70)
} | {70: None, 71: "", 72: None}
INJECTED_DOCS = {
    **{doc_id: f"{generate_text(RANDOM, 100)}\n{FOOTER}" for doc_id in (100, 101, 103)},
    102: FOOTER,
    104: ORIGINAL,
    105: apply_random_edits(RANDOM, ORIGINAL, 1),
    106: f"{generate_text(RANDOM, 100)} {apply_random_edits(RANDOM, ITEM, 1)}",
}


def write_corpus(corpus_dir, texts: dict) -> str:
    ids = pa.array(texts, pa.int64())
    text_array = pa.array(texts.values(), pa.string())
    lengths = pa.array([len(text or "") for text in texts.values()], pa.int64())
    tables = {
        "documents": {
            "doc_id": ids,
            "text": text_array,
            "lang": pa.nulls(len(texts), pa.string()),
            "n_chars": lengths,
        },
        "labels": {
            "doc_id": [*CLEAN_DOCS, *LOW_QUALITY_DOCS],
            "quality": [1] * len(CLEAN_DOCS) + [0] * len(LOW_QUALITY_DOCS),
        },
        "benchmark": {"item_id": [1], "text": [ITEM]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_stage_transforms_documents_and_preserves_schema(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS)
    conflicting_columns = {
        name: F.lit("mine")
        for name in ("score", "kept", "kept_text", "contaminated", "doc", "a.b")
    }
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet").withColumns(
        conflicting_columns
    )
    docs_df, dropped_ids_by_stage = docs_df.union(docs_df.filter("doc_id = 1")), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == input_df.dtypes
        dropped_ids_by_stage.append(
            {
                row.doc_id
                for row in input_df.select("doc_id")
                .exceptAll(docs_df.select("doc_id"))
                .collect()
            }
        )
    assert dropped_ids_by_stage == [set(LOW_QUALITY_DOCS), {102}, {1, 105}, {106}]
    rows_by_id = {row.doc_id: row for row in docs_df.collect()}
    assert {doc_id: rows_by_id[doc_id].text for doc_id in CLEAN_DOCS} == CLEAN_DOCS
    assert [FOOTER in rows_by_id[doc_id].text for doc_id in (100, 101, 103)] == [
        False,
        False,
        True,
    ]
    assert all(
        row.n_chars == len(row.text) and row.score == "mine"
        for row in rows_by_id.values()
    )

    reference = SentencePieceProcessor(model_file=default_piece_model_path())
    token_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir).collect()
    assert {row.doc_id: reference.decode(row.token_ids) for row in token_rows} == {
        doc_id: row.text for doc_id, row in rows_by_id.items()
    }


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:]])
def test_later_stages_keep_null_and_empty_rows(spark, tmp_path, stage):
    rows = [(1, None, None), (2, "", 0), (None, "no id", 5)]
    docs_df = spark.createDataFrame(
        rows, "doc_id bigint, text string, n_chars bigint"
    ).coalesce(1)
    assert {
        row.doc_id
        for row in stage(spark, docs_df, write_corpus(tmp_path, {})).collect()
    } == {1, 2, None}


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path, {}))
    assert (result_df.columns, result_df.collect()) == (
        ["doc_id", "n_tokens", "token_ids", "lossless"],
        [],
    )
