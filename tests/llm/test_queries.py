"""Test the named corpus queries on the sample tables."""

from __future__ import annotations

from hashlib import sha256
from math import log
from pathlib import Path
from random import Random
from statistics import median

import duckdb
import pytest
from sentencepiece import SentencePieceProcessor

from tests.compare import assert_same_table
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df, collect_sorted, read_table_as_dict
from wattmill.llm import queries
from wattmill.llm.likelihood import fit_masked_model, score_likelihood


@pytest.mark.parametrize(
    "name",
    [
        "embedding_dedup",
        "jaccard_join",
        "url_verdicts",
        "substring_dedup",
        "line_dedup",
    ],
)
def test_query_matches_sql(spark, data_dir, name):
    with duckdb.connect() as connection:
        for table in queries.SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(queries.expected_sql(name)).to_arrow_table()
    assert_same_table(getattr(queries, name)(spark, data_dir).toArrow(), expected)


def test_suffix_array_dedup_matches_brute_force(spark, data_dir):
    small_dir = str(Path(data_dir).with_name("sf0.001"))
    texts = [
        text.encode()
        for _, text in sorted(
            read_table_as_dict(small_dir, "documents", "doc_id", "text").items()
        )
    ]
    expected = [
        sha256(bytes(deduped)).hexdigest()
        for deduped in brute_force.remove_repeated_windows(texts, 200, keep_first=False)
    ]
    assert [
        row.kept_sha256
        for row in collect_sorted(queries.suffix_array_dedup(spark, small_dir))
    ] == expected


def test_quality_is_predicted_for_held_out_documents(spark, data_dir):
    labels = read_table_as_dict(data_dir, "labels", "doc_id", "quality")
    rows = [
        row
        for row in queries.quality_scores(spark, data_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    assert (
        sum(row.predicted == labels[row.doc_id] for row in rows)
        >= 0.97 * len(rows)
        > 50
    )
    assert not {row.doc_id for row in rows} & {
        row.doc_id for row in queries.read_training_labels(spark, data_dir).collect()
    }


def test_low_quality_documents_are_perplexity_outliers(spark, data_dir):
    labels = read_table_as_dict(data_dir, "labels", "doc_id", "quality")
    loss = {
        row.doc_id: log(row.perplexity)
        for row in queries.likelihood_scores(spark, data_dir).collect()
    }
    median_loss = median(loss.values())
    bad_deviations, good_deviations = (
        [
            abs(loss[doc_id] - median_loss)
            for doc_id in labels
            if labels[doc_id] == label
        ]
        for label in (0, 1)
    )
    assert sum(
        good < bad for good in good_deviations for bad in bad_deviations
    ) > 0.8 * len(good_deviations) * len(bad_deviations)


def test_shuffling_words_lowers_held_out_likelihood(spark, data_dir):
    docs_df = queries.read_corpus_table(spark, data_dir, "documents")
    model = fit_masked_model(docs_df.filter(~queries.is_held_out()))
    texts = [
        row.text.split()
        for row in docs_df.filter(queries.is_held_out())
        .filter("n_chars > 3000")
        .collect()
    ]
    pairs = [
        " ".join(words)
        for text in texts
        for words in (text, Random(0).sample(text, len(text)))
    ]
    scores = [
        row.log_likelihood
        for row in collect_sorted(
            score_likelihood(make_documents_df(spark, pairs), model)
        )
    ]
    assert sum(
        original > shuffled for original, shuffled in zip(scores[::2], scores[1::2])
    ) > 0.8 * len(texts)


def test_decontamination_matches_exact_substring_search(spark, data_dir):
    texts = read_table_as_dict(data_dir, "documents", "doc_id", "text")
    items = read_table_as_dict(data_dir, "benchmark", "item_id", "text")
    expected = {
        doc_id: sorted(item_id for item_id, item in items.items() if item in text)
        for doc_id, text in texts.items()
    }
    assert {
        row.doc_id: row.item_ids
        for row in queries.decontamination(spark, data_dir).collect()
    } == expected
    assert any(expected.values())


def test_tokenization_is_lossless_and_matches_sentencepiece(spark, data_dir):
    texts = read_table_as_dict(data_dir, "documents", "doc_id", "text")
    reference = SentencePieceProcessor(model_file=queries.default_piece_model_path())
    rows = queries.sentencepiece_tokens(spark, data_dir).collect()
    assert len(rows) == len(texts)
    assert all(
        row.lossless and row.token_ids == reference.encode(texts[row.doc_id])
        for row in rows
    )
