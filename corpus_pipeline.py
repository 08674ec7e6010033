"""Prepare training tokens from raw documents: filter, deduplicate, decontaminate and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` also contains the ``labels`` and ``benchmark`` tables.
Every stage except the last preserves its input columns. Null, empty and duplicate rows are handled as documented by
the ``wattmill.llm`` operators.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.llm.decontamination import flag_contaminated
from wattmill.llm.jaccard import group_near_duplicates
from wattmill.llm.lines import remove_common_lines
from wattmill.llm.pieces import encode_pieces
from wattmill.llm.quality import fit_quality_model, score_quality
from wattmill.llm.queries import (
    default_piece_model_path,
    read_corpus_table,
    read_training_labels,
)
from wattmill.workspace import materialize


def _pack_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, packing non-text columns into a ``doc`` struct so operators cannot overwrite them."""
    return docs.selectExpr("doc_id", "text", "struct(* EXCEPT (text)) AS doc")


def _unpack_documents(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Flatten the ``doc`` struct and restore the columns of ``docs`` in their original order."""
    flattened_df = packed_df.select("text", "doc.*")
    return flattened_df.select(
        ["`" + name.replace("`", "``") + "`" for name in docs.columns]
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and filter out documents predicted to be low quality."""
    model = fit_quality_model(docs, read_training_labels(spark, sf_dir))
    return _unpack_documents(
        score_quality(_pack_documents(docs), model).filter("predicted = 1"), docs
    )


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines found in three or more documents, keeping them in the last. Drop documents this leaves blank."""
    cleaned_df = remove_common_lines(_pack_documents(docs), keep="last")
    cleaned_df = cleaned_df.filter(
        (F.col("n_dropped") == 0) | F.col("kept_text").rlike(r"\S")
    )
    text_col = F.when(F.col("text").isNotNull(), F.col("kept_text"))
    return _unpack_documents(cleaned_df.withColumn("text", text_col), docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row for the first document of each near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    canonical_df = group_near_duplicates(
        _pack_documents(docs), shingle_words=5, threshold=0.8
    ).filter("kept")
    return _unpack_documents(canonical_df.dropDuplicates(["doc_id", "text"]), docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    flagged_df = flag_contaminated(
        _pack_documents(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _unpack_documents(flagged_df.filter("not contaminated"), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token IDs and whether they decode back to the original text."""
    return encode_pieces(docs, default_piece_model_path()).select(
        "doc_id", "n_tokens", "token_ids", "lossless"
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_common_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
