"""Named corpus queries. Each takes ``(spark, data_dir)`` and applies one operator to a full table.

Where a query can be expressed in SQL, ``sql/<query>.sql`` provides an independent DuckDB reference implementation.
"""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.llm.decontamination import flag_contaminated
from wattmill.llm.embeddings import group_similar_vectors
from wattmill.llm.jaccard import group_near_duplicates
from wattmill.llm.likelihood import fit_masked_model, score_likelihood
from wattmill.llm.lines import remove_common_lines
from wattmill.llm.pieces import encode_pieces
from wattmill.llm.quality import fit_quality_model, score_quality
from wattmill.llm.substrings import remove_repeated_passages
from wattmill.llm.suffixes import remove_repeated_bytes
from wattmill.llm.urls import classify_urls, build_url_rules

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}

ALLOWED_URLS = ("com/", "www.example.com/en/")
BLOCKED_URLS = ("example.com/en/", "net/es/", "net/fr/")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which is expected to have at least the columns in ``SCHEMAS``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out to evaluate the quality model."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def default_piece_model_path() -> str:
    """Return the path of the SentencePiece model under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "set TOKENIZER_DIR to the folder of the tokenizer, or pass the model's path"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def expected_sql(query: str) -> str:
    """Load the DuckDB reference SQL for a query in this module."""
    return (resources.files(__package__) / "sql" / f"{query}.sql").read_text("utf-8")


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings connected by cosine similarity >= 0.95 and keep the first in each cluster."""
    grouped = group_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.95
    )
    return grouped.select("vec_id", "n_links", "component_id", "kept")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by Jaccard similarity >= 0.85 over four-word shingles."""
    grouped = group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked word model on the corpus and compute each document's pseudo-likelihood."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_likelihood(docs, fit_masked_model(docs)).select(
        "doc_id", "n_tokens", "log_likelihood", "perplexity"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality from three quarters of the labels, score every document, and accept those from 0.7 on."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_quality(
        docs,
        fit_quality_model(docs, read_training_labels(spark, data_dir)),
        threshold=0.7,
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item with up to 20% of its words edited."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark).select(
        "doc_id", "contaminated", "item_ids", "min_edits"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest rule matching its URL, falling back to its aliases."""
    classified = classify_urls(
        read_corpus_table(spark, data_dir, "pages"),
        build_url_rules(spark, ALLOWED_URLS, BLOCKED_URLS),
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "blocked_by")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all but the first occurrence of every 20-word sequence and hash each document's remaining words."""
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window=20
    )
    single_spaced = F.trim(F.regexp_replace("kept_text", r"\s{2,}|[\x09-\x0D]", " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(single_spaced, 256).alias("kept_sha256"),
    )


def sentencepiece_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids and decode them to check that the text round-trips."""
    encoded = encode_pieces(
        read_corpus_table(spark, data_dir, "documents"),
        model_path or default_piece_model_path(),
    )
    return encoded.select("doc_id", "n_tokens", "token_ids", "lossless")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines of 20+ characters shared by 3+ documents, keeping each only in the last document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    cleaned = remove_common_lines(docs, min_chars=20, min_docs=3, keep="last")
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of every repeated 200-byte substring and hash each document's remaining bytes."""
    cleaned = remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=200, keep_first=False
    )
    n_spans = F.size("removed_spans").cast("long").alias("n_spans")
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


QUERIES = (
    embedding_dedup,
    jaccard_join,
    likelihood_scores,
    quality_scores,
    decontamination,
    url_verdicts,
    substring_dedup,
    sentencepiece_tokens,
    line_dedup,
    suffix_array_dedup,
)
