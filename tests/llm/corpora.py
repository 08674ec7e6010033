"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

VOCABULARY = [
    consonant + vowel + suffix
    for consonant in "bdfklmnprst"
    for vowel in "aeiouäé"
    for suffix in ["", "n", "lich"]
]


def generate_text(
    rng: Random, num_words: int, vocabulary: Sequence[str] = VOCABULARY
) -> str:
    return " ".join(rng.choices(vocabulary, k=num_words))


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    """Apply random word substitutions, insertions and deletions to ``text``."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        new_word = f"new{rng.randrange(10**6)}"
        words[index : index + 1] = rng.choice(
            [[new_word], [new_word, words[index]], []]
        )
    return " ".join(words)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a multi-partition documents DataFrame with IDs starting at 0 and rows in random order."""
    rows = list(enumerate(texts))
    Random(0).shuffle(rows)
    return spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)


def collect_sorted(df: DataFrame, sort_col: str = "doc_id") -> list[Row]:
    return sorted(df.collect(), key=lambda row: row[sort_col])


def read_table_as_dict(data_dir: str, table: str, key_col: str, value_col: str) -> dict:
    return {
        row[key_col]: row[value_col]
        for row in pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()
    }
