"""Deduplicate lines shared by many documents, using two Bloom filters.

One filter holds the bits set at least once, the other those set at least twice. A line whose bits are all in the second
is a candidate duplicate; only candidates are shuffled for an exact count. There are no false negatives.

Each line sets one bit in each 16-bit lane of a single 64-bit word. The filters are therefore stored as a table of words
that scales with the corpus, is merged on the executors, and is probed with a single join.
"""

from __future__ import annotations

from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmill.distributed.skew import fits_broadcast, join_lookup
from wattmill.llm.arrays import (
    enumerate_groups,
    flatten,
    make_list_array,
    mix64,
    counts_to_offsets,
    run_offsets,
)
from wattmill.llm.blocks import (
    Columns,
    select_valid_texts,
    map_blocks,
    map_groups,
    settled,
    rewrite_documents,
)
from wattmill.llm.words import WHITE_SPACE, to_byte_buffer, hash_spans
from wattmill.session import get_shuffle_partitions
from wattmill.workspace import materialize

_HASH_BIT_OFFSETS = (0, 16, 32, 48)
_LINES_PER_SHARD = 500_000


def remove_common_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_docs: int = 3,
    keep: Literal["first", "last"] = "first",
    bits_per_line: float = 16,
) -> DataFrame:
    """Remove each line found in at least ``min_docs`` documents from all but one of them.

    Lines are split on line feeds, then trimmed of ASCII whitespace and ASCII-lowercased for comparison. Those with
    fewer than ``min_chars`` code points left are ignored. The document with the smallest ``doc_id`` (the largest with
    ``keep="last"``) keeps all its copies. ``bits_per_line`` sizes the Bloom filters and only affects performance.

    Adds ``n_lines``, ``n_dropped`` and ``kept_text``. A null or empty text counts as one empty line.
    """
    if min_docs < 2 or min_chars < 1 or keep not in ("first", "last"):
        raise ValueError(
            "a common line has a character, two documents, and is kept in the 'first' or 'last' of them"
        )
    dropped_df = _find_lines_to_drop(
        select_valid_texts(docs), min_chars, min_docs, keep, bits_per_line
    )
    return rewrite_documents(
        docs,
        dropped_df,
        _drop_lines,
        "n_lines bigint, n_dropped bigint, kept_text string",
    )


@settled
def _find_lines_to_drop(
    texts: DataFrame, min_chars: int, min_docs: int, keep: str, bits_per_line: float
) -> DataFrame:
    candidates_df = find_candidate_duplicate_lines(texts, min_chars, bits_per_line)
    occurrences_df = materialize(
        candidates_df.groupBy("key", "doc_id").agg(F.collect_set("line").alias("lines"))
    )
    retained_doc_id = F.min("doc_id") if keep == "first" else F.max("doc_id")
    line_stats_df = occurrences_df.groupBy("key").agg(
        retained_doc_id.alias("keeper"), F.count("*").alias("n_docs")
    )
    confirmed_df = join_lookup(
        occurrences_df,
        line_stats_df.filter(F.col("n_docs") >= min_docs),
        ["key"],
        small=False,
    )
    duplicates_df = confirmed_df.filter(F.col("doc_id") != F.col("keeper"))
    return duplicates_df.groupBy("doc_id").agg(
        F.flatten(F.collect_list("lines")).alias("dropped")
    )


def find_candidate_duplicate_lines(
    texts: DataFrame, min_chars: int, bits_per_line: float
) -> DataFrame:
    """Return the ``doc_id``, ``line`` number and ``key`` of each line that matches the seen-twice Bloom filter."""
    n_lines = texts.agg(F.sum(F.size(F.split("text", "\n")))).first()[0] or 0
    n_words = int(n_lines * bits_per_line / 64) + 1

    def build_partial_filters(block: pa.RecordBatch) -> Columns:
        lines = _hash_lines(block, min_chars, n_words)
        return _merge_filters(
            lines["word"], lines["bits"], np.zeros_like(lines["bits"])
        )

    def merge_shard(shard: pa.RecordBatch) -> Columns:
        merged = _merge_filters(
            *(shard[name].to_numpy() for name in ("word", "once", "twice"))
        )
        can_match = np.logical_and.reduce(
            [(merged["twice"] >> shift) & 0xFFFF != 0 for shift in _HASH_BIT_OFFSETS]
        )
        return {name: merged[name][can_match] for name in ("word", "twice")}

    n_shards = max(
        get_shuffle_partitions(texts.sparkSession), n_lines // _LINES_PER_SHARD
    )
    filters_df = map_blocks(
        texts, build_partial_filters, "word bigint, once bigint, twice bigint"
    )
    sharded_df = filters_df.withColumn("shard", F.col("word") % n_shards)
    seen_twice_df = materialize(
        map_groups(sharded_df, ["shard"], merge_shard, "word bigint, twice bigint")
    )

    schema = "doc_id bigint, line int, key string, word bigint, bits bigint"
    lines_df = map_blocks(
        texts, lambda block: _hash_lines(block, min_chars, n_words), schema
    )
    can_broadcast = fits_broadcast(seen_twice_df)
    if not can_broadcast:
        # The join has to shuffle the lines, so replace their text with SHA-256 digests.
        lines_df = lines_df.withColumn("key", F.unhex(F.sha2("key", 256)))
    joined_df = join_lookup(lines_df, seen_twice_df, ["word"], small=can_broadcast)
    return joined_df.filter(
        F.col("twice").bitwiseAND(F.col("bits")) == F.col("bits")
    ).select("doc_id", "line", "key")


def _split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return flatten(pc.split_pattern(texts.cast(pa.string()).fill_null(""), "\n"))


def _hash_lines(docs: pa.RecordBatch, min_chars: int, n_words: int) -> Columns:
    """Return the normalized key, filter word index and bit mask of each line that meets the minimum length."""
    lines, counts = _split_lines(docs["text"])
    row_idx, line_idx = enumerate_groups(counts)
    keys = pc.ascii_lower(pc.ascii_trim(lines, WHITE_SPACE))
    is_eligible = pc.utf8_length(keys).to_numpy() >= min_chars
    keys = keys.filter(is_eligible)
    data, offsets = to_byte_buffer(keys)
    hashes = hash_spans(data, offsets[:-1], offsets[1:])
    bits = sum(
        np.uint64(1) << (((hashes >> shift) & 15) + shift)
        for shift in _HASH_BIT_OFFSETS
    )
    word_idx = mix64(hashes) % np.uint64(n_words)
    doc_id = docs["doc_id"].take(row_idx[is_eligible])
    return {
        "doc_id": doc_id,
        "line": line_idx[is_eligible],
        "key": keys,
        "word": word_idx.view(np.int64),
        "bits": bits.view(np.int64),
    }


def _merge_filters(
    word_idx: np.ndarray, once: np.ndarray, twice: np.ndarray
) -> Columns:
    """Merge partial filters. A bit is set in ``twice`` if any input has it in ``twice`` or two have it in ``once``."""
    order = np.argsort(word_idx)
    word_idx = word_idx[order]
    once = once[order]
    twice = twice[order]
    prefix_or, stride = once.copy(), 1
    while (same_word := word_idx[stride:] == word_idx[:-stride]).any():
        prefix_or[stride:] |= prefix_or[:-stride] * same_word
        stride *= 2
    twice[1:] |= (prefix_or[:-1] & once[1:]) * (word_idx[1:] == word_idx[:-1])
    offsets = run_offsets(word_idx)
    first, last = offsets[:-1], offsets[1:] - 1
    return {
        "word": word_idx[first],
        "once": prefix_or[last],
        "twice": np.bitwise_or.reduceat(twice, first),
    }


def _drop_lines(docs: pa.RecordBatch) -> Columns:
    lines, counts = _split_lines(docs["text"])
    dropped, dropped_counts = flatten(docs["dropped"])
    row_idx = enumerate_groups(dropped_counts)[0]
    line_idx = dropped.to_numpy()
    keep_mask = np.ones(len(lines), bool)
    offsets = counts_to_offsets(counts)
    keep_mask[(offsets[row_idx] + line_idx)[line_idx < counts[row_idx]]] = False
    kept_offsets = counts_to_offsets(keep_mask)[offsets]
    kept_text = pc.binary_join(
        make_list_array(lines.filter(keep_mask), kept_offsets), "\n"
    )
    return {
        "n_lines": counts,
        "n_dropped": counts - np.diff(kept_offsets),
        "kept_text": kept_text,
    }
