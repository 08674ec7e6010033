"""Word-level substring deduplication using iterative window doubling.

A window can only repeat if all shorter windows inside it do. The first pass therefore counts short windows over the
whole corpus. Each later pass doubles the length and scans only the remaining candidate passages, until the target
length is reached or no candidates remain. Only the final pass needs long fingerprints.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmill.llm.arrays import (
    SPANS_TYPE,
    factorize_keys,
    merge_spans,
    flatten_spans,
    run_offsets,
    make_span_array,
    window_hashes,
)
from wattmill.llm.blocks import (
    Columns,
    select_valid_texts,
    map_blocks,
    never_broadcast,
    settled,
    count_text_bytes,
    rewrite_documents,
)
from wattmill.llm.census import Fingerprints, map_duplicate_fingerprints
from wattmill.llm.words import Words, extract_spans, remove_spans
from wattmill.workspace import materialize

_BYTES_PER_WORD = 6
_DUPLICATE_SPANS_SCHEMA = f"doc_id bigint, spans {SPANS_TYPE}"


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, first_window: int = 5
) -> DataFrame:
    """Remove every word in a sequence of ``window`` words that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalisation, using 128-bit fingerprints. Occurrences
    are ordered by ``doc_id``, then by position, and the first is kept. Duplicates are detected in the original
    input, before any removal. ``first_window``, the minimum window length of the first pass, only affects performance.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (word offsets, end-exclusive) and ``kept_text``, which preserves
    the original spacing. Null text is treated as empty; text shorter than the window is unchanged.
    """
    if min(window, first_window) < 1:
        raise ValueError("a window needs at least one word")
    duplicate_spans = _find_duplicate_spans(
        select_valid_texts(docs), get_window_lengths(window, first_window)
    )
    schema = f"n_words bigint, n_removed bigint, removed_spans {SPANS_TYPE}, kept_text string"
    return rewrite_documents(docs, duplicate_spans, _remove_words, schema)


def get_window_lengths(window: int, first_window: int) -> list[int]:
    """Return window lengths that double (to within one word) from at least ``first_window`` up to ``window``."""
    half = (window + 1) // 2
    return (
        [*get_window_lengths(half, first_window), window]
        if first_window <= half < window
        else [window]
    )


@settled
def _find_duplicate_spans(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """Return the spans covered by final-length windows that also start earlier, one row per affected document."""
    *shorter_lengths, window = lengths
    passages = texts.select("doc_id", F.lit(0).alias("passage"), "text")
    n_bytes = count_text_bytes(passages)
    for length in shorter_lengths:
        candidate_spans = materialize(
            _find_candidate_passages(passages, n_bytes, length, window).distinct()
        )
        candidates = passages.join(
            never_broadcast(candidate_spans), ["doc_id", "passage"]
        )
        passages = materialize(
            map_blocks(
                candidates, _extract_passages, "doc_id bigint, passage int, text binary"
            )
        )
        if not (n_bytes := count_text_bytes(passages)):
            return candidate_spans.select("doc_id", "spans")

    def build_spans(fingerprints: Fingerprints) -> Columns:
        doc_id = fingerprints["doc_id"][fingerprints["later"]]
        start = fingerprints["start"][fingerprints["later"]]
        doc_id, start, end = merge_spans(doc_id, start, start + window)
        offsets = run_offsets(doc_id)
        return {
            "doc_id": doc_id[offsets[:-1]],
            "spans": make_span_array(start, end, offsets),
        }

    def fingerprint_block(block: pa.RecordBatch) -> Fingerprints:
        return _mark_windows(block, window, ["key", "check"])

    result_fields = ["doc_id", "start", "later"]
    duplicates = map_duplicate_fingerprints(
        passages,
        fingerprint_block,
        {"check": "bigint"},
        n_bytes // _BYTES_PER_WORD,
        result_fields,
        build_spans,
        _DUPLICATE_SPANS_SCHEMA,
    )
    return duplicates.groupBy("doc_id").agg(
        F.flatten(F.collect_set("spans")).alias("spans")
    )


def _find_candidate_passages(
    passages: DataFrame, n_bytes: int, length: int, window: int
) -> DataFrame:
    """Find spans of at least ``window`` words in which every ``length``-word window is a possible duplicate."""

    def build_spans(fingerprints: Fingerprints) -> Columns:
        passage = factorize_keys(fingerprints["doc_id"], fingerprints["passage"])
        row_by_passage = np.empty(len(passage), np.int64)
        row_by_passage[passage] = np.arange(len(passage))
        passage, start, end = merge_spans(
            passage, fingerprints["start"], fingerprints["start"] + 1
        )
        end += length - 1
        is_long_enough = end - start >= window
        offsets = run_offsets(passage[is_long_enough])
        source_row = row_by_passage[passage[is_long_enough][offsets[:-1]]]
        spans = make_span_array(start[is_long_enough], end[is_long_enough], offsets)
        return {
            "doc_id": fingerprints["doc_id"][source_row],
            "passage": fingerprints["passage"][source_row],
            "spans": spans,
        }

    def fingerprint_block(block: pa.RecordBatch) -> Fingerprints:
        return _mark_windows(block, length, ["key"])

    field_types = {"key": "int", "passage": "int"}
    result_fields = ["doc_id", "passage", "start"]
    return map_duplicate_fingerprints(
        passages,
        fingerprint_block,
        field_types,
        n_bytes // _BYTES_PER_WORD,
        result_fields,
        build_spans,
        f"passage int, {_DUPLICATE_SPANS_SCHEMA}",
    )


def _mark_windows(
    passages: pa.RecordBatch, length: int, hash_fields: list[str]
) -> Fingerprints:
    """Fingerprint every window. A passage is identified by the offset of its first word in the document."""
    words = Words.of(passages["text"])
    row, offset = words.windows(length)
    passage = passages["passage"].to_numpy()[row]
    first_word = words.offsets[row] + offset
    fingerprints = {
        name: window_hashes(words.hashes(seed), length)[first_word]
        for seed, name in enumerate(hash_fields)
    }
    return fingerprints | {
        "doc_id": passages["doc_id"].to_numpy()[row],
        "passage": passage,
        "start": passage + offset,
    }


def _spans_within(
    words: Words, row: np.ndarray, start: np.ndarray, end: np.ndarray
) -> list[np.ndarray]:
    """Drop out-of-bounds spans, which only occur when different texts share an id."""
    in_bounds = end <= words.counts[row]
    return [row[in_bounds], start[in_bounds], end[in_bounds]]


def _extract_passages(passages: pa.RecordBatch) -> Columns:
    words = Words.of(passages["text"])
    passage = passages["passage"].to_numpy()
    row, start, end = flatten_spans(passages["spans"])
    row, start, end = _spans_within(
        words, row, start - passage[row], end - passage[row]
    )
    text = extract_spans(
        words.data,
        words.start[words.offsets[row] + start],
        words.end[words.offsets[row] + end - 1],
    )
    return {
        "doc_id": passages["doc_id"].take(row),
        "passage": passage[row] + start,
        "text": text,
    }


def _remove_words(docs: pa.RecordBatch) -> Columns:
    words = Words.of(docs["text"])
    row, start, end = _spans_within(words, *merge_spans(*flatten_spans(docs["spans"])))
    # Also remove each passage's trailing whitespace, up to the next word.
    text_end = words.text_start[row + 1] - 1
    end_byte = np.minimum(
        np.append(words.start, len(words.data))[words.offsets[row] + end], text_end
    )
    start_byte = words.start[words.offsets[row] + start]
    kept_text = remove_spans(
        docs["text"],
        row,
        start_byte - words.text_start[row],
        end_byte - words.text_start[row],
    )
    return {
        "n_words": words.counts,
        "n_removed": np.bincount(row, end - start, len(docs)),
        "removed_spans": make_span_array(
            start, end, np.searchsorted(row, np.arange(len(docs) + 1))
        ),
        "kept_text": kept_text.view(pa.string()),
    }
