"""Byte-level substring deduplication using longest-previous-factor arrays over a partitioned suffix array.

Only suffixes that share their first ``min_bytes`` bytes need to be co-located. Such suffixes have the same *anchor*
(minimizer): the smallest hash among the short substrings of those bytes. Adjacent suffixes usually share an anchor
too, so they are shuffled together as one *segment* of text.

1. Filter out segments whose anchor is unique in the corpus, since they cannot be duplicates.
2. Deduplicate identical segments, keeping the first occurrence, and bucket the result by anchor.
3. Sort the suffixes in each bucket. The nearest earlier positions above and below a suffix in that order give its
   longest previous factor and where that starts (Crochemore and Ilie, 2008).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmill.distributed.skew import join_lookup
from wattmill.llm.arrays import (
    SPANS_TYPE,
    is_run_start,
    enumerate_groups,
    flatten,
    make_list_array,
    merge_spans,
    mix64,
    flatten_spans,
    run_offsets,
    make_span_array,
    window_hashes,
)
from wattmill.llm.blocks import (
    BLOCK_BYTES,
    Columns,
    select_valid_texts,
    map_blocks,
    map_groups,
    never_broadcast,
    settled,
    count_text_bytes,
    rewrite_documents,
)
from wattmill.llm.census import Fingerprints, map_duplicate_fingerprints
from wattmill.llm.words import (
    to_byte_buffer,
    extract_spans,
    uint64_windows,
    remove_spans,
)
from wattmill.session import get_shuffle_partitions
from wattmill.workspace import materialize

_SEGMENT_SUFFIXES = 1024
_SEGMENTS_SCHEMA = "doc_id bigint, start int, text binary"


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    keep_first: bool = True,
    bucket_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Remove every byte in a substring of ``min_bytes`` UTF-8 bytes that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by position; they may overlap but never span documents. If
    ``keep_first`` is false, the first occurrence is removed too. Substrings are compared byte for byte in the
    original input, before any removal. Each task sorts at most roughly ``bucket_bytes`` of substrings.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal byte ranges, end-exclusive) and ``kept_bytes``,
    which is binary because a span can end mid-character. Null text is treated as empty; text shorter than
    ``min_bytes`` is unchanged.
    """
    if not 1 <= min_bytes <= bucket_bytes:
        raise ValueError("min_bytes must be positive and fit into a bucket")
    duplicate_starts = _find_duplicate_starts(
        select_valid_texts(docs), min_bytes, keep_first, bucket_bytes // min_bytes
    )
    schema = f"n_bytes bigint, n_removed bigint, removed_spans {SPANS_TYPE}, kept_bytes binary"
    return rewrite_documents(
        docs, duplicate_starts, lambda block: _remove_bytes(block, min_bytes), schema
    )


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, depth: int, least: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's longest common prefix (LCP) length with an earlier entry in ``starts``, and that entry's index.

    Lengths are capped at ``depth`` bytes, and every suffix must be at least that long. Lengths below ``least`` become 0.
    """
    prefixes = sliding_window_view(data, depth)
    suffix_array = np.argsort(prefixes[starts].view(f"S{depth}").ravel())
    lcp = np.zeros(len(starts) + 1, np.int64)
    batch_size = max(BLOCK_BYTES // depth, 1)
    for batch_start in range(0, len(starts) - 1, batch_size):
        neighbours = prefixes[
            starts[suffix_array[batch_start : batch_start + batch_size + 1]]
        ]
        differs = neighbours[1:] != neighbours[:-1]
        first_mismatch = differs.argmax(axis=1)
        lcp[batch_start + 1 : batch_start + len(neighbours)] = np.where(
            (first_mismatch > 0) | differs[:, 0], first_mismatch, depth
        )
    above, lcp_above = _find_previous_smaller(suffix_array, lcp[:-1], least)
    below, lcp_below = (
        values[::-1]
        for values in _find_previous_smaller(suffix_array[::-1], lcp[:0:-1], least)
    )
    length = np.empty_like(suffix_array)
    source = np.empty_like(suffix_array)
    length[suffix_array] = np.maximum(lcp_above, lcp_below)
    source[suffix_array] = np.where(lcp_above >= lcp_below, above, below)
    return length, source


def _find_previous_smaller(
    position: np.ndarray, lcp: np.ndarray, least: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find each suffix's previous smaller position in suffix order and their LCP length, using pointer jumping."""
    pointer = np.arange(len(position)) - 1
    length = lcp.copy()
    pending = np.arange(len(position))
    while len(
        pending := pending[
            (length[pending] >= least)
            & (position[pointer[pending]] > position[pending])
        ]
    ):
        target = pointer[pending]
        length[pending], pointer[pending] = (
            np.minimum(length[pending], length[target]),
            pointer[target],
        )
    return position[pointer], np.where(length >= least, length, 0)


@settled
def _find_duplicate_starts(
    texts: DataFrame, depth: int, keep_first: bool, bucket_suffixes: int
) -> DataFrame:
    """Return each document's candidate duplicate start offsets (``suspected``) and those ruled out (``cleared``).

    Candidates count as duplicates unless cleared, so results need not be joined back to a deduplicated segment's copies.
    """
    candidates = never_broadcast(materialize(_find_shared_anchor_runs(texts, depth)))
    segments = materialize(
        _deduplicate_segments(texts.join(candidates, "doc_id"), depth)
    )

    def find_cleared_runs(bucket: pa.RecordBatch) -> Columns:
        bucket, segment, offset, has_duplicate = _find_first_occurrences(bucket, depth)
        keep_mask = keep_first | ~has_duplicate
        segment, start, end = merge_spans(
            segment[keep_mask], offset[keep_mask], offset[keep_mask] + 1
        )
        segment_start = bucket["start"].to_numpy()[segment]
        return {
            "doc_id": bucket["doc_id"].take(segment),
            "start": segment_start + start,
            "end": segment_start + end,
        }

    buckets = _assign_buckets(segments, depth, bucket_suffixes)
    runs = map_groups(
        buckets,
        ["bucket", "part"],
        find_cleared_runs,
        "doc_id bigint, start int, end int",
    )
    cleared = runs.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("cleared")
    )
    return candidates.join(cleared, "doc_id", "left")


def _find_anchor_runs(
    texts: pa.Array, depth: int, by_occurrence: bool
) -> list[np.ndarray]:
    """Return the row, start, end and anchor of each run of suffixes that share an anchor.

    With ``by_occurrence``, suffixes in a run must also share the same occurrence of that anchor.
    """
    data, offsets = to_byte_buffer(texts)
    if len(data) < depth:
        return [np.empty(0, np.int64)] * 3 + [np.empty(0, np.uint64)]
    width = max(depth // 4, 1)
    unit_bytes = min(width, 8)
    hashes = window_hashes(
        mix64(
            uint64_windows(data)[: len(data) - unit_bytes + 1]
            << np.uint64(64 - 8 * unit_bytes)
        ),
        width,
        unit_bytes,
    )
    anchors, covered = hashes, 1
    while covered < depth - width + 1:
        step = min(covered, depth - width + 1 - covered)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        covered = covered + step
    is_start = is_run_start(anchors)
    if by_occurrence:
        is_start[1:] |= hashes[: len(anchors) - 1] == anchors[:-1]
    valid_end = np.maximum(offsets[1:] - depth + 1, offsets[:-1])
    boundaries = np.union1d(
        np.flatnonzero(is_start), np.concatenate([offsets, valid_end])
    )
    row = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    is_valid = boundaries[:-1] < valid_end[row]
    row = row[is_valid]
    start = boundaries[:-1][is_valid]
    end = boundaries[1:][is_valid]
    return [row, start - offsets[row], end - offsets[row], mix64(anchors[start])]


def _find_shared_anchor_runs(texts: DataFrame, depth: int) -> DataFrame:
    """Find each document's runs of suffixes whose anchor occurs more than once in the corpus."""

    def fingerprint_block(block: pa.RecordBatch) -> Fingerprints:
        row, start, end, anchor = _find_anchor_runs(
            block["text"], depth, by_occurrence=True
        )
        return {
            "key": anchor,
            "doc_id": block["doc_id"].to_numpy()[row],
            "start": start,
            "end": end,
        }

    def build_spans(fingerprints: Fingerprints) -> Columns:
        doc_id, start, end = merge_spans(
            fingerprints["doc_id"], fingerprints["start"], fingerprints["end"]
        )
        offsets = run_offsets(doc_id)
        return {
            "doc_id": doc_id[offsets[:-1]],
            "suspected": make_span_array(start, end, offsets),
        }

    estimated_count = 3 * count_text_bytes(texts) // depth
    schema = f"doc_id bigint, suspected {SPANS_TYPE}"
    field_types = {"key": "int", "end": "int"}
    result_fields = ["doc_id", "start", "end"]
    shared_runs = map_duplicate_fingerprints(
        texts,
        fingerprint_block,
        field_types,
        estimated_count,
        result_fields,
        build_spans,
        schema,
    )
    return shared_runs.groupBy("doc_id").agg(F.max("suspected").alias("suspected"))


def _deduplicate_segments(candidates: DataFrame, depth: int) -> DataFrame:
    """Return the first occurrence of each candidate segment, with ``copied`` set if it has duplicates."""

    def split_into_segments(passages: pa.RecordBatch) -> Columns:
        data, offsets = to_byte_buffer(passages["text"])
        row, start, end, anchor = _find_anchor_runs(
            passages["text"], depth, by_occurrence=False
        )
        run, segment_index = enumerate_groups(-((start - end) // _SEGMENT_SUFFIXES))
        row = row[run]
        start = start[run] + segment_index * _SEGMENT_SUFFIXES
        end = np.minimum(end[run], start + _SEGMENT_SUFFIXES)
        return {
            "anchor": anchor[run].view(np.int64),
            "doc_id": passages["doc_id"].take(row),
            "start": passages["start"].to_numpy()[row] + start,
            "text": extract_spans(
                data, offsets[row] + start, offsets[row] + end + depth - 1
            ),
        }

    passage = F.substring(
        "text", F.col("start") + 1, F.col("end") - F.col("start") + depth - 1
    )
    passages = candidates.withColumn("text", F.col("text").cast("binary")).select(
        "doc_id", "text", F.inline("suspected")
    )
    segments = map_blocks(
        passages.select("doc_id", "start", passage.alias("text")),
        split_into_segments,
        f"anchor bigint, {_SEGMENTS_SCHEMA}",
    )
    position = F.struct("doc_id", "start")
    deduplicated = segments.groupBy("anchor", "text").agg(
        F.min(position).alias("first"), F.max(position).alias("last")
    )
    return deduplicated.select(
        "anchor", "first.*", "text", (F.col("first") != F.col("last")).alias("copied")
    )


def _assign_buckets(segments: DataFrame, depth: int, max_suffixes: int) -> DataFrame:
    """Assign segments to a ``bucket`` and sub-partition (``part``) holding at most roughly ``max_suffixes`` suffixes.

    A phrase that appears in many different contexts skews its bucket. For skewed buckets, each task first reduces its
    own segments to first occurrences, which are then hash-partitioned by their full substring. In these rows,
    ``offsets`` lists the segment's suffixes that belong to the sub-partition.
    """
    n_suffixes = F.octet_length("text") - depth + 1
    n_buckets = max(
        get_shuffle_partitions(segments.sparkSession),
        4 * (segments.agg(F.sum(n_suffixes)).first()[0] or 0) // max_suffixes,
    )
    segments = segments.withColumn("bucket", F.pmod("anchor", F.lit(n_buckets))).drop(
        "anchor"
    )
    skewed_buckets = (
        segments.groupBy("bucket")
        .agg(F.ceil(F.sum(n_suffixes) / max_suffixes).alias("parts"))
        .filter("parts > 1")
    )
    segments = join_lookup(segments, materialize(skewed_buckets), ["bucket"], "left")

    def partition_suffixes(block: pa.RecordBatch) -> Columns:
        block, segment, offset, has_duplicate = _find_first_occurrences(block, depth)
        data, starts = to_byte_buffer(block["text"])
        hashes = window_hashes(mix64(data.astype(np.uint64) + 1), depth)[
            starts[segment] + offset
        ]
        part = (mix64(hashes) >> 1).view(np.int64) % block["parts"].to_numpy()[segment]
        order = np.lexsort([has_duplicate, part, segment])
        group_offsets = run_offsets(segment[order], part[order], has_duplicate[order])
        first = order[group_offsets[:-1]]
        columns = {
            name: block[name].take(segment[first])
            for name in ("doc_id", "start", "text", "bucket")
        }
        return columns | {
            "part": part[first],
            "copied": has_duplicate[first],
            "offsets": make_list_array(offset[order], group_offsets),
        }

    skewed = segments.filter("parts is not null").withColumn(
        "weight", 4 * F.octet_length("text")
    )
    partitioned = map_blocks(
        skewed,
        partition_suffixes,
        f"{_SEGMENTS_SCHEMA}, copied boolean, bucket bigint, part int, offsets array<smallint>",
    )
    non_skewed = (
        segments.filter("parts is null").drop("parts").withColumn("part", F.lit(0))
    )
    return non_skewed.unionByName(partitioned, allowMissingColumns=True)


def _find_first_occurrences(
    segments: pa.RecordBatch, depth: int
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]:
    """Find the suffixes with no previous factor of ``depth`` bytes within these segments.

    Returns the segments in corpus order, plus each such suffix's segment, its offset and whether it recurs later.
    """
    segments = segments.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    data, starts = to_byte_buffer(segments["text"])
    if "offsets" in segments.column_names and not segments["offsets"].null_count:
        offset, counts = flatten(segments["offsets"])
        segment = enumerate_groups(counts)[0]
        offset = offset.to_numpy().astype(np.int64)
    else:
        segment, offset = enumerate_groups(np.diff(starts) - depth + 1)
    length, source = longest_previous_factors(
        data, starts[segment] + offset, depth, least=depth
    )
    has_duplicate = segments["copied"].to_numpy(zero_copy_only=False)[segment]
    has_duplicate[source[length == depth]] = True
    is_first = length < depth
    return segments, segment[is_first], offset[is_first], has_duplicate[is_first]


def _remove_bytes(docs: pa.RecordBatch, depth: int) -> Columns:
    sizes = np.diff(to_byte_buffer(docs["text"])[1])
    (row, start, end), (cleared_row, cleared_start, cleared_end) = flatten_spans(
        docs["suspected"]
    ), flatten_spans(docs["cleared"])
    # Subtract cleared runs from candidate runs: each cleared end becomes a start, and each cleared start an end.
    row_keys = np.concatenate([row, cleared_row]) << 32
    start = np.sort(row_keys + np.concatenate([start, cleared_end]))
    end = np.sort(row_keys + np.concatenate([end, cleared_start]))
    row = start >> 32
    start = start & 0xFFFFFFFF
    end = end & 0xFFFFFFFF
    is_valid = (start < end) & (end + depth - 1 <= sizes[row])
    row, start, end = merge_spans(
        row[is_valid], start[is_valid], end[is_valid] + depth - 1
    )
    return {
        "n_bytes": sizes,
        "n_removed": np.bincount(row, end - start, len(docs)),
        "removed_spans": make_span_array(
            start, end, np.searchsorted(row, np.arange(len(docs) + 1))
        ),
        "kept_bytes": remove_spans(docs["text"], row, start, end),
    }
