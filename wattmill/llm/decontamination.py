"""Detect benchmark contamination in a corpus using fuzzy matching on word-level edit distance.

Item-sized sliding windows are CGK-embedded and hashed (see ``cgk``). A window that shares a signature with an item is
verified by exact edit distance. Embedding every window would be expensive, so a lossless n-gram count filter runs
first: an edit destroys only a few n-grams, so a window with too few benchmark n-grams cannot match an item.

The benchmark's n-grams and signatures are computed on the executors. If small enough, they are broadcast to avoid
shuffling the corpus. Otherwise they are joined to the documents' by key, so the number of corpus scans does not grow
with the benchmark.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmill.distributed.skew import (
    BROADCAST_BYTES_KEY,
    fits_broadcast,
    join_lookup,
    get_int_config,
)
from wattmill.llm.arrays import (
    is_run_start,
    enumerate_groups,
    flatten,
    group_sums,
    make_list_array,
    merge_spans,
    window_hashes,
)
from wattmill.llm.blocks import (
    Columns,
    select_valid_texts,
    split_into_blocks,
    map_blocks,
    never_broadcast,
    settled,
    count_text_bytes,
    with_row_weight,
    with_computed_columns,
    join_findings,
)
from wattmill.llm.cgk import EditHasher, find_best_match
from wattmill.llm.words import Words
from wattmill.workspace import materialize

_LEAKS_SCHEMA = "doc_id bigint, item_id bigint, n_words int, edits int, end_word int"
_SEGMENTS_SCHEMA = "item_id bigint, shape bigint, symbols array<bigint>, weight bigint"
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_WINDOW_BATCH_SIZE = 1024
_SLOT_BITS = 22


@dataclass(frozen=True)
class MatchConfig:
    """Matching criteria for a leak: a document span within ``edit_ratio`` word edits per word of an item.

    Words are case-insensitive alphanumeric sequences; in scripts without spaces, such as Chinese, each character is a
    word. Exact matches are always found, matches at the edit limit are found with probability about ``recall``, and
    nothing over the limit is reported. Items longer than ``piece_words`` words are split into equal segments, any of
    which counts as a match. Items shorter than ``min_words`` must match exactly. If their words also total fewer than
    ``min_bytes`` UTF-8 bytes, they are too generic to indicate a leak and are skipped: a warning reports the count,
    and ``get_skipped_items`` lists them.
    """

    edit_ratio: float = 0.2
    recall: float = 0.99
    min_words: int = 8
    piece_words: int = 64
    seed: int = 0
    min_bytes: int = 12

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_ratio < 0.5
            and 0 < self.recall < 1
            and 1 <= self.min_words <= self.piece_words
        ):
            raise ValueError(
                "the edit ratio must be under 0.5, the recall between 0 and 1, and pieces not too short"
            )
        if self.piece_words >= 2**16:
            raise ValueError("pieces must have under 65,536 words")

    def edits(self, length: np.ndarray | int) -> np.ndarray:
        return np.floor(self.edit_ratio * length + 1e-9).astype(np.int64)

    def is_evidence(self, items: Words) -> np.ndarray:
        n_bytes = group_sums(items.end - items.start, items.offsets)
        return (items.counts >= self.min_words) | (n_bytes >= max(self.min_bytes, 1))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a ``contaminated`` flag, the sorted ``item_ids`` matched, and the ``min_edits`` across those matches.

    Clean documents get an empty id array and null edits. Null and empty texts on either side never match. Duplicate
    items count once. An item with a null id flags the document but is omitted from ``item_ids``.
    """
    leaks = find_leaks(docs, benchmark, matching)
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        item_ids, F.min("edits").alias("min_edits")
    )
    return join_findings(docs, leaks_by_doc, small=fits_broadcast(leaks)).withColumns(
        {
            "contaminated": F.col("min_edits").isNotNull(),
            "item_ids": F.coalesce("item_ids", F.array().cast("array<bigint>")),
        }
    )


def get_skipped_items(
    benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the ``benchmark`` rows that are skipped because they are too short to indicate a leak."""

    def check_min_length(items: pa.RecordBatch) -> Columns:
        return {"is_evidence": matching.is_evidence(_tokenize_words(items["text"]))}

    flagged = with_computed_columns(
        benchmark,
        check_min_length,
        "is_evidence boolean",
        text=F.make_valid_utf8("text"),
    )
    return flagged.filter("not is_evidence").drop("is_evidence")


@settled
def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    slice_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Return one row per match of a ``benchmark`` item (``item_id``, ``text``), or item segment, in a document.

    The columns are ``doc_id``, ``item_id``, ``n_words`` (segment length), ``edits`` (edit distance) and ``end_word``
    (where the match ends in the document). Each task indexes ``slice_bytes`` of the benchmark. The corpus is scanned
    once if the benchmark fits in one partition and its index can be broadcast, otherwise twice, with the same result.
    """
    texts = select_valid_texts(docs).withColumn("text", F.make_valid_utf8("text"))
    items = benchmark.select(
        F.col("item_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    items = materialize(items.dropna(subset="text").distinct())
    if n_skipped := get_skipped_items(items, matching).count():
        warnings.warn(
            f"benchmark items too short to be sought: {n_skipped}; see skipped_items",
            stacklevel=3,
        )
    n_partitions = count_text_bytes(items) // slice_bytes + 1
    segments = map_blocks(
        items.repartition(n_partitions),
        partial(_split_into_segments, matching),
        _SEGMENTS_SCHEMA,
    )
    segments = materialize(
        segments.withColumn("piece", F.monotonically_increasing_id())
    )
    signer = _SignatureGenerator(
        [shape for (shape,) in segments.select("shape").distinct().collect()], matching
    )
    partitioned = segments.repartition(n_partitions)
    ngrams = materialize(
        _map_to_int64_batches(
            partitioned, signer.piece_runs, ["key", "shape"]
        ).distinct()
    )
    signatures = materialize(
        _map_to_int64_batches(partitioned, signer.piece_signatures, ["key", "piece"])
    )
    if n_partitions == 1 and fits_broadcast(ngrams.union(signatures)):
        return map_blocks(
            texts,
            _BenchmarkIndex(segments, ngrams, signatures, signer).search,
            _LEAKS_SCHEMA,
        ).distinct()
    return _search_by_joins(texts, segments, ngrams, signatures, signer).distinct()


def _search_by_joins(
    texts: DataFrame,
    pieces: DataFrame,
    runs: DataFrame,
    signatures: DataFrame,
    signer: _SignatureGenerator,
) -> DataFrame:
    """Run the steps of ``_BenchmarkIndex.search``, replacing each in-memory lookup with a join."""
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    ngram_filter = _KeyFilter(runs)
    signature_filter = _KeyFilter(signatures)

    def extract_ngrams(docs: pa.RecordBatch) -> Iterator[Columns]:
        words = _tokenize_words(docs["text"])
        word_hashes = words.hashes()
        for ngram_size in signer.widths:
            row, position = words.windows(ngram_size)
            keys = window_hashes(word_hashes, ngram_size)[
                words.offsets[row] + position
            ].view(np.int64)
            mask = ngram_filter.may_hold(keys)
            yield {name: docs[name].take(row[mask]) for name in _DOCUMENT_KEY} | {
                "key": keys[mask],
                "place": position[mask],
            }

    def compute_window_signatures(docs: pa.RecordBatch) -> Iterator[Columns]:
        words, (hits, counts) = _tokenize_words(docs["text"]), flatten(docs["hits"])
        position, shape = (field.to_numpy() for field in hits.flatten())
        for keys, row, start in signer.windows(
            words, words.hashes(), enumerate_groups(counts)[0], position, shape
        ):
            mask = signature_filter.may_hold(keys := keys.view(np.int64))
            yield {name: docs[name].take(row[mask]) for name in _DOCUMENT_KEY} | {
                "key": keys[mask],
                "start": start[mask],
            }

    def verify_candidates(docs: pa.RecordBatch) -> Columns:
        words, (matches, counts) = _tokenize_words(docs["text"]), flatten(docs["met"])
        matches = pa.RecordBatch.from_struct_array(matches)
        start, n_starts = flatten(matches["starts"])
        segment = enumerate_groups(n_starts)[0]
        candidates = enumerate_groups(counts)[0][segment], start.to_numpy(), segment
        return _SegmentBlock(matches).verify(docs, words, words.hashes(), [candidates])

    hits = materialize(
        _map_to_int64_batches(texts, extract_ngrams, [*_DOCUMENT_KEY, "key", "place"])
    )
    hits = join_lookup(hits, runs, ["key"]).groupBy(*_DOCUMENT_KEY)
    hits = hits.agg(F.collect_set(F.struct("place", "shape")).alias("hits"))
    candidate_docs = materialize(texts.join(never_broadcast(hits), _DOCUMENT_KEY))
    matches = materialize(
        _map_to_int64_batches(
            candidate_docs, compute_window_signatures, [*_DOCUMENT_KEY, "key", "start"]
        )
    )
    matches = (
        join_lookup(matches, signatures, ["key"])
        .groupBy(*_DOCUMENT_KEY, "piece")
        .agg(F.collect_set("start").alias("starts"))
    )
    matches = join_lookup(
        materialize(matches), never_broadcast(pieces), ["piece"], small=False
    ).groupBy(*_DOCUMENT_KEY)
    matches = matches.agg(
        F.collect_list(F.struct("item_id", "shape", "symbols", "starts")).alias("met")
    )
    return map_blocks(
        candidate_docs.drop("hits").join(never_broadcast(matches), _DOCUMENT_KEY),
        verify_candidates,
        _LEAKS_SCHEMA,
    )


def _map_to_int64_batches(
    rows: DataFrame, func: Callable[..., Iterator[Columns]], column_names: list[str]
) -> DataFrame:
    """Like ``map_blocks``, but stream int64 output in batches when a block's output is too large to hold in memory."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches):
            yield from (
                pa.record_batch({name: columns[name] for name in column_names})
                for columns in func(block)
            )

    return with_row_weight(rows).mapInArrow(
        process_partition, ", ".join(f"{name} bigint" for name in column_names)
    )


def _split_into_segments(matching: MatchConfig, items: pa.RecordBatch) -> Columns:
    """Split benchmark items into the segments to search for."""
    words = _tokenize_words(items["text"])
    counts = words.counts
    is_eligible = matching.is_evidence(words)
    n_segments = -(-counts // matching.piece_words) * is_eligible
    item, position = enumerate_groups(n_segments)
    length = (
        counts[item] * (position + 1) // n_segments[item]
        - counts[item] * position // n_segments[item]
    )
    shape = _encode_shape(
        length, matching.edits(length) * (counts[item] >= matching.min_words)
    )
    word_hashes = make_list_array(
        words.hashes().view(np.int64)[is_eligible.repeat(counts)],
        np.append(0, length.cumsum()),
    )
    return {
        "item_id": items["item_id"].take(item),
        "shape": shape,
        "symbols": word_hashes,
        "weight": 8 * length,
    }


def _tokenize_words(texts: pa.Array) -> Words:
    return Words.of_any_script(pc.utf8_lower(texts))


def _encode_shape(length: np.ndarray, max_edits: np.ndarray) -> np.ndarray:
    """Pack a segment's word count and maximum edit distance into a single integer."""
    return length << 16 | max_edits


def _decode_shape(shape: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    return shape >> 16, shape & 0xFFFF


def _seed_ngram_size(shape: np.ndarray) -> np.ndarray:
    """Return the largest n, up to 3, for which every match within the edit limit shares an n-gram with the segment."""
    length, max_edits = _decode_shape(shape)
    return np.minimum(length // (max_edits + 1), 3)


class _Postings:
    """Inverted index from 64-bit keys to their values."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        order = np.lexsort([values, keys])
        order = order[is_run_start(keys[order], values[order])]
        self.keys = keys[order]
        self.values = values[order].astype(np.uint32)
        self.occupied = np.zeros(2**_SLOT_BITS, bool)
        self.occupied[self.keys >> 64 - _SLOT_BITS] = True

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``keys`` and the stored value for each match."""
        query_indices = np.flatnonzero(
            self.occupied[(keys >> 64 - _SLOT_BITS).view(np.int64)]
        )
        start, end = (
            np.searchsorted(self.keys, keys[query_indices], side)
            for side in ("left", "right")
        )
        match, position = enumerate_groups(end - start)
        return query_indices[match], self.values[start[match] + position].astype(
            np.int64
        )


class _KeyFilter:
    """Size-bounded bitset filter on a table's ``key``. It only reduces shuffle: once saturated, every key passes."""

    def __init__(self, table: DataFrame) -> None:
        size = min(
            table.count() // 4,
            get_int_config(table.sparkSession, BROADCAST_BYTES_KEY) // 32,
        )
        self.bits = np.zeros(max(size, 1), np.int64)
        slots = table.groupBy(F.pmod(F.shiftright("key", 6), F.lit(len(self.bits))))
        slot, bits = (
            slots.agg(F.expr("bit_or(shiftleft(1L, int(key & 63)))")).toArrow().columns
        )
        self.bits[slot.to_numpy()] = bits.to_numpy()

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        return self.bits[(keys >> 6) % len(self.bits)] >> (keys & 63) & 1 == 1


class _SegmentBlock:
    """A block of benchmark item segments."""

    def __init__(self, rows: pa.RecordBatch | pa.Table) -> None:
        self.item_id = rows["item_id"]
        self.shape = rows["shape"].to_numpy()
        self.symbols = flatten(rows["symbols"])[0].to_numpy().view(np.uint64)
        self.length, self.edits = _decode_shape(self.shape)
        self.first = self.length.cumsum() - self.length

    def verify(
        self,
        docs: pa.RecordBatch,
        words: Words,
        word_hashes: np.ndarray,
        candidates: Iterable[tuple[np.ndarray, ...]],
    ) -> Columns:
        """Verify batches of (document row, window start, segment) candidates by edit distance and return the leaks."""
        # Spans to verify are keyed by (document, segment).
        spans = [(words.start[:0],) * 3]
        for row, start, segment in candidates:
            end = np.minimum(
                start + self.length[segment] + self.edits[segment], words.counts[row]
            )
            spans.append(
                merge_spans(
                    row << 32 | segment, np.maximum(start - self.edits[segment], 0), end
                )
            )

        leaks = []
        for pair_key, start, end in zip(
            *merge_spans(*map(np.concatenate, zip(*spans)))
        ):
            row = pair_key >> 32
            segment = pair_key & 0xFFFFFFFF
            pattern = self.symbols[self.first[segment] :][: self.length[segment]]
            edits, match_end = find_best_match(
                pattern.tolist(), word_hashes[words.offsets[row] :][start:end].tolist()
            )
            if edits <= self.edits[segment]:
                leaks.append((row, segment, edits, start + match_end))
        row, segment, edits, end_word = np.array(leaks, np.int64).reshape(-1, 4).T
        columns = {
            "doc_id": docs["doc_id"].take(row),
            "item_id": self.item_id.take(segment),
            "n_words": self.length[segment],
        }
        return columns | {"edits": edits, "end_word": end_word}


class _SignatureGenerator:
    """Generates the join keys that match document windows to segments of the given shapes."""

    def __init__(self, shapes: list[int], matching: MatchConfig) -> None:
        self.widths = np.unique(_seed_ngram_size(np.array(shapes, np.int64))).tolist()
        self.hashers = {
            shape: EditHasher.reaching(
                matching.recall, *_decode_shape(shape), matching.seed
            )
            for shape in shapes
        }

    def piece_runs(self, block: pa.RecordBatch) -> Iterator[Columns]:
        segments = _SegmentBlock(block)
        for ngram_size in self.widths:
            segment, position = enumerate_groups(
                (segments.length - ngram_size + 1)
                * (_seed_ngram_size(segments.shape) == ngram_size)
            )
            keys = window_hashes(segments.symbols, ngram_size)[
                segments.first[segment] + position
            ]
            yield {"key": keys.view(np.int64), "shape": segments.shape[segment]}

    def piece_signatures(self, block: pa.RecordBatch) -> Iterator[Columns]:
        segments = _SegmentBlock(block)
        for keys, segment in self._signatures(
            segments.symbols,
            segments.first,
            segments.first + segments.length,
            segments.shape,
        ):
            yield {"key": keys.view(np.int64), "piece": block["piece"].take(segment)}

    def windows(
        self,
        words: Words,
        word_hashes: np.ndarray,
        row: np.ndarray,
        position: np.ndarray,
        shape: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (signature, document row, start) batches for windows with enough n-gram hits for one segment shape."""
        order = np.lexsort([position, shape, row])
        group_key = (row << 32 | shape)[order]
        shape = shape[order]
        position = position[order]
        (length, max_edits), ngram_size = _decode_shape(shape), _seed_ngram_size(shape)
        # Each edit destroys at most ngram_size n-grams.
        last_hit = (
            np.arange(len(group_key)) + length - ngram_size - ngram_size * max_edits
        )
        min_start = np.maximum(
            position.take(last_hit, mode="clip") - (length + max_edits - ngram_size), 0
        )
        has_enough_hits = (
            (last_hit < len(group_key))
            & (group_key.take(last_hit, mode="clip") == group_key)
            & (min_start <= position)
        )
        group_key, start, end = merge_spans(
            group_key[has_enough_hits],
            min_start[has_enough_hits],
            position[has_enough_hits] + 1,
        )
        span, offset = enumerate_groups(end - start)
        row = group_key[span] >> 32
        start = start[span] + offset
        shape = group_key[span] & 0xFFFFFFFF
        for keys, window in self._signatures(
            word_hashes, words.offsets[row] + start, words.offsets[row + 1], shape
        ):
            yield keys, row[window], start[window]

    def _signatures(
        self,
        word_hashes: np.ndarray,
        start: np.ndarray,
        limit: np.ndarray,
        shape: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (signature, window index) batches. Windows are zero-padded from ``limit`` onward."""
        for shape_key in np.unique(shape).tolist():
            indices = np.flatnonzero(shape == shape_key)
            hasher = self.hashers[shape_key]
            for window in np.array_split(
                indices, len(indices) // _WINDOW_BATCH_SIZE + 1
            ):
                position = start[window, None] + np.arange(hasher.length)
                tokens = word_hashes.take(position, mode="clip").astype(np.uint32) * (
                    position < limit[window, None]
                )
                signatures = hasher.signatures(tokens)
                yield signatures.ravel(), window.repeat(signatures.shape[1])


class _BenchmarkIndex:
    """In-memory index of a small benchmark's segments (``pieces``), n-grams (``runs``) and signatures."""

    def __init__(
        self,
        pieces: DataFrame,
        runs: DataFrame,
        signatures: DataFrame,
        signer: _SignatureGenerator,
    ) -> None:
        segment_table = pieces.toArrow().sort_by("piece")
        self.pieces = _SegmentBlock(segment_table)
        self.signer = signer
        keys, shape = (column.to_numpy() for column in runs.toArrow().columns)
        self.runs = _Postings(keys.view(np.uint64), shape)
        keys, segment_id = (
            column.to_numpy() for column in signatures.toArrow().columns
        )
        self.signatures = _Postings(
            keys.view(np.uint64),
            np.searchsorted(segment_table["piece"].to_numpy(), segment_id),
        )

    def search(self, docs: pa.RecordBatch) -> Columns:
        words = _tokenize_words(docs["text"])
        word_hashes = words.hashes()
        return self.pieces.verify(
            docs, words, word_hashes, self._candidates(words, word_hashes)
        )

    def _candidates(
        self, words: Words, word_hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        hits = [
            self.runs.look_up(window_hashes(word_hashes, ngram_size))
            for ngram_size in self.signer.widths
        ]
        position, shape = map(np.concatenate, zip((words.start[:0],) * 2, *hits))
        row = np.searchsorted(words.offsets, position, "right") - 1
        in_bounds = position + _seed_ngram_size(shape) <= words.offsets[row + 1]
        valid_hits = (
            row[in_bounds],
            (position - words.offsets[row])[in_bounds],
            shape[in_bounds],
        )
        for keys, row, start in self.signer.windows(words, word_hashes, *valid_hits):
            window, segment = self.signatures.look_up(keys)
            yield row[window], start[window], segment
