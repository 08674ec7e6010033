"""Group near-duplicate documents with an exact Jaccard similarity join on word shingles, using parity sketches.

A parity sketch XORs each shingle into a position determined by its hash. Shingles shared by two documents cancel out,
so the Hamming distance of their sketches is at most ``d``, the size of the symmetric difference of their shingle sets.

1. Documents in the same size band get sketches with the same number of blocks. By the pigeonhole principle, similar
   documents agree on at least one of any ``d + 1`` blocks, so each keeps only its ``d + 1`` rarest (prefix filtering).
   A document with that many unique blocks produces no candidates, regardless of any boilerplate it contains.
2. Documents that keep the same block are assigned to a *bucket* (the ``circle`` column), identified by the first
   document with that block. Blocks with the same first document share a bucket, so each text is shuffled a few times
   rather than once per block.
3. Within a bucket, bit sketches prune candidate pairs and the shingle sets verify the rest. Already connected pairs
   are skipped, so a group of near-duplicates costs about one comparison per member. Only link counting requires all
   pairs; in that case each pair of chunks in a bucket is compared, and tasks emit only counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmill.distributed.skew import join_lookup
from wattmill.llm.arrays import (
    is_run_start,
    enumerate_groups,
    flatten,
    group_sums,
    mix64,
    counts_to_offsets,
    run_offsets,
)
from wattmill.llm.blocks import (
    Columns,
    select_valid_texts,
    map_groups,
    never_broadcast,
    settled,
    with_computed_columns,
    join_findings,
)
from wattmill.llm.census import (
    KEY_TOTAL_FIELDS,
    Fingerprints,
    map_duplicate_fingerprints,
    propagate_key_totals,
)
from wattmill.llm.components import connected_components
from wattmill.llm.tiles import assign_tiles, random_chunk
from wattmill.llm.words import Words
from wattmill.workspace import materialize

_BAND_RATIO = Fraction(3, 2)
_SKETCH_BITS_PER_SHINGLE = 16
_MEMBER_BYTES = 500


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    chunk_bytes: int = 2**20,
    count_links: bool = False,
) -> DataFrame:
    """Link and group documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is ASCII-lowercased and split on ASCII whitespace; shingles are compared by 64-bit hash. A text with fewer
    than ``shingle_words`` words has one shingle. A text that is null or has no words has none and is never linked.
    There are no false negatives, and the threshold is inclusive. Each task compares two chunks of ``chunk_bytes``.

    Adds ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in the connected component) and ``kept``, which is
    true only for that document in each group. For a null id, the first two are null and the row is kept.

    ``count_links`` also adds ``n_links``, the number of other documents linked directly, including exact duplicates;
    it is 0 for a null id. Its cost is quadratic in the number of distinct texts in a group.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    join = _JaccardJoin(shingle_words, Fraction(threshold).limit_denominator(10**6))
    grouped = join_findings(
        docs,
        _find_similarity_components(
            select_valid_texts(docs), join, chunk_bytes, count_links
        ),
    )
    if count_links:
        grouped = grouped.withColumn("n_links", F.coalesce("n_links", F.lit(0)))
    grouped = grouped.withColumns(
        {
            "n_shingles": F.coalesce("n_shingles", F.when(F.isnotnull("doc_id"), 0)),
            "component_id": F.coalesce("component_id", "doc_id"),
        }
    )
    return grouped.withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id")))


@settled
def _find_similarity_components(
    texts: DataFrame, join: _JaccardJoin, chunk_bytes: int, count_links: bool
) -> DataFrame:
    doc_stats = materialize(_with_representatives(texts, join, chunk_bytes))
    members = materialize(_get_bucket_members(texts, doc_stats, join, chunk_bytes))
    components = connected_components(
        _find_tile_links(_split_buckets_into_chunks(members), join)
    )
    large_bucket_members = members.select("doc_id", "text", F.inline("circles")).filter(
        "chunks > 1"
    )
    if not large_bucket_members.isEmpty():
        cross_chunk_links = _find_tile_links(
            _build_chunk_pairs(large_bucket_members, components, chunk_bytes), join
        )
        components = connected_components(components.union(cross_chunk_links))
    grouped = join_lookup(
        doc_stats,
        components.withColumnRenamed("node", "original"),
        ["original"],
        "left",
        small=False,
    )
    output_columns = [
        "doc_id",
        "n_shingles",
        F.coalesce("component", "original").alias("component_id"),
    ]
    if not count_links:
        return grouped.select(*output_columns)
    link_counts = materialize(_count_links(doc_stats, members, join, chunk_bytes))
    return join_lookup(
        materialize(grouped), link_counts, ["original"], small=False
    ).select(*output_columns, "n_links")


def _count_links(
    doc_stats: DataFrame, members: DataFrame, join: _JaccardJoin, chunk_bytes: int
) -> DataFrame:
    """Compute ``n_links`` per representative: its own duplicates, plus similar representatives and their duplicates."""
    copy_counts = materialize(
        doc_stats.groupBy(F.col("original").alias("doc_id")).agg(
            F.count("*").alias("copies")
        )
    )
    assignments = members.join(never_broadcast(copy_counts), "doc_id").selectExpr(
        "doc_id",
        "doc_id AS component",
        "text",
        "copies",
        "circles.circle AS circles",
        "inline(circles)",
    )
    link_counts = map_groups(
        assign_tiles(assignments, chunk_bytes),
        ["circle", "tile"],
        join.count,
        "original bigint, n_links bigint",
    )
    link_counts = link_counts.union(copy_counts.select("doc_id", F.col("copies") - 1))
    return link_counts.groupBy("original").agg(F.sum("n_links").alias("n_links"))


def _with_representatives(
    texts: DataFrame, join: _JaccardJoin, chunk_bytes: int
) -> DataFrame:
    """Map each document with shingles to its representative (``original``), the smallest id with the same shingle set.

    ``size`` is the document's footprint in bytes, capped at half a chunk so long texts do not create empty chunks.
    """
    hashed = with_computed_columns(
        texts,
        join.digest,
        "n_shingles bigint, high bigint, low bigint",
        text=F.col("text"),
    )
    size = F.least(F.octet_length("text") + _MEMBER_BYTES, F.lit(chunk_bytes // 2))
    stats_struct = F.struct("n_shingles", "high", "low", size.alias("size"))
    doc_stats = hashed.filter("n_shingles > 0").select(
        "doc_id", stats_struct.alias("facts")
    )
    doc_stats = materialize(
        doc_stats.groupBy("doc_id")
        .agg(F.max("facts").alias("facts"))
        .select("doc_id", "facts.*")
    )
    representatives = doc_stats.groupBy("high", "low").agg(
        F.min("doc_id").alias("original")
    )
    return join_lookup(doc_stats, representatives, ["high", "low"], small=False).drop(
        "high", "low"
    )


def _get_bucket_members(
    texts: DataFrame, doc_stats: DataFrame, join: _JaccardJoin, chunk_bytes: int
) -> DataFrame:
    """Return the representatives that share a bucket with another, with their text and buckets (``circles``)."""
    estimated_blocks = (doc_stats.agg(F.sum("n_shingles")).first()[0] or 0) * 2 // 3
    fields = ["doc_id", "start", "spare", *KEY_TOTAL_FIELDS]
    schema = "doc_id bigint, circle bigint"
    candidates = map_duplicate_fingerprints(
        texts,
        join.mark_blocks,
        {"spare": "int"},
        estimated_blocks,
        fields,
        _select_rarest_buckets,
        schema,
    )
    assignments = materialize(
        candidates.join(
            doc_stats.filter("doc_id = original").select("doc_id", "size"), "doc_id"
        ).distinct()
    )
    bucket_stats = assignments.groupBy("circle").agg(
        F.count("*").alias("n"), F.ceil(F.sum("size") / chunk_bytes).alias("chunks")
    )
    assignments = join_lookup(
        assignments, bucket_stats.filter("n > 1"), ["circle"], small=False
    )
    assignments = assignments.groupBy("doc_id").agg(
        F.collect_list(F.struct("circle", "chunks", "size")).alias("circles")
    )
    return texts.join(
        never_broadcast(materialize(assignments)), "doc_id"
    ).dropDuplicates(["doc_id", "text"])


def _select_rarest_buckets(marks: Fingerprints) -> Columns:
    """Return each document's buckets after dropping the ``spare`` most frequent blocks from each of its sketches."""
    marks = propagate_key_totals(marks)
    order = np.lexsort(
        [marks["key"], -marks["copies"], marks["start"], marks["doc_id"]]
    )
    _, rank = enumerate_groups(
        np.diff(run_offsets(marks["doc_id"][order], marks["start"][order]))
    )
    selected = order[rank >= marks["spare"][order]]
    selected = selected[
        np.lexsort([marks["first_doc"][selected], marks["doc_id"][selected]])
    ]
    doc_id = marks["doc_id"][selected]
    bucket = marks["first_doc"][selected]
    is_first = is_run_start(doc_id, bucket)
    return {"doc_id": doc_id[is_first], "circle": bucket[is_first]}


def _split_buckets_into_chunks(members: DataFrame) -> DataFrame:
    """Split buckets into task-sized chunks. Large buckets are randomly split twice to connect dense groups."""
    assignments = members.select(
        "doc_id", "text", F.inline("circles"), F.col("doc_id").alias("component")
    )
    replicated = assignments.withColumn(
        "deal", F.explode(F.sequence(F.lit(1), F.least("chunks", F.lit(2))))
    )
    return replicated.withColumn(
        "tile", F.array("deal", random_chunk(F.col("chunks"), F.col("deal")))
    )


def _build_chunk_pairs(
    assignments: DataFrame, components: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Build the chunk pairs left to compare in large buckets. Tiles are searched whole, so self-pairs are skipped."""
    assignments = assignments.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    assignments = materialize(
        assignments.withColumn("component", F.coalesce("component", "doc_id"))
    )
    return assign_tiles(assignments, chunk_bytes).filter("chunk != partner")


def _find_tile_links(tiles: DataFrame, join: _JaccardJoin) -> DataFrame:
    tiles = tiles.select("circle", "tile", "component", "text")
    return map_groups(
        tiles, ["circle", "tile"], join.connect, "node bigint, component bigint"
    )


@dataclass(frozen=True)
class _JaccardJoin:
    """Executor-side steps of the Jaccard similarity join."""

    shingle_words: int
    threshold: Fraction

    def shingles(self, block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return Words.of(pc.ascii_lower(block["text"])).shingles(self.shingle_words)

    def digest(self, block: pa.RecordBatch) -> Columns:
        shingles, offsets = self.shingles(block)
        high, low = (
            group_sums(values, offsets).view(np.int64)
            for values in (shingles, mix64(shingles))
        )
        return {"n_shingles": np.diff(offsets), "high": high, "low": low}

    def differences(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between a set of this size and any set that meets the threshold."""
        return (
            size
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )

    def bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Assign sets to size bands, returning the set index and the band's upper bound for each assignment.

        A pair is compared in the band of its smaller set. Bands are wide enough that this is either the larger set's
        own band or the one below.
        """
        upper_bounds = [1]
        ratio = max(_BAND_RATIO, 1 / self.threshold)
        while upper_bounds[-1] < sizes.max(initial=0):
            upper_bounds.append(math.ceil((upper_bounds[-1] + 1) * ratio))
        min_match_size = -(
            -sizes * self.threshold.numerator // self.threshold.denominator
        )
        own_band = np.searchsorted(upper_bounds, sizes)
        min_band = np.searchsorted(upper_bounds, min_match_size)
        row, band_offset = enumerate_groups((sizes > 0) * (own_band - min_band + 1))
        return row, np.array(upper_bounds)[own_band[row] - band_offset]

    def mark_blocks(self, batch: pa.RecordBatch) -> Fingerprints:
        """Return a fingerprint for each sketch block. A block's value is the XOR of its shingle hashes.

        Empty blocks carry no information about the text, so they are emitted only if a sketch has too few others.
        """
        shingles, offsets = self.shingles(batch)
        sizes = np.diff(offsets)
        row, upper_bound = self.bands(sizes)
        n_required = self.differences(np.minimum(sizes[row], upper_bound)) + 1
        widths = 2 * self.differences(upper_bound) + 32
        block_offsets = counts_to_offsets(widths)
        sketch, position = enumerate_groups(sizes[row])
        hashes = shingles[offsets[row][sketch] + position]
        blocks = np.zeros(block_offsets[-1], np.uint64)
        np.bitwise_xor.at(
            blocks,
            block_offsets[sketch]
            + ((hashes >> 32).view(np.int64) * widths[sketch] >> 32),
            hashes,
        )

        sketch, position = enumerate_groups(widths)
        empty_cumsum = counts_to_offsets(blocks == 0)
        n_surplus = widths - np.diff(empty_cumsum[block_offsets]) - n_required
        mask = (blocks != 0) | (
            empty_cumsum[1:] <= (empty_cumsum[block_offsets[:-1]] - n_surplus)[sketch]
        )
        sketch, position = sketch[mask], position[mask]
        return {
            "key": mix64(blocks[mask] ^ mix64((upper_bound[sketch] << 32) + position)),
            "doc_id": batch["doc_id"].to_numpy()[row][sketch],
            "start": upper_bound[sketch],
            "spare": np.maximum(n_surplus, 0)[sketch],
        }

    def verifier(self, tile: pa.RecordBatch) -> Callable[[int, np.ndarray], list[int]]:
        """Return a function that filters candidate rows of the tile to those similar to a given row."""
        shingles, offsets = self.shingles(tile)
        sizes = np.diff(offsets)
        shingle_sets = np.split(shingles, offsets[1:-1])
        sketches = build_parity_sketches(shingles, sizes)
        numerator, denominator = self.threshold.as_integer_ratio()

        def find_similar(row: int, candidates: np.ndarray) -> list[int]:
            max_diffs = (
                (sizes[row] + sizes[candidates])
                * (denominator - numerator)
                // (denominator + numerator)
            )
            passes_filter = (
                np.bitwise_count(sketches[candidates] ^ sketches[row]).sum(axis=1)
                <= max_diffs
            )
            return [
                candidate
                for candidate, max_diff in zip(
                    candidates[passes_filter], max_diffs[passes_filter]
                )
                if len(
                    np.setxor1d(
                        shingle_sets[row], shingle_sets[candidate], assume_unique=True
                    )
                )
                <= max_diff
            ]

        return find_similar

    def count(self, tile: pa.RecordBatch) -> Columns:
        """Count each member's links to its partner chunk. A pair sharing several buckets counts only in the first."""
        doc_id, copies, chunk, partner = (
            tile[name].to_numpy() for name in ("doc_id", "copies", "chunk", "partner")
        )
        buckets, counts = flatten(tile["circles"])
        is_earlier = buckets.to_numpy() < tile["circle"][0].as_py()
        member = enumerate_groups(counts)[0][is_earlier]
        buckets = buckets.to_numpy()[is_earlier]
        find_similar = self.verifier(tile)
        n_links = np.zeros(len(tile), np.int64)
        for row in range(len(tile)):
            is_candidate = (doc_id > doc_id[row]) & (chunk == partner[row])
            is_candidate[member[np.isin(buckets, buckets[member == row])]] = False
            neighbors = find_similar(row, np.flatnonzero(is_candidate))
            n_links[row] += copies[neighbors].sum()
            n_links[neighbors] += copies[row]
        return {"original": doc_id[n_links > 0], "n_links": n_links[n_links > 0]}

    def connect(self, tile: pa.RecordBatch) -> Columns:
        """Return spanning links that connect all components in a tile that contain similar documents."""
        find_similar = self.verifier(tile)
        component = tile["component"].to_numpy()
        links, unvisited = {}, np.argsort(component)
        while len(unvisited):
            root = component[unvisited[0]]
            frontier, discovered = [], [unvisited[0]]
            while len(unvisited) and (discovered or frontier):
                if discovered:
                    links |= dict.fromkeys(component[discovered], root)
                    is_connected = np.isin(component[unvisited], component[discovered])
                    frontier.extend(unvisited[is_connected])
                    unvisited = unvisited[~is_connected]
                discovered = find_similar(frontier.pop(), unvisited)
        return {"node": list(links), "component": list(links.values())}


def build_parity_sketches(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build a bit vector for each of the concatenated shingle sets, in which every shingle flips one bit."""
    width = int(sizes.max()) * _SKETCH_BITS_PER_SHINGLE // 64 + 1
    word_index = (
        np.repeat(np.arange(len(sizes)) * width, sizes)
        + (shingles >> 6).view(np.int64) % width
    )
    sketches = np.zeros(len(sizes) * width, np.uint64)
    np.bitwise_xor.at(sketches, word_index, np.uint64(1) << (shingles & 63))
    return sketches.reshape(len(sizes), width)
