"""Find duplicate fingerprints, such as hashed word windows, across a large corpus.

There is about one fingerprint per word, so they are shuffled as arrays rather than rows. Texts are never shuffled:

1. Each block of documents pre-aggregates its fingerprints and sends one representative per distinct key to that key's
   bucket. Even a hot key is therefore aggregated from only one record per block.
2. Each bucket sums the counts, drops the unique keys, and returns the rest to their source blocks.
3. Each block computes its output from its duplicate fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattmill.llm.arrays import (
    flatten,
    group_min,
    factorize_keys,
    make_list_array,
    mix64,
    run_offsets,
)
from wattmill.llm.blocks import Columns, map_blocks, map_groups
from wattmill.session import get_shuffle_partitions

Fingerprints = dict[str, np.ndarray]

FINGERPRINTS_PER_BUCKET = 500_000
KEY_TOTAL_FIELDS = ("key", "copies", "first_doc")

_PASSING_LOT = 1024
_NUMPY_TYPES = {"boolean": bool, "int": np.int32, "bigint": np.int64}


def map_duplicate_fingerprints(
    df: DataFrame,
    extract_fingerprints: Callable[[pa.RecordBatch], Fingerprints],
    fields: Mapping[str, str],
    estimated_count: int,
    return_fields: Sequence[str],
    process_duplicates: Callable[[Fingerprints], Columns],
    schema: str,
) -> DataFrame:
    """For each block of ``df``, call ``process_duplicates`` on the fingerprints whose key is not unique in the corpus.

    ``extract_fingerprints`` gives each fingerprint a 64-bit ``key``, a position (``doc_id`` and ``start``), and any
    extra ``fields``, which map names to SQL types. An optional ``check`` field extends the key. Declaring ``key`` as
    ``int`` halves its shuffle size, at the cost of about one false positive per 10,000 unique fingerprints.
    ``estimated_count`` is the approximate total number of fingerprints, used to size the buckets.

    The returned fingerprints contain only ``return_fields``. These may also include ``later``, which is true if the
    key occurs at an earlier position, and ``KEY_TOTAL_FIELDS``, which ``propagate_key_totals`` uses to give every
    fingerprint its key's ``copies`` and ``first_doc``.
    """
    num_buckets = max(
        get_shuffle_partitions(df.sparkSession),
        estimated_count // FINGERPRINTS_PER_BUCKET,
    )
    shuffle_types = {
        "key": "bigint",
        "doc_id": "bigint",
        "start": "int",
        **fields,
        "copies": "int",
    }
    available_types = {
        **shuffle_types,
        "copies": "bigint",
        "first_doc": "bigint",
        "later": "boolean",
    }
    return_types = {name: available_types[name] for name in return_fields}

    def bucket_fingerprints(block: pa.RecordBatch) -> Columns:
        fingerprints = extract_fingerprints(block)
        block_id = block["doc_id"].to_numpy()[:1]
        group_ids = _get_key_group_ids(fingerprints)
        index = np.arange(len(fingerprints["key"]))
        first_index = group_min(index, group_ids)
        is_first = first_index == index
        fingerprints["copies"] = np.where(
            is_first, np.bincount(group_ids)[group_ids], 0
        )
        # Only each key's first fingerprint is aggregated. The rest pass through arbitrary buckets in small chunks.
        bucket = (
            np.where(
                is_first, fingerprints["key"], mix64(block_id + index // _PASSING_LOT)
            )
            >> 32
        ) * np.uint64(num_buckets) >> 32
        # Duplicate rows produce fingerprints at the same position, which are not additional occurrences.
        keep_mask = (
            is_first
            | (fingerprints["doc_id"][first_index] != fingerprints["doc_id"])
            | (fingerprints["start"][first_index] != fingerprints["start"])
        )
        bucket_ids, packed = _pack_fingerprints(
            fingerprints,
            shuffle_types,
            bucket.astype(np.min_scalar_type(num_buckets)),
            keep_mask,
        )
        return {
            "bucket": bucket_ids,
            "home": block_id.repeat(len(bucket_ids)),
            **packed,
        }

    def aggregate_bucket(batch: pa.RecordBatch) -> Columns:
        fingerprints = _unpack_fingerprints(batch, shuffle_types)
        row_indices = np.repeat(np.arange(len(batch)), flatten(batch["key"])[1])
        representatives = np.flatnonzero(fingerprints["copies"])
        group_ids = _get_key_group_ids(fingerprints, representatives)
        doc_id = fingerprints["doc_id"][representatives]
        start = fingerprints["start"][representatives]
        first_doc = group_min(doc_id, group_ids)
        first_start = group_min(
            np.where(doc_id == first_doc, start, np.iinfo(np.int32).max), group_ids
        )
        totals = np.bincount(group_ids, fingerprints["copies"][representatives])[
            group_ids
        ]
        fingerprints |= {
            name: np.zeros(len(row_indices), np.int64)
            for name in ("copies", "first_doc")
        }
        fingerprints["later"] = np.ones(len(row_indices), bool)
        (
            fingerprints["copies"][representatives],
            fingerprints["first_doc"][representatives],
        ) = (totals, first_doc)
        fingerprints["later"][representatives] = (doc_id != first_doc) | (
            start != first_start
        )
        matched_rows, packed = _pack_fingerprints(
            fingerprints, return_types, row_indices, fingerprints["copies"] != 1
        )
        return {"home": batch["home"].take(matched_rows), **packed}

    # Sort so that a retried task produces the same blocks, and therefore the same shuffle output.
    sorted_df = df.sortWithinPartitions(
        "doc_id", *(name for name in df.columns if name != "doc_id")
    )
    bucketed_df = map_blocks(
        sorted_df,
        bucket_fingerprints,
        f"bucket int, home bigint, {_build_array_schema(shuffle_types)}",
    )
    duplicates_df = map_groups(
        bucketed_df,
        ["bucket"],
        aggregate_bucket,
        f"home bigint, {_build_array_schema(return_types)}",
    )
    return map_groups(
        duplicates_df,
        ["home"],
        lambda group: process_duplicates(_unpack_fingerprints(group, return_types)),
        schema,
    )


def propagate_key_totals(fingerprints: Fingerprints) -> Fingerprints:
    """Copy ``copies`` and ``first_doc`` from each key's representative to all fingerprints with that key."""
    index = np.arange(len(fingerprints["key"]))
    representatives = group_min(
        np.where(fingerprints["copies"] > 0, index, len(index)),
        _get_key_group_ids(fingerprints),
    )
    return fingerprints | {
        name: fingerprints[name][representatives] for name in ("copies", "first_doc")
    }


def _get_key_group_ids(
    fingerprints: Fingerprints, indices: np.ndarray | slice = slice(None)
) -> np.ndarray:
    return factorize_keys(
        *(
            fingerprints[name][indices]
            for name in ("key", "check")
            if name in fingerprints
        )
    )


def _build_array_schema(fields: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` array<{sql_type}>" for name, sql_type in fields.items())


def _pack_fingerprints(
    fingerprints: Fingerprints,
    fields: Mapping[str, str],
    targets: np.ndarray,
    keep_mask: np.ndarray,
) -> tuple[np.ndarray, Columns]:
    """Group the selected fingerprints by target, returning the distinct targets and one row of arrays for each."""
    order = np.flatnonzero(keep_mask)[np.argsort(targets[keep_mask], kind="stable")]
    offsets = run_offsets(targets[order])
    columns = {
        name: make_list_array(
            fingerprints[name].astype(_NUMPY_TYPES[sql_type])[order], offsets
        )
        for name, sql_type in fields.items()
    }
    return targets[order[offsets[:-1]]], columns


def _unpack_fingerprints(
    batch: pa.RecordBatch, fields: Mapping[str, str]
) -> Fingerprints:
    return {
        name: batch[name].flatten().to_numpy(zero_copy_only=False) for name in fields
    }
