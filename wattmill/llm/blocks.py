"""Run NumPy code over a corpus in bounded-size blocks and join the results back to the input rows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextvars import copy_context
from functools import wraps
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattmill.llm.arrays import make_list_array, run_offsets
from wattmill.session import using_settings
from wattmill.workspace import discarding_scratch, materialize

Columns = Mapping[str, Any]

BLOCK_BYTES = 2 * 2**20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_BYTES = 128
_VALUES_PER_SLICE = 1024
_LOW_DISK_USAGE_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def settled(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-pass job, whose first argument is a DataFrame, to run eagerly.

    The result is materialized to shared storage, so losing an executor later never recomputes the full lineage.
    Shuffle files are cleaned up after each pass, and intermediate tables are deleted when the job ends.
    """

    @wraps(compute)
    def wrapper(rows: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        caller_context = copy_context()
        with using_settings(
            rows.sparkSession, _LOW_DISK_USAGE_CONFIG
        ), discarding_scratch():
            return caller_context.run(materialize, compute(rows, *args, **kwargs))

    return wrapper


def select_valid_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` for comparison, dropping rows where either is null."""
    return docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).dropna()


def count_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def split_into_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks with a total ``weight`` of about ``BLOCK_BYTES``. Rows are never split."""
    for batch in batches:
        weights = batch["weight"].fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
        num_blocks = max(round(weights.sum() / BLOCK_BYTES), 1)
        for start, end in pairwise(
            run_offsets(
                (np.cumsum(weights) - weights) * num_blocks // max(weights.sum(), 1)
            )
        ):
            yield batch.slice(start, end - start)
    # Python workers are reused across tasks. Release unused memory so idle workers don't hold their peak allocation.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about one block instead of the default 64 MB, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, BLOCK_BYTES)


def with_row_weight(rows: DataFrame) -> DataFrame:
    """Prepare rows for ``split_into_blocks``, defaulting a missing ``weight`` column to the text size in bytes."""
    _limit_arrow_batch_size(rows.sparkSession)
    return (
        rows
        if "weight" in rows.columns
        else rows.withColumn("weight", F.octet_length("text"))
    )


def _make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.record_batch(
        [pa.array(columns[field.name]).cast(field.type) for field in fields], fields
    )


def map_blocks(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each block, producing any number of rows matching ``schema``."""
    to_batch = _make_batch_builder(schema)
    return with_row_weight(rows).mapInArrow(
        lambda batches: (to_batch(func(block)) for block in split_into_blocks(batches)),
        schema,
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group, producing any number of ``schema`` rows. The caller must bound the group size."""
    to_batch = _make_batch_builder(schema)
    return rows.groupBy(*keys).applyInArrow(
        lambda group: pa.Table.from_batches(
            [to_batch(func(pa.concat_batches(group.to_batches())))]
        ),
        schema,
    )


def with_computed_columns(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    **inputs: Column,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to blocks of ``inputs``, one output row per input row."""
    to_batch = _make_batch_builder(schema)

    def compute(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in split_into_blocks(map(pa.RecordBatch.from_struct_array, columns)):
            yield to_batch(func(block)).to_struct_array()

    _limit_arrow_batch_size(rows.sparkSession)
    if "weight" not in inputs:
        inputs["text"] = inputs["text"].cast("string")
        inputs["weight"] = F.octet_length(inputs["text"])
    result_schema = StructType.fromDDL(schema)
    computed = F.arrow_udf(compute, result_schema)(
        F.struct(*(column.alias(name) for name, column in inputs.items()))
    )
    temp_column = _unused_column_name(rows)
    # A generator stops Spark from duplicating the UDF in downstream filters; the outer variant also prevents inferred ones.
    return (
        rows.withColumn(temp_column, F.array(computed))
        .drop(*result_schema.names)
        .select("*", F.inline_outer(temp_column))
        .drop(temp_column)
    )


def rewrite_documents(
    docs: DataFrame,
    findings: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Add columns computed from each document's ``text`` and its matching ``findings`` row (null if unmatched)."""
    temp_column = _unused_column_name(docs)
    field_names = [name for name in findings.columns if name != "doc_id"]
    joined = join_findings(
        docs, findings.select("doc_id", F.struct(*field_names).alias(temp_column))
    )
    inputs = {name: F.col(temp_column)[name] for name in field_names}
    return with_computed_columns(
        joined, func, schema, text=F.col("text"), **inputs
    ).drop(temp_column)


def never_broadcast(findings: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a stored table that grows with the corpus.

    Spark might otherwise broadcast it based on its file size, which is about a twentieth of its in-memory size.
    """
    return findings.hint("merge")


def join_findings(
    rows: DataFrame, findings: DataFrame, key: str = "doc_id", small: bool = False
) -> DataFrame:
    """Left join ``findings``, which must have at most one row per ``key``. Set ``small`` to broadcast it."""
    temp_key = _unused_column_name(rows, findings)
    findings = (F.broadcast if small else never_broadcast)(
        findings.withColumnRenamed(key, temp_key)
    )
    return (
        rows.drop(*findings.columns)
        .join(findings, F.col(key) == F.col(temp_key), "left")
        .drop(temp_key)
    )


def _unused_column_name(*dfs: DataFrame) -> str:
    name = "spare"
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def sum_over_partitions(
    rows: DataFrame,
    summarize: Callable[[Iterator[pa.RecordBatch]], np.ndarray | None],
    size: int,
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``summarize`` returns for each partition, skipping None results.

    Executors sum the vectors slice by slice, so the driver collects only one vector regardless of the partition count.
    """
    schema = "first int, values array<double>"
    to_batch = _make_batch_builder(schema)
    offsets = np.append(np.arange(0, size, _VALUES_PER_SLICE), size)

    def emit_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (vector := summarize(batches)) is not None:
            yield to_batch(
                {"first": offsets[:-1], "values": make_list_array(vector, offsets)}
            )

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(float)
        for batch in batches:
            for offset, values in zip(batch["first"].to_pylist(), batch["values"]):
                sums[offset] += values.values.to_numpy()
        if sums:
            yield to_batch({"first": list(sums), "values": list(sums.values())})

    total = np.zeros(size)
    for offset, values in (
        rows.mapInArrow(emit_slices, schema)
        .repartition("first")
        .mapInArrow(sum_slices, schema)
        .collect()
    ):
        total[offset : offset + len(values)] = values
    return total
