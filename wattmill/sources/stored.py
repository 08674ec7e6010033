"""Parquet tables with atomic commits.

Spark's overwrite mode deletes before it writes, so a job that fails midway leaves a corrupt table,
and a merge cannot read the partitions it replaces. Here each commit is a plain Parquet write to a
new folder, followed by a small manifest listing the folders that make up the new table
version::

    <path>/data/write__id=<id>/[<partition column>=<day>/]part-*.parquet
    <path>/versions/<number>.json

A table supports one writer at a time. Files are never deleted; ``unused_folders`` lists what a
retention job can remove.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattmill.distributed.ordering import sort_with_balanced_partitions
from wattmill.distributed.skew import (
    TASK_ROWS_KEY,
    fits_broadcast,
    join_lookup,
    rebalance_salted,
    get_int_config,
    split_by_bloom_filter,
)
from wattmill.session import small_splits
from wattmill.sources.folders import Folder
from wattmill.workspace import materialize

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Spark infers a partition column from this prefix. Like all internal columns, it contains a double underscore,
# so it cannot collide with a normalized column name.
_WRITE_ID_PREFIX = "write__id="
# Files are sorted by the first of these columns in the table, so that selective lookups can skip most rows.
_SORT_KEYS = ("meter_id", "plant_id")


class FileGroup(NamedTuple):
    """The files added to one partition by a single write."""

    write: str
    folder: str
    batch: int | None

    @property
    def partition(self) -> date | None:
        value = self.folder.partition("=")[2]
        return None if value in ("", _NULL_PARTITION) else date.fromisoformat(value)


def distinct_days(rows: DataFrame, date_col: Column | str) -> set[date | None]:
    """Collect the distinct values of a date column. Dates have low cardinality, so they fit on the driver."""
    return {row[0] for row in rows.select(date_col).distinct().collect()}


def _filter_by_keys(
    rows: DataFrame, keys: DataFrame, small: bool, how: str = "left_semi"
) -> DataFrame:
    """Semi-join ``rows`` with ``keys``, or anti-join with ``left_anti``. The struct key makes the join null-safe."""
    join_key = F.struct(*keys.columns).alias("__key")
    return join_lookup(
        rows.select("*", join_key),
        keys.distinct().select(join_key),
        ["__key"],
        how,
        small,
    ).drop("__key")


def _version_file(version: int) -> str:
    return f"{version:012d}.json"


def _find_latest_version(versions_folder: Folder) -> int:
    """Find the latest version by exponential search, which relies on version numbers being contiguous."""
    upper_bound = 1
    while versions_folder.has(_version_file(upper_bound)):
        upper_bound *= 2
    return (
        bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2 + 1,
            key=lambda n: not versions_folder.has(_version_file(n)),
        )
        - 1
    )


class StoredTable:
    """A table at ``path``, optionally partitioned by the date column ``partition_by``.

    Set ``salted`` for raw data, where unbounded duplicates of a row can skew writes.
    Pass ``arranged`` to skip the write shuffle when each task already holds rows for only a few partitions.
    Extra keyword arguments (``notes``) are stored as commit metadata, which jobs use to track their progress.
    """

    fold_batches = 32

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        salted: bool = False,
    ) -> None:
        self.spark = spark
        self.salted = salted
        self.path = path.rstrip("/")
        self._versions = Folder(spark, f"{self.path}/versions")
        self.version = _find_latest_version(self._versions)
        manifest = (
            json.loads(self._versions.read_text(_version_file(self.version)))
            if self.version
            else {}
        )
        self.partition_by: str | None = partition_by or manifest.get("partition_by")
        self.notes: dict = manifest.get("notes", {})
        self._schema = manifest.get("schema")
        self._pieces = [FileGroup(*entry) for entry in manifest.get("pieces", [])]

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def schema(self) -> StructType:
        """The table schema. Unlike ``read``, this does not trigger a file listing."""
        if not self.exists:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        return StructType.fromJson(self._schema)

    def partitions(self, batch: int | None = None) -> set[date | None]:
        """Return the non-empty partitions, optionally only those with rows from ``batch``."""
        return {
            fg.partition for fg in self._pieces if batch is None or fg.batch == batch
        }

    def read(
        self,
        partitions: Collection[date | None] | None = None,
        before_batch: int | None = None,
    ) -> DataFrame:
        """Read the stored rows, optionally limited to ``partitions`` and to batches before ``before_batch``."""
        file_groups = [
            fg
            for fg in self._pieces
            if partitions is None or fg.partition in partitions
        ]
        if before_batch is not None:
            file_groups = [
                fg for fg in file_groups if fg.batch is None or fg.batch < before_batch
            ]
        return self._scan(file_groups)

    def current(self, partitions: Collection[date | None] | None = None) -> DataFrame:
        """Return the current rows, which are the input to a rewrite.

        Here every stored row is current; a ``MergeOnReadTable`` also stores superseded versions.
        """
        return self.read(partitions)

    def read_groups(
        self, group_keys: DataFrame, before_batch: int | None = None
    ) -> DataFrame:
        """Read the rows matching ``group_keys``, a materialized DataFrame of key columns and the partition column.

        The scan is pruned to the keys' partitions and to their range of meter or plant IDs.
        """
        rows = self._spanned(group_keys, before_batch)
        small = fits_broadcast(group_keys)
        return _filter_by_keys(
            rows if small else split_by_bloom_filter(rows, group_keys)[0],
            group_keys,
            small,
        )

    def summarize_groups(
        self, group_keys: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Aggregate the rows that ``read_groups`` selects. ``aggregate`` must work per group and keep the key columns.

        Keys too large to broadcast are joined after aggregation, so the join does not shuffle the raw rows.
        """
        rows = self._spanned(group_keys)
        if fits_broadcast(group_keys):
            return aggregate(_filter_by_keys(rows, group_keys, small=True))
        with small_splits(self.spark):
            return _filter_by_keys(
                materialize(aggregate(split_by_bloom_filter(rows, group_keys)[0])),
                group_keys,
                small=False,
            )

    def _spanned(
        self, group_keys: DataFrame, before_batch: int | None = None
    ) -> DataFrame:
        key = next(
            name
            for name in (*_SORT_KEYS, *group_keys.columns)
            if name in group_keys.columns
        )
        key_ranges = (
            group_keys.groupBy(self.partition_by).agg(F.min(key), F.max(key)).collect()
        )
        rows = self.read({partition for partition, _, _ in key_ranges}, before_batch)
        if key_ranges and key in _SORT_KEYS:
            rows = rows.filter(
                F.col(key).between(
                    min(row[1] for row in key_ranges), max(row[2] for row in key_ranges)
                )
            )
        return rows

    def read_batch(self, batch: int) -> DataFrame:
        return self._scan([fg for fg in self._pieces if fg.batch == batch])

    def replace(
        self,
        rows: DataFrame,
        order: Sequence[Column | str] = (),
        arranged: bool = False,
        **notes,
    ) -> StoredTable:
        """Overwrite the table's data and schema with ``rows``, sorted by ``order`` if given."""
        return self._commit(
            rows, self._write(rows, order=order, arranged=arranged), notes
        )

    def append(
        self, rows: DataFrame, batch: int, arranged: bool = False, **notes
    ) -> StoredTable:
        """Append the latest batch idempotently, replacing any earlier attempt with the same batch ID."""
        retained = self._folded([fg for fg in self._pieces if fg.batch != batch])
        return self._commit(
            rows,
            retained + self._write(self._conform(rows), batch, arranged=arranged),
            self.notes | notes,
        )

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[date | None],
        arranged: bool = False,
        **notes,
    ) -> StoredTable:
        """Overwrite ``partitions`` with ``rows``, leaving the files of other partitions untouched."""
        retained = [fg for fg in self._pieces if fg.partition not in partitions]
        return self._commit(
            rows,
            retained + self._write(self._conform(rows), arranged=arranged),
            self.notes | notes,
        )

    def merge(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        **notes,
    ) -> StoredTable:
        """Upsert ``changes``, applying ``combine`` to each key's old and new rows. A key must stay in one partition.

        Only affected partitions are rewritten, and their unmatched rows bypass ``combine``.
        """
        if not self.exists:
            return self.replace(combine(changes), **notes)
        changes = materialize(changes)
        affected_days = distinct_days(changes, self.partition_by)
        stored_days_sql = ", ".join(
            [
                "NULL",
                *(f"DATE '{day}'" for day in affected_days & self.partitions() if day),
            ]
        )
        candidates = changes.filter(
            f"`{self.partition_by}` IS NULL OR `{self.partition_by}` IN ({stored_days_sql})"
        )
        return self._rewrite(
            affected_days,
            candidates.select(*keys),
            lambda existing: combine(existing.unionByName(changes)),
            notes,
        )

    def replace_groups(
        self, group_keys: DataFrame, rows: DataFrame, **notes
    ) -> StoredTable:
        """Replace all stored rows matching ``group_keys`` with ``rows``.

        ``group_keys`` contains the key columns and the partition column, and should be materialized.
        """
        if not self.exists:
            return self.replace(rows, **notes)
        return self._rewrite(
            distinct_days(group_keys, self.partition_by),
            group_keys,
            lambda _: rows,
            notes,
        )

    def compact(self) -> str:
        """Compact the table into a single plain Parquet folder if needed, and return the folder's path."""
        write_ids = {fg.write for fg in self._pieces}
        if len(write_ids) != 1 or len(self._pieces) != len(self._written(*write_ids)):
            write_id = self._write_folder(self.current())
            self._commit(self.read(), self._written(write_id), self.notes)
            return self._folder(write_id)
        return self._folder(*write_ids)

    def unused_folders(self) -> list[str]:
        """List folders left by overwrites and uncommitted writes. They can be deleted once no job uses the table."""
        referenced = {(fg.write, fg.folder) for fg in self._pieces}
        write_ids = [
            name.removeprefix(_WRITE_ID_PREFIX)
            for name in Folder(self.spark, f"{self.path}/data").names()
        ]
        unused = []
        for write_id in write_ids:
            folders = [fg.folder for fg in self._written(write_id)]
            stale = [
                folder for folder in folders if (write_id, folder) not in referenced
            ]
            unused += [
                self._folder(write_id, folder)
                for folder in ([""] if stale == folders else stale)
            ]
        return unused

    def _rewrite(
        self,
        partitions: set[date | None],
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        notes: dict,
    ) -> StoredTable:
        """Rewrite ``partitions``, applying ``transform`` to the rows matching ``keys``.

        Other rows are copied without a shuffle, unless their files are small enough to be worth compacting.
        """
        candidates = self.current(partitions)
        small = fits_broadcast(keys)
        if small:
            unchanged = _filter_by_keys(candidates, keys, small, "left_anti")
            updated = transform(_filter_by_keys(candidates, keys, small))
        else:
            candidates, unchanged = split_by_bloom_filter(candidates, keys)
            candidates = materialize(candidates)
            updated = _filter_by_keys(candidates, keys, small, "left_anti").unionByName(
                transform(_filter_by_keys(candidates, keys, small))
            )
        preserve_layout = self._has_large_files(partitions)
        rows = unchanged.unionByName(
            self._gathered(updated) if preserve_layout else updated
        )
        return self.replace_partitions(
            rows, partitions, arranged=preserve_layout, **notes
        )

    def _has_large_files(self, partitions: set[date | None]) -> bool:
        """Check that each partition has one file group and files average at least 10% of the target rows per task."""
        file_groups = [fg for fg in self._pieces if fg.partition in partitions]
        if not file_groups or len(file_groups) > len(self._by_partition(file_groups)):
            return False
        stored_df = self._scan(file_groups)
        return 10 * stored_df.count() >= len(
            stored_df._jdf.inputFiles()
        ) * get_int_config(self.spark, TASK_ROWS_KEY)

    def _folder(self, write_id: str, folder: str = "") -> str:
        return f"{self.path}/data/{_WRITE_ID_PREFIX}{write_id}/{folder}".rstrip("/")

    def _scan(self, file_groups: Sequence[FileGroup]) -> DataFrame:
        schema = self.schema
        if not file_groups:
            return (
                self.spark.range(0)
                .select([F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
                .limit(0)
            )
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(
            *[self._folder(fg.write, fg.folder) for fg in file_groups]
        ).select(schema.names)

    def _folded(self, file_groups: list[FileGroup]) -> list[FileGroup]:
        """Compact a partition's batches into one file group once there are ``fold_batches`` of them.

        Compacted file groups have no batch ID, so they are not selected again.
        """
        partition_batches = self._by_partition(
            [fg for fg in file_groups if fg.batch is not None]
        ).values()
        to_compact = {
            fg
            for batches in partition_batches
            if len(batches) >= self.fold_batches
            for fg in batches
        }
        return (
            self._fold(
                sorted(to_compact), [fg for fg in file_groups if fg not in to_compact]
            )
            if to_compact
            else file_groups
        )

    def _fold(
        self, to_compact: list[FileGroup], remaining: list[FileGroup]
    ) -> list[FileGroup]:
        return remaining + self._write(self._scan(to_compact))

    def _by_partition(
        self, file_groups: list[FileGroup] | None = None
    ) -> dict[date | None, list[FileGroup]]:
        by_partition = defaultdict(list)
        for fg in self._pieces if file_groups is None else file_groups:
            by_partition[fg.partition].append(fg)
        return by_partition

    def _conform(self, rows: DataFrame) -> DataFrame:
        if self.exists:
            expected_dtypes = {
                field.name: field.dataType.simpleString() for field in self.schema
            }
            if dict(rows.dtypes) != expected_dtypes:
                raise ValueError(
                    f"{self.path} has the columns {expected_dtypes}, not {dict(rows.dtypes)}"
                )
        return rows

    def _write(
        self,
        rows: DataFrame,
        batch: int | None = None,
        order: Sequence[Column | str] = (),
        arranged: bool = False,
    ) -> list[FileGroup]:
        return self._written(self._write_folder(rows, order, arranged), batch)

    def _gathered(self, rows: DataFrame) -> DataFrame:
        return (
            rebalance_salted(rows, self.partition_by)
            if self.salted
            else rows.hint("rebalance", self.partition_by)
        )

    def _write_folder(
        self,
        rows: DataFrame,
        order: Sequence[Column | str] = (),
        arranged: bool = False,
    ) -> str:
        """Write ``rows`` to a new folder and return the write ID.

        Every layout produces few files per partition while still spreading very large partitions across many tasks.
        """
        partition_cols = [self.partition_by] if self.partition_by else []
        if order:
            rows = sort_with_balanced_partitions(rows, [*partition_cols, *order])
        elif partition_cols:
            rows = rows if arranged else self._gathered(rows)
            rows = rows.sortWithinPartitions(
                *partition_cols, *[key for key in _SORT_KEYS if key in rows.columns][:1]
            )
        write_id = f"w{uuid.uuid4().hex[:16]}"
        with small_splits(rows.sparkSession):
            rows.write.parquet(
                self._folder(write_id), partitionBy=partition_cols or None
            )
        return write_id

    def _written(self, write_id: str, batch: int | None = None) -> list[FileGroup]:
        folders = (
            Folder(self.spark, self._folder(write_id)).names()
            if self.partition_by
            else [""]
        )
        return [FileGroup(write_id, folder, batch) for folder in folders]

    def _commit(
        self, rows: DataFrame, file_groups: list[FileGroup], notes: dict
    ) -> StoredTable:
        version = self.version + 1
        schema = rows.schema.jsonValue()
        manifest = {
            "version": version,
            "partition_by": self.partition_by,
            "notes": notes,
            "schema": schema,
        }
        self._versions.add_text(
            _version_file(version), json.dumps(manifest | {"pieces": file_groups})
        )
        self.version, self.notes, self._schema, self._pieces = (
            version,
            notes,
            schema,
            file_groups,
        )
        return self
