"""Merge-on-read tables. Streams append their updates, so a batch's cost depends only on the rows it changes."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.operators.versions import latest
from wattmill.sources.stored import FileGroup, StoredTable


class MergeOnReadTable(StoredTable):
    """A table of row versions that ``resolve`` reduces to the current rows. A key must stay in one partition.

    Versions are resolved on read, and permanently compacted once a partition accumulates ``fold_batches`` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None,
        resolve: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(spark, path, partition_by)
        self.resolve = resolve

    def current(self, partitions: Collection[date | None] | None = None) -> DataFrame:
        """Return the current rows.

        Each batch must already be resolved when written, so a partition with a single file group needs no shuffle.
        """
        selected = self.partitions() if partitions is None else set(partitions)
        to_merge = selected & {
            partition
            for partition, file_groups in self._by_partition().items()
            if len(file_groups) > 1
        }
        resolved_df = self.read(selected - to_merge)
        return (
            resolved_df.unionByName(self.resolve(self.read(to_merge)))
            if to_merge
            else resolved_df
        )

    def current_of(
        self, group_keys: DataFrame, before_batch: int | None = None
    ) -> DataFrame:
        """Return the current rows matching ``group_keys``; see ``read_groups``."""
        return self.resolve(self.read_groups(group_keys, before_batch))

    def _fold(
        self, to_compact: list[FileGroup], remaining: list[FileGroup]
    ) -> list[FileGroup]:
        folders = {fg.folder for fg in to_compact}
        to_rewrite = to_compact + [fg for fg in remaining if fg.folder in folders]
        return [fg for fg in remaining if fg.folder not in folders] + self._write(
            self.resolve(self._scan(to_rewrite))
        )


class KeyedTable:
    """A table with one row per value of ``keys`` that supports batch upserts and deletes."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None,
        keys: Sequence[str],
    ) -> None:
        self.keys = list(dict.fromkeys([*keys, partition_by] if partition_by else keys))
        self.versions = MergeOnReadTable(spark, path, partition_by, self._newest)

    @property
    def exists(self) -> bool:
        return self.versions.exists

    def revise(
        self,
        updates: DataFrame,
        batch_id: int,
        outdated: DataFrame | None = None,
        **notes,
    ) -> None:
        """Upsert ``updates`` and delete any other keys in ``outdated``. A retried batch replaces its earlier attempt."""
        changes = updates.withColumn("is_present", F.lit(True))
        if outdated is not None:
            tombstones = outdated.select(*self.keys, F.lit(False).alias("is_present"))
            changes = latest(
                changes.unionByName(tombstones, allowMissingColumns=True),
                self.keys,
                ["is_present"],
            )
        revision = F.lit(batch_id).cast("long").alias("revision")
        self.versions.append(
            changes.select(*updates.columns, "is_present", revision), batch_id, **notes
        )

    def read(self) -> DataFrame:
        return _drop_tombstones(self.versions.current())

    def read_groups(
        self, group_keys: DataFrame, before_batch: int | None = None
    ) -> DataFrame:
        """Return the rows matching ``group_keys``, which contains a subset of the key columns."""
        return _drop_tombstones(self.versions.current_of(group_keys, before_batch))

    def resolved(self, versions: DataFrame) -> DataFrame:
        """Resolve ``versions`` to the current rows. It must include every stored version of each key it contains."""
        return _drop_tombstones(self._newest(versions))

    def _newest(self, versions: DataFrame) -> DataFrame:
        return (
            latest(versions, self.keys, ["revision"])
            .filter("is_present")
            .select(versions.columns)
        )


def _drop_tombstones(versions: DataFrame) -> DataFrame:
    return versions.filter("is_present").drop("is_present", "revision")
