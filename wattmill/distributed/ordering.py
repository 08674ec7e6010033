"""Sorting, running sums and row numbering for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattmill.distributed.skew import HOT_GROUP_ROWS_KEY, get_int_config
from wattmill.session import get_shuffle_partitions
from wattmill.workspace import materialize


def sort_with_balanced_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort like ``orderBy``, but spread rows with equal sort keys, such as duplicates, across partitions."""
    order_by = [*order_by, "__input"]
    return (
        df.withColumn("__input", F.spark_partition_id())
        .repartitionByRange(get_shuffle_partitions(df.sparkSession), *order_by)
        .sortWithinPartitions(*order_by)
        .drop("__input")
    )


def with_window_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add the inclusive running sum ``running_<name>`` and group total ``group_<name>`` for each of ``sum_cols``.

    Each group is sorted in a single task, so use this only when groups are known to be small.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {f"running_{name}": F.sum(name).over(running_window) for name in sum_cols}
        | {f"group_{name}": F.sum(name).over(full_window) for name in sum_cols}
    )


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add the same columns as ``with_window_running_sums`` for groups of any size. ``sum_cols`` must be non-null.

    Range partitioning splits the rows evenly, so a large group spans many partitions. Each partition
    of a group is summed independently, starting from an offset row that holds the total of the
    preceding ones. The partitions are materialized because their bounds are sampled and must not
    change between the two passes.
    """
    if not keys:
        return with_running_sums(
            df.withColumn("__all", F.lit(0)), ["__all"], order_by, sum_cols
        ).drop("__all")
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "__slice", F.spark_partition_id()
        )
    )
    subtotals_df = partitioned_df.groupBy(*keys, "__slice").agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )
    offsets_df = with_window_running_sums(
        subtotals_df, keys, ["__slice"], sum_cols
    ).select(
        *keys,
        "__slice",
        F.lit(True).alias("__opening"),
        *[(F.col(f"running_{name}") - F.col(name)).alias(name) for name in sum_cols],
        *[f"group_{name}" for name in sum_cols],
    )
    running_window = (
        Window.partitionBy(*keys, "__slice")
        .orderBy(F.desc_nulls_last("__opening"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned_df.unionByName(offsets_df, allowMissingColumns=True)
        .repartitionById(get_shuffle_partitions(df.sparkSession), "__slice")
        .withColumns(
            {f"running_{name}": F.sum(name).over(running_window) for name in sum_cols}
            | {
                f"group_{name}": F.first(f"group_{name}").over(running_window)
                for name in sum_cols
            }
        )
        .filter(F.isnull("__opening"))
        .drop("__slice", "__opening")
    )


def with_adaptive_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Materialize an expensive, usually small input and add running sums, range partitioning only if it is large."""
    df = materialize(df)
    if df.count() > get_int_config(df.sparkSession, HOT_GROUP_ROWS_KEY):
        return with_running_sums(df, keys, order_by, sum_cols)
    return with_window_running_sums(df, keys, order_by, sum_cols)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per group as ``output_col``. If ``keys`` is empty, number rows globally."""
    numbered_df = with_running_sums(
        df.withColumn("one", F.lit(1)), keys, order_by, ["one"]
    )
    return numbered_df.select(
        *df.columns, F.col("running_one").cast("int").alias(output_col)
    )
