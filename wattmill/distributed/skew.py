"""Joins and grouped transformations that handle data skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.session import get_shuffle_partitions
from wattmill.workspace import materialize

HOT_GROUP_ROWS_KEY = "spark.wattmill.hotGroupRows"
BROADCAST_BYTES_KEY = "spark.wattmill.broadcastBytes"
TASK_ROWS_KEY = "spark.wattmill.taskRows"

_DEFAULTS = {
    HOT_GROUP_ROWS_KEY: 200_000,
    BROADCAST_BYTES_KEY: 64 * 2**20,
    TASK_ROWS_KEY: 500_000,
}

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_MAX_SALTED_KEYS = 1000


def get_int_config(spark: SparkSession, key: str) -> int:
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


def _find_hot_keys(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    return (
        df.groupBy(*keys)
        .count()
        .filter(F.col("count") > get_int_config(df.sparkSession, HOT_GROUP_ROWS_KEY))
    )


def _split_by_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None, int]:
    """Return the rows with regular keys, the rows with hot keys (``None`` if there are none) and the total count."""
    row_count, max_group_size = (
        df.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    if max_group_size <= get_int_config(df.sparkSession, HOT_GROUP_ROWS_KEY):
        return df, None, row_count
    hot_keys_df = materialize(_find_hot_keys(df, keys).select(*keys))
    can_broadcast = fits_broadcast(hot_keys_df)
    regular_df, hot_df = (
        join_lookup(df, hot_keys_df, keys, how, can_broadcast)
        for how in ("left_anti", "left_semi")
    )
    return regular_df, hot_df, row_count


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], row_count: int, by_range: bool = False
) -> DataFrame:
    """Repartition ``row_count`` rows by ``keys``, targeting the rows per task configured by ``TASK_ROWS_KEY``.

    AQE never adds partitions for an aggregation, and coalesces them by compressed size rather than memory use.
    """
    spark = df.sparkSession
    repartition = df.repartitionByRange if by_range else df.repartition
    num_partitions = -(-row_count // get_int_config(spark, TASK_ROWS_KEY))
    return (
        repartition(max(num_partitions, spark.sparkContext.defaultParallelism), *keys)
        if num_partitions > 1
        else repartition(*keys)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a flat DataFrame's estimated size, including full string lengths, is within the broadcast limit."""
    string_sizes = [
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    size_bytes = df.agg(
        F.sum(sum(string_sizes, F.lit(16 * len(df.columns)).cast("long")))
    ).first()[0]
    return (size_bytes or 0) <= get_int_config(df.sparkSession, BROADCAST_BYTES_KEY)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    small: bool | None = None,
    counted_in: str | None = None,
) -> DataFrame:
    """Inner, left, semi or anti join a possibly skewed ``df`` to a materialized lookup with few rows per key.

    The lookup is broadcast if ``small`` is true; if it is ``None``, the lookup's size decides. Otherwise both
    sides are shuffled and hot keys are salted: their rows are spread across all partitions and their lookup
    rows replicated for each salt. Join keys must have the same types on both sides. Finding hot keys costs a
    pass over ``df``, unless ``counted_in`` names a lookup column holding the row count per key.
    """
    if fits_broadcast(lookup_df) if small is None else small:
        return df.join(F.broadcast(lookup_df), list(keys), how)
    key_hash = F.xxhash64(*keys)
    counts_df = (
        lookup_df.select(key_hash, F.col(counted_in).alias("count"))
        if counted_in
        else df.groupBy(key_hash).count()
    )
    hot_keys_df = counts_df.filter(
        F.col("count") > get_int_config(df.sparkSession, HOT_GROUP_ROWS_KEY)
    )
    top_keys = hot_keys_df.orderBy(F.desc("count")).take(_MAX_SALTED_KEYS)
    # Keep the salt even without hot keys: it forces a separate shuffle on each side, which AQE can split.
    num_salts = F.when(
        key_hash.isin([row[0] for row in top_keys]),
        get_shuffle_partitions(df.sparkSession),
    ).otherwise(1)
    replicated_df = lookup_df.withColumn(
        "__salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    salted_df = df.withColumn("__salt", F.spark_partition_id() % num_salts)
    return salted_df.join(replicated_df, [*keys, "__salt"], how).drop("__salt")


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys`` and rows that definitely do not.

    The Bloom filter fits the broadcast limit, and each key sets four bits of one word. More keys only raise
    the false positive rate. Rows with the same key go to the same output, and matching is null-safe.
    """
    num_words = max(1, get_int_config(df.sparkSession, BROADCAST_BYTES_KEY) // 64)
    key_hash = F.xxhash64(
        *[F.col(name).cast(df.schema[name].dataType) for name in keys.columns]
    )
    hash_cols = {
        "__digest": key_hash,
        "__word": F.shiftrightunsigned(key_hash, 24) % num_words,
    }
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(__digest, {shift}) & 63))"
            for shift in range(0, 24, 6)
        )
    )
    bloom_df = materialize(
        keys.withColumns(hash_cols)
        .groupBy("__word")
        .agg(F.bit_or(mask).alias("__bits"))
    )
    probed_df = df.withColumns(hash_cols).join(F.broadcast(bloom_df), "__word", "left")
    might_match = F.coalesce("__bits", F.lit(0)).bitwiseAND(mask) == mask
    return probed_df.filter(might_match).select(df.columns), probed_df.filter(
        ~might_match
    ).select(df.columns)


def rebalance_salted(df: DataFrame, key: str) -> DataFrame:
    """Rebalance by ``key``, salting any hot key that accounts for more than 10% of the rows.

    This costs a pass over the key column. AQE alone detects skew by compressed size, so it
    misses a hot key whose rows are all duplicates.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    key_hash = F.xxhash64(key)
    key_counts = dict(
        df.groupBy(key_hash).count().orderBy(F.desc("count")).take(_MAX_SALTED_KEYS)
    )
    threshold = max(
        sum(key_counts.values()) / 10,
        get_int_config(df.sparkSession, HOT_GROUP_ROWS_KEY),
    )
    is_hot = key_hash.isin(
        [hash_value for hash_value, count in key_counts.items() if count > threshold]
    )
    salt = F.when(is_hot, F.spark_partition_id() % num_partitions).otherwise(0)
    return df.withColumn("__salt", salt).hint("rebalance", key, "__salt").drop("__salt")


def reduce_by_key_range(
    df: DataFrame, keys: Sequence[str], reducer: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Range partition by ``keys`` and apply ``reducer``, which must group by them and accept its own output.

    This takes one shuffle. Hot groups, detected on all keys but the last, are also pre-aggregated.
    """
    regular_df, hot_df, row_count = _split_by_hot_keys(df, keys[:-1])
    combined_df = (
        regular_df if hot_df is None else regular_df.unionByName(reducer(hot_df))
    )
    return reducer(
        repartition_by_row_count(
            combined_df.select(df.columns), keys, row_count, by_range=True
        )
    )


def transform_groups(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    hot_transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply a per-group ``transform``, using a single shuffle for all groups that fit in one task.

    Group sizes are counted first using only the keys, which must be non-null. Regular groups are then
    co-located in partitions of bounded size, so their aggregations and windows need no further shuffle. Hot
    groups are not repartitioned; pass ``hot_transform`` for them if ``transform`` needs a group in one partition.
    """
    regular_df, hot_df, row_count = _split_by_hot_keys(df, keys)
    result_df = transform(repartition_by_row_count(regular_df, keys, row_count))
    return (
        result_df
        if hot_df is None
        else result_df.unionByName((hot_transform or transform)(hot_df))
    )
