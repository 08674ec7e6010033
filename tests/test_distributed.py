"""Test skew-safe primitives against brute-force results, and the operators that use them for hot keys."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql
from tests.rows import get_query_plan, values
from wattmill.distributed import quantiles, skew
from wattmill.distributed.hierarchy import compute_subtree_sums
from wattmill.distributed.ordering import with_row_number, with_running_sums
from wattmill.distributed.sequences import explode_range
from wattmill.operators.wear import median_slope
from wattmill.plans.catalog import load_expected_sql, get_named_queries

pytestmark = pytest.mark.usefixtures("many_slices")


def max_partition_fraction(df):
    partition_sizes = values(df.groupBy(F.spark_partition_id()).count(), "count")
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 20,000 rows in 16 partitions, with half the rows on key 0."""
    return spark.range(20_000, numPartitions=16).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 199) AS key"
    )


def test_running_sums_span_partitions_and_group_null_keys(spark):
    rng = random.Random(3)
    rows = [
        (
            rng.choice([None, None, 1, 1, 1, rng.randrange(50)]),
            position,
            rng.randint(-9, 9),
        )
        for position in range(1500)
    ]
    expected = []
    for key in {row[0] for row in rows}:
        group_rows = [row for row in reversed(rows) if row[0] == key]
        running_sums = list(accumulate(row[2] for row in group_rows))
        expected += [
            (row[1], running_sum, running_sums[-1])
            for row, running_sum in zip(group_rows, running_sums)
        ]
    result_df = with_running_sums(
        spark.createDataFrame(rows, "key int, place int, x int"),
        ["key"],
        [F.desc("place")],
        ["x"],
    )
    assert values(result_df, "place", "running_x", "group_x") == sorted(expected)


def test_row_numbering_distributes_hot_key_evenly(lopsided):
    numbered_df = with_row_number(lopsided, ["key"], ["id"], "place")
    assert (
        numbered_df.filter("key = 0").agg(F.max("place")).first()[0]
        == lopsided.filter("key = 0").count()
    )
    assert max_partition_fraction(numbered_df.filter("place > 0")) < 0.2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_uses_salted_join_when_lookup_exceeds_broadcast_limit(
    spark, lopsided, configure, how
):
    configure(skew.BROADCAST_BYTES_KEY, 100)
    configure(skew.HOT_GROUP_ROWS_KEY, 1000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    lookup_df = spark.range(100).selectExpr("id AS key", "id * 2 AS twice")
    joined_df = skew.join_lookup(lopsided, lookup_df, ["key"], how)
    assert "Broadcast" not in get_query_plan(joined_df)
    assert values(joined_df) == values(lopsided.join(lookup_df, "key", how))
    assert max_partition_fraction(joined_df) < 0.3


def test_rebalancing_splits_only_the_hot_key(lopsided, configure):
    configure(skew.HOT_GROUP_ROWS_KEY, 1000)
    rebalanced_df = skew.rebalance_salted(lopsided, "key")
    partitions_per_key_df = (
        rebalanced_df.select("key", F.spark_partition_id())
        .distinct()
        .groupBy("key")
        .count()
    )
    assert values(partitions_per_key_df.filter("count > 1"), "key") == [0]
    assert max_partition_fraction(rebalanced_df) < 0.3


def test_broadcast_size_check_accounts_for_string_length(spark, configure):
    configure(skew.BROADCAST_BYTES_KEY, 1000)
    assert skew.fits_broadcast(spark.range(1).selectExpr("repeat('x', 10) AS note"))
    assert not skew.fits_broadcast(
        spark.range(1).selectExpr("repeat('x', 2000) AS note")
    )


@pytest.mark.parametrize(
    "size, decimals, hot_rows", [(998, 1, 200_000), (1001, 9, 200_000), (30_000, 3, 50)]
)
def test_summary_stats_match_numpy(spark, configure, size, decimals, hot_rows):
    configure(skew.HOT_GROUP_ROWS_KEY, hot_rows)
    sample = np.random.default_rng(4).lognormal(size=size).round(decimals) + 1e6
    df = spark.createDataFrame(
        [(1, float(x)) for x in sample] + [(1, None), (2, None)], "key int, x double"
    )
    summaries = values(
        quantiles.compute_summary_stats(
            df, ["key"], F.col("x"), {"p10": 0.1, "p99": 0.99}
        )
    )
    expected = (
        1,
        size,
        sample.mean(),
        sample.std(ddof=1),
        *np.quantile(sample, [0, 0.1, 0.99, 1]),
    )
    assert summaries == [pytest.approx(expected, rel=1e-10), (2, 0, *[None] * 6)]


@pytest.mark.parametrize(
    "name, limit",
    [
        ("usage_outliers", 25),
        ("clipped_baseline", 30),
        ("load_duration_curve", 15),
        ("stuck_meter_runs", 10),
        ("stream_target_crossing", 100),
    ],
)
def test_queries_with_hot_keys_match_expected_sql(
    spark, awkward_dir, configure, name, limit
):
    configure(skew.HOT_GROUP_ROWS_KEY, limit)
    assert_matches_sql(
        get_named_queries()[name](spark, awkward_dir),
        load_expected_sql()[name],
        awkward_dir,
    )


@pytest.mark.parametrize("name", ["top_peaks", "head_and_tail"])
def test_top_n_limit_is_applied_before_shuffle(spark, data_dir, name):
    plan = get_query_plan(get_named_queries()[name](spark, data_dir))
    assert "WindowGroupLimit" in plan and ", Partial" in plan


def test_explode_range_covers_long_range_without_gaps(spark):
    exploded_df = explode_range(
        spark.range(1), F.col("id") - 5, F.col("id") + 10_000, "n"
    )
    assert values(exploded_df, "n") == list(range(-5, 10_001))


def test_explode_range_distributes_long_range_across_partitions(spark):
    assert (
        max_partition_fraction(
            explode_range(spark.range(1), F.col("id"), F.col("id") + 500_000, "n")
        )
        < 0.2
    )


def test_subtree_sums_handle_deep_chains_wide_trees_and_cycles(spark):
    rng = random.Random(5)
    parents = {node: node + 1 for node in range(300)}
    parents |= {1000 + node: 1000 + (node + 1) % 37 for node in range(37)}
    parents |= {
        node: rng.choice([None, 0, 0, 1000, *rng.sample(range(2000, 2200), 2)])
        for node in range(2000, 2200)
    }
    parents |= {3000: 3000, 3001: 3002, 3002: 3001}
    expected_sums = Counter()
    expected_roots = defaultdict(lambda: None)
    for start_node in parents:
        path, node = [], start_node
        while node in parents and node not in path:
            path.append(node)
            node = parents[node]
        expected_sums.update(dict.fromkeys(path, start_node))
        if node not in path:
            expected_roots[start_node] = path[-1]
    nodes_df = spark.createDataFrame(
        [(node, parent, node) for node, parent in parents.items()],
        "node long, parent long, x long",
    )
    assert values(compute_subtree_sums(nodes_df, ["x"])) == [
        (node, expected_roots[node], expected_sums[node]) for node in sorted(parents)
    ]


@pytest.mark.parametrize("seed", range(40))
def test_median_slope_matches_median_of_pairwise_slopes(seed):
    rng = np.random.default_rng(seed)
    x = np.sort(rng.choice(400, size=rng.integers(2, 60), replace=False)) + 17_000
    y = [
        rng.normal(90, 3, len(x)),
        rng.integers(88, 91, len(x)) * 1.0,
        92 - 0.01 * x,
        np.full(len(x), 92.1),
    ][seed % 4]
    slopes = [(y[j] - y[i]) / (x[j] - x[i]) for i, j in combinations(range(len(x)), 2)]
    assert median_slope(x, y) == pytest.approx(median(slopes), abs=1e-12)
    assert median_slope(x, y, at_once=20) == median_slope(x, y)
