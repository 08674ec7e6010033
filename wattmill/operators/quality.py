"""Data quality checks and profiling for readings. Checks only report issues and never drop or modify rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmill.config import DEFAULT_RULES, Rules
from wattmill.distributed import quantiles
from wattmill.distributed.ordering import with_row_number, with_adaptive_running_sums
from wattmill.distributed.sequences import (
    merge_intervals,
    compute_time_gaps,
    with_successor,
)
from wattmill.distributed.skew import (
    HOT_GROUP_ROWS_KEY,
    transform_groups,
    get_int_config,
)
from wattmill.functions import clock, text
from wattmill.operators.selection import filter_not_null
from wattmill.operators.summaries import summarize
from wattmill.operators.versions import get_current_usage
from wattmill.session import small_splits
from wattmill.sources.tables import LABEL_COLUMNS, SOURCE_COLUMNS
from wattmill.workspace import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def is_weekday_mismatch() -> Column:
    """Check whether ``day_of_week`` differs from the timestamp's weekday. A null on either side is a mismatch."""
    return F.coalesce(
        clock.english_day_name("reading_ts") != F.col("day_of_week"), F.lit(True)
    )


def weekday_mismatches(readings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return readings.groupBy(*by).agg(
        F.count("*").alias("readings"),
        F.count_if(is_weekday_mismatch()).alias("mismatches"),
    )


def count_duplicates(
    readings: DataFrame, by: Sequence[str] = (), columns: Sequence[str] = SOURCE_COLUMNS
) -> DataFrame:
    """Count the rows in each group that duplicate an earlier row in all ``columns``, treating nulls as equal.

    Rows are hashed into small buckets and compared in full within each bucket. Only duplicates can skew a bucket,
    and partial aggregation collapses those before the shuffle.
    """

    def count_occurrences(df: DataFrame) -> DataFrame:
        return df.groupBy("__lot", *by, *columns).agg(F.count("*").alias("__copies"))

    spark = readings.sparkSession
    num_buckets = 1 + 20 * readings.count() // get_int_config(spark, HOT_GROUP_ROWS_KEY)
    bucketed = readings.withColumn(
        "__lot", F.pmod(F.xxhash64(*by, *columns), F.lit(num_buckets))
    )
    counts = transform_groups(bucketed, ["__lot"], count_occurrences)
    row_count = F.coalesce(F.sum("__copies"), F.lit(0))
    with small_splits(spark):
        return materialize(
            counts.groupBy(*by).agg(
                row_count.alias("readings"),
                (row_count - F.count("*")).alias("duplicates"),
            )
        )


def compute_cadence_histogram(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count how often each gap between a meter's consecutive timestamps occurs. A duplicate timestamp is a gap of 0."""
    histogram = (
        compute_time_gaps(readings, ["meter_id"], "reading_ts", rules.interval_minutes)
        .groupBy(F.col("gap").cast("long").alias("gap_seconds"))
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.count_distinct("meter_id").alias("meters"),
        )
    )
    frequency_order = [F.desc("occurrences"), "gap_seconds"]
    ranked = with_adaptive_running_sums(
        histogram.withColumn("gaps", F.lit(1)), [], frequency_order, ["gaps"]
    )
    return ranked.select(
        *histogram.columns, F.col("running_gaps").cast("int").alias("frequency_rank")
    )


def find_implausible_readings(
    readings: DataFrame, by: Sequence[str] = ("meter_id",)
) -> DataFrame:
    """Report the count and time range of readings that parse but fail a plausibility check, per group and check."""
    opposite_status = F.get(
        text.string_array_literal(["Weekend", "Weekday"]),
        clock.is_weekend("reading_ts").cast("int"),
    )
    checks = {
        "negative_usage": F.col("usage_kwh") < 0,
        "negative_co2": F.col("co2tco2") < 0,
        "co2_without_usage": (F.col("usage_kwh") == 0) & (F.col("co2tco2") > 0),
        "power_factor_out_of_range": ~F.col("lagging_current_power_factor").between(
            0, 100
        ),
        "received_before_taken": F.col("received_at") < F.col("reading_ts"),
        "wrong_week_status": F.col("week_status") == opposite_status,
    }
    failed_check = F.explode(
        F.array(*[F.when(condition, name) for name, condition in checks.items()])
    )
    violations = readings.filter(F.greatest(*checks.values())).withColumn(
        "check_name", failed_check
    )
    return summarize(
        filter_not_null(violations, "check_name"),
        ["readings", "first_ts", "last_ts"],
        [*by, "check_name"],
    )


def find_stuck_runs(
    readings: DataFrame, min_readings: int = 8, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find runs in which a meter's current readings repeat the same non-zero usage.

    A run ends when the usage changes or the gap between readings exceeds one interval.
    """
    is_consecutive = F.col("next.reading_ts") <= F.col(
        "this.reading_ts"
    ) + clock.minutes_interval(rules.interval_minutes)
    interval_exprs = [
        "this.reading_ts AS start_ts",
        "next.reading_ts AS end_ts",
        "this.usage_kwh",
        "1 AS repeats",
    ]

    def find_runs(df: DataFrame) -> DataFrame:
        dated_readings = get_current_usage(df).withColumn(
            "day", F.to_date("reading_ts")
        )
        pairs = with_successor(
            dated_readings, ["meter_id"], "day", ["reading_ts", "usage_kwh"]
        )
        repeats = pairs.filter(
            "this.usage_kwh = next.usage_kwh AND this.usage_kwh <> 0"
        ).filter(is_consecutive)
        agg_funcs = {"usage_kwh": F.max, "repeats": F.sum}
        return merge_intervals(
            repeats.selectExpr("meter_id", *interval_exprs),
            ["meter_id"],
            clock.minutes_interval(0),
            agg_funcs,
        )

    stuck_runs = transform_groups(readings, ["meter_id"], find_runs).filter(
        F.col("repeats") + 1 >= min_readings
    )
    return stuck_runs.selectExpr(
        "meter_id", "usage_kwh", "start_ts", "end_ts", "repeats + 1 AS readings"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the data type and null count of every column in a single scan. NaN counts as null."""

    def profile_column(name: str, data_type: str) -> Column:
        column = F.col(f"`{name}`")
        is_missing = (
            column.isNull() | F.isnan(column)
            if data_type in ("float", "double")
            else column.isNull()
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count_if(is_missing).alias("null_count"),
            F.count("*").alias("row_count"),
        )

    return df.agg(
        F.array(*[profile_column(*field) for field in df.dtypes]).alias("all")
    ).select(F.inline("all"))


def describe(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact interpolated quartiles of each column.

    Timestamps are summarized as seconds since the start of the calendar, with a null standard deviation.
    """
    calendar_start = F.lit(rules.calendar.first).cast("timestamp_ntz")
    ts_columns = [
        name
        for name, data_type in df.dtypes
        if name in columns and data_type == "timestamp_ntz"
    ]
    numeric_columns = [
        (
            clock.seconds_between(calendar_start, F.col(name))
            if name in ts_columns
            else F.col(name).cast("double")
        ).alias(name)
        for name in columns
    ]
    values = df.select(*by, *numeric_columns).unpivot(
        list(by), list(columns), "column_name", "__number"
    )
    summary_stats = quantiles.compute_summary_stats(
        values, [*by, "column_name"], F.col("__number"), QUARTILES
    )
    return summary_stats.withColumn(
        "std_value", F.when(~F.col("column_name").isin(ts_columns), F.col("std_value"))
    )


def get_category_values(
    readings: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Return the distinct values of each label column, including null, numbered by first ``appearance``."""
    combinations = readings.groupBy(*columns).agg(
        F.count("*").alias("readings"), F.min("reading_ts").alias("first_ts")
    )
    values = (
        combinations.unpivot(
            ["readings", "first_ts"], list(columns), "column_name", "label_value"
        )
        .groupBy("column_name", "label_value")
        .agg(F.sum("readings").alias("readings"), F.min("first_ts").alias("first_ts"))
    )
    order = [F.asc_nulls_last("first_ts"), F.asc_nulls_last("label_value")]
    return with_row_number(values, ["column_name"], order, "appearance")


def find_key_violations(
    df: DataFrame, key: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Return the ``key`` values that violate a primary key constraint by containing a null or being duplicated."""
    has_null = F.expr(" OR ".join(f"`{column}` IS NULL" for column in key))
    key_counts = df.groupBy(*key).agg(
        F.count("*").alias("row_count"), *extra_aggregates
    )
    violation = (
        F.when(has_null, "null_key").otherwise("repeated_key").alias("violation")
    )
    return key_counts.filter(has_null | (F.col("row_count") > 1)).select(
        *key, violation, *key_counts.columns[len(key) :]
    )


def count_rows(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` of each named relation."""
    counts = [
        df.agg(F.lit(name).alias("relation_name"), F.count("*").alias("row_count"))
        for name, df in relations.items()
    ]
    return reduce(lambda left, right: left.unionByName(right), counts)


def find_unmatched_dimension_keys(
    readings: DataFrame,
    meters: DataFrame,
    plants: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report, per plant, the readings, meters and energy that an inner join with each dimension would drop.

    Readings are pre-aggregated to at most four rows per meter before joining the dimension tables.
    """
    per_meter = readings.groupBy(
        "plant_id",
        "meter_id",
        F.coalesce(
            clock.is_in_period("reading_ts", rules.calendar), F.lit(False)
        ).alias("date"),
        F.coalesce(clock.is_whole_minute("reading_ts"), F.lit(False)).alias("shift"),
    ).agg(F.count("*").alias("rows"), F.sum("usage_kwh").alias("kwh"))
    dimensions = ["meter", "plant", "date", "shift"]
    dimension_matches = (
        per_meter.join(
            meters.select("meter_id", F.lit(True).alias("meter")), "meter_id", "left"
        )
        .join(plants.select("plant_id", F.lit(True).alias("plant")), "plant_id", "left")
        .unpivot(
            ["plant_id", "meter_id", "rows", "kwh"],
            dimensions,
            "dimension_name",
            "linked",
        )
    )
    is_unmatched = ~F.col("linked").eqNullSafe(True)
    return dimension_matches.groupBy("plant_id", "dimension_name").agg(
        F.sum("rows").alias("readings"),
        F.sum(F.when(is_unmatched, F.col("rows")).otherwise(0)).alias(
            "unmatched_readings"
        ),
        F.count_distinct(F.when(is_unmatched, F.col("meter_id"))).alias(
            "unmatched_meters"
        ),
        F.coalesce(F.sum(F.when(is_unmatched, F.col("kwh"))), F.lit(0.0)).alias(
            "unmatched_kwh"
        ),
    )
