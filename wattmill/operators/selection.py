"""Filter readings by period, threshold and sort position."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattmill.config import DEFAULT_RULES, Period, Rules
from wattmill.functions import clock


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all the given columns are non-null. Unlike ``dropna``, this is pushed down to the scan."""
    return df.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def filter_timestamped(readings: DataFrame) -> DataFrame:
    return filter_not_null(readings, "reading_ts")


def filter_period(readings: DataFrame, period: Period) -> DataFrame:
    """Keep readings from the whole calendar days in ``period``, pruning ``reading_day`` partitions if present."""
    if "reading_day" in readings.columns:
        readings = readings.filter(clock.is_in_period("reading_day", period))
    return readings.filter(clock.is_in_period("reading_ts", period))


def explode_periods(
    readings: DataFrame, periods: Mapping[str, Period | None]
) -> DataFrame:
    """Return one row per reading and matching period, labeled with ``period_name``. A None period is unbounded.

    The readings are scanned once, however many periods overlap.
    """
    if all(periods.values()):
        readings = filter_period(readings, Period.spanning(periods.values()))
    labels = [
        (
            F.when(clock.is_in_period("reading_ts", period), name)
            if period
            else F.lit(name)
        )
        for name, period in periods.items()
    ]
    return filter_not_null(
        filter_timestamped(readings).withColumn(
            "period_name", F.explode(F.array(*labels))
        ),
        "period_name",
    )


def find_threshold_breaches(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per reading and breached threshold, with ``rule_name``, ``measured`` and ``threshold``."""
    usage = F.col("usage_kwh")
    power_factor = F.col("lagging_current_power_factor")
    is_high_usage = usage > rules.peak_limit_kwh
    is_low_factor = power_factor < rules.power_factor_floor
    checks = F.stack(
        F.lit(2),
        *(is_high_usage, F.lit("peak"), usage, F.lit(float(rules.peak_limit_kwh))),
        *(
            is_low_factor,
            F.lit("low_power_factor"),
            power_factor,
            F.lit(float(rules.power_factor_floor)),
        ),
    ).alias("broken", "rule_name", "measured", "threshold")
    return (
        readings.filter(is_high_usage | is_low_factor)
        .select("*", checks)
        .filter("broken")
        .drop("broken")
    )


def head_and_tail(
    df: DataFrame, order_by: Sequence[str], by: Sequence[str] = (), n: int = 5
) -> DataFrame:
    """Return the first and last ``n`` rows of each group, sorted nulls last and labeled with ``side`` and ``place``.

    Each task keeps only its local top ``n`` rows per group before the shuffle.
    """
    ascending = [F.asc_nulls_last(column) for column in order_by]
    descending = [F.desc_nulls_first(column) for column in order_by]

    def take_top_n(side: str, ordering: list) -> DataFrame:
        if by:
            ranked = df.withColumn(
                "__place",
                F.row_number().over(Window.partitionBy(*by).orderBy(*ordering)),
            )
            top_rows = ranked.filter(F.col("__place") <= n).drop("__place")
        else:
            top_rows = df.orderBy(*ordering).limit(n)
        return top_rows.withColumn("side", F.lit(side))

    combined = take_top_n("head", ascending).unionByName(take_top_n("tail", descending))
    return combined.withColumn(
        "place",
        F.row_number().over(Window.partitionBy(*by, "side").orderBy(*ascending)),
    )
