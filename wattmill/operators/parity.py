"""Reconcile dashboard values against the fact view.

The formulas are deliberately reimplemented in SQL, independently of ``Measures``, so that the comparison catches
calculation errors as well as stale values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmill.config import DEFAULT_RULES, Rules
from wattmill.distributed.skew import join_lookup
from wattmill.functions.numbers import TOLERANCE
from wattmill.functions.text import string_array_literal
from wattmill.operators.selection import filter_timestamped
from wattmill.operators.trends import day_window

_SELECTION_KEY = ["meter_id", "shown_day", "selection"]
_WHOLE_DAY = 0

# Measures that are zero rather than null for an empty selection.
_COUNT_MEASURES = (
    "readings",
    "monitored_hours",
    "hours_off_target",
    "inefficiency_co2",
    "readings_above_limit",
)


def get_measure_formulas(
    rules: Rules = DEFAULT_RULES, one_meter_day: bool = False
) -> dict[str, str]:
    """Return each measure as an SQL aggregate over the fact view. ``one_meter_day`` skips the distinct counts."""
    hours_off_target = f"sum(if(lagging_current_power_factor < {rules.power_factor_floor}D, {rules.interval_hours}D, 0D))"
    days = "1" if one_meter_day else "count(DISTINCT date(reading_ts))"
    meter_days = "1" if one_meter_day else "count(DISTINCT meter_id, date(reading_ts))"
    scaled_tariff = f"{rules.tariff_per_kwh}D / {rules.financial_divisor}D"
    return {
        "readings": "count(1)",
        "monitored_hours": f"count(1) * {rules.interval_minutes} / 60",
        "total_kwh": "sum(usage_kwh)",
        "min_kwh": "min(usage_kwh)",
        "avg_kwh": "try_divide(sum(usage_kwh), count(usage_kwh))",
        "peak_kwh": "max(usage_kwh)",
        "co2_tonnes": "sum(co2tco2)",
        "avg_power_factor": "avg(lagging_current_power_factor / 100)",
        "hours_off_target": hours_off_target,
        "inefficiency_co2": f"{hours_off_target} * {rules.co2_per_inefficient_hour}D",
        "performance_index": f"1 - {hours_off_target} / count(1)",
        "readings_above_limit": f"sum(if(usage_kwh > {rules.peak_limit_kwh}D, 1, 0))",
        "target_deviation": f"sum(usage_kwh) - {rules.daily_target_kwh}D * {days}",
        "financial_deviation": f"(sum(usage_kwh) - {rules.financial_daily_target_kwh}D * {days}) * {scaled_tariff}",
        "meter_days": meter_days,
        "kwh_per_meter_day": f"try_divide(sum(usage_kwh), {meter_days})",
    }


def find_dashboard_mismatches(
    dashboard: DataFrame, fact: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows of an extract like ``dashboard_values`` that do not match the fact view, each with a ``finding``.

    A value matches if it is within half a unit of its last displayed decimal place, or within 0.5 if the precision is
    unknown. The findings are ``differs``, ``blank`` (only the fact view has a value), ``no_readings`` (only the
    dashboard has one), and ``unknown_measure``, ``unknown_shift`` or ``no_day`` for rows that cannot be checked.
    """
    formulas = get_measure_formulas(rules, one_meter_day=True)
    measure_names = [*formulas, "weekly_trend"]
    shift_names = string_array_literal(shift.name for shift in rules.shifts)
    shift_number = F.nullif(
        F.array_position(shift_names, F.col("shift_name")), F.lit(0)
    )
    keyed_dashboard = dashboard.withColumn(
        "selection", F.when(F.isnull("shift_name"), _WHOLE_DAY).otherwise(shift_number)
    )
    fact_measures = (
        filter_timestamped(fact)
        .withColumn("selection", F.explode(F.array(F.lit(_WHOLE_DAY), shift_number)))
        .groupBy("meter_id", F.to_date("reading_ts").alias("shown_day"), "selection")
        .agg(
            *(
                F.expr(formula).cast("double").alias(name)
                for name, formula in formulas.items()
            )
        )
    )
    # A selection without readings still has zero counts and a trend based on the preceding days.
    trend_window = day_window(
        ["meter_id", "selection"], "shown_day", 1 - rules.trend_days, 0
    )
    expected = (
        fact_measures.unionByName(
            keyed_dashboard.select(*_SELECTION_KEY), allowMissingColumns=True
        )
        .groupBy(*_SELECTION_KEY)
        .agg(*(F.max(name).alias(name) for name in formulas))
        .fillna(0, list(_COUNT_MEASURES))
        .withColumn("weekly_trend", F.avg("total_kwh").over(trend_window))
        .select(*_SELECTION_KEY, F.array(*measure_names).alias("computed"))
    )
    measure_index = (
        F.array_position(string_array_literal(measure_names), F.col("measure")).cast(
            "int"
        )
        - 1
    )
    difference = F.col("shown_value") - F.col("fact_value")
    finding = (
        F.when(F.coalesce(measure_index < 0, F.lit(True)), "unknown_measure")
        .when(F.isnull("selection"), "unknown_shift")
        .when(F.isnull("shown_day"), "no_day")
        .when(F.isnull("shown_value") & F.isnotnull("fact_value"), "blank")
        .when(F.isnotnull("shown_value") & F.isnull("fact_value"), "no_readings")
        .when(
            F.abs(difference)
            > 0.5 * F.pow(0.1, F.coalesce("decimals", F.lit(0))) + TOLERANCE,
            "differs",
        )
    )
    compared = join_lookup(
        keyed_dashboard, expected, _SELECTION_KEY, "left", small=False
    )
    compared = compared.withColumn(
        "fact_value", F.get("computed", measure_index)
    ).withColumn("finding", finding)
    return compared.filter(F.isnotnull("finding")).select(
        *(
            "value_id",
            "meter_id",
            "shown_day",
            "shift_name",
            "measure",
            "finding",
            "shown_value",
            "fact_value",
        ),
        difference.alias("difference"),
    )


def find_measure_mismatches(
    stored: DataFrame, fact: DataFrame, by: Sequence[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the values in a stored dashboard table that differ from the measures recomputed from the fact view.

    ``stored`` has the ``by`` columns and one column named after each measure. Groups on only one side are also reported.
    """
    return _compare_measures(
        stored, fact.groupBy(*by).agg(*_build_aggregates(stored, by, rules)), by
    ).filter(F.isnotnull("finding"))


def audit_stored_measures(
    daily: DataFrame, cube: DataFrame, fact: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the values ``compared`` and the ``differences`` for each measure in the stored daily table and cube."""
    fact = (
        filter_timestamped(fact)
        .selectExpr("*", "date(reading_ts) AS day")
        .drop("reading_day", "month_start")
    )
    fact = fact.withColumns(
        {"reading_day": F.col("day"), "month_start": F.trunc("day", "month")}
    )
    daily_key = ["meter_id", "reading_day"]
    dimensions = ["plant_id", "month_start", "shift_name", "load_type"]
    expected_daily = fact.groupBy(*daily_key).agg(
        *_build_aggregates(daily, daily_key, rules)
    )
    cube_key = ["rolled_up", *dimensions]
    expected_cube = fact.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *_build_aggregates(cube, cube_key, rules),
    )

    def summarize_comparison(table_name: str, compared: DataFrame) -> DataFrame:
        counts = F.count("*").alias("compared"), F.count("finding").alias("differences")
        return compared.groupBy(F.lit(table_name).alias("table_name"), "measure").agg(
            *counts
        )

    daily_summary = summarize_comparison(
        "daily_kpi_table", _compare_measures(daily, expected_daily, daily_key)
    )
    return daily_summary.union(
        summarize_comparison(
            "dashboard_cube", _compare_measures(cube, expected_cube, cube_key)
        )
    )


def _build_aggregates(
    stored: DataFrame, by: Sequence[str], rules: Rules
) -> list[Column]:
    formulas = get_measure_formulas(
        rules, one_meter_day={"meter_id", "reading_day"} <= set(by)
    )
    return [
        F.expr(formulas[name]).alias(name) for name in stored.columns if name not in by
    ]


def _compare_measures(
    stored: DataFrame, expected: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return every value from either side, with a ``finding`` unless the two match within floating-point tolerance."""
    measure_names = [column for column in stored.columns if column not in by]

    def pack_measures(df: DataFrame, alias: str) -> DataFrame:
        values = F.array(*[F.col(name).cast("double") for name in measure_names])
        return df.select(F.struct(*by).alias("key"), values.alias(alias))

    compared = (
        pack_measures(stored, "shown")
        .join(pack_measures(expected, "computed"), "key", "full")
        .select(
            "*",
            F.posexplode(string_array_literal(measure_names)).alias("place", "measure"),
        )
    )
    dashboard_value = F.get("shown", F.col("place"))
    fact_value = F.get("computed", F.col("place"))
    is_match = dashboard_value.eqNullSafe(fact_value) | (
        F.abs(dashboard_value - fact_value)
        <= F.greatest(F.abs(fact_value), F.lit(1.0)) * TOLERANCE
    )
    finding = (
        F.when(F.isnull("shown"), "not_on_dashboard")
        .when(F.isnull("computed"), "not_in_fact_view")
        .when(~is_match.eqNullSafe(True), "differs")
    )
    return compared.select(
        "key.*",
        "measure",
        finding.alias("finding"),
        dashboard_value.alias("dashboard_value"),
        fact_value.alias("fact_value"),
        (dashboard_value - fact_value).alias("difference"),
    )
