"""Compare consumption with period targets, shift targets and the planners' target sheet."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from wattmill.config import DEFAULT_RULES, Period, Rules
from wattmill.distributed.skew import transform_groups
from wattmill.functions import shifts, text
from wattmill.functions.measures import deviation_cost
from wattmill.functions.numbers import rounded_sort_key
from wattmill.operators.selection import (
    explode_periods,
    filter_not_null,
    filter_timestamped,
)
from wattmill.operators.summaries import summarize
from wattmill.operators.trends import fill_calendar
from wattmill.operators.versions import latest, deduplicate_by_id


def calendar_target(period: Period, rules: Rules = DEFAULT_RULES) -> float:
    """Sum the daily target over the days of ``period`` within the configured calendar, with or without readings."""
    return period.days_shared_with(rules.calendar) * rules.daily_target_kwh


def target_deviation(
    readings: DataFrame,
    periods: Mapping[str, Period | None],
    by: Sequence[str],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute consumption minus the target for days with readings, per group and named period."""
    measures = ["total_kwh", "days_with_readings", "dynamic_target", "target_deviation"]
    summary = summarize(
        explode_periods(readings, periods), measures, [*by, "period_name"], rules=rules
    )
    return summary.withColumnsRenamed(
        {"dynamic_target": "target_kwh", "target_deviation": "deviation_kwh"}
    )


def financial_deviation(
    readings: DataFrame, plants: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Price each meter's monthly deviation at the standard tariff and at its plant's tariff (standard if missing)."""
    measures = ["total_kwh", "days_with_readings", "financial_deviation"]
    monthly = summarize(
        readings, measures, ["plant_id", "meter_id", "month_start"], rules=rules
    )
    tariff = F.coalesce("tariff_per_kwh", F.lit(rules.tariff_per_kwh))
    plant_tariff_deviation = deviation_cost(
        F.col("total_kwh"), F.col("days_with_readings"), tariff, rules
    )
    return monthly.join(
        plants.select("plant_id", "tariff_per_kwh"), "plant_id", "left"
    ).select(*monthly.columns, plant_tariff_deviation.alias("plant_tariff_deviation"))


def compute_monthly_targets(
    readings: DataFrame, by: Sequence[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute targets based on days with readings and on calendar days, for every month that a series spans."""
    monthly = summarize(readings, ["days_with_readings"], [*by, "month_start"])
    first_day = F.greatest("month_start", F.lit(rules.calendar.first))
    last_day = F.least(F.last_day("month_start"), F.lit(rules.calendar.last))
    return (
        fill_calendar(monthly, by, "month_start", "MONTH")
        .fillna(0, "days_with_readings")
        .withColumn(
            "calendar_days",
            F.greatest(F.datediff(last_day, first_day) + 1, F.lit(0)).cast("long"),
        )
        .withColumn(
            "dynamic_target_kwh", F.col("days_with_readings") * rules.daily_target_kwh
        )
        .withColumn(
            "calendar_target_kwh", F.col("calendar_days") * rules.daily_target_kwh
        )
    )


def find_target_crossings(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find when the running total first exceeded the target per meter and day, deduplicating readings by ID."""
    meter_day_keys = ["meter_id", "reading_day"]
    running_total = F.sum("total_kwh").over(
        Window.partitionBy(*meter_day_keys).orderBy("reading_ts")
    )
    over_target_ts = F.when(
        rounded_sort_key(F.col("running") - rules.daily_target_kwh) > 0,
        F.col("reading_ts"),
    )

    def compute_crossings(df: DataFrame) -> DataFrame:
        return (
            summarize(
                deduplicate_by_id(df, "meter_id", "reading_ts", "usage_kwh"),
                ["total_kwh"],
                [*meter_day_keys, "reading_ts"],
            )
            .withColumn("running", running_total)
            .groupBy(*meter_day_keys)
            .agg(
                F.min(over_target_ts).alias("crossed_at"),
                F.min_by("running", over_target_ts).alias("kwh_at_crossing"),
                F.sum("total_kwh").alias("total_kwh"),
            )
        )

    return filter_not_null(
        transform_groups(
            filter_not_null(readings, "usage_kwh"), ["meter_id"], compute_crossings
        ),
        "crossed_at",
    )


def compare_shifts(
    readings: DataFrame, by: Sequence[str] = (), rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare each shift's mean reading with its target. The mean is used instead of the total to match the dashboard."""
    return (
        summarize(
            readings,
            ["readings", "total_kwh", "avg_kwh"],
            [*by, "shift_name"],
            rules=rules,
        )
        .withColumn("target_kwh", shifts.shift_target(F.col("shift_name"), rules))
        .withColumn("target_ratio", F.try_divide("avg_kwh", "target_kwh"))
    )


def worst_shift(
    readings: DataFrame, by: Sequence[str] = (), rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the shift with the highest ratio of mean reading to target per group, breaking ties alphabetically."""
    rank_window = Window.partitionBy(*by).orderBy(
        rounded_sort_key(F.col("target_ratio"), 9).desc_nulls_last(),
        F.asc_nulls_last("shift_name"),
    )
    return (
        compare_shifts(readings, by, rules)
        .withColumn("place", F.row_number().over(rank_window))
        .filter("place = 1")
        .select(*by, "shift_name", "avg_kwh", "target_kwh", "target_ratio")
    )


def group_by_worked_shift(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> GroupedData:
    """Group by meter, shift day and shift. Shifts are assigned by hour, and night shifts are not split at midnight."""
    return filter_timestamped(readings).groupBy(
        "meter_id",
        shifts.shift_day("reading_ts", rules).alias("shift_day"),
        shifts.shift_of_hour(F.hour("reading_ts"), rules).alias("shift_name"),
    )


def _normalize_shift_name(rules: Rules) -> Column:
    cleaned_name = F.lower(text.strip("shift_name"))
    return F.coalesce(
        *[
            F.when(cleaned_name == shift.name.lower(), shift.name)
            for shift in rules.shifts
        ]
    )


def _target_rejection_reason(rules: Rules) -> Column:
    return (
        F.when(_normalize_shift_name(rules).isNull(), "unknown_shift")
        .when(F.isnull("valid_from"), "no_valid_from")
        .when(F.isnull("target_kwh"), "no_target")
    )


def find_invalid_targets(
    target_sheet: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows of the planners' target sheet that fail validation, with a rejection ``reason``."""
    return target_sheet.withColumn("reason", _target_rejection_reason(rules)).filter(
        F.isnotnull("reason")
    )


def build_target_versions(
    target_sheet: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build contiguous validity ranges (SCD Type 2) per meter and shift, keeping the latest entry per start date."""
    valid_targets = target_sheet.filter(
        _target_rejection_reason(rules).isNull()
    ).withColumn("shift_name", _normalize_shift_name(rules))
    versions = latest(
        valid_targets,
        ["meter_id", "shift_name", "valid_from"],
        ["entered_at", "revision_id"],
    )
    next_start = F.lead("valid_from").over(
        Window.partitionBy("meter_id", "shift_name").orderBy("valid_from")
    )
    return versions.select(
        "meter_id",
        "shift_name",
        "valid_from",
        F.date_sub(next_start, 1).alias("valid_to"),
        "revision_id",
        "target_kwh",
    ).withColumn("is_current", F.isnull("valid_to"))


def compute_shift_attainment(
    readings: DataFrame, target_versions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare each worked shift's usage with the target in effect that day, falling back to the standard target.

    This is an as-of join: shifts and target versions are unioned, and the latest version is forward-filled.
    A range join would instead compare every shift of a meter with every one of its versions.
    """
    shift_totals = group_by_worked_shift(readings, rules).agg(
        F.sum("usage_kwh").alias("total_kwh")
    )
    target_changes = target_versions.select(
        "meter_id",
        "shift_name",
        F.col("valid_from").alias("shift_day"),
        F.struct("revision_id", "target_kwh").alias("change"),
    )
    as_of_window = Window.partitionBy("meter_id", "shift_name").orderBy("shift_day")
    target = F.coalesce(
        "in_force.target_kwh", shifts.shift_target(F.col("shift_name"), rules)
    )
    return (
        shift_totals.unionByName(target_changes, allowMissingColumns=True)
        .withColumn("in_force", F.last("change", ignorenulls=True).over(as_of_window))
        .filter(F.isnull("change"))
        .select(
            *shift_totals.columns,
            "in_force.revision_id",
            target.alias("target_kwh"),
            F.try_divide("total_kwh", target).alias("attainment"),
        )
    )
