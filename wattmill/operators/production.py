"""Production report metrics: line effectiveness and energy use relative to output."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattmill.config import DEFAULT_RULES, Rules
from wattmill.functions import clock, shifts
from wattmill.functions.numbers import rounded_sort_key
from wattmill.operators.selection import filter_not_null
from wattmill.operators.targets import group_by_worked_shift
from wattmill.operators.versions import latest

SHIFT_KEY = ["meter_id", "shift_day", "shift_name"]


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report for each production line and shift."""
    return latest(reports, SHIFT_KEY, ["report_id"])


def compute_shift_effectiveness(reports: DataFrame) -> DataFrame:
    """Compute availability, performance, quality and their product (OEE) per line, month and shift from complete reports."""
    rated_tonnes = F.col("rated_tonnes_per_hour") * F.col("run_minutes") / 60
    return (
        filter_not_null(get_latest_reports(reports), *reports.columns)
        .groupBy(
            "meter_id",
            clock.month_start("shift_day").alias("month_start"),
            "shift_name",
        )
        .agg(
            F.count("*").alias("shifts"),
            F.try_divide(F.sum("run_minutes"), F.sum("planned_minutes")).alias(
                "availability"
            ),
            F.try_divide(F.sum("total_tonnes"), F.sum(rated_tonnes)).alias(
                "performance"
            ),
            F.try_divide(F.sum("good_tonnes"), F.sum("total_tonnes")).alias("quality"),
        )
        .withColumn(
            "effectiveness",
            F.col("availability") * F.col("performance") * F.col("quality"),
        )
    )


def join_energy_and_output(
    readings: DataFrame, reports: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return ``total_tonnes`` and ``shift_kwh`` for each reported shift.

    Energy is the mean reading times the shift's interval count, so missing readings do not appear as savings.
    """
    intervals_per_shift = shifts.shift_attribute(
        F.col("shift_name"),
        rules,
        lambda shift: rules.shift_hours(shift) / rules.interval_hours,
    )
    shift_energy = (
        group_by_worked_shift(filter_not_null(readings, "usage_kwh"), rules)
        .agg(F.avg("usage_kwh").alias("mean_kwh"))
        .select(
            *SHIFT_KEY, (F.col("mean_kwh") * intervals_per_shift).alias("shift_kwh")
        )
    )
    shift_output = get_latest_reports(
        reports.select(*SHIFT_KEY, "report_id", "total_tonnes")
    ).drop("report_id")
    return shift_energy.join(filter_not_null(shift_output, "total_tonnes"), SHIFT_KEY)


def fit_energy_baseline(shift_totals: DataFrame, min_shifts: int = 5) -> DataFrame:
    """Fit a least-squares regression of ``shift_kwh`` on ``total_tonnes`` for each meter whose output varies."""
    energy = F.col("shift_kwh")
    tonnes = F.col("total_tonnes")
    slope = F.try_divide(F.covar_pop(energy, tonnes), F.var_pop(tonnes))
    r_squared = F.try_divide(slope * F.covar_pop(energy, tonnes), F.var_pop(energy))
    return (
        shift_totals.groupBy("meter_id")
        .agg(
            F.count("*").alias("shifts"),
            (F.avg(energy) - slope * F.avg(tonnes)).alias("fixed_kwh"),
            slope.alias("kwh_per_tonne"),
            F.when(
                rounded_sort_key(F.min(energy)) < rounded_sort_key(F.max(energy)),
                r_squared,
            ).alias("r_squared"),
            (F.min(tonnes) < F.max(tonnes)).alias("output_varies"),
        )
        .filter((F.col("shifts") >= min_shifts) & F.col("output_varies"))
        .drop("output_varies")
    )


def compute_cumulative_savings(
    shift_totals: DataFrame, baseline_until: date
) -> DataFrame:
    """Compute daily and cumulative energy savings against the baseline prediction for each line's output.

    The baseline is fitted to shifts through ``baseline_until`` and applied to later days. A steadily rising
    cumulative sum indicates sustained savings and a falling one indicates waste, regardless of production volume.
    """
    baseline = fit_energy_baseline(
        shift_totals.filter(F.col("shift_day") <= baseline_until)
    )
    cumulative_window = Window.partitionBy("meter_id").orderBy("shift_day")
    expected_kwh = F.col("fixed_kwh") + F.col("kwh_per_tonne") * F.col("total_tonnes")
    return (
        shift_totals.filter(F.col("shift_day") > baseline_until)
        .join(baseline, "meter_id")
        .groupBy("meter_id", "shift_day")
        .agg(
            F.sum("shift_kwh").alias("actual_kwh"),
            F.sum(expected_kwh).alias("expected_kwh"),
        )
        .withColumn("saved_kwh", F.col("expected_kwh") - F.col("actual_kwh"))
        .withColumn("cumulative_saved_kwh", F.sum("saved_kwh").over(cumulative_window))
    )


def compute_production_footprint(
    readings: DataFrame, reports: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Allocate each line's monthly energy and CO2 to good product, scrap, idle shifts and untraced shifts.

    A shift is traced if its latest report has valid tonnages. A traced shift is idle if it had no output, and is otherwise
    split by its share of good tonnes. The per-good-tonne metrics attribute all traced energy and CO2 to good product.
    """
    good = F.col("good_tonnes")
    total = F.col("total_tonnes")
    valid_reports = get_latest_reports(
        reports.select(*SHIFT_KEY, "report_id", good, total)
    ).filter((good >= 0) & (good <= total))
    shares = {
        "product": F.try_divide(good, total),
        "scrap": F.try_divide(total - good, total),
        "idle": F.when(total == 0, 1),
        "untraced": F.when(total.isNull(), 1),
    }
    unit_columns = {"kwh": "usage_kwh", "co2": "co2tco2"}
    allocations = {
        f"{category}_{unit}": F.col(unit) * share
        for unit in unit_columns
        for category, share in shares.items()
    }
    return (
        group_by_worked_shift(readings, rules)
        .agg(*[F.sum(column).alias(unit) for unit, column in unit_columns.items()])
        .join(valid_reports, SHIFT_KEY, "left")
        .groupBy("meter_id", clock.month_start("shift_day").alias("month_start"))
        .agg(
            *[F.sum(amount).alias(name) for name, amount in allocations.items()],
            F.sum(good).alias("good_tonnes"),
        )
        .fillna(0.0, [*allocations, "good_tonnes"])
        .withColumns(
            {
                f"{unit}_per_good_tonne": F.expr(
                    f"try_divide(product_{unit} + scrap_{unit} + idle_{unit}, good_tonnes)"
                )
                for unit in unit_columns
            }
        )
    )
