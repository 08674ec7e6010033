"""Dashboard tables and validation measures."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmill.config import DEFAULT_RULES, Period, Rules
from wattmill.distributed.skew import repartition_by_row_count
from wattmill.functions import clock, shifts
from wattmill.functions.measures import Measures, change_in_mwh
from wattmill.functions.numbers import rounded_sort_key
from wattmill.operators.selection import filter_period
from wattmill.operators.summaries import compute_daily_totals, group_readings
from wattmill.operators.targets import calendar_target
from wattmill.session import small_splits
from wattmill.workspace import materialize

DAILY_MEASURES = (
    "readings",
    "monitored_hours",
    "total_kwh",
    "min_kwh",
    "avg_kwh",
    "peak_kwh",
    "co2_tonnes",
    "avg_power_factor",
    "hours_off_target",
    "inefficiency_co2",
    "performance_index",
    "readings_above_limit",
    "target_deviation",
    "financial_deviation",
)
SHIFT_MEASURES = (
    "readings",
    "total_kwh",
    "peak_kwh",
    "co2_tonnes",
    "avg_power_factor",
    "hours_off_target",
    "readings_above_limit",
)
_VALIDATED_DAY_MEASURES = (
    "readings",
    "monitored_hours",
    "total_kwh",
    "avg_daily_kwh",
    "min_kwh",
    "avg_kwh",
    "peak_kwh",
    "co2_tonnes",
    "avg_power_factor",
    "hours_off_target",
    "inefficiency_co2",
    "performance_index",
    "financial_deviation",
    "dynamic_target",
)


@dataclass(frozen=True)
class ValidationDates:
    """The day, target period and month used to validate the dashboard."""

    day: date = date(2018, 1, 1)
    target_period: Period = Period(date(2018, 1, 1), date(2018, 2, 1))
    month: Period = Period.month_of(date(2018, 3, 1))

    @property
    def previous_month(self) -> Period:
        return Period.month_of(self.month.first - timedelta(days=1))


DEFAULT_DATES = ValidationDates()


def compute_validation_measures(
    readings: DataFrame,
    key: str = "meter_id",
    dates: ValidationDates = DEFAULT_DATES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute all twenty validation measures for each ``key`` value with readings on the validation day.

    Only the trend, target deviation and monthly change span multiple days. They share a single scan
    of the timestamp and usage columns.
    """
    day = Period.day(dates.day)
    measures = Measures(rules, single_day=True).named(
        *_VALIDATED_DAY_MEASURES, "midnight_readings_above_limit"
    )
    return (
        filter_period(readings, day)
        .withColumn("shift_name", shifts.star_schema_shift("reading_ts", rules))
        .groupBy(key)
        .agg(*measures, _worst_shift(rules).alias("worst_shift"))
        .join(_compute_multi_day_measures(readings, key, dates, rules), key, "left")
        .select(
            key,
            *_VALIDATED_DAY_MEASURES,
            F.lit(calendar_target(day, rules)).alias("calendar_target"),
            F.col("midnight_readings_above_limit").alias("midnight_peaks"),
            "worst_shift",
            "weekly_trend",
            "target_deviation",
            "change_thousand_kwh",
        )
    )


def _worst_shift(rules: Rules) -> Column:
    """Build an aggregate for the shift with the highest ratio of mean usage to target, breaking ties by name."""

    def build_sort_key(name: str, target_kwh: float) -> Column:
        ratio = F.try_divide(
            F.avg(F.when(F.col("shift_name") == name, F.col("usage_kwh"))),
            F.lit(target_kwh),
        )
        return F.when(
            ratio.isNotNull(),
            F.struct(
                (-rounded_sort_key(ratio, 9)).alias("rank"), F.lit(name).alias("name")
            ),
        )

    return F.array_min(
        F.array(
            *[build_sort_key(shift.name, shift.target_kwh) for shift in rules.shifts]
        )
    )["name"]


def _compute_multi_day_measures(
    readings: DataFrame, key: str, dates: ValidationDates, rules: Rules
) -> DataFrame:
    def kwh_in_period(period: Period) -> Column:
        return F.when(clock.is_in_period("reading_day", period), F.col("total_kwh"))

    trend_period = Period.trailing(dates.day, rules.trend_days)
    scan_period = Period.spanning(
        [trend_period, dates.target_period, dates.previous_month, dates.month]
    )
    target_kwh = (
        F.count_if(clock.is_in_period("reading_day", dates.target_period))
        * rules.daily_target_kwh
    )
    monthly_change = change_in_mwh(
        F.sum(kwh_in_period(dates.month)), F.sum(kwh_in_period(dates.previous_month))
    )
    return (
        compute_daily_totals(filter_period(readings, scan_period), [key])
        .groupBy(key)
        .agg(
            F.avg(kwh_in_period(trend_period)).alias("weekly_trend"),
            (F.sum(kwh_in_period(dates.target_period)) - target_kwh).alias(
                "target_deviation"
            ),
            monthly_change.alias("change_thousand_kwh"),
        )
    )


def cube(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate all 16 grouping sets of plant, month, shift and load type, identified by the ``rolled_up`` bitmask.

    A distinct count with Spark's ``cube`` would expand every reading 16 times, so readings are
    pre-aggregated by meter-day, shift and load type instead. Meter-day counts are additive across months,
    so only the other three dimensions need distinct counts. The partial aggregates are repartitioned by
    meter-day first, so they are expanded and merged within a task of bounded size.
    """
    agg_funcs = {
        name: F.sum for name in ("readings", "total_kwh", "factors", "factor_values")
    } | {"peak_kwh": F.max}
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    dim_bits = {"plant_id": 8, "shift_name": 2, "load_type": 1}
    meter_day_key = ["meter_id", "reading_day"]

    partial_aggs = group_readings(readings, [*meter_day_key, *dim_bits], rules).agg(
        F.count("*").alias("readings"),
        F.sum("usage_kwh").alias("total_kwh"),
        F.sum("lagging_current_power_factor").alias("factors"),
        F.count("lagging_current_power_factor").alias("factor_values"),
        F.max("usage_kwh").alias("peak_kwh"),
    )
    grouping_ids = [
        sum(bits) for size in range(4) for bits in combinations(dim_bits.values(), size)
    ]
    with small_splits(readings.sparkSession):
        partial_aggs = materialize(partial_aggs)
    partial_aggs = repartition_by_row_count(
        partial_aggs, meter_day_key, len(grouping_ids) * partial_aggs.count()
    )
    group_cols = [
        F.when(F.col("left_out").bitwiseAND(bit) == 0, F.col(name)).alias(name)
        for name, bit in dim_bits.items()
    ]
    # With ``groupingSets``, Spark would lose the partitioning information and shuffle all the expanded rows.
    monthly_aggs = (
        partial_aggs.withColumn("left_out", F.explode(F.lit(grouping_ids)))
        .groupBy(*meter_day_key, "left_out", *group_cols)
        .agg(*agg_exprs)
        .groupBy(
            "left_out", *dim_bits, clock.month_start("reading_day").alias("month_start")
        )
        .agg(F.count("*").alias("meter_days"), *agg_exprs)
    )
    return (
        monthly_aggs.withColumn(
            "month_start", F.explode(F.array("month_start", F.lit(None)))
        )
        .groupBy("left_out", *dim_bits, "month_start")
        .agg(F.sum("meter_days").alias("meter_days"), *agg_exprs)
        .select(
            (F.col("left_out") + F.isnull("month_start").cast("int") * 4).alias(
                "rolled_up"
            ),
            *(
                "plant_id",
                "month_start",
                "shift_name",
                "load_type",
                "readings",
                "meter_days",
                "total_kwh",
                "peak_kwh",
            ),
            (F.try_divide("factors", "factor_values") / 100).alias("avg_power_factor"),
            (F.col("total_kwh") / F.col("meter_days")).alias("kwh_per_meter_day"),
        )
    )
