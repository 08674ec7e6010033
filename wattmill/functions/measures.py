"""Dashboard measures as aggregate expressions over readings, usable with any ``groupBy``.

Targets apply once per group and day, so group by meter when targets are per meter. Sum, mean,
min and max ignore nulls and return null when there are no values; counts return zero.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattmill.config import DEFAULT_RULES, Rules
from wattmill.functions import clock


def deviation_cost(
    total_kwh: Column, days: Column, tariff: Column | float, rules: Rules
) -> Column:
    """Return the cost of energy used above the financial target, negative if usage is below it."""
    return (
        (total_kwh - days * rules.financial_daily_target_kwh)
        * tariff
        / rules.financial_divisor
    )


def change_in_mwh(current_kwh: Column, previous_kwh: Column) -> Column:
    """Return the dashboard's month-over-month change, which is a difference in MWh, not a percentage."""
    return (current_kwh - previous_kwh) / 1000


@dataclass(frozen=True)
class Measures:
    """Aggregate expressions, one method per measure. Spark computes shared aggregates only once.

    Set ``single_day`` only if no group spans multiple days; it avoids the shuffle for counting distinct days.
    """

    rules: Rules = DEFAULT_RULES
    single_day: bool = False

    def named(self, *names: str) -> list[Column]:
        """Return the requested measures, each aliased to its name."""
        unknown = sorted(set(names) - set(MEASURE_NAMES))
        if unknown:
            raise ValueError(
                f"unknown measures {unknown}; choose from {list(MEASURE_NAMES)}"
            )
        return [getattr(self, name)().alias(name) for name in names]

    def readings(self) -> Column:
        """Count all rows, including duplicates and rows with null usage."""
        return F.count("*")

    def monitored_hours(self) -> Column:
        return self.readings() * self.rules.interval_hours

    def days_with_readings(self) -> Column:
        return self._days_where(F.lit(True))

    def days_with_usage(self) -> Column:
        return self._days_where(F.isnotnull("usage_kwh"))

    def meters(self) -> Column:
        return F.count_distinct("meter_id")

    def first_ts(self) -> Column:
        return F.min("reading_ts")

    def last_ts(self) -> Column:
        return F.max("reading_ts")

    def total_kwh(self) -> Column:
        return F.sum("usage_kwh")

    def min_kwh(self) -> Column:
        return F.min("usage_kwh")

    def avg_kwh(self) -> Column:
        return F.avg("usage_kwh")

    def peak_kwh(self) -> Column:
        return F.max("usage_kwh")

    def avg_daily_kwh(self) -> Column:
        """Return the mean daily total. Days with only null usage are excluded rather than counted as zero."""
        return F.try_divide(
            F.sum(F.when(F.isnotnull("reading_ts"), F.col("usage_kwh"))),
            self.days_with_usage(),
        )

    def co2_tonnes(self) -> Column:
        return F.sum("co2tco2")

    def dynamic_target(self) -> Column:
        """Return the daily target multiplied by the number of days with readings."""
        return self.days_with_readings() * self.rules.daily_target_kwh

    def target_deviation(self) -> Column:
        return self.total_kwh() - self.dynamic_target()

    def financial_deviation(self) -> Column:
        return deviation_cost(
            self.total_kwh(),
            self.days_with_readings(),
            self.rules.tariff_per_kwh,
            self.rules,
        )

    def avg_power_factor(self) -> Column:
        """Return the unweighted mean power factor on a scale of 0 to 1."""
        return F.avg("lagging_current_power_factor") / 100

    def low_readings(self) -> Column:
        """Count readings strictly below the power factor floor."""
        return F.count_if(
            F.col("lagging_current_power_factor") < self.rules.power_factor_floor
        )

    def low_factor_share(self) -> Column:
        return F.try_divide(
            self.low_readings(), F.count("lagging_current_power_factor")
        )

    def hours_off_target(self) -> Column:
        return self.low_readings() * self.rules.interval_hours

    def inefficiency_co2(self) -> Column:
        return self.hours_off_target() * self.rules.co2_per_inefficient_hour

    def performance_index(self) -> Column:
        """Return the dashboard's index, which mixes units by subtracting hours from a count of readings."""
        return F.try_divide(self.readings() - self.hours_off_target(), self.readings())

    def time_in_target_share(self) -> Column:
        """Return the performance index with both numerator and denominator in hours."""
        return 1 - F.try_divide(self.hours_off_target(), self.monitored_hours())

    def readings_above_limit(self) -> Column:
        return F.count_if(self._above_limit())

    def midnight_readings_above_limit(self) -> Column:
        """Count only midnight readings, matching the dashboard's validation, which compares a timestamp with a date."""
        return F.count_if(self._above_limit() & clock.is_midnight("reading_ts"))

    def days_above_limit(self) -> Column:
        return self._days_where(self._above_limit())

    def excess_kwh(self) -> Column:
        excess = F.when(
            self._above_limit(), F.col("usage_kwh") - self.rules.peak_limit_kwh
        )
        return F.coalesce(F.sum(excess), F.lit(0.0))

    def _days_where(self, condition: Column) -> Column:
        day = F.when(condition, F.to_date("reading_ts"))
        return (
            F.least(F.count(day), F.lit(1))
            if self.single_day
            else F.count_distinct(day)
        )

    def _above_limit(self) -> Column:
        return F.col("usage_kwh") > self.rules.peak_limit_kwh


MEASURE_NAMES = tuple(
    name
    for name, member in vars(Measures).items()
    if callable(member) and not name.startswith(("_", "named"))
)
