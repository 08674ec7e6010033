"""Business rules: shifts, targets, limits and periods. Every job takes them as parameters."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta

MINUTES_PER_DAY = 24 * 60


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"a period cannot start on {self.first} and end on {self.last}"
            )

    @classmethod
    def day(cls, day: date) -> Period:
        return cls(day, day)

    @classmethod
    def trailing(cls, end_date: date, days: int) -> Period:
        """Return the trailing period of ``days`` days ending on ``end_date``, inclusive."""
        return cls(end_date - timedelta(days=days - 1), end_date)

    @classmethod
    def month_of(cls, day: date) -> Period:
        return cls(
            day.replace(day=1), day.replace(day=monthrange(day.year, day.month)[1])
        )

    @classmethod
    def spanning(cls, periods: Collection[Period]) -> Period:
        """Return the shortest period that covers all of ``periods``."""
        return cls(
            min(period.first for period in periods),
            max(period.last for period in periods),
        )

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1

    def days_shared_with(self, other: Period) -> int:
        return max(
            0, (min(self.last, other.last) - max(self.first, other.first)).days + 1
        )


@dataclass(frozen=True)
class Shift:
    """A work shift that runs from ``start_hour`` until the next shift starts."""

    name: str
    period: str
    start_hour: int
    target_kwh: float


@dataclass(frozen=True)
class Rules:
    """Business parameters used to compute measures. Defaults match the dashboard."""

    interval_minutes: int = 15
    shifts: tuple[Shift, ...] = (
        Shift("Turno A", "Manhã", 6, 350.0),
        Shift("Turno B", "Tarde", 14, 380.0),
        Shift("Turno C", "Noite/Madrugada", 22, 250.0),
    )
    peak_limit_kwh: float = 480.0
    power_factor_floor: float = 92.0
    co2_per_inefficient_hour: float = 0.03
    financial_daily_target_kwh: float = 12500.0
    tariff_per_kwh: float = 0.70
    financial_divisor: float = 100.0
    trend_days: int = 7
    calendar: Period = Period(date(2018, 1, 1), date(2018, 12, 31))

    def __post_init__(self) -> None:
        start_hours = [shift.start_hour for shift in self.shifts]
        if (
            not start_hours
            or start_hours != sorted(set(start_hours))
            or start_hours[0] < 0
            or start_hours[-1] > 23
        ):
            raise ValueError(
                "shifts must start at distinct hours from 0 to 23, listed in rising order"
            )
        if len({shift.name for shift in self.shifts}) < len(self.shifts):
            raise ValueError("shift names must be distinct")
        if self.interval_minutes < 1 or MINUTES_PER_DAY % self.interval_minutes:
            raise ValueError("interval_minutes must divide a day evenly")
        if self.trend_days < 1:
            raise ValueError("trend_days must be at least 1")
        if not self.financial_divisor:
            raise ValueError("financial_divisor cannot be 0")

    @property
    def daily_target_kwh(self) -> float:
        return float(sum(shift.target_kwh for shift in self.shifts))

    @property
    def interval_hours(self) -> float:
        return self.interval_minutes / 60

    @property
    def intervals_per_day(self) -> int:
        return MINUTES_PER_DAY // self.interval_minutes

    def shift_at(self, hour: int) -> Shift:
        """Return the shift active at ``hour``. The last shift of the day runs past midnight."""
        return (
            [shift for shift in self.shifts if shift.start_hour <= hour] or self.shifts
        )[-1]

    def shift_hours(self, shift: Shift) -> int:
        next_shift = self.shifts[(self.shifts.index(shift) + 1) % len(self.shifts)]
        return (next_shift.start_hour - shift.start_hour) % 24 or 24


DEFAULT_RULES = Rules()
