"""Reporting periods, derived from an as-of date and never from the system clock."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from vergence.functions.columns import ColumnLike, as_column

REPORTING_START = date(2023, 1, 1)
DEFAULT_AS_OF = date(2026, 4, 12)
GRAINS = ("year", "quarter", "month", "week", "day")

_DAY = timedelta(days=1)


def month_start(day: date, offset: int = 0) -> date:
    """Return the first day of the month ``offset`` months after ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + offset, 12)
    return date(year, month + 1, 1)


def month_end(day: date) -> date:
    """Return the last day of the month containing ``day``."""
    return month_start(day, 1) - _DAY


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``. None leaves that end unbounded."""

    first: date | None = None
    last: date | None = None

    def covers(self, date_col: ColumnLike) -> Column:
        """Build a range predicate on a date column that Spark pushes down to the scan.

        A null date matches only if both ends are unbounded.
        """
        return self._between(as_column(date_col), lambda bound: bound)

    def covers_text(self, date_col: ColumnLike) -> Column:
        """Like ``covers``, but for ISO date or timestamp strings, which sort chronologically."""
        return self._between(as_column(date_col), date.isoformat)

    def _between(self, value: Column, to_literal) -> Column:
        predicate = F.lit(True)
        if self.first:
            predicate &= value >= to_literal(self.first)
        if self.last:
            predicate &= value < to_literal(self.last + _DAY)
        return predicate

    @property
    def month_count(self) -> int:
        """The number of calendar months that overlap the period."""
        return (
            (self.last.year - self.first.year) * 12
            + self.last.month
            - self.first.month
            + 1
        )

    def each_month(self) -> Column:
        """Explode the period into one row per overlapping month, with its start as ``month``."""
        first_month = F.lit(month_start(self.first))
        months = F.sequence(first_month, F.lit(self.last), F.expr("INTERVAL 1 MONTH"))
        return F.explode(months).alias("month")

    def each_day(self) -> Column:
        """Explode the period into one row per ``day``."""
        return F.explode(F.sequence(F.lit(self.first), F.lit(self.last))).alias("day")

    def year_earlier(self) -> Period:
        """Return the same calendar months one year earlier."""
        return whole_months(month_start(self.first, -12), month_start(self.last, -12))

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"A period cannot start on {self.first} and end on {self.last}"
            )


ALL_TIME = Period()
REPORTING_PERIOD = Period(REPORTING_START)


def whole_months(first: date, last: date) -> Period:
    """Return the period from ``first`` to ``last``, expanded to full calendar months."""
    return Period(month_start(first), month_end(last))


def spanning_period(periods: Collection[Period]) -> Period:
    """Return the shortest period that contains all ``periods``."""
    start_dates = [period.first for period in periods]
    end_dates = [period.last for period in periods]
    return Period(
        min(start_dates) if all(start_dates) else None,
        max(end_dates) if all(end_dates) else None,
    )


def whole_years(first_year: int, last_year: int) -> Period:
    """Return the period from the start of ``first_year`` to the end of ``last_year``."""
    return Period(date(first_year, 1, 1), date(last_year, 12, 31))


def last_months(as_of: date, count: int = 12) -> Period:
    """Return the ``count`` complete months before the month of ``as_of``."""
    return whole_months(month_start(as_of, -count), month_start(as_of, -1))


def year_to_date(as_of: date) -> Period:
    """Return the period from January 1 to the end of the month of ``as_of``."""
    return whole_months(date(as_of.year, 1, 1), as_of)


def history(as_of: date) -> Period:
    """Return all complete months since ``REPORTING_START``."""
    return whole_months(REPORTING_START, month_start(as_of, -1))


def last_days(as_of: date, count: int) -> Period:
    """Return the ``count`` days ending on ``as_of``."""
    return Period(as_of - (count - 1) * _DAY, as_of)


def next_days(as_of: date, count: int) -> Period:
    """Return the ``count`` days after ``as_of``."""
    return Period(as_of + _DAY, as_of + count * _DAY)


def quick_periods(as_of: date) -> dict[str, Period]:
    """Return the dashboard's preset periods, keyed by label."""
    last_year = as_of.year - 1
    return {
        "3M": last_months(as_of, 3),
        "6M": last_months(as_of, 6),
        "12M": last_months(as_of, 12),
        "YTD": year_to_date(as_of),
        str(last_year): whole_years(last_year, last_year),
    }
