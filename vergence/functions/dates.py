"""Strict date parsing and time-zone-independent calendar arithmetic."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from vergence.functions.columns import ColumnLike
from vergence.functions.text import cast_if_matches

YEAR_PATTERN = r"(?!0000)\d{4}"
MONTH_PATTERN = rf"{YEAR_PATTERN}-\d\d"
DATE_PATTERN = rf"{MONTH_PATTERN}-\d\d"
TIMESTAMP_PATTERN = rf"{DATE_PATTERN} \d\d:\d\d:\d\d"


def parse_date(text: ColumnLike) -> Column:
    """Parse ``YYYY-MM-DD`` as a date; return null for invalid input."""
    return cast_if_matches(text, DATE_PATTERN, "date")


def parse_timestamp(text: ColumnLike) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` as a ``timestamp_ntz``; return null for invalid input."""
    return cast_if_matches(text, TIMESTAMP_PATTERN, "timestamp_ntz")


def truncate_to_month(date_col: ColumnLike) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_index(date_col: ColumnLike) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def lag_by_period(
    value: ColumnLike, offset: int, period_index: ColumnLike, *keys: str
) -> Column:
    """Return ``value`` from the row at exactly ``period_index - offset`` with the same ``keys``.

    Unlike ``lag``, this handles gaps in the series: the result is null if that period is
    missing.
    """
    lag_window = (
        Window.partitionBy(*keys).orderBy(period_index).rangeBetween(-offset, -offset)
    )
    return F.first(value).over(lag_window)
