"""Sums, division and rounding. Monetary amounts stay exact until the final division."""

from decimal import Decimal

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from vergence.functions.columns import ColumnLike, as_column

MONEY_TYPE = "decimal(18,2)"


def money(amount: ColumnLike) -> Column:
    """Cast a widened decimal sum back to ``MONEY_TYPE``, the output type for amounts."""
    return as_column(amount).cast(MONEY_TYPE)


def to_cents(amount: ColumnLike) -> Column:
    """Convert to integer cents, which Spark sums several times faster than wide decimals."""
    return (as_column(amount) * 100).cast("bigint")


def from_cents(cents: ColumnLike) -> Column:
    """Convert integer cents to a ``MONEY_TYPE`` amount."""
    return money(as_column(cents) * F.lit(Decimal("0.01")))


def is_finite(value: ColumnLike) -> Column:
    """Check that ``value`` is neither NaN nor infinite."""
    return F.abs(value) < float("inf")


def null_to_zero(value: ColumnLike) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: ColumnLike, where: Column | None = None) -> Column:
    """Sum ``value`` over the group's rows matching ``where``; return 0 if there are none."""
    return null_to_zero(
        F.sum(value if where is None else F.when(where, as_column(value)))
    )


def safe_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Divide as doubles; return null if the denominator is 0."""
    return F.try_divide(as_column(numerator).cast("double"), denominator)


def growth(current: ColumnLike, previous: ColumnLike) -> Column:
    """Return the relative change from ``previous`` to ``current``, or null if ``previous`` is 0."""
    return safe_divide(current, previous) - 1


def mean(value: ColumnLike) -> Column:
    """Average a group as exact sum / count. Spark's ``avg`` limits a decimal mean to six places."""
    return safe_divide(F.sum(value), F.count(value))


def share(value: ColumnLike, *keys: str) -> Column:
    """Return each row's share of the total over rows with the same ``keys``.

    This uses a window, so apply it to aggregated rows whose cardinality per key does not grow
    with the fact tables: salons, markets, months or categories.
    """
    return safe_divide(value, F.sum(value).over(Window.partitionBy(*keys)))


def round_scaled(value: Column, decimals: int) -> Column:
    """Round a double the way NumPy does: scale it, round half to even, scale it back."""
    return F.rint(value * 10**decimals) / 10**decimals


def decimal_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Divide as decimals with scale 18, so that ``round`` and ``bround`` detect ties exactly."""
    return F.try_divide(
        as_column(numerator).cast("decimal(24,6)"),
        as_column(denominator).cast("decimal(20,2)"),
    )
