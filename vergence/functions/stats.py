"""Correlation, regression and significance as Spark expressions."""

import math

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from vergence.functions.columns import ColumnLike, as_column
from vergence.functions.numbers import safe_divide

# Values more than this many standard deviations from the mean are flagged as outliers.
Z_SCORE_THRESHOLD = 2.0


def has_variation(value: ColumnLike) -> Column:
    """Check that ``value`` varies within a group. Avoids the floating-point error of a variance."""
    return F.min(value) < F.max(value)


def pearson(x: ColumnLike, y: ColumnLike) -> Column:
    """Compute Pearson's r over a group's non-null pairs; return null if either side is constant."""
    r = safe_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        has_variation(x) & has_variation(y),
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)),
    )


def slope(x: ColumnLike, y: ColumnLike) -> Column:
    """Compute a group's least-squares slope of ``y`` on ``x``; return null if ``x`` is constant."""
    return F.when(has_variation(x), F.regr_slope(y, x))


def z_score(value: ColumnLike, *keys: str) -> Column:
    """Compute the z-score within each ``keys`` partition, using the sample standard deviation."""
    window = Window.partitionBy(*keys)
    return safe_divide(
        as_column(value) - F.avg(value).over(window), F.stddev_samp(value).over(window)
    )


def correlation_p_value(r: ColumnLike, degrees: int) -> Column:
    """Compute the two-sided Student's t-test p-value for the correlation ``r``.

    Integer degrees of freedom give a finite series in ``1 - r**2`` (Abramowitz and Stegun, Handbook
    of Mathematical Functions, 26.7.3 and 26.7.4), so no statistics package is needed.
    """
    if degrees < 1:
        return F.lit(None).cast("double")
    sine = F.abs(r)
    cosine_squared = 1 - sine * sine
    factors = [(k - 1) / k for k in range(degrees - 2, 1, -2)]
    series = F.aggregate(
        F.lit(factors).cast("array<double>"),
        F.lit(1.0 if degrees > 1 else 0.0),
        lambda acc, factor: 1 + factor * cosine_squared * acc,
    )
    if degrees % 2 == 0:
        return 1 - sine * series
    return 1 - (F.asin(sine) + sine * F.sqrt(cosine_squared) * series) * 2 / math.pi
