"""Exact quantiles for arbitrarily large columns.

Spark's ``percentile`` collects every distinct value in one task. This module instead uses a
quantile sketch to pick pivots near the target ranks. Exact counts then identify the range between
pivots that contains each rank, and the search continues in that range, which is about a thousand
times smaller. Correctness never depends on the accuracy of the sketch.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

type Number = Decimal | float | int

SKETCH_ACCURACY = 10_000
MAX_SORT_ROWS = 10_000


@dataclass(frozen=True)
class Quantile:
    """A quantile and the two adjacent column values it is interpolated between.

    For a column value ``x``, ``x > quantile`` is equivalent to ``x > lower``, and ``x >= quantile``
    is equivalent to ``x >= upper``. Comparing against these bounds avoids floating-point error.
    """

    lower: Number | None = None
    upper: Number | None = None
    value: float | None = None


@dataclass(frozen=True)
class _ValueRange:
    """A range of ``size`` sorted values from ``low`` to ``high``, beginning at rank ``start``."""

    start: int
    size: int
    low: Number
    high: Number

    def holds(self, rank: int) -> bool:
        return self.start <= rank < self.start + self.size

    def condition(self) -> Column:
        return F.col("value").between(self.low, self.high)


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    sortable_rows: int = MAX_SORT_ROWS,
) -> list[Quantile]:
    """Compute the exact quantiles of ``column`` at the given ``probabilities``.

    Probability p maps to position ``p * (n - 1)`` in the sorted values, with linear interpolation.
    All quantile fields are None if the column has no values. ``df`` is scanned several times, so
    checkpoint it first. At most ``sortable_rows`` values are collected per target rank.
    """
    values = df.select(F.col(column).alias("value")).dropna()
    pivots = _estimate_pivots(values, probabilities)
    if not pivots:
        return [Quantile() for _ in probabilities]
    ranges = _split_at_pivots(values, pivots, 0)
    last_rank = sum(value_range.size for value_range in ranges) - 1
    positions = [Fraction(str(p)) * last_rank for p in probabilities]
    ranks = {
        round_fn(position)
        for position in positions
        for round_fn in (math.floor, math.ceil)
    }
    values_by_rank = _values_at_ranks(values, ranges, ranks, sortable_rows)

    def interpolate(position: Fraction) -> Quantile:
        lower = values_by_rank[math.floor(position)]
        upper = values_by_rank[math.ceil(position)]
        value = Fraction(lower) + position % 1 * (Fraction(upper) - Fraction(lower))
        return Quantile(lower, upper, float(value))

    return [interpolate(position) for position in positions]


def _estimate_pivots(values: DataFrame, probabilities: Iterable[float]) -> set[Number]:
    """Return approximate quantiles just below and just above each probability."""
    margin = 3 / SKETCH_ACCURACY
    bounds = [
        min(1.0, max(0.0, p + offset))
        for p in probabilities
        for offset in (-margin, margin)
    ]
    return set(
        values.agg(F.percentile_approx("value", bounds, SKETCH_ACCURACY)).first()[0]
        or []
    )


def _split_at_pivots(
    values: DataFrame, pivots: set[Number], start_rank: int
) -> list[_ValueRange]:
    """Split ``values`` into ranges ranked from ``start_rank``; each pivot gets its own range."""
    value = F.col("value")
    bucket = sum(
        (value >= pivot).cast("int") + (value > pivot).cast("int") for pivot in pivots
    )
    bucket_stats = values.groupBy(bucket).agg(F.count("*"), F.min(value), F.max(value))
    ranges = []
    for _, size, low, high in sorted(bucket_stats.collect()):
        ranges.append(_ValueRange(start_rank, size, low, high))
        start_rank += size
    return ranges


def _narrow_range(
    values: DataFrame, value_range: _ValueRange, ranks: list[int]
) -> list[_ValueRange]:
    """Split ``value_range`` into smaller ranges around ``ranks``.

    The sketch uses doubles, so its pivots can fall outside a range of high-precision decimals.
    Adding the lower bound and midpoint as pivots guarantees that the range shrinks.
    """
    range_values = values.where(value_range.condition())
    pivots = _estimate_pivots(
        range_values,
        [(rank - value_range.start + 0.5) / value_range.size for rank in ranks],
    )
    return _split_at_pivots(
        range_values,
        pivots | {value_range.low, value_range.low / 2 + value_range.high / 2},
        value_range.start,
    )


def _values_at_ranks(
    values: DataFrame, ranges: list[_ValueRange], ranks: set[int], sortable_rows: int
) -> dict[int, Number]:
    """Find each rank's value, narrowing its range until it is constant or small enough to sort."""
    values_by_rank, small_ranges = {}, {}
    pending = list(ranges)
    while pending:
        value_range = pending.pop()
        target_ranks = [rank for rank in ranks if value_range.holds(rank)]
        if not target_ranks:
            continue
        if value_range.low == value_range.high:
            values_by_rank.update(dict.fromkeys(target_ranks, value_range.low))
        elif value_range.size <= sortable_rows:
            small_ranges[value_range] = target_ranks
        else:
            pending += _narrow_range(values, value_range, target_ranks)

    if small_ranges:
        rows = values.where(
            reduce(or_, [value_range.condition() for value_range in small_ranges])
        ).collect()
        for value_range, target_ranks in small_ranges.items():
            sorted_values = sorted(
                row.value
                for row in rows
                if value_range.low <= row.value <= value_range.high
            )
            values_by_rank.update(
                {rank: sorted_values[rank - value_range.start] for rank in target_ranks}
            )
    return values_by_rank
