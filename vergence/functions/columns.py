"""Helpers for building expressions that accept a column or a column name."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

type ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into one row per mapping.

    Each mapping defines the output columns by name. Values are columns or literals, so a plain
    string is treated as a literal, not a column name.
    """
    structs = [
        F.struct(*[F.lit(v).alias(name) for name, v in row.items()]) for row in rows
    ]
    return F.inline(F.array(*structs))


def explode_with_total(key: ColumnLike, total_label: str | None = None) -> Column:
    """Explode each row into two: one with its own ``key`` and one with ``total_label``.

    Grouping by the result yields the groups and their total in one aggregation.
    """
    return F.explode(F.array(as_column(key), F.lit(total_label)))
