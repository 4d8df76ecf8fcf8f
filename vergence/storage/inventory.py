"""Table statistics: row counts and date ranges."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vergence.operators.totals import union_by_name

log = logging.getLogger(__name__)


def compute_table_stats(
    tables: Mapping[str, DataFrame],
    date_columns: Mapping[str, str | None] | None = None,
) -> DataFrame:
    """Return ``table_name``, ``row_count``, ``min_date`` and ``max_date`` for each table.

    Empty tables are included. Dates come from the table's column in ``date_columns`` and are cast
    to strings, defaulting to '' if unavailable.
    """

    def compute_stats(name: str, df: DataFrame) -> DataFrame:
        date_column = (date_columns or {}).get(name) or F.lit(None)
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.min(date_column).cast("string").alias("min_date"),
            F.max(date_column).cast("string").alias("max_date"),
        )

    return union_by_name(
        *[compute_stats(name, df) for name, df in tables.items()]
    ).fillna("")


def log_row_counts(tables: Mapping[str, DataFrame]) -> None:
    """Log the row count of each table."""
    for stats in compute_table_stats(tables).collect():
        log.info("%s: %d rows", stats.table_name, stats.row_count)
