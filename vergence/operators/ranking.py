"""Ranking and top-k operators that avoid sorting an entire group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vergence.functions.columns import ColumnLike


def top_rows(
    df: DataFrame,
    k: int,
    order_by: Sequence[ColumnLike],
    rank_col: str,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` rows, overall or ``per`` group, numbered from 1 in ``rank_col``.

    In both cases Spark limits each task to the top ``k`` rows before the shuffle. ``order_by``
    must break all ties, or the result depends on the partitioning.
    """
    candidates = df if per else df.orderBy(*order_by).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return candidates.withColumn(rank_col, row_number).where(F.col(rank_col) <= k)


def with_count_rank(
    df: DataFrame, count_col: str, rank_col: str, per: Sequence[str]
) -> DataFrame:
    """Rank rows within each group by ``count_col`` descending; ties share a rank.

    Only each group's distinct counts are sorted. Counts that sum to n have fewer than
    ``sqrt(2n)`` distinct values, regardless of the number of rows in the group.
    """
    window = Window.partitionBy(*per).orderBy(F.desc(count_col))
    preceding_count = F.sum("_tied").over(window) - F.col("_tied")
    ranks = (
        df.groupBy(*per, count_col)
        .agg(F.count("*").alias("_tied"))
        .select(*per, count_col, (preceding_count + 1).cast("int").alias(rank_col))
    )
    return df.join(ranks, [*per, count_col])
