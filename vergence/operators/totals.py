"""Additive aggregation across multiple tables.

Bookings, sale lines and advertising have different grains, so joining them would cause fan-out.
Instead they are unioned, each populating its own measure columns, and aggregated in one shuffle.
Including a date spine in the union zero-fills empty periods at no extra cost.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vergence.functions.columns import explode_rows
from vergence.functions.numbers import total


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by_key(
    *dfs: DataFrame, by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` per key across all DataFrames, treating missing measures as 0."""
    projected = [
        df.select(*by, *[m for m in measures if m in df.columns]) for df in dfs
    ]
    return (
        union_by_name(*projected)
        .groupBy(*by)
        .agg(*[total(m).alias(m) for m in measures])
    )


def explode_time_grains(
    df: DataFrame, date_col: str, grains: Sequence[str]
) -> DataFrame:
    """Explode each row by time ``grain``, truncating ``date_col`` to get ``period_start``."""
    periods = explode_rows(
        {
            "grain": grain,
            "period_start": (
                F.col(date_col) if grain == "day" else F.trunc(date_col, grain)
            ),
        }
        for grain in grains
    )
    return df.select("*", periods)
