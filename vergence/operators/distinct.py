"""Exact distinct counts at several rollup levels, without replicating every value to every level.

Nearly all values, such as order numbers, occur in only one group at the finest grain. Those can
be counted per group and summed. Only a value that spans several groups, like an order with a
later refund, has to be retained and deduplicated at each level.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vergence.functions.numbers import total
from vergence.operators.totals import sum_by_key


def preaggregate_distinct(
    df: DataFrame, value_col: str, group_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Pre-aggregate ``df`` by ``group_cols`` to a few rows per group that support any rollup.

    Over any set of groups, ``distinct_count`` then gives the number of distinct non-null values,
    and the ``measures`` remain additive. Each value contributes at most one row per group to the
    window that detects values spanning several groups.
    """
    is_single_group = F.count("*").over(Window.partitionBy(value_col)) == 1
    flagged_df = sum_by_key(
        df, by=[*group_cols, value_col], measures=measures
    ).withColumns(
        {
            "_spanning": F.when(~is_single_group, F.col(value_col)),
            "_local": F.when(is_single_group & F.col(value_col).isNotNull(), 1),
        }
    )
    return sum_by_key(
        flagged_df, by=[*group_cols, "_spanning"], measures=["_local", *measures]
    )


def distinct_count() -> Column:
    """Return an aggregate that counts distinct values in ``preaggregate_distinct`` output."""
    return total("_local") + F.count_distinct("_spanning")


def first_occurrence_flag(
    condition: Column, key_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    """Return 1 on each key's first row matching ``condition``, else 0: an additive distinct count.

    This suits keys that often span groups but have few rows each. Flags whose ``key_cols`` differ
    only by leading columns of ``order_cols`` share one sort.
    """
    sort_cols = [name for name in order_cols if name not in key_cols]
    running_window = (
        Window.partitionBy(*key_cols)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.when(
        condition & (F.count(F.when(condition, 1)).over(running_window) == 1), 1
    ).otherwise(0)
