"""Skew-resistant lead values and run positions over each key's timeline.

A window partitioned by client would sort a walk-in ID's entire history in one task. Instead, a few
rows are sampled by hash as slice boundaries. Nearly all of them belong to such hot keys, regardless
of their date distribution. Slices are sorted independently and then combined using one summary row
per slice. Every other timeline is a single slice, so all rows are shuffled once.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vergence.functions.numbers import null_to_zero
from vergence.session import get_shuffle_partitions

# Approximate cap on the number of broadcast slice boundaries, and the minimum target slice size.
MAX_SLICE_BOUNDARIES = 2_000
MIN_SLICE_ROWS = 10_000


def estimate_rows_per_slice(source: DataFrame) -> int:
    """Estimate a slice size that spreads ``source`` rows across tasks, within the slice limits."""
    n_boundaries = min(
        2 * get_shuffle_partitions(source.sparkSession), MAX_SLICE_BOUNDARIES
    )
    return max(source.count() // n_boundaries, MIN_SLICE_ROWS)


@dataclass(frozen=True)
class TimelineSpec:
    """Specification for partitioning and ordering rows into timelines.

    Attributes:
        key: Column that identifies a timeline. Rows with a null key are dropped.
        order: Columns that order a timeline. They must not produce ties.
        slice_rows: Average number of rows per slice boundary; see ``estimate_rows_per_slice``.
    """

    key: str
    order: Sequence[str]
    slice_rows: int

    def with_slice(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``, the slice index in timeline order, or null for unsplit timelines."""
        sort_key = F.struct(*self.order)
        sampled = df.where(F.xxhash64(*df.columns) % self.slice_rows == 0)
        boundaries = sampled.groupBy(self.key).agg(
            F.collect_list(sort_key).alias("_slice")
        )
        slice_idx = F.array_size(
            F.filter("_slice", lambda boundary: boundary <= sort_key)
        )
        return df.join(F.broadcast(boundaries), self.key, "left").withColumn(
            "_slice", slice_idx
        )

    def annotate(
        self, df: DataFrame, next_of: Sequence[str], run_of: Column | None = None
    ) -> DataFrame:
        """Add ``next``, a struct of the next row's ``next_of`` columns, or null for the last row.

        If ``run_of`` is given, also add ``run_position``: the number of consecutive rows that
        satisfy the condition, up to and including the current row.
        """
        slice_window = Window.partitionBy(self.key, "_slice").orderBy(*self.order)
        is_break = F.lit(False) if run_of is None else ~run_of.eqNullSafe(True)
        row_values = F.struct(*next_of)
        row_number = F.col("_place")
        # Spark infers this filter on only some branches. Applying it to all lets them share a scan.
        sliced = (
            self.with_slice(df.where(F.col(self.key).isNotNull()))
            .withColumn("_place", F.row_number().over(slice_window))
            .withColumn("_next", F.lead(row_values).over(slice_window))
            .withColumn(
                "_break", F.max(F.when(is_break, row_number)).over(slice_window)
            )
        )

        key_window = Window.partitionBy(self.key).orderBy("_slice")
        preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
        latest_break = null_to_zero(
            F.max(F.col("before") + F.col("last_break")).over(preceding_window)
        )
        slice_summaries = (
            sliced.where(F.col("_slice").isNotNull())
            .groupBy(self.key, "_slice")
            .agg(
                F.min_by(row_values, row_number).alias("first"),
                F.max(row_number).alias("length"),
                F.max("_break").alias("last_break"),
            )
            .withColumn("before", null_to_zero(F.sum("length").over(preceding_window)))
            .select(
                self.key,
                "_slice",
                F.lead("first").over(key_window).alias("_beyond"),
                (F.col("before") - latest_break).alias("_inherited"),
            )
        )
        new_cols = [F.coalesce("_next", "_beyond").alias("next")]
        if run_of is not None:
            run_position = F.coalesce(
                row_number - F.col("_break"), row_number + null_to_zero("_inherited")
            )
            new_cols.append(run_position.alias("run_position"))
        joined = sliced.join(F.broadcast(slice_summaries), [self.key, "_slice"], "left")
        return joined.select(*df.columns, *new_cols)
