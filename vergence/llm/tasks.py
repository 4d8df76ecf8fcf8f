"""Helpers for passing texts and models to Python tasks and joining results back to their rows."""

import itertools
import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vergence.llm.arrays import SLICE_BYTES, build_struct_array, iter_text_slices

# Maximum row count for a broadcast join, assuming a few fixed-width columns.
BROADCAST_ROWS = 250_000


class _PortablePickle:
    """Unpickles as the wrapped object, even where its class cannot be imported."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size to the executors, where each worker loads it once."""
    return spark.sparkContext.broadcast(_PortablePickle(model))


def broadcast_if_small(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame of at most ``BROADCAST_ROWS`` rows.

    Larger inputs fall back to a shuffle join, where adaptive query execution splits hot keys.
    """
    n_rows = df.count() if n_rows is None else n_rows
    return F.broadcast(df) if n_rows <= BROADCAST_ROWS else df


def top_rows_by_count(df: DataFrame, count: str, limit: int) -> DataFrame:
    """Return roughly ``limit`` rows, and never more, with the highest positive ``count``.

    The cutoff comes from a histogram, so no task has to merge the top rows of all partitions.
    """
    log_bin = F.floor(8 * F.log2(count))
    histogram = sorted(df.groupBy(log_bin).count().collect(), reverse=True)
    running_totals = itertools.accumulate(n_rows for _, n_rows in histogram)
    excluded_bins = [
        bin_id for (bin_id, _), total in zip(histogram, running_totals) if total > limit
    ]
    return df.where(log_bin > excluded_bins[0]) if excluded_bins else df


def join_skewed(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split the hot keys of ``df`` across tasks.

    AQE only does this if both sides are shuffled solely for the join. A second join key forces that
    shuffle when one side, or the next step, is already partitioned by ``key``.
    """
    hash_key = unique_column_name(df, "_spread")
    sides = [side.withColumn(hash_key, F.hash(key)) for side in (df, lookup)]
    return sides[0].join(sides[1], [key, hash_key], how).drop(hash_key)


def evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often the lambdas of ``body`` refer to it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


class TextKernel(NamedTuple):
    """Arguments to ``apply_text_kernel`` for a function that returns one struct per text."""

    compute: Callable[[pa.Array], pa.StructArray]
    fields: str
    slice_bytes: int = SLICE_BYTES


def combine_kernels(*kernels: TextKernel) -> TextKernel:
    """Combine kernels into one that returns all their fields. Each keeps its own slice size.

    As separate columns, they would each need their own Python worker in every task.
    """

    def compute(texts: pa.Array) -> pa.StructArray:
        fields = {}
        for kernel, _, slice_bytes in kernels:
            slices = iter_text_slices(texts, slice_bytes)
            results = pa.concat_arrays(
                [kernel(texts[row_slice]) for row_slice in slices]
            )
            fields.update(zip(results.type.names, results.flatten()))
        return build_struct_array(**fields)

    _, fields, slice_bytes = zip(*kernels)
    return TextKernel(compute, ", ".join(fields), max(slice_bytes))


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` to slices of the ``text`` column as an Arrow UDF.

    Only the texts are serialized to Python; the other columns stay in the JVM.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_text_slices(texts, slice_bytes):
                yield kernel(texts[row_slice])

    # Spark would inline a deterministic UDF into each filter on its result and evaluate it twice.
    return F.arrow_udf(run, result_type).asNondeterministic()(
        F.col("text").cast("string")
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the ``text`` column of each holds at most about ``slice_bytes``."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], slice_bytes):
            yield batch[row_slice]


def document_key() -> Column:
    """Build a composite key for documents with duplicate or null ids. It sorts by id, nulls last."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("content"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing any that have the same names."""
    name = unique_column_name(df, "_fields")
    with_struct = df.withColumn(name, struct)
    fields = with_struct.schema[name].dataType.names
    return with_struct.withColumns(
        {field: F.col(name)[field] for field in fields}
    ).drop(name)
