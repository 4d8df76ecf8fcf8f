"""Convert vectors between Spark's Arrow batches and NumPy matrices, one vector per row."""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_module_by_value(__name__)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_arrow_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return matrix / np.where(norms > 0, norms, 1)


def mean_vector(df: DataFrame, vector_col: str) -> np.ndarray | None:
    """Return the element-wise mean of a vector column, or None if there are no rows."""
    means = df.select(F.posexplode(vector_col)).groupBy("pos").avg("col").collect()
    return np.array([mean for _, mean in sorted(means)]) if means else None


def sum_over_batches(
    df: DataFrame,
    shape: tuple[int, ...],
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
) -> np.ndarray:
    """Apply ``batch_fn`` to each record batch and sum the resulting arrays of a fixed ``shape``.

    Each task sums its own batches and Spark combines the partial sums element-wise, so the driver
    collects a single array regardless of the number of rows or tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = sum(map(batch_fn, batches), np.zeros(shape)).ravel()
        indices = np.flatnonzero(values)
        yield pa.record_batch({"cell": indices, "value": values[indices]})

    partial_sums = df.mapInArrow(sum_partition, "cell bigint, value double")
    indices, values = partial_sums.groupBy("cell").sum("value").toArrow().columns
    result = np.zeros(shape)
    result.flat[indices.to_numpy()] = values.to_numpy()
    return result
