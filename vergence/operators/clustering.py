"""Reproducible k-means that uses the full dataset for initialisation, restarts and model selection.

MLlib's k-means initialisation depends on row order within partitions, so the same seed gives
different clusters when the file layout changes, and every restart costs a full series of passes.
Here k-means++ sampling is driven by hashes of the keys, and one pass advances all restarts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vergence.operators.vectors import (
    register_module_by_value,
    sum_over_batches,
    to_arrow_array,
    to_matrix,
)

register_module_by_value(__name__)

RESTARTS = 16
MAX_ITERATIONS = 300
# A restart has converged once at most this fraction of the points would change cluster.
CONVERGENCE_THRESHOLD = 0.005

# A squared distance below this fraction of a point's squared norm is floating-point error.
_EPSILON = 1e-13

_MEMBER_SCHEMA = "key string, cluster int, distance double"
_CLUSTER_SCHEMA = "cluster int, size bigint, centre array<double>"


class ConvergenceError(RuntimeError):
    """Raised when k-means does not converge within the maximum number of passes."""


@dataclass(frozen=True)
class Clustering:
    """The result of k-means.

    Attributes:
        members: Each point's key, its ``cluster`` and its ``distance`` to that cluster's centre.
        clusters: Each ``cluster`` with its ``size`` and ``centre``, the mean of its members.
    """

    members: DataFrame
    clusters: DataFrame


@dataclass(frozen=True)
class KMeansFit:
    """One restart's fit: centres used for assignment (``anchors``) and the resulting ``means``."""

    anchors: np.ndarray
    means: np.ndarray
    sizes: np.ndarray

    def explained(self) -> float:
        """Return the sum of the points' squared norms minus the within-cluster sum of squares."""
        return self.sizes @ (self.means**2).sum(axis=1)


def kmeans(
    points: DataFrame,
    key_col: str,
    vector_col: str,
    k: int,
    seed: int = 0,
    max_passes: int = MAX_ITERATIONS,
) -> Clustering:
    """Group ``points`` into ``k`` clusters, capped at the number of distinct vectors.

    ``key_col`` is a unique string column. ``points`` is scanned once per pass, so materialise it
    first.
    """
    spark = points.sparkSession
    input_df = points.select(key_col, vector_col).toDF("key", "vector")
    initial_centres = None
    for step in range(k):
        new_centres = _sample_centres(input_df, initial_centres, (seed, step))
        if new_centres is None:
            break
        initial_centres = (
            new_centres[:, None]
            if initial_centres is None
            else np.hstack([initial_centres, new_centres[:, None]])
        )
    if initial_centres is None:
        members = spark.createDataFrame([], _MEMBER_SCHEMA).withColumnRenamed(
            "key", key_col
        )
        return Clustering(members, spark.createDataFrame([], _CLUSTER_SCHEMA))

    fits = run_lloyd_iterations(input_df, initial_centres, seed, max_passes)
    # Use a tolerance so rounding error cannot break ties between restarts with the same clusters.
    best_score = max(fit.explained() for fit in fits)
    best_fit = next(fit for fit in fits if fit.explained() >= best_score * (1 - 1e-12))

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch["vector"])
            cluster = (
                _relative_squared_distances(matrix, best_fit.anchors)
                .argmin(axis=-1)
                .astype(np.int32)
            )
            distance = np.linalg.norm(matrix - best_fit.means[cluster], axis=1)
            yield pa.record_batch(
                {"key": batch["key"], "cluster": cluster, "distance": distance}
            )

    clusters = {
        "cluster": range(len(best_fit.sizes)),
        "size": best_fit.sizes,
        "centre": to_arrow_array(best_fit.means),
    }
    return Clustering(
        input_df.mapInArrow(assign_clusters, _MEMBER_SCHEMA).withColumnRenamed(
            "key", key_col
        ),
        spark.createDataFrame(pa.table(clusters), _CLUSTER_SCHEMA).coalesce(1),
    )


def _relative_squared_distances(matrix: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return each row's squared distance to each centre, minus the row's squared norm."""
    return (centres**2).sum(axis=-1) - 2 * np.tensordot(matrix, centres, (1, -1))


def _sample_centres(
    points: DataFrame, centres: np.ndarray | None, salt: tuple
) -> np.ndarray | None:
    """Sample one point per restart, weighted by squared distance to the nearest of ``centres``.

    Selects the point with the smallest ratio of an exponential variate to its weight. Returns
    None if no candidate is left.
    """
    num_restarts = RESTARTS if centres is None else len(centres)
    hashes = [
        F.xxhash64("key", F.lit([*salt, restart])) for restart in range(num_restarts)
    ]
    variates = F.array(
        *[-F.log((F.shiftrightunsigned(h, 12) + 0.5) / 2**52) for h in hashes]
    )

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch["vector"])
            scores = 1 / to_matrix(batch["variates"])
            if centres is not None:
                squared_norms = (matrix**2).sum(axis=1, keepdims=True)
                squared_distances = (
                    _relative_squared_distances(matrix, centres).min(axis=-1)
                    + squared_norms
                )
                scores *= np.where(
                    squared_distances > _EPSILON * squared_norms, squared_distances, 0
                )
            candidates = {
                "odds": scores.max(axis=0),
                "vector": to_arrow_array(matrix[scores.argmax(axis=0)]),
            }
            yield pa.record_batch({"restart": np.arange(num_restarts), **candidates})

    samples = (
        points.select("vector", variates.alias("variates"))
        .mapInArrow(
            select_candidates, "restart bigint, odds double, vector array<double>"
        )
        .where(F.col("odds") > 0)
        .groupBy("restart")
        .agg(F.max_by("vector", "odds"))
        .collect()
    )
    return (
        np.array([vector for _, vector in sorted(samples)])
        if len(samples) == num_restarts
        else None
    )


def _compute_cluster_stats(
    points: DataFrame, previous_centres: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return the vector sum, point count and reassignment count per restart and cluster."""
    num_restarts, k, num_dimensions = centres.shape

    def compute_batch_stats(batch: pa.RecordBatch) -> np.ndarray:
        matrix = to_matrix(batch["vector"])
        cluster = _relative_squared_distances(matrix, centres).argmin(
            axis=-1, keepdims=True
        )
        is_reassigned = cluster != _relative_squared_distances(
            matrix, previous_centres
        ).argmin(axis=-1, keepdims=True)
        is_member = cluster == np.arange(k)
        sums = np.tensordot(is_member.astype(float), matrix, (0, 0))
        return np.dstack(
            [sums, is_member.sum(axis=0), (is_member & is_reassigned).sum(axis=0)]
        )

    return sum_over_batches(
        points.select("vector"),
        (num_restarts, k, num_dimensions + 2),
        compute_batch_stats,
    )


def run_lloyd_iterations(
    points: DataFrame, initial_centres: np.ndarray, seed: int, max_passes: int
) -> list[KMeansFit]:
    """Run Lloyd's algorithm on ``key`` and ``vector`` from each restart's ``initial_centres``.

    The centre of an empty cluster is resampled.
    """
    centres = initial_centres.copy()
    active_restarts = list(range(len(initial_centres)))
    fits: list[KMeansFit | None] = [None] * len(initial_centres)
    for step in range(max_passes):
        previous_centres = np.array(
            [
                fits[restart].anchors if fits[restart] else centres[restart]
                for restart in active_restarts
            ]
        )
        for restart, stats in zip(
            active_restarts.copy(),
            _compute_cluster_stats(points, previous_centres, centres[active_restarts]),
        ):
            sums = stats[:, :-2]
            sizes = stats[:, -2]
            reassignments = stats[:, -1]
            if not sizes.all():
                [new_centre] = _sample_centres(
                    points, centres[restart, None][:, sizes > 0], (seed, step, restart)
                )
                centres[restart, sizes.argmin()], fits[restart] = new_centre, None
            elif (
                fits[restart]
                and reassignments.sum() <= CONVERGENCE_THRESHOLD * sizes.sum()
            ):
                active_restarts.remove(restart)
            else:
                fits[restart] = KMeansFit(
                    centres[restart].copy(),
                    sums / sizes[:, None],
                    sizes.astype(np.int64),
                )
                centres[restart] = fits[restart].means
        if not active_restarts:
            return fits
    raise ConvergenceError(f"k-means has not settled after {max_passes} passes")
