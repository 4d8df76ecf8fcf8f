"""Exact cosine similarity, against a target vector or pairwise within each node kind."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from vergence.functions.columns import explode_rows
from vergence.operators.ranking import top_rows
from vergence.operators.vectors import (
    register_module_by_value,
    to_matrix,
    normalize_rows,
)

register_module_by_value(__name__)

# Approximate vectors per block. Each task multiplies two blocks into a 32 MB similarity matrix.
BLOCK_VECTORS = 2_000

# Rounding error varies across a matrix product, so scores within this tolerance count as ties.
_TIE_TOLERANCE = 1e-12
_PAIR_BATCH_SIZE = 32_768

_NEIGHBOUR_CANDIDATES_SCHEMA = pa.schema(
    {
        "node": pa.string(),
        "kind": pa.string(),
        "neighbour": pa.string(),
        "similarity": pa.float64(),
    }
)


def cosine_similarity_to(
    vectors: DataFrame, key_col: str, vector_col: str, target: np.ndarray
) -> DataFrame:
    """Return each row's string key and the cosine ``similarity`` of its vector to ``target``."""
    unit_target = normalize_rows(target[None, :])[0]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similarity = (
                normalize_rows(to_matrix(batch[vector_col])) * unit_target
            ).sum(axis=1)
            yield pa.record_batch({key_col: batch[key_col], "similarity": similarity})

    return vectors.select(key_col, vector_col).mapInArrow(
        score_batches, f"{key_col} string, similarity double"
    )


def _top_k_in_tile(tile: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` most similar candidates per query node in a tile, excluding self-matches."""
    queries = tile.filter(pc.field("seeks"))
    candidates = tile.filter(~pc.field("seeks")).sort_by("node")
    if not (len(queries) and len(candidates)):
        return _NEIGHBOUR_CANDIDATES_SCHEMA.empty_table()

    left, right = (
        normalize_rows(to_matrix(side["embedding"])) for side in (queries, candidates)
    )
    approx_scores = left @ right.T
    self_idx = pc.index_in(queries["node"], candidates["node"]).fill_null(-1).to_numpy()
    top_n = min(k + 1, len(right))
    rows, columns = np.nonzero(
        approx_scores
        >= np.partition(approx_scores, -top_n)[:, -top_n, None] - _TIE_TOLERANCE
    )
    rows, columns = np.stack([rows, columns])[:, columns != self_idx[rows]]

    batches = np.array_split(np.arange(len(rows)), len(rows) // _PAIR_BATCH_SIZE + 1)
    exact_scores = np.concatenate(
        [(left[rows[idx]] * right[columns[idx]]).sum(axis=1) for idx in batches]
    )
    ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
    top_idx = np.lexsort((columns, -exact_scores, rows))[ranks < k]
    query_cols = queries.select(["node", "kind"]).take(rows[top_idx]).columns
    return pa.table(
        [*query_cols, candidates["node"].take(columns[top_idx]), exact_scores[top_idx]],
        _NEIGHBOUR_CANDIDATES_SCHEMA.names,
    )


def find_nearest_neighbours(
    nodes: DataFrame, k: int, block_size: int = BLOCK_VECTORS
) -> DataFrame:
    """Find each node's ``k`` nearest neighbours of the same ``kind`` by ``embedding`` similarity.

    Exact search must score every pair, but need not materialize the pairs as rows. Nodes are hashed
    into blocks, and each task multiplies two blocks and emits only its top ``k`` per node.
    Ties are broken by ascending name, and scores are symmetric.
    """
    n_blocks = max(1, math.ceil(nodes.count() / block_size))
    node_block = F.pmod(F.hash("node"), F.lit(n_blocks))
    other_block = F.col("other_block")
    tile_assignments = explode_rows(
        [
            {"row": node_block, "column": other_block, "seeks": True},
            {"row": other_block, "column": node_block, "seeks": False},
        ]
    )
    candidates = (
        nodes.repartition(n_blocks, "node")
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
        .select("node", "kind", "embedding", tile_assignments)
        .groupBy("kind", "row", "column")
        .applyInArrow(
            lambda tile: _top_k_in_tile(tile, k),
            from_arrow_schema(_NEIGHBOUR_CANDIDATES_SCHEMA),
        )
    )
    order_by = [F.desc("similarity"), "neighbour"]
    return top_rows(candidates, k, order_by, "neighbour_rank", per=["node"])
