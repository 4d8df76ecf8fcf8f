"""Exact top-k nearest neighbour search using one k-d tree per shard.

Each query first searches a single shard. Its kth best score is then used as a lower bound in the
remaining shards, which prune bounding boxes that cannot beat it and return only better matches.
Each task holds one tree and one block of queries. In high dimensions few boxes can be pruned, so
the cost approaches that of a full scan.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vergence.llm.arrays import flatten_lists, lengths_to_parent_indices, concat_ranges
from vergence.llm.kd_tree import METRICS, KDTree, TopKNeighbours
from vergence.session import checkpointed

# Target number of scalar values (vectors times dimensions) per shard and per query block.
SHARD_VALUES = 1 << 20

_MAX_ID = 2**63 - 1
_MATCH_SCHEMA = "query_id long, vec_id long, score double"


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return checkpointed(
        vectors.where(F.col("vec_id").isNotNull() & is_finite)
        .groupBy(F.col("vec_id").cast("long").alias("id"))
        .agg(F.min(vector).alias("vector"))
    )


def _to_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    values, lengths = flatten_lists(vectors.combine_chunks())
    matrix = np.zeros((len(lengths), n_dims))
    matrix[lengths_to_parent_indices(lengths), concat_ranges(0, lengths)] = values
    return matrix


def _hash_partition_id(n_partitions: int, name: str) -> Column:
    return (
        F.pmod(F.xxhash64(F.lit(name), "id"), F.lit(n_partitions))
        .cast("int")
        .alias(name)
    )


def _explode_partition_ids(n_partitions: int, name: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1))).alias(name)


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(rank_window).alias("rank")
    return matches.select("query_id", rank, "vec_id", "score").where(F.col("rank") <= k)


def top_k_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: str = "inner_product",
    shard_values: int = SHARD_VALUES,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Both inputs need ``vec_id`` and ``embedding`` columns. The score is the inner product, or the
    negative squared distance for ``euclidean``. It is computed in double precision, so it is exact
    for integer vectors as long as sums stay below 2 ** 52. Ties go to the lower id. A query never
    matches its own id, and returns fewer than ``k`` rows if there are too few candidates.

    Rows with a null id, a null vector, or a null or non-finite component are excluded. Shorter
    vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically smallest
    vector. Other columns are ignored. Empty input returns an empty result.
    """
    if k < 1 or metric not in METRICS:
        raise ValueError(f"k must be at least 1, and the metric one of {METRICS}")
    queries, candidates = _clean_vectors(queries), _clean_vectors(candidates)
    (n_queries, n_candidates), max_lengths = zip(
        *(
            df.agg(F.count("*"), F.max(F.size("vector"))).first()
            for df in (queries, candidates)
        )
    )
    n_dims = max(length or 1 for length in max_lengths)
    n_shards = n_candidates * n_dims // shard_values + 1

    def build_tree(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        tree = KDTree.build(_to_matrix(shard["vector"], n_dims), shard["id"].to_numpy())
        return pa.table({"shard": shard["shard"][:1], "tree": [tree.to_bytes()]})

    def search_block(trees: pa.Table, block: pa.Table) -> pa.Table:
        query_ids = block["id"].to_numpy()
        kth_ids = block["kth_id"].fill_null(_MAX_ID).to_numpy()
        kth_scores = block["kth_score"].fill_null(-math.inf).to_numpy()
        top_k = TopKNeighbours(kth_scores, kth_ids, k)
        if len(trees) and len(block):
            tree = KDTree.from_bytes(trees["tree"][0].as_py())
            tree.search(_to_matrix(block["vector"], n_dims), query_ids, top_k, metric)
        is_new = (top_k.scores != kth_scores[:, None]) | (top_k.ids != kth_ids[:, None])
        match_columns = [
            np.repeat(query_ids, is_new.sum(axis=1)),
            top_k.ids[is_new],
            top_k.scores[is_new],
        ]
        return pa.table(match_columns, ["query_id", "vec_id", "score"])

    sharded = candidates.select("*", _hash_partition_id(n_shards, "shard")).groupBy(
        "shard"
    )
    trees = checkpointed(sharded.applyInArrow(build_tree, "shard int, tree binary"))

    def search(routed_queries: DataFrame, queries_per_shard: int) -> DataFrame:
        n_blocks = queries_per_shard * n_dims // shard_values + 1
        blocks = routed_queries.select(
            "*", _hash_partition_id(n_blocks, "block")
        ).groupBy("shard", "block")
        replicated_trees = trees.select(
            "*", _explode_partition_ids(n_blocks, "block")
        ).groupBy("shard", "block")
        return replicated_trees.cogroup(blocks).applyInArrow(
            search_block, _MATCH_SCHEMA
        )

    null_bounds = {
        "kth_score": F.lit(None).cast("double"),
        "kth_id": F.lit(None).cast("long"),
    }
    first_pass_queries = queries.select(
        "*", _hash_partition_id(n_shards, "shard")
    ).withColumns(null_bounds)
    first_pass_matches = checkpointed(
        _rank_top_k(search(first_pass_queries, n_queries // n_shards), k)
    )
    lower_bounds = (
        first_pass_matches.where(F.col("rank") == k)
        .drop("rank")
        .toDF("id", "kth_id", "kth_score")
    )
    second_pass_queries = (
        queries.join(lower_bounds, "id", "left")
        .select("*", _explode_partition_ids(n_shards, "shard"))
        .where(F.col("shard") != _hash_partition_id(n_shards, "shard"))
    )
    return _rank_top_k(
        first_pass_matches.drop("rank").union(search(second_pass_queries, n_queries)), k
    )
