"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Edges are first contracted locally within partitions of bounded size. Each later step consists of
a per-node minimum, which uses partial aggregation, and a join, whose skewed partitions are split
by adaptive query execution. No task has to hold all of a node's neighbours or a whole component.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vergence.llm.tasks import join_skewed
from vergence.session import checkpointed

LINKS_PER_TASK = 1_000_000


def _with_min_neighbour(edges: DataFrame, end: str) -> DataFrame:
    """Add ``lowest``, the minimum id among the node in column ``end`` and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias(end)).agg(
        F.min("root").alias("lowest")
    )
    return join_skewed(edges, min_neighbours, end, "left").withColumn(
        "lowest", F.coalesce("lowest", end)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one root and is not itself a root."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("end", "node"))
    node_stats = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), F.count("*").alias("n_links")
    )
    return not node_stats.where((F.col("end") == 0) & (F.col("n_links") > 1)).count()


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into a star forest with the same connected components."""
    edges = [np.stack(batch.columns) for batch in batches]
    nodes, endpoints = np.unique(
        np.hstack([np.empty((2, 0), np.int64), *edges]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_child = nodes[roots] != nodes
    yield pa.record_batch({"node": nodes[is_child], "root": nodes[roots[is_child]]})


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node id in its component.

    ``edges`` must have two long columns. Edge order, duplicates, self-loops and edges with a null
    endpoint do not affect the result.
    """
    links = checkpointed(edges.toDF("node", "root").dropna())
    n_partitions = links.count() // LINKS_PER_TASK + 1
    links = checkpointed(
        links.repartition(n_partitions).mapInArrow(
            _contract_edges, "node long, root long"
        )
    )
    while not _is_star_forest(links):
        large_star = _with_min_neighbour(links, "root").select(
            "node", F.col("lowest").alias("root")
        )
        child_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
            F.col("root")
        )
        small_star = (
            _with_min_neighbour(large_star, "node")
            .select(child_node, "lowest")
            .toDF("node", "root")
        )
        links = checkpointed(small_star.distinct())
    return links
