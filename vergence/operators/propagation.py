"""Node embeddings by iterative neighbour averaging over a bipartite graph.

The algorithm follows Rychalska et al., "Cleora: A Simple, Strong and Scalable Graph Embedding
Scheme" (2021). Each node's vector is initialized from the MD5 of its name, so no seed or training
is needed. In each step, all nodes simultaneously add the weighted mean of their neighbours to
their own vector and L2-normalize the result.

Edges run from *members* (clients) to *hubs* (salons, products); both sets can be arbitrarily large.
Members are hash-partitioned. Each partition is joined with the vector history of its adjacent hubs,
recomputes its member vectors block by block, and emits one partial sum per hub. Member vectors are
therefore never shuffled, and a high-degree hub receives one row per partition. Those rows are
combined by tree aggregation.
"""

import math
from collections.abc import Iterator
from functools import partial
from hashlib import md5
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vergence.operators.parcels import pack_edges, edge_partition_id, unpack_edges
from vergence.operators.vectors import (
    register_module_by_value,
    to_arrow_array,
    to_matrix,
    normalize_rows,
)
from vergence.session import checkpointed

register_module_by_value(__name__)

# Target number of edges per member block, and maximum partial sums per hub merged in one task.
BLOCK_EDGES = 32_768
FAN_IN = 256

# When there are few hubs, multiple blocks share one copy of the hub vectors. These are the edge
# and member limits per partition in that case, as multiples of the block size.
_PART_EDGES, _PART_MEMBERS = 16, 4

_DIGEST_BYTES = 16
_SUMS_SCHEMA = "dst string, part int, weight double, sums array<double>"
_HUBS_SCHEMA = "dst string, history array<double>"


def _initial_vectors(names: pa.Array, dimensions: int) -> np.ndarray:
    """Derive unit vectors from the MD5 of ``name:0``, ``name:1``, etc., one byte per dimension."""
    suffixes = [b":%d" % i for i in range(dimensions // _DIGEST_BYTES)]
    encoded = names.cast(pa.binary()).to_numpy(zero_copy_only=False)
    digests = [md5(name + suffix).digest() for name in encoded for suffix in suffixes]
    return normalize_rows(
        np.frombuffer(b"".join(digests), np.uint8).reshape(-1, dimensions) / 127.5 - 1
    )


def _dictionary_encode(names: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct names and each row's index into them."""
    encoded = names.combine_chunks().dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def _weighted_sums_by_receiver(
    receivers: np.ndarray, senders: np.ndarray, weights: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Compute the weighted sum of sender vectors per receiver, batching receivers by degree."""
    edge_order = np.argsort(receivers, kind="stable")
    degrees = np.bincount(receivers)
    offsets = degrees.cumsum() - degrees
    sums = np.empty((len(degrees), vectors.shape[1]))
    for degree in np.unique(degrees):
        receiver_idx = np.flatnonzero(degrees == degree)
        edge_idx = edge_order[offsets[receiver_idx, None] + np.arange(degree)]
        sums[receiver_idx] = (weights[edge_idx][:, None] @ vectors[senders[edge_idx]])[
            :, 0
        ]
    return sums


def _hub_history(names: pa.Array, known: pa.Table, dimensions: int) -> list[np.ndarray]:
    """Return the given hubs' initial vectors, then their vectors after each step in ``known``."""
    initial = _initial_vectors(names, dimensions)
    if not len(known):
        return [initial]
    step_vectors = to_matrix(known["history"].take(pc.index_in(names, known["dst"])))
    return [initial, *np.hsplit(step_vectors, step_vectors.shape[1] // dimensions)]


class _GraphPartition:
    """A subset of members and all of their edges."""

    def __init__(self, parcels: pa.Table, block_edges: int) -> None:
        edges = unpack_edges(parcels)
        self.members, self.member = _dictionary_encode(edges["src"].cast(pa.string()))
        self.hubs, self.hub = _dictionary_encode(edges["dst"].cast(pa.string()))
        self.weight = edges["weight"].to_numpy()
        offsets = np.searchsorted(self.member, np.unique(self.member[::block_edges]))
        self._blocks = [slice(*bounds) for bounds in pairwise([*offsets, len(edges)])]

    def histories(
        self, known: pa.Table, dimensions: int, steps: int
    ) -> Iterator[tuple[slice, list[np.ndarray]]]:
        """Yield each block's edge slice and its member vectors, initially and after each step."""
        hub_history = _hub_history(self.hubs, known, dimensions)[:steps]
        norm_weights = self.weight / np.bincount(self.member, self.weight)[self.member]
        for block in self._blocks:
            block_members, member_idx = np.unique(
                self.member[block], return_inverse=True
            )
            history = [_initial_vectors(self.members.take(block_members), dimensions)]
            for hub_vectors in hub_history:
                means = _weighted_sums_by_receiver(
                    member_idx, self.hub[block], norm_weights[block], hub_vectors
                )
                history.append(normalize_rows(history[-1] + means))
            yield block, history


def _sums_per_hub(
    dimensions: int, steps: range, block_edges: int, parcels: pa.Table, known: pa.Table
) -> pa.Table:
    """Sum a partition's weighted member vectors per hub, concatenated across ``steps``."""
    partition = _GraphPartition(parcels, block_edges)
    sums = np.zeros((len(partition.hubs), dimensions * len(steps)))
    for block, history in partition.histories(known, dimensions, steps[-1]):
        block_hubs, hub_idx = np.unique(partition.hub[block], return_inverse=True)
        member_idx = partition.member[block] - partition.member[block.start]
        sums[block_hubs] += _weighted_sums_by_receiver(
            hub_idx, member_idx, partition.weight[block], np.hstack(history[steps[0] :])
        )
    return pa.table(
        {
            "dst": partition.hubs,
            "part": pa.repeat(parcels["part"][0], len(partition.hubs)),
            "weight": np.bincount(partition.hub, partition.weight),
            "sums": to_arrow_array(sums),
        }
    )


def _merge_partial_sums(sums: pa.Table) -> pa.Table:
    hubs, hub_idx = _dictionary_encode(sums["dst"])
    totals = _weighted_sums_by_receiver(
        hub_idx, np.arange(len(hub_idx)), np.ones(len(hub_idx)), to_matrix(sums["sums"])
    )
    return pa.table(
        {
            "dst": hubs,
            "part": pa.repeat(sums["part"][0], len(hubs)),
            "weight": np.bincount(hub_idx, sums["weight"]),
            "sums": to_arrow_array(totals),
        }
    )


def _update_hubs(dimensions: int, sums: pa.Table, known: pa.Table) -> pa.Table:
    totals = _merge_partial_sums(sums.sort_by("part"))
    means = to_matrix(totals["sums"]) / totals["weight"].to_numpy()[:, None]
    history = _hub_history(totals["dst"].combine_chunks(), known, dimensions)
    for mean in np.hsplit(means, means.shape[1] // dimensions):
        history.append(normalize_rows(history[-1] + mean))
    return pa.table(
        {"dst": totals["dst"], "history": to_arrow_array(np.hstack(history[1:]))}
    )


def _compute_member_embeddings(
    dimensions: int, steps: int, block_edges: int, parcels: pa.Table, known: pa.Table
) -> pa.Table:
    partition = _GraphPartition(parcels, block_edges)
    vectors = [
        to_arrow_array(history[-1])
        for _, history in partition.histories(known, dimensions, steps)
    ]
    return pa.table({"node": partition.members, "embedding": pa.chunked_array(vectors)})


def embed(
    edges: DataFrame,
    dimensions: int = 128,
    steps: int = 4,
    block_edges: int = BLOCK_EDGES,
) -> DataFrame:
    """Return ``node`` and ``embedding`` for every member and hub. Materialize ``edges`` first.

    ``edges`` has one row per member ``src`` and hub ``dst``, with a positive ``weight``.
    ``block_edges`` limits memory use per task and does not affect the embeddings.
    """
    if dimensions % _DIGEST_BYTES:
        raise ValueError(
            f"dimensions must be a multiple of {_DIGEST_BYTES}, not {dimensions}"
        )
    distinct_counts = [F.approx_count_distinct(col) for col in ("src", "dst")]
    n_edges, n_members, n_hubs = edges.agg(F.count("*"), *distinct_counts).first()
    shared_load = max(n_edges / _PART_EDGES, n_members / _PART_MEMBERS)
    load = shared_load if n_hubs <= block_edges else n_edges
    n_partitions = max(
        math.ceil(load / block_edges),
        edges.sparkSession.sparkContext.defaultParallelism,
    )
    n_buckets = n_hubs * min(n_partitions, FAN_IN) // block_edges + 1
    bucket = F.pmod(F.xxhash64("dst"), F.lit(n_buckets)).alias("bucket")

    routing_table = edges.select(edge_partition_id(n_partitions), "dst").distinct()
    hubs = empty_history = edges.limit(0).select(
        "dst", F.array().cast("array<double>").alias("history")
    )

    def apply_per_partition(
        kernel: partial, known: DataFrame, schema: str
    ) -> DataFrame:
        # Payloads are small relative to their compute cost, so partitions must not be coalesced.
        edge_groups = (
            pack_edges(edges, n_partitions)
            .repartitionById(n_partitions, "part")
            .groupBy("part")
        )
        if known is empty_history:
            return edge_groups.applyInArrow(
                lambda parcels: kernel(parcels, pa.table({})), schema
            )
        routed_hubs = routing_table.join(known, "dst").toDF("dst", "part", "history")
        hub_groups = routed_hubs.repartitionById(n_partitions, "part").groupBy("part")
        return edge_groups.cogroup(hub_groups).applyInArrow(kernel, schema)

    # Members only need hub vectors up to the previous step, so each pass computes two steps.
    for first_step in range(0, steps, 2):
        pass_steps = range(first_step, min(first_step + 2, steps))
        sums = apply_per_partition(
            partial(_sums_per_hub, dimensions, pass_steps, block_edges),
            hubs,
            _SUMS_SCHEMA,
        )
        n_sums = n_partitions
        while n_sums > FAN_IN:
            n_sums = math.ceil(n_sums / FAN_IN)
            rekeyed = sums.withColumn("part", F.col("part") % n_sums)
            sums = rekeyed.groupBy(bucket, "part").applyInArrow(
                _merge_partial_sums, _SUMS_SCHEMA
            )
        cogrouped = sums.groupBy(bucket).cogroup(hubs.groupBy(bucket))
        hubs = checkpointed(
            cogrouped.applyInArrow(partial(_update_hubs, dimensions), _HUBS_SCHEMA)
        )

    embed_members = partial(_compute_member_embeddings, dimensions, steps, block_edges)
    members = apply_per_partition(
        embed_members, hubs, "node string, embedding array<double>"
    )
    if steps:
        return members.union(
            hubs.select("dst", F.slice("history", -dimensions, dimensions))
        )

    @F.arrow_udf("array<double>")
    def init_embeddings(names: pa.Array) -> pa.Array:
        return to_arrow_array(_initial_vectors(names, dimensions))

    return members.union(
        edges.select("dst").distinct().select("dst", init_embeddings("dst"))
    )
