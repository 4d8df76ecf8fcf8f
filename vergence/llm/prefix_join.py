"""Exact Jaccard self-join over sets grouped by prefix (based on Bouros et al., VLDB 2012).

Sets with the same size and prefix pass or fail every filter together, so they are indexed and
filtered as a group, and only expanded into individual members for verification.

Each prefix shingle maps to a hub: the most central group that contains it. Two groups that share a
prefix shingle are therefore co-located at a hub, while a group is shuffled only once to each of
its few hubs. Candidate pairs are generated only inside a task, which skips pairs that are already
connected and emits a spanning forest. A skewed hub is split into blocks that are self-joined
first. Only the members still outside its largest component are then compared with the other blocks.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vergence.llm.arrays import (
    lengths_to_offsets,
    flatten_lists,
    lengths_to_parent_indices,
    concat_ranges,
)
from vergence.llm.components import connected_components
from vergence.llm.tasks import broadcast_if_small, join_skewed
from vergence.session import checkpointed

# Target sets per block. Blocks hold fewer if their sets exceed ``_TYPICAL_SHINGLE_COUNT`` shingles.
BLOCK_SETS = 512
_TYPICAL_SHINGLE_COUNT = 512


def _candidate_groups(
    leaders: pa.StructArray, threshold_pct: int
) -> Iterator[np.ndarray]:
    """Yield a candidate mask per group by applying the prefix, length and position filters.

    Only the group itself and the groups before it are considered.
    """
    sizes = leaders.field("size").to_numpy()
    n_exclusive = leaders.field("n_own").to_numpy()
    shingles, lengths = flatten_lists(leaders.field("prefix"))
    groups = lengths_to_parent_indices(lengths)
    size = sizes[groups]
    max_match_size = (100 + threshold_pct) * (
        size - concat_ranges(n_exclusive, lengths)
    ) // threshold_pct - size
    index = np.argsort(shingles, kind="stable")
    posting_starts = np.searchsorted(shingles[index], shingles)
    scan_lengths = np.argsort(index) - posting_starts + 1
    for start, end in itertools.pairwise(lengths_to_offsets(lengths)):
        probe = np.repeat(np.arange(start, end), scan_lengths[start:end])
        other = index[concat_ranges(posting_starts[start:end], scan_lengths[start:end])]
        is_candidate = (size[other] <= max_match_size[probe]) & (
            size[probe] <= max_match_size[other]
        )
        yield np.bincount(groups[other[is_candidate]], minlength=len(sizes)) > 0


def _join_tile(members: pa.StructArray, threshold_pct: int) -> np.ndarray:
    """Return a 2 x N array of edges between component labels that connect all similar members."""
    initial_labels = members.field("label").to_numpy()
    sizes = members.field("size").to_numpy()
    _, leaders, groups = np.unique(
        members.field("group"), return_index=True, return_inverse=True
    )
    shingles, lengths = flatten_lists(members.field("shingles"))
    distinct, shingles = np.unique(shingles, return_inverse=True)
    labels = initial_labels.copy()
    offsets = lengths_to_offsets(lengths)
    in_probe = np.zeros(len(distinct), bool)

    for group, is_candidate in enumerate(
        _candidate_groups(members.take(leaders), threshold_pct)
    ):
        candidates = np.flatnonzero(is_candidate[groups])
        for member in np.flatnonzero(groups == group):
            others = candidates[labels[candidates] != labels[member]]
            if not len(others):
                continue
            probe_shingles = shingles[offsets[member] : offsets[member + 1]]
            in_probe[probe_shingles] = True
            in_both = in_probe[
                shingles[concat_ranges(offsets[others], lengths[others])]
            ]
            in_probe[probe_shingles] = False
            overlaps = np.add.reduceat(
                in_both, lengths_to_offsets(lengths[others])[:-1], dtype=np.int64
            )
            is_similar = 100 * overlaps >= threshold_pct * (
                sizes[member] + sizes[others] - overlaps
            )
            labels_to_merge = np.append(labels[others[is_similar]], labels[member])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return np.stack([initial_labels, labels])[:, labels != initial_labels]


def _compute_links(tiles: DataFrame, threshold_pct: int) -> DataFrame:
    def join_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            forests = [
                _join_tile(tile.values, threshold_pct) for tile in batch["members"]
            ]
            yield pa.record_batch(list(np.hstack(forests)), ["node", "root"])

    return tiles.select("members").mapInArrow(join_tiles, "node long, root long")


def _assign_hubs(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return ``group``, ``hub`` and ``hub_load`` for each hub where a group may have a match."""
    groups = sets.groupBy("group", "size", "n_own", "prefix").agg(
        F.min("node").alias("leader"),
        F.count("*").alias("n_sets"),
        F.sum("load").alias("load"),
    )
    n_remaining = F.col("size") - F.col("n_own") - F.col("position")
    postings = (
        groups.select("*", F.posexplode("prefix").alias("position", "shingle"))
        .withColumn(
            "largest_partner",
            F.floor((100 + threshold_pct) * n_remaining / threshold_pct)
            - F.col("size"),
        )
        .drop("prefix", "position")
    )
    # Groups with a lower share of exclusive shingles are more central; the leader's hash breaks ties.
    hub_rank = F.shiftleft(
        F.floor(2**20 * F.col("n_own") / F.col("size")), 32
    ) + F.hash("leader")
    shingle_stats = postings.groupBy("shingle").agg(
        F.min_by("leader", hub_rank).alias("hub"),
        F.min("size").alias("smallest"),
        F.max("largest_partner").alias("largest"),
        F.sum("n_sets").alias("n_listed"),
    )
    can_match = (F.col("largest_partner") >= F.col("smallest")) & (
        F.col("size") <= F.col("largest")
    )
    assignments = checkpointed(
        join_skewed(postings, shingle_stats.where(F.col("n_listed") > 1), "shingle")
        .where(can_match)
        .select("group", "hub", "n_sets", "load")
        .distinct()
    )
    hub_totals = assignments.groupBy("hub").agg(
        F.sum("load").alias("hub_load"), F.sum("n_sets").alias("n")
    )
    shared_hubs = join_skewed(assignments, hub_totals.where(F.col("n") > 1), "hub")
    return shared_hubs.select("group", "hub", "hub_load")


def _blocks(members: DataFrame, load: Column, block_load: int) -> DataFrame:
    """Hash-partition each hub's members into blocks of about ``block_load``, one row per block.

    The hub's central node is replicated to every block.
    """
    n_blocks = F.ceil(load / block_load)
    block_ids = F.when(
        F.col("node") == F.col("hub"), F.sequence(F.lit(0), n_blocks - 1)
    ).otherwise(F.array(F.pmod(F.xxhash64("hub", "node"), n_blocks)))
    member = F.struct("label", "group", "size", "n_own", "prefix", "shingles")
    return (
        members.select(
            "hub", member.alias("member"), F.explode(block_ids).alias("block")
        )
        .groupBy("hub", "block")
        .agg(F.collect_list("member").alias("members"))
    )


def _remaining_tiles(members: DataFrame, block_load: int) -> DataFrame:
    """Pair each block of members outside a hub's largest component with every block of that hub."""
    component_loads = members.groupBy("hub", "label").agg(F.sum("load").alias("load"))
    largest = component_loads.groupBy("hub").agg(
        F.max(F.struct("load", "label")).alias("largest")
    )
    unresolved = checkpointed(
        join_skewed(members, largest, "hub").where("largest.load < hub_load")
    )
    in_largest = F.col("label") == F.col("largest.label")
    largest_load = F.col("largest.load")
    inside_blocks = _blocks(unresolved.where(in_largest), largest_load, block_load)
    outside_blocks = _blocks(
        unresolved.where(~in_largest), F.col("hub_load") - largest_load, block_load
    )

    # Give the largest component's blocks negative ids so that each block pair is generated once.
    blocks = inside_blocks.withColumn("block", -1 - F.col("block")).unionByName(
        outside_blocks
    )
    probe_ids = outside_blocks.select("hub", F.col("block").alias("probe"))
    probes = outside_blocks.toDF("hub", "probe", "outsiders")
    pairs = (
        join_skewed(blocks, probe_ids, "hub")
        .where(F.col("block") <= F.col("probe"))
        .join(probes, ["hub", "probe"])
    )
    pair_members = F.when(
        F.col("block") < F.col("probe"), F.concat("members", "outsiders")
    )
    return pairs.select(F.coalesce(pair_members, "members").alias("members"))


def similar_set_components(
    candidate_sets: DataFrame, threshold_pct: int, block_sets: int = BLOCK_SETS
) -> DataFrame:
    """Return ``set`` and its connected ``component`` for each row from ``linkable_sets``.

    Two sets are linked if their Jaccard similarity is at least ``threshold_pct`` / 100. Component
    ids are arbitrary; duplicates of a set that is linked to no other may get different ids.
    ``block_sets`` bounds a task's memory and never changes the result.
    """
    group_key = F.unhex(F.md5(F.to_json(F.struct("set.size", "n_own", "prefix"))))
    sets = checkpointed(
        candidate_sets.select(
            "*",
            "set.size",
            group_key.alias("group"),
            F.monotonically_increasing_id().alias("node"),
            F.greatest(F.size("shingles"), F.lit(_TYPICAL_SHINGLE_COUNT)).alias("load"),
        )
    )

    def add_component_labels(df: DataFrame, roots: DataFrame) -> DataFrame:
        with_roots = df.join(broadcast_if_small(roots), "node", "left")
        return with_roots.withColumn("label", F.coalesce("root", "node"))

    block_load = block_sets * _TYPICAL_SHINGLE_COUNT
    hubs = checkpointed(_assign_hubs(sets, threshold_pct))
    is_skewed = F.col("hub_load") > block_load
    n_assignments, n_skewed = hubs.agg(F.count("*"), F.count_if(is_skewed)).first()
    members = join_skewed(sets, broadcast_if_small(hubs, n_assignments), "group")
    blocks = _blocks(
        members.withColumn("label", F.col("node")), F.col("hub_load"), block_load
    )
    roots = connected_components(_compute_links(blocks, threshold_pct))

    if n_skewed:
        skewed_members = join_skewed(
            sets, broadcast_if_small(hubs.where(is_skewed), n_skewed), "group"
        )
        tiles = _remaining_tiles(
            add_component_labels(skewed_members, roots), block_load
        )
        roots = connected_components(
            roots.unionByName(_compute_links(tiles, threshold_pct))
        )
    return add_component_labels(sets, roots).select(
        "set", F.col("label").alias("component")
    )
