"""Build the shingle sets of a corpus and, for each set, the prefix that a similar set must overlap.

All shingles are counted so that they can be ordered by ascending frequency. Texts are read in
blocks. Each block sends a posting per shingle to the hash bucket (the ``lane`` column) that counts
it, and the buckets return counts only for shingles seen more than once. A posting is a single
64-bit integer, and postings are shuffled as one array per block and bucket.

A shingle is identified by its bucket and 48 more hash bits, so the overlap of two similar sets of
1,000 shingles is off by one with probability below 1e-8. A set is keyed by size and a 64-bit hash.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vergence.llm.arrays import (
    lengths_to_offsets,
    find_sorted,
    flatten_lists,
    build_list_array,
    is_run_start,
    lengths_to_parent_indices,
    concat_ranges,
    hash_uint64,
    build_struct_array,
)
from vergence.llm.tasks import (
    broadcast_model,
    top_rows_by_count,
    apply_text_kernel,
    slice_batches,
)
from vergence.llm.words import NON_SPACE, hash_phrases, split_words
from vergence.session import get_shuffle_partitions

# Number of shingles that one task counts in memory.
SHINGLES_PER_BUCKET = 1_500_000

# A posting's low bits hold its set's index within the block; the high bits identify the shingle.
_BLOCK_BYTES = 1 << 22
_BLOCK_SETS = 1 << 16

# A shingle found in this many sets of one text slice may be a hot key, too common to count in one
# task. The most frequent of these are broadcast instead.
_MIN_COMMON_COUNT_PER_SLICE = 4
_MAX_COMMON_SHINGLES = 500_000

# Frequencies below this are exact. Any shingle ordering gives exact results, so higher frequencies
# can be log-scaled to fit in a byte.
_EXACT_COUNT_LIMIT = 64

_SUMMARY_SCHEMA = (
    "fingerprint long, size long, common array<struct<shingle: long, n_sets: long>>"
)
_SET_KEY_TYPE = "struct<size: long, fingerprint: long>"
_POSTINGS_SCHEMA = f"lane int, block long, postings array<long>, frequencies array<byte>, sets array<{_SET_KEY_TYPE}>"
_LINKABLE_SCHEMA = (
    f"set {_SET_KEY_TYPE}, n_own long, prefix array<long>, shingles array<long>"
)


@dataclass(frozen=True)
class _ShingleSets:
    """Shingle sets for a batch of texts: each text's key, and the shingles of the distinct sets.

    ``shingles`` is sorted, and ``owners`` holds the index of the first text with each entry's set.
    """

    shingles: np.ndarray
    owners: np.ndarray
    fingerprints: np.ndarray
    sizes: np.ndarray


def _rehash(values: np.ndarray) -> np.ndarray:
    return hash_uint64(values.astype(np.uint64)).view(np.int64)


def _build_shingle_sets(texts: pa.Array, n_words: int) -> _ShingleSets:
    words = split_words(texts, NON_SPACE)
    hashes = words.hashes()
    lengths = np.minimum(words.counts, n_words)
    shingles, owners = [], []
    for length in range(1, n_words + 1):
        counts = np.where(lengths == length, words.counts - length + 1, 0)
        shingles.append(
            hash_phrases(hashes, concat_ranges(words.bounds[:-1], counts), length)
        )
        owners.append(lengths_to_parent_indices(counts))
    shingles = np.concatenate(shingles).view(np.int64)
    owners = np.concatenate(owners)
    order = np.argsort(shingles, kind="stable")
    distinct = order[is_run_start(shingles[order], owners[order])]
    shingles = shingles[distinct]
    owners = owners[distinct]

    fingerprints = np.zeros(len(texts), np.int64)
    sizes = np.bincount(owners, minlength=len(texts))
    np.add.at(fingerprints, owners, _rehash(shingles))
    key_order = np.lexsort((sizes, fingerprints))
    is_first = np.empty(len(texts), bool)
    is_first[key_order] = is_run_start(fingerprints[key_order], sizes[key_order])
    return _ShingleSets(
        shingles[is_first[owners]], owners[is_first[owners]], fingerprints, sizes
    )


def set_summary(n_words: int) -> Column:
    """Compute the ``fingerprint`` and ``size`` that together key each text's shingle set.

    ``common`` lists the shingles shared by many sets in a slice, each on one text that contains it.
    """

    def summarize(texts: pa.Array) -> pa.Array:
        sets = _build_shingle_sets(texts, n_words)
        run_starts = np.flatnonzero(is_run_start(sets.shingles))
        n_sets = np.diff(run_starts, append=len(sets.shingles))
        common = np.flatnonzero(n_sets >= _MIN_COMMON_COUNT_PER_SLICE)
        common = common[np.argsort(sets.owners[run_starts[common]])]
        common_counts = build_struct_array(
            shingle=sets.shingles[run_starts[common]], n_sets=n_sets[common]
        )
        return build_struct_array(
            fingerprint=sets.fingerprints,
            size=sets.sizes,
            common=build_list_array(
                common_counts, sets.owners[run_starts[common]], len(texts)
            ),
        )

    return apply_text_kernel(summarize, _SUMMARY_SCHEMA)


def _quantize_counts(counts: np.ndarray) -> np.ndarray:
    log_scaled = _EXACT_COUNT_LIMIT + 2 * np.log2(
        np.maximum(counts / _EXACT_COUNT_LIMIT, 1)
    )
    return np.minimum(counts, log_scaled.clip(max=127)).astype(np.int8)


def _global_shingle_ids(postings: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Return a shingle id for each posting that is consistent across blocks."""
    return (postings & -_BLOCK_SETS) ^ _rehash(buckets)


def _marker_shingles(fingerprints: np.ndarray) -> np.ndarray:
    """Return two synthetic shingles per set. Their minimum count is how often the set was emitted."""
    return np.stack([fingerprints, _rehash(fingerprints)])


def _build_postings_batch(
    buckets: np.ndarray,
    block_id: int,
    postings: np.ndarray,
    row_indices: np.ndarray,
    sets: pa.Array,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "lane": buckets.astype(np.int32),
            "block": np.full(len(buckets), block_id),
            "postings": build_list_array(postings, row_indices, len(buckets)),
            "frequencies": pa.nulls(len(buckets), pa.list_(pa.int8())),
            "sets": sets,
        }
    )


def _emit_postings(
    sets: _ShingleSets, block_id: int, common: np.ndarray, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield a metadata row with the block's set keys and common shingles, then a row per bucket."""
    common_indices = find_sorted(common, sets.shingles)
    common_postings = (common_indices * _BLOCK_SETS + sets.owners)[common_indices >= 0]
    keys = build_struct_array(size=sets.sizes, fingerprint=sets.fingerprints)
    metadata = pa.ListArray.from_arrays([0, len(keys)], keys)
    yield _build_postings_batch(
        _rehash(np.array([block_id])) % n_buckets,
        block_id,
        common_postings,
        np.zeros_like(common_postings),
        metadata,
    )

    set_indices = np.flatnonzero(np.bincount(sets.owners))
    shingles = np.append(
        sets.shingles[common_indices < 0],
        _marker_shingles(sets.fingerprints[set_indices]),
    )
    postings = shingles & -_BLOCK_SETS | np.append(
        sets.owners[common_indices < 0], [set_indices, set_indices]
    )
    order = np.argsort(shingles % n_buckets)
    buckets = shingles[order] % n_buckets
    is_bucket_start = is_run_start(buckets)
    null_sets = pa.nulls(is_bucket_start.sum(), metadata.type)
    yield _build_postings_batch(
        buckets[is_bucket_start],
        block_id,
        postings[order],
        is_bucket_start.cumsum() - 1,
        null_sets,
    )


def _count_bucket_postings(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count a bucket's shingles and yield each block's postings and frequencies for repeated ones.

    Metadata rows pass through unchanged.
    """
    posting_batches = []
    for batch in batches:
        yield batch.filter(batch["sets"].is_valid())
        posting_batches.append(batch.filter(batch["sets"].is_null()))
    if not posting_batches:
        return
    bucket_rows = pa.concat_batches(posting_batches)
    postings, lengths = flatten_lists(bucket_rows["postings"])
    _, inverse, counts = np.unique(
        postings // _BLOCK_SETS, return_inverse=True, return_counts=True
    )
    repeated = np.flatnonzero(counts[inverse] > 1)
    row_indices = np.searchsorted(lengths_to_offsets(lengths), repeated, "right") - 1
    results = postings[repeated], _quantize_counts(counts[inverse[repeated]])
    list_arrays = [
        build_list_array(values, row_indices, len(bucket_rows)) for values in results
    ]
    columns = [
        bucket_rows["lane"],
        bucket_rows["block"],
        *list_arrays,
        bucket_rows["sets"],
    ]
    yield pa.record_batch(columns, bucket_rows.column_names).take(
        np.unique(row_indices)
    )


def _build_prefixes(
    block_rows: pa.Table, common_counts: np.ndarray, n_buckets: int, threshold_pct: int
) -> pa.Table:
    """Build the prefixes of one block's sets from its counted postings."""
    sets = block_rows["sets"].combine_chunks().flatten()
    postings, lengths = flatten_lists(block_rows["postings"].combine_chunks())
    buckets = np.repeat(
        np.where(block_rows["sets"].is_valid(), -1, block_rows["lane"]), lengths
    )
    shingle_ids = _global_shingle_ids(postings, buckets)
    owners = postings % _BLOCK_SETS
    frequencies = np.empty(len(postings), np.int8)
    frequencies[buckets >= 0] = block_rows["frequencies"].combine_chunks().flatten()
    broadcast_counts = common_counts[postings[buckets < 0] // _BLOCK_SETS]
    frequencies[buckets < 0] = _quantize_counts(broadcast_counts + _EXACT_COUNT_LIMIT)

    # Duplicates in different blocks each emit their set. Shingles found only in those duplicates
    # are still exclusive to the set.
    markers = _marker_shingles(sets.field("fingerprint").to_numpy())
    marker_rows, marker_positions = np.nonzero(
        _global_shingle_ids(markers, markers % n_buckets)[:, owners] == shingle_ids
    )
    marker_counts = np.ones_like(markers)
    marker_counts[marker_rows, owners[marker_positions]] = frequencies[marker_positions]
    is_shared = (
        frequencies > marker_counts.min(axis=0).clip(max=_EXACT_COUNT_LIMIT - 1)[owners]
    )
    is_shared[marker_positions] = False

    sizes = sets.field("size").to_numpy()
    n_shared = np.bincount(owners[is_shared], minlength=len(sets))
    prefix_lengths = n_shared - (sizes * threshold_pct + 99) // 100 + 1
    selected = np.flatnonzero(is_shared & (prefix_lengths > 0)[owners])
    selected = selected[
        np.lexsort((shingle_ids[selected], frequencies[selected], owners[selected]))
    ]
    candidates, row_indices = np.unique(owners[selected], return_inverse=True)
    prefix_indices = concat_ranges(
        lengths_to_offsets(n_shared[candidates])[:-1], prefix_lengths[candidates]
    )
    return pa.table(
        {
            "set": sets.take(candidates),
            "n_own": (sizes - n_shared)[candidates],
            "prefix": build_list_array(
                shingle_ids[selected[prefix_indices]],
                row_indices[prefix_indices],
                len(candidates),
            ),
            "shingles": build_list_array(
                shingle_ids[selected], row_indices, len(candidates)
            ),
        }
    )


def linkable_sets(
    texts: DataFrame, summaries: DataFrame, n_words: int, threshold_pct: int
) -> DataFrame:
    """Return the sets that share enough shingles with the rest of the corpus to be join candidates.

    With shingles ordered by ascending frequency, similar sets overlap within prefixes of length
    ``size - ceil(size * threshold_pct / 100) + 1``. A set's first ``n_own`` shingles are exclusive
    to it and are omitted from ``prefix``. ``shingles`` holds all the rest, which is enough to
    compute intersections. A set appears once per block that contains it. ``summaries`` has the
    fields of ``set_summary`` for the same texts.
    """
    spark = texts.sparkSession
    n_shingles = summaries.agg(F.sum("size")).first()[0] or 0
    n_buckets = max(
        n_shingles // SHINGLES_PER_BUCKET + 1, get_shuffle_partitions(spark)
    )
    by_shingle = summaries.select(F.inline("common")).groupBy("shingle")
    table = top_rows_by_count(
        by_shingle.agg(F.sum("n_sets").alias("n_sets")), "n_sets", _MAX_COMMON_SHINGLES
    ).toArrow()
    common, common_counts = (
        broadcast_model(spark, column.to_numpy())
        for column in table.sort_by("shingle").columns
    )

    def emit_partition_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch["text"][start : start + _BLOCK_SETS]
            for batch in slice_batches(batches, _BLOCK_BYTES)
            for start in range(0, len(batch), _BLOCK_SETS)
        )
        for block_id, block_texts in enumerate(
            blocks, TaskContext.get().partitionId() << 32
        ):
            yield from _emit_postings(
                _build_shingle_sets(block_texts, n_words),
                block_id,
                common.value,
                n_buckets,
            )

    def build_block_prefixes(block_rows: pa.Table) -> pa.Table:
        return _build_prefixes(
            block_rows, common_counts.value, n_buckets, threshold_pct
        )

    return (
        # Sort so that a retried task reproduces the blocks that downstream tasks already received.
        texts.sortWithinPartitions(F.xxhash64("text"))
        .mapInArrow(emit_partition_postings, _POSTINGS_SCHEMA)
        .repartitionById(n_buckets, "lane")
        .mapInArrow(_count_bucket_postings, _POSTINGS_SCHEMA)
        .groupBy("block")
        .applyInArrow(build_block_prefixes, _LINKABLE_SCHEMA)
    )
