"""Wu-Manber multi-pattern search (1994), applied to words instead of characters.

A cursor points to the last word of a candidate match. The block of words ending there is looked up
in the shift table, which gives how far the cursor can advance without missing a match. Patterns
are compared only when the shift is zero, and only those in the block's suffix bucket.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vergence.llm.arrays import is_run_start, lengths_to_parent_indices, concat_ranges
from vergence.llm.words import Words, hash_phrases

BLOCK_WORDS = 3

# Each segment of this many words gets its own cursor, so NumPy can vectorize across segments.
_SCAN_SEGMENT_LENGTH = 256
_SLOTS_PER_BLOCK = 8
_MAX_SLOT_BITS = 24


def _phrases_equal(
    left: pa.Array,
    left_starts: np.ndarray,
    right: pa.Array,
    right_starts: np.ndarray,
    length: int,
) -> np.ndarray:
    """Compare phrases from two word arrays byte for byte."""
    all_equal = np.ones(len(left_starts), bool)
    for offset in range(length):
        word_equal = pc.equal(
            left.take(left_starts + offset), right.take(right_starts + offset)
        )
        all_equal &= word_equal.to_numpy(zero_copy_only=False)
    return all_equal


class PatternTable:
    """Shift table and suffix buckets for patterns with the same number of words.

    Pattern i is ``tokens[starts[i]:starts[i] + length]`` and comes from item ``items[i]``.
    Duplicate patterns are stored once and mapped to all of their source items.
    """

    def __init__(
        self,
        tokens: pa.Array,
        hashes: np.ndarray,
        starts: np.ndarray,
        items: np.ndarray,
        length: int,
    ) -> None:
        self.length = length
        self._spellings = tokens
        self._block = min(BLOCK_WORDS, (length + 1) // 2)
        max_shift = length - self._block + 1
        n_slots = _SLOTS_PER_BLOCK * max_shift * len(starts)
        self._slot_bits = min(n_slots.bit_length(), _MAX_SLOT_BITS)
        self._shifts = np.full(
            1 << self._slot_bits, max_shift, np.min_scalar_type(length)
        )
        for shift in reversed(range(max_shift)):
            self._shifts[self._slots(hashes, starts + length - 1 - shift)] = shift

        keys = self._bucket_keys(hashes, starts)
        order = np.argsort(keys)
        keys = keys[order]
        starts = starts[order]
        self._items = items[order].astype(np.int32)
        is_new = is_run_start(keys)
        repeat_idx = np.flatnonzero(~is_new)
        is_duplicate = _phrases_equal(
            tokens, starts[repeat_idx], tokens, starts[repeat_idx - 1], length
        )
        is_new[repeat_idx[~is_duplicate]] = True
        self._keys = keys[is_new]
        self._firsts = starts[is_new].astype(np.int32)
        self._item_bounds = np.append(np.flatnonzero(is_new), len(keys)).astype(
            np.int32
        )

    def _slots(self, hashes: np.ndarray, last_idx: np.ndarray) -> np.ndarray:
        block_hashes = hash_phrases(hashes, last_idx - self._block + 1, self._block)
        return block_hashes >> np.uint64(64 - self._slot_bits)

    def _bucket_keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build keys with the suffix bucket in the high bits and a phrase hash in the low bits.

        The phrase hash allows binary search even within a large bucket.
        """
        bucket = self._slots(hashes, starts + self.length - 1) << np.uint64(
            64 - self._slot_bits
        )
        return bucket | hash_phrases(hashes, starts, self.length) >> np.uint64(
            self._slot_bits
        )

    def stops(self, hashes: np.ndarray) -> np.ndarray:
        """Return the scanned word positions with a shift of zero, where a pattern may end."""
        cursors = np.arange(self.length - 1, len(hashes), _SCAN_SEGMENT_LENGTH)
        segment_ends = np.minimum(cursors + _SCAN_SEGMENT_LENGTH, len(hashes))
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(hashes, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < segment_ends
            cursors = cursors[is_active]
            segment_ends = segment_ends[is_active]
        return np.concatenate(candidates)

    def search(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and pattern index of each match contained in one text."""
        last_idx = self.stops(hashes)
        starts = last_idx - self.length + 1
        starts = starts[
            starts >= words.bounds[np.searchsorted(words.bounds, last_idx, "right") - 1]
        ]
        keys = self._bucket_keys(hashes, starts)
        lower_bounds = np.searchsorted(self._keys, keys)
        n_candidates = np.searchsorted(self._keys, keys, "right") - lower_bounds
        starts = np.repeat(starts, n_candidates)
        patterns = concat_ranges(lower_bounds, n_candidates)
        if not len(starts):
            return starts, patterns
        is_match = _phrases_equal(
            words.spellings(),
            starts,
            self._spellings,
            self._firsts[patterns],
            self.length,
        )
        return starts[is_match], patterns[is_match]

    def items_of(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated source items of ``patterns`` and the item count per pattern."""
        counts = self._item_bounds[patterns + 1] - self._item_bounds[patterns]
        return self._items[concat_ranges(self._item_bounds[patterns], counts)], counts


def pattern_tables(items: Words, window_size: int) -> Iterator[PatternTable]:
    """Yield pattern tables for all n-grams of ``window_size`` words in ``items``.

    Shorter items are used whole. Each pattern length gets its own table, since a single short
    pattern would otherwise cap all shifts.
    """
    tokens, hashes = items.spellings(), items.hashes()
    lengths = np.minimum(items.counts, window_size)
    for length in np.unique(lengths[lengths > 0]).tolist():
        n_windows = np.where(lengths == length, items.counts - length + 1, 0)
        starts = concat_ranges(items.bounds[:-1], n_windows)
        yield PatternTable(
            tokens, hashes, starts, lengths_to_parent_indices(n_windows), length
        )
