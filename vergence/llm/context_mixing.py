"""A byte-level language model using logistic context mixing (Mahoney, 2005).

Each bit is predicted from the counts of zeros and ones in several hashed contexts: the previous 1
to 5 bytes plus the preceding bits of the current byte. The predictions are mixed as a weighted sum
of logits. A gate selects the weights by bit position and by the number of contexts with enough
observations. An adaptive probability map then calibrates the result against observed outcomes.

Training is online: each block of text is predicted first, the errors update the weights and the
map, and only then are the counts updated. Duplicate n-grams within a block are processed once,
weighted by frequency.
"""

import numpy as np
import pyarrow as pa

from vergence.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    is_run_start,
    concat_ranges,
    hash_uint64,
    sigmoid,
    iter_text_slices,
)

ORDERS = (1, 2, 3, 4, 5)
TABLE_BITS = 22

# This byte never occurs in UTF-8. It terminates each text and pads the context before its start.
_BOUNDARY_BYTE = 0xFF
_HISTORY_BYTES = 7

_PSEUDO_COUNT = np.float32(0.25)
_MIN_CONFIDENT_COUNT = 4
_N_GATES = 8 * (len(ORDERS) + 1)
_LEARNING_RATE = 0.05
_MAX_LOGIT = 12
_MAP_CELLS = 256 * (2 * _MAX_LOGIT + 1)
_MAP_PRIOR = 8
_GRAMS_PER_STEP = 2048
_INITIAL_BLOCK_SIZE = 256

# Lookup tables by byte value: its bits (MSB first), and each bit's prefix with a leading 1.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
_BIT_PREFIXES = (256 + np.arange(256)[:, None]) >> np.arange(8, 0, -1)


def _compute_cell_offsets() -> np.ndarray:
    """Compute each bit's cell offset from its context hash. A nibble's cells are contiguous."""
    byte = np.arange(256)
    nibble_offsets = (
        hash_uint64((byte >> 4).astype(np.uint64)) >> np.uint64(32)
    ).astype(np.int64)
    return np.hstack(
        [
            _BIT_PREFIXES[:, :4],
            nibble_offsets[:, None] + _BIT_PREFIXES[byte << 4 & 255, :4],
        ]
    )


_CELL_OFFSETS = _compute_cell_offsets()


def extract_byte_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-gram ending at each byte or end marker, and the n-gram count per text."""
    data, offsets = flatten_bytes(texts)
    padded = np.insert(data, np.repeat(offsets, _HISTORY_BYTES + 1), _BOUNDARY_BYTE)
    windows = np.ndarray(len(padded) - _HISTORY_BYTES, ">u8", padded, strides=(1,))
    lengths = np.diff(offsets) + 1
    ngrams = windows[
        concat_ranges(
            offsets[:-1] + (_HISTORY_BYTES + 1) * np.arange(len(texts)) + 1, lengths
        )
    ]
    return ngrams & np.uint64(256 ** (max(ORDERS) + 1) - 1), lengths


class ContextMixer:
    """A context-mixing model stored in ``state``. Merge models by summing their states."""

    def __init__(
        self, table_bits: int = TABLE_BITS, state: np.ndarray | None = None
    ) -> None:
        sizes = [2 << table_bits, 4 * _MAP_CELLS, len(ORDERS) * _N_GATES, 1]
        self.state = np.zeros(sum(sizes), np.float32) if state is None else state
        self._counts, map_counts, self._weight_sums, self._n_bytes = np.split(
            self.state, np.cumsum(sizes[:-1])
        )
        self._observed, self._expected = map_counts.reshape(2, 2, _MAP_CELLS)
        self._table_bits = table_bits
        weights = (self._weight_sums + 1 / len(ORDERS)) / (self._n_bytes + 1)
        self._weights = weights.reshape(len(ORDERS), _N_GATES)
        self._squared_gradients = np.ones_like(self._weights)

    def _cells(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the count table index for each order, n-gram and bit."""
        orders = np.array(ORDERS, np.uint64)[:, None]
        contexts = (ngrams >> np.uint64(8)) & (256**orders - 1) | orders << np.uint64(
            56
        )
        starts = (hash_uint64(contexts) >> np.uint64(64 - self._table_bits)).astype(
            np.int64
        )
        cells = starts[:, :, None] + _CELL_OFFSETS[ngrams.astype(np.uint8)]
        cells &= (1 << self._table_bits) - 1
        return cells

    def _mix(self, ngrams: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the input logits, gate, mixed logit and map cell for each n-gram and bit."""
        count_pairs = self._counts.view(np.complex64).take(self._cells(ngrams))
        zeros = count_pairs.real + _PSEUDO_COUNT
        ones = count_pairs.imag + _PSEUDO_COUNT
        input_logits = np.log(ones / zeros)
        gates = 8 * (zeros + ones >= _MIN_CONFIDENT_COUNT).sum(axis=0) + np.arange(8)
        mixed_logits = (input_logits * self._weights.take(gates, axis=1)).sum(axis=0)
        mixed_logits = mixed_logits.clip(-_MAX_LOGIT, _MAX_LOGIT)
        logit_bins = np.rint(mixed_logits + _MAX_LOGIT).astype(np.int64)
        return (
            input_logits,
            gates,
            mixed_logits,
            256 * logit_bins + _BIT_PREFIXES[ngrams.astype(np.uint8)],
        )

    def _learn(self, block: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Train on a block of n-grams and frequencies, updating weights and map before counts."""
        ngrams, ngram_counts = map(np.concatenate, zip(*block))
        distinct, inverse = np.unique(ngrams, return_inverse=True)
        frequencies = np.bincount(inverse, ngram_counts).astype(np.float32)[:, None]
        batches = np.array_split(
            np.argsort(hash_uint64(distinct)), len(distinct) // _GRAMS_PER_STEP + 1
        )
        for batch in batches:
            input_logits, gates, mixed_logits, map_cells = self._mix(distinct[batch])
            observed = frequencies[batch] * _BITS[distinct[batch].astype(np.uint8)]
            expected = frequencies[batch] * sigmoid(mixed_logits)
            gradient_terms = (input_logits * (observed - expected)).reshape(
                len(ORDERS), -1
            )
            gradient = np.array(
                [
                    np.bincount(gates.ravel(), terms, _N_GATES)
                    for terms in gradient_terms
                ]
            )
            self._squared_gradients += gradient**2
            self._weights += (
                _LEARNING_RATE * gradient / np.sqrt(self._squared_gradients)
            )
            for map_counts, ones in (
                (self._observed, observed),
                (self._expected, expected),
            ):
                for bit, increments in enumerate((frequencies[batch] - ones, ones)):
                    map_counts[bit] += np.bincount(
                        map_cells.ravel(), increments.ravel(), _MAP_CELLS
                    )
        for batch in batches:
            count_indices = (
                2 * self._cells(distinct[batch])
                + _BITS[distinct[batch].astype(np.uint8)]
            )
            increments = np.broadcast_to(frequencies[batch], count_indices.shape)
            np.add.at(self._counts, count_indices.ravel(), increments.ravel())
        self._n_bytes += ngram_counts.sum()
        self._weight_sums[:] = self._weights.ravel() * self._n_bytes

    def read(self, texts: pa.Array) -> None:
        """Train on texts in growing blocks, each capped at roughly the bytes seen so far."""
        block, remaining = [], 0
        for rows in iter_text_slices(texts):
            ngrams, _ = extract_byte_ngrams(texts[rows])
            while len(ngrams):
                remaining = remaining or _INITIAL_BLOCK_SIZE + int(self._n_bytes[0])
                chunk, ngrams = np.split(ngrams, [remaining])
                block.append(np.unique(chunk, return_counts=True))
                remaining -= len(chunk)
                if not remaining or (not len(ngrams) and rows.stop == len(texts)):
                    self._learn(block)
                    block = []

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of each n-gram's last byte."""
        log_ratios = np.log(
            (self._observed + _MAP_PRIOR) / (self._expected + _MAP_PRIOR)
        )
        corrections = log_ratios[1] - log_ratios[0]
        nats = []
        for batch in np.array_split(ngrams, len(ngrams) // _GRAMS_PER_STEP + 1):
            *_, mixed_logits, map_cells = self._mix(batch)
            calibrated = mixed_logits + corrections[map_cells]
            error_logits = np.where(
                _BITS[batch.astype(np.uint8)], -calibrated, calibrated
            )
            nats.append(np.log1p(np.exp(error_logits)).sum(axis=1, dtype=np.float64))
        return np.concatenate(nats) / np.log(2)

    def text_bits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's code length in bits and size in bytes. Both include the end marker."""
        encoded_slices, lengths = [], []
        for rows in iter_text_slices(texts):
            ngrams, n_bytes = extract_byte_ngrams(texts[rows])
            encoded_slices.append(pa.array(ngrams).dictionary_encode())
            lengths.append(n_bytes)
        # Deduplicate across slices by sorting, which uses far less memory than a hash table.
        pa.default_memory_pool().release_unused()
        distinct = np.concatenate([ngrams.dictionary for ngrams in encoded_slices])
        distinct.sort()
        distinct = distinct[is_run_start(distinct)]
        costs, bits = self.code_lengths(distinct), []
        for ngrams, n_bytes in zip(encoded_slices, lengths):
            slice_ngrams = ngrams.dictionary.to_numpy()
            order = np.argsort(slice_ngrams)
            slice_costs = np.empty(len(slice_ngrams))
            slice_costs[order] = costs[np.searchsorted(distinct, slice_ngrams[order])]
            byte_costs = slice_costs[ngrams.indices.to_numpy()]
            bits.append(np.add.reduceat(byte_costs, lengths_to_offsets(n_bytes)[:-1]))
        return np.concatenate(bits), np.concatenate(lengths)
