"""Vectorized word splitting and hashing for batches of texts."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vergence.llm.arrays import (
    GOLDEN_RATIO_64,
    split_bytes,
    flatten_bytes,
    lengths_to_parent_indices,
    concat_ranges,
    hash_uint64,
)

# Word character classes. Both match every non-ASCII character, so they can be applied to UTF-8
# bytes as well as to code points.
NON_SPACE = r"[^\x20\x09-\x0D]"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. Text i spans words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return lengths_to_parent_indices(self.counts)

    def spellings(self) -> pa.Array:
        """Return the bytes of each word."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return split_bytes(self.data, offsets).take(
            np.arange(0, 2 * len(self.starts), 2)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)


def split_words(texts: pa.Array, char_class: str) -> Words:
    """Lowercase A-Z, then split the texts into maximal runs of characters in ``char_class``."""
    data, text_offsets = flatten_bytes(pc.ascii_lower(texts))
    byte_lookup = bytes(bool(re.match(char_class, chr(byte))) for byte in range(256))
    is_word_byte = np.frombuffer(data.tobytes().translate(byte_lookup), bool)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
    ends = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1
    return Words(data, starts, ends, np.searchsorted(starts, text_offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each full byte span, read in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    chunks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        hashed = hash_uint64(
            chunks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return hash_uint64(hashed + remaining_bytes.astype(np.uint64))

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_span_idx = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_span_idx] - 1) // 8
    span_idx = np.repeat(long_span_idx, n_extra_chunks)
    offsets = 8 * concat_ranges(1, n_extra_chunks)
    np.add.at(
        hashes,
        span_idx,
        hash_chunks(starts[span_idx] + offsets, lengths[span_idx] - offsets),
    )
    return hashes


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Hash each full text with ``hash_spans``."""
    data, offsets = flatten_bytes(texts)
    return hash_spans(data, offsets[:-1], offsets[1:])


def hash_phrases(
    word_hashes: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return a 64-bit hash of the n-gram of ``length`` words at each position in ``starts``."""
    hashes = word_hashes[starts]
    for offset in range(1, length):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[offset:][starts]
    return hash_uint64(hashes)
