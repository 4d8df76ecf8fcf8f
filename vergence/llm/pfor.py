"""Patched frame-of-reference encoding of unsigned 32-bit integers (Zukowski et al., ICDE 2006).

Values are encoded in independently decodable blocks of 128. Block layout (little-endian):

    header       the block minimum (4 bytes), then the bit width, the outlier count and the byte
                 length of each outlier's high part (1 byte each)
    low bits     the low ``width`` bits of each value's delta from the minimum
    positions    one byte per outlier (a value whose delta needs more than ``width`` bits)
    high parts   the remaining bits of each outlier
"""

import math

import numpy as np

from vergence.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

BLOCK_SIZE = 128
PERCENTILE = 90

HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("outliers", "u1"), ("high_bytes", "u1")]
)


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]


def _section_sizes(headers: np.ndarray) -> np.ndarray:
    """Return the byte sizes of each block's four sections, with one row per section."""
    width, n_outliers, high_bytes = (
        headers[name].astype(np.int64) for name in HEADER_DTYPE.names[1:]
    )
    header_sizes = np.full(len(headers), HEADER_DTYPE.itemsize)
    return np.stack(
        [header_sizes, width * BLOCK_SIZE // 8, n_outliers, n_outliers * high_bytes]
    )


def _stored_bytes_mask(headers: np.ndarray) -> np.ndarray:
    """Return a mask selecting the stored bytes of each outlier's four-byte high part."""
    return np.arange(4) < np.repeat(headers["high_bytes"], headers["outliers"])[:, None]


def encode(
    values: np.ndarray, percentile: float = PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` and return the bytes and each block's start offset.

    The final block is padded with the last value. Each block uses the smallest bit width that fits
    ``percentile`` percent of its deltas.
    """
    if not len(values):
        return np.empty(0, np.uint8), np.empty(0, np.int64)
    blocks = np.pad(
        values.astype("<u4"), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    headers = np.empty(len(blocks), HEADER_DTYPE)
    headers["minimum"] = blocks.min(axis=1)
    deltas = blocks - headers["minimum"][:, None]
    rank = math.ceil(BLOCK_SIZE * percentile / 100) - 1
    headers["width"] = _bit_lengths(np.partition(deltas, rank, axis=1)[:, rank])
    high_bits = deltas >> headers["width"][:, None]
    headers["outliers"] = np.count_nonzero(high_bits, axis=1)
    headers["high_bytes"] = (_bit_lengths(high_bits.max(axis=1)) + 7) // 8

    sizes = _section_sizes(headers)
    bounds = lengths_to_offsets(sizes.sum(axis=0))
    block_offsets, low_offsets, position_offsets, high_offsets = (
        bounds[:-1] + sizes.cumsum(axis=0) - sizes
    )
    encoded = np.empty(bounds[-1], np.uint8)
    encoded[concat_ranges(block_offsets, sizes[0])] = headers.view(np.uint8)
    for width in np.unique(headers["width"]).tolist():
        block_indices = np.flatnonzero(headers["width"] == width)
        bits = np.unpackbits(
            deltas[block_indices].view(np.uint8), bitorder="little"
        ).reshape(-1, 32)
        packed = np.packbits(bits[:, :width], bitorder="little")
        encoded[concat_ranges(low_offsets[block_indices], sizes[1][block_indices])] = (
            packed
        )
    outlier_indices = np.flatnonzero(high_bits)
    encoded[concat_ranges(position_offsets, sizes[2])] = outlier_indices % BLOCK_SIZE
    high_parts = high_bits.ravel()[outlier_indices].view(np.uint8).reshape(-1, 4)
    encoded[concat_ranges(high_offsets, sizes[3])] = high_parts[
        _stored_bytes_mask(headers)
    ]
    return encoded, block_offsets


def decode(encoded: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Decode all values in the blocks starting at ``block_offsets``."""
    headers = encoded[
        concat_ranges(block_offsets, np.full(len(block_offsets), HEADER_DTYPE.itemsize))
    ].view(HEADER_DTYPE)
    sizes = _section_sizes(headers)
    _, low_offsets, position_offsets, high_offsets = (
        block_offsets + sizes.cumsum(axis=0) - sizes
    )
    deltas = np.empty((len(block_offsets), BLOCK_SIZE), "<u4")
    for width in np.unique(headers["width"]).tolist():
        block_indices = np.flatnonzero(headers["width"] == width)
        packed = encoded[
            concat_ranges(low_offsets[block_indices], sizes[1][block_indices])
        ]
        bits = np.zeros((len(block_indices) * BLOCK_SIZE, 32), np.uint8)
        bits[:, :width] = np.unpackbits(packed, bitorder="little").reshape(
            len(bits), width
        )
        deltas[block_indices] = (
            np.packbits(bits, bitorder="little").view("<u4").reshape(-1, BLOCK_SIZE)
        )

    outlier_blocks = lengths_to_parent_indices(sizes[2])
    outlier_positions = encoded[concat_ranges(position_offsets, sizes[2])]
    high_parts = np.zeros((len(outlier_blocks), 4), np.uint8)
    high_parts[_stored_bytes_mask(headers)] = encoded[
        concat_ranges(high_offsets, sizes[3])
    ]
    deltas[outlier_blocks, outlier_positions] |= (
        high_parts.view("<u4").ravel() << headers["width"][outlier_blocks]
    )
    return (deltas + headers["minimum"][:, None]).ravel()
