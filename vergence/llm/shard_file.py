"""Token shard file format, which supports reading any token range without decoding the rest.

    blocks          the concatenated token ids of all documents, in patched frame-of-reference blocks
    block index     the byte offset of each block, and the end of the last one (int64)
    token bounds    the token offset of each document, and the end of the last one (int64)
    document ids    int64, followed by a null mask of one byte per id (1 means null)
    footer          the block and document counts (int64), and ``MAGIC``

All numbers are little-endian.
"""

import re
import struct

import numpy as np
import pyarrow as pa
from pyarrow import fs

from vergence.llm import pfor
from vergence.llm.arrays import lengths_to_offsets

MAGIC = b"PFORTOK1"
_FOOTER_FORMAT = "<qq8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI, including its scheme, to a PyArrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


class ShardWriter:
    """Streams documents into a shard. Only the indexes and one partial block stay in memory."""

    def __init__(
        self, sink: pa.NativeFile, percentile: float = pfor.PERCENTILE
    ) -> None:
        self.n_documents = self.n_tokens = 0
        self._sink, self._percentile = sink, percentile
        self._pending = np.empty(0, "<u4")
        self._block_starts = []
        self._lengths = []
        self._doc_ids = []

    def append(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Append documents whose tokens are concatenated in ``token_ids``."""
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._lengths.append(lengths)
        self.n_documents += len(lengths)
        self.n_tokens += len(token_ids)
        buffered = np.concatenate([self._pending, token_ids])
        full_blocks, self._pending = np.split(
            buffered, [len(buffered) // pfor.BLOCK_SIZE * pfor.BLOCK_SIZE]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> None:
        """Write the last block, the indexes and the footer."""
        self._write_blocks(self._pending)
        doc_ids = pa.concat_arrays(self._doc_ids)
        block_index = np.concatenate([*self._block_starts, [self._sink.tell()]])
        token_bounds = lengths_to_offsets(np.concatenate(self._lengths))
        for index in (block_index, token_bounds, doc_ids.fill_null(0).to_numpy()):
            self._sink.write(index.astype("<i8").tobytes())
        self._sink.write(doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes())
        self._sink.write(
            struct.pack(_FOOTER_FORMAT, len(block_index) - 1, self.n_documents, MAGIC)
        )

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        encoded, offsets = pfor.encode(token_ids, self._percentile)
        self._block_starts.append(offsets + self._sink.tell())
        self._sink.write(encoded.tobytes())


class ShardReader:
    """Random access to a shard. Document i has the tokens ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        footer_offset = max(0, source.size() - _FOOTER_BYTES)
        footer = source.read_at(_FOOTER_BYTES, footer_offset)
        if not footer.endswith(MAGIC):
            raise ValueError("This is not a complete shard of token ids")
        n_blocks, n_documents, _ = struct.unpack(_FOOTER_FORMAT, footer)
        n_entries = n_blocks + 2 * n_documents + 2
        index_bytes = 8 * n_entries + n_documents
        indexes = source.read_at(index_bytes, footer_offset - index_bytes)
        self._block_index, self.bounds, doc_ids = np.split(
            np.frombuffer(indexes, "<i8", n_entries),
            [n_blocks + 1, n_entries - n_documents],
        )
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(indexes, bool, offset=8 * n_entries)
        )

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, reading only the blocks that contain them."""
        first_block, n_skipped = divmod(start, pfor.BLOCK_SIZE)
        offsets = self._block_index[first_block : -(-end // pfor.BLOCK_SIZE) + 1]
        encoded = np.frombuffer(
            self._source.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        return pfor.decode(encoded, offsets[:-1] - offsets[0])[
            n_skipped : n_skipped + end - start
        ]
