"""Encode batches of texts as token IDs using the ``tokenizers`` library."""

import json
import struct
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from vergence.llm.arrays import split_bytes, flatten_bytes
from vergence.llm.words import hash_texts

# Per-worker memory budget for caching the token IDs of previously seen words.
MEMORY_BYTES = 64 << 20
_MEMORY_SLOTS = 1 << 22
_PIECES_PER_CALL = 4096


def _can_split_at_words(config: dict) -> bool:
    """Return whether splitting a text at ``_piece_bounds`` preserves its token IDs."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not config["model"].get("dropout")
        and not any(
            set(token["content"]) & set(" \n,.")
            or token["rstrip"]
            or token["single_word"]
            for token in config["added_tokens"]
        )
    )


def _piece_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus the word boundaries that can be detected from raw bytes.

    It is safe to split before a space or newline that follows visible ASCII or a character in
    U+00C0 to U+07FF, and before a comma or period that follows an ASCII letter.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    next_bytes = data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_boundary[1:-1] |= is_letter[:-1] & (
        (next_bytes == ord(",")) | (next_bytes == ord("."))
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """Encodes whole texts, with no truncation, padding or added special tokens.

    Byte-level BPE never merges across word boundaries, so each distinct word is tokenized only
    once, which is several times faster. Other tokenizers receive the texts unsplit.
    """

    def __init__(self, tokenizer_file: str) -> None:
        self._definition = Path(tokenizer_file).read_bytes()
        self._known: pa.RecordBatch | None = None
        self._row_of_slot: np.ndarray | None = None

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        """The tokenizer, built lazily so that the driver holds only its serialized form."""
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _wordwise(self) -> bool:
        return _can_split_at_words(json.loads(self._tokenizer.to_str()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and per-text offsets, treating nulls as empty."""
        data, text_offsets = flatten_bytes(texts)
        splits = (
            _piece_bounds(data, text_offsets)
            if self._wordwise
            else np.unique(text_offsets)
        )
        pieces = split_bytes(data, splits).dictionary_encode()
        id_bytes, id_offsets = flatten_bytes(
            self._recall(pieces.dictionary).take(pieces.indices)
        )
        return (
            id_bytes.view("<u4"),
            id_offsets[np.searchsorted(splits, text_offsets)] // 4,
        )

    def _recall(self, pieces: pa.Array) -> pa.Array:
        """Return packed token IDs for distinct pieces, tokenizing only the cache misses."""
        if self._known is None or self._known.nbytes > MEMORY_BYTES:
            self._known = self._tokenize(pa.array([b""], pa.large_binary()))
            self._row_of_slot = np.zeros(_MEMORY_SLOTS, np.int32)
        slots = hash_texts(pieces) % np.uint64(_MEMORY_SLOTS)
        rows = self._row_of_slot[slots]
        is_miss = pc.not_equal(self._known["piece"].take(rows), pieces)
        misses = np.flatnonzero(is_miss.to_numpy(zero_copy_only=False))
        rows[misses] = self._row_of_slot[slots[misses]] = len(self._known) + np.arange(
            len(misses)
        )
        self._known = pa.concat_batches(
            [self._known, self._tokenize(pieces.take(misses))]
        )
        return self._known["ids"].take(rows)

    def _tokenize(self, pieces: pa.Array) -> pa.RecordBatch:
        texts = [
            piece.decode(errors="replace")
            for piece in pieces.to_numpy(zero_copy_only=False)
        ]
        packed_ids = [
            struct.pack(f"<{len(encoding)}I", *encoding.ids)
            for start in range(0, len(texts), _PIECES_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + _PIECES_PER_CALL], add_special_tokens=False
            )
        ]
        return pa.record_batch(
            {"piece": pieces, "ids": pa.array(packed_ids, pa.large_binary())}
        )
