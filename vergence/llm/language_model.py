"""Train a context-mixing model on a full corpus and score texts by bits per byte.

The corpus is hash-partitioned into shards and one model is trained online per shard. The models
are then merged by summing their counts and averaging their weights. Scoring does not update the
model, so each text's score is independent of the other texts being scored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vergence.llm.arrays import build_struct_array
from vergence.llm.context_mixing import TABLE_BITS, ContextMixer
from vergence.llm.tasks import (
    TextKernel,
    broadcast_model,
    apply_text_kernel,
    slice_batches,
    with_fields,
)
from vergence.llm.unigrams import Vocabulary

SHARD_BYTES = 32 << 20

# Limit on the automatically chosen table size. Every scoring worker holds a full copy (128 MB).
MAX_TABLE_BITS = 24

_READ_BATCH_SIZE = 1 << 23
_STRIPE_VALUES = 1 << 17
_ADDED_AT_ONCE = 64
_STRIPES_SCHEMA = "shard int, stripe int, state binary"


@dataclass(frozen=True)
class LanguageModel:
    """A trained ``ContextMixer``. Its size is 8 bytes times ``2 ** table_bits``."""

    table_bits: int
    state: np.ndarray

    def score(
        self, documents: DataFrame, baseline: Vocabulary | None = None
    ) -> DataFrame:
        """Add ``score``, the log10 probability of the whole ``text``, and ``bits_per_byte``.

        A-Z are lower-cased and the end marker counts as a byte, so a null or empty text is scored
        on the end marker alone. All rows are preserved, as are existing columns unless an output
        column has the same name. No shuffle is required.

        If ``baseline`` is given, its ``score`` is applied as well. Both scores are computed in one
        Python worker per task; chaining two calls would tie up two workers and their memory.
        """
        stripes = np.split(
            self.state, range(_STRIPE_VALUES, len(self.state), _STRIPE_VALUES)
        )
        broadcast_state = broadcast_model(
            documents.sparkSession, {"stripes": list(map(_pack_stripe, stripes))}
        )
        table_bits = self.table_bits

        def score_texts(texts: pa.Array) -> pa.Array:
            worker_cache = broadcast_state.value
            # Only non-zero values are broadcast, and each worker unpacks them once.
            if "state" not in worker_cache:
                state = ContextMixer(table_bits).state
                for stripe_index, packed in enumerate(worker_cache["stripes"]):
                    _add_packed(state[stripe_index * _STRIPE_VALUES :], packed)
                worker_cache.update(state=state, stripes=None)
            bits, n_bytes = ContextMixer(table_bits, worker_cache["state"]).text_bits(
                pc.ascii_lower(texts)
            )
            return build_struct_array(
                score=-bits * math.log10(2), bits_per_byte=bits / n_bytes
            )

        kernel = TextKernel(
            score_texts, "score double, bits_per_byte double", _READ_BATCH_SIZE
        )
        if baseline:
            return baseline.score(documents, beside=kernel)
        return with_fields(documents, apply_text_kernel(*kernel))


def _choose_table_bits(n_bytes: int) -> int:
    return min(max(TABLE_BITS, (n_bytes - 1).bit_length()), MAX_TABLE_BITS)


def _pack_stripe(values: np.ndarray) -> bytes:
    """Encode a stripe as a bitmap of non-zero positions followed by the non-zero values."""
    is_nonzero = values != 0
    bitmap = np.packbits(is_nonzero).tobytes().ljust(_STRIPE_VALUES // 8, b"\0")
    return bitmap + values[is_nonzero].astype(np.float32).tobytes()


def _add_packed(total: np.ndarray, packed: bytes) -> None:
    bitmap = np.frombuffer(packed, np.uint8, _STRIPE_VALUES // 8)
    nonzero_indices = np.flatnonzero(np.unpackbits(bitmap).view(bool))
    total[nonzero_indices] += np.frombuffer(packed, np.float32, offset=len(bitmap))


def _sum_stripes(stripes: pa.Table) -> pa.Table:
    total = np.zeros(_STRIPE_VALUES)
    for packed in stripes["state"]:
        _add_packed(total, packed.as_py())
    return stripes[:1].set_column(2, "state", pa.array([_pack_stripe(total)]))


def train_language_model(
    documents: DataFrame, table_bits: int | None = None, shard_bytes: int = SHARD_BYTES
) -> LanguageModel:
    """Train on every byte of every ``text``. The result is independent of the input file layout.

    Unless ``table_bits`` is given, the table has one cell per byte of text, rounded up to a power
    of two and clamped between ``2 ** TABLE_BITS`` and ``2 ** MAX_TABLE_BITS``.

    Null texts are treated as empty and rows are not deduplicated. ``doc_id`` is hashed with the
    text to spread duplicate texts across shards; all other columns are ignored. Empty input gives
    a uniform model that costs 8 bits for any byte.
    """
    row_hash = F.xxhash64("doc_id", "text").alias("draw")
    texts = documents.select(row_hash, F.col("text").cast("string"))
    n_bytes = texts.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 1)).first()[0]
    if table_bits is None:
        table_bits = _choose_table_bits(n_bytes or 0)
    if not n_bytes:
        return LanguageModel(table_bits, ContextMixer(table_bits).state)
    n_shards = math.ceil(n_bytes / shard_bytes)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, shard = ContextMixer(table_bits), None
        for batch in slice_batches(batches, _READ_BATCH_SIZE):
            mixer.read(pc.ascii_lower(batch["text"]))
            shard = batch["shard"][:1]
        for offset in range(0, len(mixer.state) if shard else 0, _STRIPE_VALUES):
            stripe = _pack_stripe(mixer.state[offset : offset + _STRIPE_VALUES])
            stripe_index = pa.array([offset // _STRIPE_VALUES], pa.int32())
            yield pa.record_batch(
                {"shard": shard, "stripe": stripe_index, "state": [stripe]}
            )

    stripes = (
        texts.withColumn("shard", F.pmod("draw", F.lit(n_shards)).cast("int"))
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions("draw")
        .mapInArrow(train_shard, _STRIPES_SCHEMA)
    )
    while n_shards > 1:
        n_shards = math.ceil(n_shards / _ADDED_AT_ONCE)
        resharded = stripes.withColumn("shard", F.col("shard") % n_shards)
        stripes = resharded.groupBy("shard", "stripe").applyInArrow(
            _sum_stripes, _STRIPES_SCHEMA
        )
    state = ContextMixer(table_bits).state
    merged_stripes = stripes.toArrow()
    for stripe_index, packed in zip(
        merged_stripes["stripe"].to_pylist(), merged_stripes["state"]
    ):
        _add_packed(state[stripe_index * _STRIPE_VALUES :], packed.as_py())
    return LanguageModel(table_bits, state)
