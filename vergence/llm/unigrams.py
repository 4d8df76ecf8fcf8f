"""Exact word counts and a unigram baseline score for evaluating language models.

The most frequent words are resolved with a map-side broadcast lookup. Only the remaining tokens, a
small fraction of the total, are joined to the full vocabulary, which can therefore be of any size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vergence.llm.arrays import find_sorted, build_list_array, build_struct_array
from vergence.llm.tasks import (
    TextKernel,
    broadcast_model,
    top_rows_by_count,
    join_skewed,
    apply_text_kernel,
    combine_kernels,
    slice_batches,
    unique_column_name,
    with_fields,
)
from vergence.llm.words import NON_SPACE, hash_texts, split_words
from vergence.session import checkpointed

SMOOTHING = 0.5
MAX_COMMON_WORDS = 500_000

_MAX_COMMON_WORD_BYTES = 32
_COUNT_BATCH_BYTES = 1 << 22
_END_TOKEN = b""
_PARTIAL_SCORE_SCHEMA = "n_tokens long, n_known long, gain double, rare array<binary>"


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _COUNT_BATCH_BYTES):
        tokens, counts = (
            split_words(batch["text"], NON_SPACE).spellings().value_counts().flatten()
        )
        yield pa.record_batch({"token": tokens.cast(pa.binary()), "count": counts})
        yield pa.record_batch({"token": [_END_TOKEN], "count": [len(batch)]})


@dataclass(frozen=True)
class Vocabulary:
    """The ``count`` of each ``token``, stored as bytes. The empty token marks end of text."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    n_texts: int

    @classmethod
    def of(cls, documents: DataFrame) -> "Vocabulary":
        """Count the words in ``text``, splitting on ASCII whitespace and lowercasing A-Z."""
        counts = checkpointed(
            documents.select(F.col("text").cast("string"))
            .mapInArrow(_count_tokens, "token binary, count long")
            .groupBy("token")
            .agg(F.sum("count").alias("count"))
        )
        n_end_tokens = F.sum(F.when(F.length("token") == 0, F.col("count")))
        totals = counts.agg(F.sum("count"), F.count("*"), n_end_tokens).first()
        return cls(counts, *(total or 0 for total in totals))

    def score(
        self,
        documents: DataFrame,
        max_common_words: int = MAX_COMMON_WORDS,
        beside: TextKernel | None = None,
    ) -> DataFrame:
        """Replace ``text`` with ``n_tokens``, ``n_known`` and ``base_score``, a log10 probability.

        Uses additive smoothing of 0.5, with one extra vocabulary entry for unknown words. A null
        or empty text is scored as just the end token. ``max_common_words`` limits the broadcast
        size and does not affect the result. ``beside`` is an optional kernel that runs in the same
        pass over the texts; its fields are added as columns.
        """
        short_words = self.counts.where(
            F.length("token").between(1, _MAX_COMMON_WORD_BYTES)
        )
        common = top_rows_by_count(short_words, "count", max_common_words).toArrow()
        hashes = hash_texts(common["token"].combine_chunks())
        common = common.take(np.argsort(hashes))
        gains = np.log10(1 + common["count"].to_numpy() / SMOOTHING)
        lookup = (
            np.sort(hashes),
            common["token"].combine_chunks().cast(pa.large_binary()),
            gains,
        )
        lookup_bc = broadcast_model(documents.sparkSession, lookup)
        n_texts = self.n_texts

        def score_common_words(texts: pa.Array) -> pa.Array:
            hashes, common_tokens, gains = lookup_bc.value
            words = split_words(texts, NON_SPACE)
            tokens = words.spellings().dictionary_encode()
            text_idx = words.owners()
            rows = find_sorted(hashes, hash_texts(tokens.dictionary))
            is_hit = pc.equal(
                common_tokens.take(pa.array(rows, mask=rows < 0)), tokens.dictionary
            )
            rows = np.where(is_hit.fill_null(False), rows, -1)[
                tokens.indices.to_numpy()
            ]
            hits = np.flatnonzero(rows >= 0)
            misses = np.flatnonzero(rows < 0)
            gain = np.bincount(text_idx[hits], gains[rows[hits]], len(texts))
            return build_struct_array(
                n_tokens=words.counts + 1,
                n_known=np.bincount(text_idx[hits], minlength=len(texts))
                + (n_texts > 0),
                gain=gain + np.log10(1 + n_texts / SMOOTHING),
                rare=build_list_array(
                    tokens.take(misses).cast(pa.binary()), text_idx[misses], len(texts)
                ),
            )

        id_col, partial_col, rare_col = (
            unique_column_name(documents, name)
            for name in ("_row", "_partial", "_rest")
        )
        kernel, extra_fields = TextKernel(score_common_words, _PARTIAL_SCORE_SCHEMA), []
        if beside:
            kernel, extra_fields = (
                combine_kernels(beside, kernel),
                StructType.fromDDL(beside.fields).names,
            )
        partial_scores = documents.withColumn(
            partial_col, apply_text_kernel(*kernel)
        ).drop("text")
        indexed = checkpointed(
            partial_scores.withColumn(id_col, F.monotonically_increasing_id())
        )
        rare_tokens = indexed.select(
            F.col(id_col).alias("row"),
            F.explode(F.col(partial_col).rare).alias("token"),
        )
        gain = F.sum(F.log10(1 + F.col("count") / SMOOTHING)).alias("gain")
        rare_scores = (
            join_skewed(rare_tokens, self.counts, "token")
            .groupBy(F.col("row").alias(id_col))
            .agg(F.struct(F.count("*").alias("n_known"), gain).alias(rare_col))
        )
        n_known, gain = (
            F.col(partial_col)[name] + F.zeroifnull(F.col(rare_col)[name])
            for name in ("n_known", "gain")
        )
        oov_log_prob = float(
            np.log10(SMOOTHING / (self.n_tokens + SMOOTHING * (self.n_distinct + 1)))
        )
        n_tokens = F.col(partial_col).n_tokens
        result = F.struct(
            *[F.col(partial_col)[name].alias(name) for name in extra_fields],
            n_tokens.alias("n_tokens"),
            n_known.alias("n_known"),
            (gain + n_tokens * oov_log_prob).alias("base_score"),
        )
        return with_fields(indexed.join(rare_scores, id_col, "left"), result).drop(
            id_col, partial_col, rare_col
        )
