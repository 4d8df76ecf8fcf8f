"""Detect personal data (PII) with rules and pattern bootstrapping, based on Snowball and Espresso.

Rule matches are the seeds. Each mention has up to three context patterns: the preceding word, the
two preceding words and the two following words. Confidence is propagated over the bipartite graph
of patterns and values, so a pattern such as "reach me at" can identify handles and numbers that no
rule matches. Texts are read twice and never shuffled. Values leave a task only as hashes.
"""

import bisect
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vergence.llm.arrays import (
    flatten_bytes,
    build_list_array,
    concat_ranges,
    build_struct_array,
)
from vergence.llm.identifiers import find_candidates, find_rule_matches
from vergence.llm.tasks import (
    broadcast_model,
    join_skewed,
    apply_text_kernel,
    slice_batches,
)
from vergence.llm.words import (
    ALPHANUMERIC,
    hash_phrases,
    hash_spans,
    hash_texts,
    split_words,
)
from vergence.session import checkpointed

DISCOVERED_KIND = "identifier"
ITERATIONS = 3
MIN_CONFIDENCE = 0.5

# A reliable pattern needs this many trusted values and this mean confidence across all its values.
_MIN_SUPPORT = 3
_MIN_RELIABILITY = 0.3

# Minimum fraction of a phrase's occurrences that must be adjacent to a mention, and of a value's
# mentions that must co-occur with a single reliable pattern.
_MIN_SPECIFICITY = 0.25

_BIT_FILTER_WORDS = 1 << 20
_COUNT_BATCH_BYTES = 1 << 22
_MENTIONS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, is_seed: boolean, value: long,"
    " word_before: long, words_before: long, words_after: long>>"
)


def _find_text_mentions(text: bytes) -> Iterator[tuple[str, int, int, bool]]:
    """Yield rule matches, then the candidates that do not overlap any rule match."""
    rule_matches = list(find_rule_matches(text))
    yield from ((*match, True) for match in rule_matches)
    starts = sorted(match[1] for match in rule_matches)
    ends = sorted(match[2] for match in rule_matches)
    for start, end, is_credential in find_candidates(text):
        if bisect.bisect_left(starts, end) == bisect.bisect_right(ends, start):
            yield DISCOVERED_KIND, start, end, is_credential


def _extract_mentions(texts: pa.Array) -> pa.Array:
    data, text_bounds = flatten_bytes(texts)
    matches = [
        (text_index, *mention)
        for text_index, (start, end) in enumerate(
            itertools.pairwise(text_bounds.tolist())
        )
        for mention in _find_text_mentions(data[start:end].tobytes())
    ]
    text_indices, starts, ends = (
        np.array([row[i] for row in matches], np.int64) for i in (0, 2, 3)
    )
    text_offsets = text_bounds[text_indices]
    starts = starts + text_offsets
    ends = ends + text_offsets
    words = split_words(texts, ALPHANUMERIC)
    left_context_ends = np.searchsorted(words.ends, starts, "right")
    right_context_starts = np.searchsorted(words.starts, ends)
    continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)

    def hash_context(phrase_starts: np.ndarray, length: int) -> pa.Array:
        in_bounds = (phrase_starts >= words.bounds[text_indices]) & (
            phrase_starts + length <= words.bounds[text_indices + 1]
        )
        word_indices = concat_ranges(
            phrase_starts[in_bounds], np.full(in_bounds.sum(), length)
        )
        word_hashes = hash_spans(
            words.data, words.starts[word_indices], words.ends[word_indices]
        )
        hashes = np.zeros(len(phrase_starts), np.uint64)
        hashes[in_bounds] = hash_phrases(
            word_hashes, np.arange(0, len(word_indices), length), length
        )
        return pa.array(hashes.view(np.int64), mask=~in_bounds)

    mentions = build_struct_array(
        kind=pa.array([row[1] for row in matches], pa.string()),
        start=to_code_point_offsets(starts) - to_code_point_offsets(text_offsets),
        end=to_code_point_offsets(ends) - to_code_point_offsets(text_offsets),
        is_seed=pa.array([row[4] for row in matches], pa.bool_()),
        value=hash_spans(words.data, starts, ends).view(np.int64),
        word_before=hash_context(left_context_ends - 1, 1),
        words_before=hash_context(left_context_ends - 2, 2),
        words_after=hash_context(right_context_starts, 2),
    )
    return build_list_array(mentions, text_indices, len(texts))


def _count_phrases(phrases: list[np.ndarray]) -> pa.RecordBatch:
    unique_phrases, counts = np.unique(np.concatenate(phrases), return_counts=True)
    return pa.record_batch({"phrase": unique_phrases, "n_uses": counts})


def _count_corpus_phrases(texts: DataFrame, target_phrases: DataFrame) -> DataFrame:
    """Count each target ``phrase`` in the corpus. May include a few bit filter false positives."""
    slot = F.pmod(F.shiftright("phrase", 6), F.lit(_BIT_FILTER_WORDS)).alias("slot")
    bit_mask = F.expr("shiftleft(1L, int(phrase & 63))")
    populated_slots = (
        target_phrases.groupBy(slot).agg(F.bit_or(bit_mask).alias("bits")).toArrow()
    )
    bit_filter = np.zeros(_BIT_FILTER_WORDS, np.int64)
    bit_filter[populated_slots["slot"].to_numpy()] = populated_slots["bits"].to_numpy()
    broadcast_filter = broadcast_model(texts.sparkSession, bit_filter)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in slice_batches(batches):
            words = split_words(batch["text"], ALPHANUMERIC)
            hashes = words.hashes()
            for length in (1, 2):
                phrase_starts = concat_ranges(
                    words.bounds[:-1], np.maximum(words.counts - length + 1, 0)
                )
                phrases = hash_phrases(hashes, phrase_starts, length).view(np.int64)
                filter_hits = (
                    broadcast_filter.value[phrases >> 6 & _BIT_FILTER_WORDS - 1]
                    >> (phrases & 63)
                    & 1
                )
                buffer.append(phrases[filter_hits == 1])
            if sum(map(len, buffer)) >= _COUNT_BATCH_BYTES:
                yield _count_phrases(buffer)
                buffer = []
        if buffer:
            yield _count_phrases(buffer)

    partial_counts = texts.mapInArrow(count_partition, "phrase long, n_uses long")
    return partial_counts.groupBy("phrase").agg(F.sum("n_uses").alias("n_uses"))


def _build_pattern_graph(texts: DataFrame, mentions: DataFrame) -> DataFrame:
    """Build the edge list between each context ``pattern`` and ``value``.

    ``share`` is the fraction of the value's mentions that have the pattern. Patterns that mostly
    occur next to ordinary words, such as "of the", are excluded.
    """
    contexts = F.posexplode(F.array("word_before", "words_before", "words_after"))
    edges = checkpointed(
        mentions.select("mention.*")
        .select("value", contexts.alias("side", "phrase"))
        .dropna()
        .groupBy(F.struct("side", "phrase").alias("pattern"), "value")
        .agg(F.count("*").alias("n_together"))
    )
    patterns = checkpointed(
        edges.groupBy("pattern")
        .agg(F.count("*").alias("n_values"), F.sum("n_together").alias("n_mentions"))
        .where(F.col("n_values") >= _MIN_SUPPORT)
        .withColumn("phrase", F.col("pattern.phrase"))
    )
    specific_patterns = patterns.join(
        _count_corpus_phrases(texts, patterns), "phrase"
    ).where(F.col("n_mentions") >= _MIN_SPECIFICITY * F.col("n_uses"))
    filtered_edges = join_skewed(edges, specific_patterns, "pattern", "left_semi")
    return checkpointed(
        join_skewed(filtered_edges, mentions.groupBy("value").count(), "value").select(
            "pattern", "value", (F.col("n_together") / F.col("count")).alias("share")
        )
    )


def _bootstrap_confidence(
    graph: DataFrame, seeds: DataFrame, iterations: int, min_confidence: float
) -> DataFrame:
    """Propagate confidence from the seeds and return each trusted ``value`` and its ``confidence``.

    A value's confidence never decreases between iterations.
    """
    trusted = checkpointed(seeds.distinct().withColumn("confidence", F.lit(1.0)))
    for _ in range(iterations):
        reliable_patterns = (
            join_skewed(graph, trusted, "value", "left")
            .groupBy("pattern")
            .agg(
                F.count("confidence").alias("support"),
                F.round(F.sum("confidence") / (F.count("*") + 1), 9).alias(
                    "reliability"
                ),
            )
            .where(
                (F.col("support") >= _MIN_SUPPORT)
                & (F.col("reliability") >= _MIN_RELIABILITY)
            )
        )
        error_probability = F.product(1 - F.col("reliability"))
        inferred_values = (
            join_skewed(graph, reliable_patterns, "pattern")
            .groupBy("value")
            .agg(
                F.round(1 - error_probability, 9).alias("confidence"),
                F.max("share").alias("share"),
            )
            .where(
                (F.col("confidence") >= min_confidence)
                & (F.col("share") >= _MIN_SPECIFICITY)
            )
        )
        merged = trusted.union(inferred_values.drop("share")).groupBy("value")
        trusted = checkpointed(merged.agg(F.max("confidence").alias("confidence")))
    return trusted


def _span_struct(mention: Column, confidence: Column) -> Column:
    fields = (mention[name].alias(name) for name in ("kind", "start", "end"))
    return F.struct(*fields, confidence.alias("confidence"))


def find_personal_data(
    documents: DataFrame,
    known: DataFrame | None = None,
    iterations: int = ITERATIONS,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Detect personal data and return each row's ``doc_id`` and ``spans``.

    Each span has ``kind``, ``start``, ``end`` and ``confidence``. Offsets are in code points, with
    an exclusive end. Spans are ordered by kind and start: rule matches (email, ip, card, phone)
    come first, followed by ``identifier`` spans, which never overlap another span. Identifiers are
    declared credentials, values from the ``text`` column of ``known``, and values that reach
    ``min_confidence`` within ``iterations`` rounds of bootstrapping, wherever they occur.

    Null and empty texts have no spans, and long texts are not truncated. Each input row produces
    one output row. Repeated occurrences of a value do not increase a pattern's support. Other
    columns are ignored. Empty input returns an empty result.
    """
    document_mentions = checkpointed(
        documents.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            apply_text_kernel(_extract_mentions, _MENTIONS_SCHEMA).alias("mentions"),
        )
    )
    mentions = document_mentions.select("row", F.explode("mentions").alias("mention"))
    mentions = mentions.withColumn("value", F.col("mention.value"))
    seeds = mentions.where("mention.is_seed").select("value")
    if known is not None:
        value_hash = apply_text_kernel(
            lambda t: pa.array(hash_texts(pc.ascii_lower(t)).view(np.int64)), "long"
        )
        seeds = seeds.union(known.select(value_hash))
    graph = _build_pattern_graph(
        documents.select(F.col("text").cast("string")), mentions
    )
    trusted = _bootstrap_confidence(graph, seeds, iterations, min_confidence)

    sorted_spans = F.sort_array(
        F.collect_list(_span_struct(F.col("mention"), F.col("confidence")))
    )
    discovered_spans = (
        join_skewed(
            mentions.where(F.col("mention.kind") == DISCOVERED_KIND), trusted, "value"
        )
        .groupBy("row")
        .agg(sorted_spans.alias("added"))
    )
    rule_matches = F.filter("mentions", lambda mention: mention.kind != DISCOVERED_KIND)
    rule_spans = F.transform(
        rule_matches, lambda mention: _span_struct(mention, F.lit(1.0))
    )
    spans = F.concat(rule_spans, F.coalesce("added", F.array()))
    return document_mentions.join(discovered_spans, "row", "left").select(
        "doc_id", spans.alias("spans")
    )
