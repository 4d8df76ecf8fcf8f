"""Detect documents that overlap with a benchmark, to keep test data out of the training set."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vergence.llm.arrays import build_list_array, is_run_start, build_struct_array
from vergence.llm.tasks import (
    broadcast_model,
    apply_text_kernel,
    unique_column_name,
    with_fields,
)
from vergence.llm.words import ALPHANUMERIC, Words, split_words
from vergence.llm.wu_manber import pattern_tables
from vergence.session import checkpointed

WINDOW = 13
MIN_PERCENT = 5

# Bytes of benchmark text per broadcast. The pattern tables take about six times as much memory.
BENCHMARK_BYTES = 16 << 20

_MATCHES_SCHEMA = (
    "n_words long, spans array<struct<start: long, end: long>>, item_ids array<string>"
)


def _find_hit_spans(words: Words, is_hit: np.ndarray) -> pa.Array:
    """Return spans of consecutive matched words, as word positions within each text."""
    hits = np.flatnonzero(is_hit)
    text_indices = np.searchsorted(words.bounds, hits, "right") - 1
    run_starts = np.flatnonzero(is_run_start(text_indices, hits - np.arange(len(hits))))
    starts = (hits - words.bounds[text_indices])[run_starts]
    spans = build_struct_array(
        start=starts, end=starts + np.diff(run_starts, append=len(hits))
    )
    return build_list_array(spans, text_indices[run_starts], len(words.counts))


def _matches(items: DataFrame, window: int) -> Column:
    """Match the items' word n-grams against ``text``. ``items`` must fit in a broadcast."""
    items_table = items.toArrow()
    item_words = split_words(items_table["text"].combine_chunks(), ALPHANUMERIC)
    tables = items_table["item_id"].combine_chunks(), list(
        pattern_tables(item_words, window)
    )
    broadcast_tables = broadcast_model(items.sparkSession, tables)

    def find_matches(texts: pa.Array) -> pa.Array:
        item_ids, tables = broadcast_tables.value
        words = split_words(texts, ALPHANUMERIC)
        hashes = words.hashes()
        is_hit = np.zeros(len(hashes), bool)
        text_item_pairs = [np.empty((2, 0), np.int64)]
        for table in tables:
            match_starts, patterns = table.search(words, hashes)
            for offset in range(table.length):
                is_hit[match_starts + offset] = True
            text_indices = np.searchsorted(words.bounds, match_starts, "right") - 1
            text_indices, patterns = np.unique([text_indices, patterns], axis=1)
            item_indices, counts = table.items_of(patterns)
            text_item_pairs.append(
                np.stack([np.repeat(text_indices, counts), item_indices])
            )
        text_indices, item_indices = np.unique(np.hstack(text_item_pairs), axis=1)
        return build_struct_array(
            n_words=words.counts,
            spans=_find_hit_spans(words, is_hit),
            item_ids=build_list_array(
                item_ids.take(item_indices), text_indices, len(texts)
            ),
        )

    return apply_text_kernel(find_matches, _MATCHES_SCHEMA)


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by at least one span. ``spans`` must be sorted."""

    def build_state(covered: Column, end: Column) -> Column:
        return F.struct(
            covered.cast("long").alias("covered"), end.cast("long").alias("end")
        )

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc.end, span.end)
        return build_state(acc.covered + end - F.greatest(acc.end, span.start), end)

    return F.aggregate(spans, build_state(F.lit(0), F.lit(0)), merge_span).covered


def _with_contamination_result(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int,
    min_percent: int,
    benchmark_bytes: int,
) -> tuple[DataFrame, str]:
    """Add a struct column of contamination results and return the DataFrame and column name."""
    if window < 1:
        raise ValueError("window must be at least 1")
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    items = items.where(F.col("text") != "").distinct()
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_shards = math.ceil((total_bytes or 1) / benchmark_bytes)

    match_cols = []
    for shard in range(n_shards):
        if match_cols:
            # Checkpoint between passes so that a task never holds the tables of two shards.
            documents = checkpointed(documents)
        shard_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        )
        match_cols.append(unique_column_name(documents, f"_matches{shard}"))
        documents = documents.withColumn(match_cols[-1], _matches(shard_items, window))

    def merge_matches(field: str) -> Column:
        arrays = [F.col(name)[field] for name in match_cols]
        return F.sort_array(F.array_compact(F.concat(*arrays)))

    n_words = F.col(match_cols[0]).n_words
    n_hit = _count_covered_words(merge_matches("spans"))
    result = F.struct(
        n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        merge_matches("spans").alias("hit_spans"),
        F.array_distinct(merge_matches("item_ids")).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * n_words)).alias("contaminated"),
    )
    name = unique_column_name(documents, "_verdict")
    return documents.withColumn(name, result).drop(*match_cols), name


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_percent: int = MIN_PERCENT,
    benchmark_bytes: int = BENCHMARK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``contaminated`` to each row.

    Words are runs of letters and digits, with A-Z lower-cased. Documents are searched for every
    n-gram of ``window`` words in a benchmark item (``item_id``, ``text``); shorter items must match
    in full. A document is contaminated if matches cover at least ``min_percent`` of its words.
    ``hit_spans`` holds the matches as end-exclusive word positions; ``item_ids`` are sorted as
    strings.

    The documents are never shuffled. A benchmark larger than ``benchmark_bytes`` is split into
    shards of about that size, each searched in a separate pass. Spans from different shards may
    overlap.

    Null and empty texts in either input have no words and match nothing; long texts are not
    truncated. Duplicate documents are preserved, while benchmark items are deduplicated. An item
    with a null id still matches but is omitted from ``item_ids``. An empty benchmark flags no
    documents. Existing columns are preserved unless an output column has the same name.
    """
    result_df, result_col = _with_contamination_result(
        documents, benchmark, window, min_percent, benchmark_bytes
    )
    return with_fields(result_df, F.col(result_col)).drop(result_col)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_percent: int = MIN_PERCENT,
    benchmark_bytes: int = BENCHMARK_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, leaving all columns unchanged."""
    result_df, result_col = _with_contamination_result(
        documents, benchmark, window, min_percent, benchmark_bytes
    )
    return result_df.where(~F.col(result_col).contaminated).drop(result_col)
