"""Remove repeated runs of lines from a corpus using only built-in Spark functions.

Texts are split with content-defined chunking: each boundary depends only on the few lines around
it, so a passage is split the same way wherever it occurs. These boundaries miss short passages and
the edges of long ones, so the shortest passages starting and ending at each line are also treated
as chunks. Chunks are shuffled as hashes; their bytes are fetched and compared only when a hash
occurs more than once.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vergence.llm.tasks import (
    document_key,
    join_skewed,
    evaluate_once,
    unique_column_name,
    with_fields,
)
from vergence.session import checkpointed

WINDOW = 2
MIN_WORDS = 8
PASSAGE_WORDS = 51


def _lines() -> Column:
    return F.split(F.col("text").cast("string"), "\n")


def _has_min_words(text: Column, n_words: int) -> Column:
    return text.rlike(rf"\A\s*+(?:\S++\s++){{{n_words - 1}}}\S")


def _chunk_text(lines: Column, chunk: Column) -> Column:
    return F.array_join(F.slice(lines, chunk.line + 1, chunk.n_lines), "\n")


def _rolling_hashes(line_hashes: Column, window: int) -> Column:
    """Compute the cyclic polynomial hash of the ``window`` lines ending at each line."""

    def rotated_hash(index: Column, lag: int) -> Column:
        lagged_hash = F.coalesce(F.get(line_hashes, index - lag), F.lit(0))
        return F.shiftleft(lagged_hash, lag).bitwiseOR(
            F.shiftrightunsigned(lagged_hash, 64 - lag)
        )

    def hash_window(line_hash: Column, index: Column) -> Column:
        return reduce(
            lambda acc, lag: acc.bitwiseXOR(rotated_hash(index, lag)), lags, line_hash
        )

    lags = range(1, window)
    return F.transform(line_hashes, hash_window)


def _find_chunk_boundaries(lines: Column, window: int, passage_words: int) -> Column:
    """Return the index of each chunk's first line, followed by the total line count.

    A chunk ends at a local minimum of the rolling hash, giving chunks of at least two lines and
    three on average. A line with at least ``passage_words`` words becomes its own chunk.
    """
    n_lines = F.size(lines)
    rolling = evaluate_once(
        F.transform(lines, lambda x: F.xxhash64(x)),
        lambda h: _rolling_hashes(h, window),
    )
    is_passage = F.transform(lines, lambda line: _has_min_words(line, passage_words))

    def is_boundary(features: Column, index: Column) -> Column:
        previous, current, following = (
            F.get(features.rolling, index + offset) for offset in (-2, -1, 0)
        )
        is_local_min = (
            index.between(2, n_lines - 2) & (current < previous) & (current < following)
        )
        is_passage_edge = F.get(features.is_passage, index - 1) | F.get(
            features.is_passage, index
        )
        return (index == 0) | (index == n_lines) | is_passage_edge | is_local_min

    return evaluate_once(
        F.struct(rolling.alias("rolling"), is_passage.alias("is_passage")),
        lambda features: F.filter(
            F.sequence(F.lit(0), n_lines), lambda i: is_boundary(features, i)
        ),
    )


def _make_chunk(start: Column, end: Column) -> Column:
    return F.struct(start.alias("line"), (end - start).alias("n_lines"))


def _split_into_chunks(
    lines: Column, window: int, min_words: int, passage_words: int
) -> Column:
    """Split lines at chunk boundaries and return the chunks long enough to be removed."""

    def boundaries_to_chunks(bounds: Column) -> Column:
        return F.transform(
            F.slice(bounds, 2, F.size(bounds)),
            lambda end, i: _make_chunk(bounds[i], end),
        )

    def is_removable(chunk: Column) -> Column:
        text = _chunk_text(lines, chunk)
        multiline_case = F.when(chunk.n_lines > 1, _has_min_words(text, min_words))
        return multiline_case.otherwise(_has_min_words(text, passage_words))

    return F.filter(
        evaluate_once(
            _find_chunk_boundaries(lines, window, passage_words), boundaries_to_chunks
        ),
        is_removable,
    )


def _find_shortest_passages(lines: Column, n_words: int) -> Column:
    """Find the shortest runs of lines that contain ``n_words`` words.

    Includes the runs that start at each line, end at each line or span blank lines. Together, the
    passages inside a longer run cover it from its first word to its last.
    """

    def repeat_index_per_word(line: Column, index: Column) -> Column:
        return F.array_repeat(
            index, F.least(F.regexp_count(line, F.lit(r"\S+")), F.lit(n_words))
        )

    def build_passages(word_to_line: Column) -> Column:
        def passage_ending_at(last_line: Column, word_index: Column) -> Column:
            first_line = F.get(word_to_line, word_index - (n_words - 1))
            starts_line = ~first_line.eqNullSafe(
                F.get(word_to_line, word_index - n_words)
            )
            ends_line = ~last_line.eqNullSafe(F.get(word_to_line, word_index + 1))
            after_blank = last_line > F.get(word_to_line, word_index - 1) + 1
            is_needed = (word_index >= n_words - 1) & (
                starts_line | ends_line | after_blank
            )
            return F.when(is_needed, _make_chunk(first_line, last_line + 1))

        return F.array_compact(F.transform(word_to_line, passage_ending_at))

    return evaluate_once(
        F.flatten(F.transform(lines, repeat_index_per_word)), build_passages
    )


def _chunks(lines: Column, window: int, min_words: int, passage_words: int) -> Column:
    """Return ``line`` and ``n_lines`` for each distinct removable chunk. Chunks may overlap."""
    split_chunks = _split_into_chunks(lines, window, min_words, passage_words)
    # Deduplicate by sorting, because array_distinct takes quadratic time on structs.
    return evaluate_once(
        F.sort_array(
            F.concat(split_chunks, _find_shortest_passages(lines, passage_words))
        ),
        lambda chunks: F.filter(
            chunks, lambda chunk, i: ~chunk.eqNullSafe(F.get(chunks, i - 1))
        ),
    )


def _explode_chunks(
    documents: DataFrame, chunker: Callable[[Column], Column]
) -> DataFrame:
    """Return a row of ``document``, ``chunk`` and ``text`` for each chunk from ``chunker``."""

    def chunks_with_text(lines: Column) -> Column:
        return F.transform(chunker(lines), lambda c: F.struct(c, _chunk_text(lines, c)))

    chunked = documents.select(
        document_key(), evaluate_once(_lines(), chunks_with_text)
    ).toDF("document", "chunks")
    # Use an outer explode: an inner one makes Spark recompute the chunks to filter empty arrays.
    exploded = chunked.select(
        "document", F.inline_outer("chunks").alias("chunk", "text")
    )
    return exploded.dropna(subset="chunk")


def _chunk_hash(text: Column) -> Column:
    return F.xxhash64(text)


def _group_by_document(occurrences: DataFrame, key: str, chunks_col: str) -> DataFrame:
    sorted_chunks = F.sort_array(F.collect_set("chunk")).alias(chunks_col)
    return occurrences.groupBy(F.col("document").alias(key)).agg(sorted_chunks)


def _merge_overlapping_chunks(chunks: Column) -> Column:
    """Merge chunks that share a line. The input must be sorted."""

    def merge_intervals(bounds: Column) -> Column:
        starts, ends = bounds.starts, bounds.ends
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start >= F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: end <= F.coalesce(F.get(starts, i + 1), end)
        )
        return F.zip_with(merged_starts, merged_ends, _make_chunk)

    ends = F.sort_array(F.transform(chunks, lambda chunk: chunk.line + chunk.n_lines))
    return evaluate_once(
        F.struct(chunks.line.alias("starts"), ends.alias("ends")), merge_intervals
    )


def _remove_chunks(lines: Column, chunks: Column) -> Column:
    """Rebuild the text without the lines covered by the sorted ``chunks``."""
    starts = F.array_prepend(
        F.transform(chunks, lambda chunk: chunk.line + chunk.n_lines), 0
    )
    ends = F.array_append(chunks.line, F.size(lines))
    remaining = F.zip_with(
        starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
    )
    return F.array_join(F.flatten(remaining), "\n")


def remove_repeated_chunks(
    documents: DataFrame,
    window: int = WINDOW,
    min_words: int = MIN_WORDS,
    passage_words: int = PASSAGE_WORDS,
) -> DataFrame:
    """Remove chunks of lines from ``text`` that duplicate an earlier chunk byte for byte.

    Occurrences are ordered by ``doc_id``, then by position in the document. A chunk is eligible if
    it has multiple lines and at least ``min_words`` words, or is a single line with at least
    ``passage_words``. A repeated run of whole lines with at least ``passage_words`` words is
    removed from its first word to its last, regardless of context. A chunk that overlaps its own
    first occurrence is not a duplicate. Adds ``n_lines``, ``n_removed_lines`` and
    ``removed_chunks`` (disjoint ranges with zero-based line numbers).

    Null and empty texts are unchanged and have zero lines. Long texts are not truncated. No rows
    are dropped: a duplicate document is left with little or no text. Rows with the same id and text
    are treated as one document and get the same result. Ties on id are broken by a hash of the
    text, and null ids sort last. Other columns are preserved unless their names collide with an
    added column. Empty input returns an empty result.
    """
    if not 1 <= window < 64 or min(min_words, passage_words) < 1:
        raise ValueError(
            "window must be 1 to 63 lines, and a chunk needs at least one word"
        )
    key = unique_column_name(documents, "_document")
    chunks_col = unique_column_name(documents, "_chunks")
    keyed = documents.withColumn(key, document_key())

    chunks = _explode_chunks(
        documents, lambda lines: _chunks(lines, window, min_words, passage_words)
    )
    hashed = checkpointed(
        chunks.withColumn("hash", _chunk_hash(F.col("text"))).drop("text")
    )
    duplicate_hashes = hashed.groupBy("hash").count().where(F.col("count") > 1)
    candidates = _group_by_document(
        join_skewed(hashed, duplicate_hashes, "hash", "left_semi"), key, chunks_col
    )

    # Use a left join, matching the final join, so both reuse the same shuffle of ids and texts.
    candidate_texts = _explode_chunks(
        keyed.join(candidates, key, "left"), lambda _: F.col(chunks_col)
    )
    location = F.struct("document", "chunk")
    first_occurrences = candidate_texts.groupBy("text").agg(
        F.min(location).alias("first")
    )
    in_other_document = F.col("document") != F.col("first.document")
    is_after_first = F.col("chunk.line") >= F.col("first.chunk.line") + F.col(
        "chunk.n_lines"
    )
    duplicates = join_skewed(candidate_texts, first_occurrences, "text").where(
        in_other_document | is_after_first
    )
    removals = _group_by_document(duplicates, key, chunks_col).withColumn(
        chunks_col, _merge_overlapping_chunks(F.col(chunks_col))
    )

    removed_chunks = F.coalesce(chunks_col, F.array())
    deduplicated_text = evaluate_once(
        _lines(), lambda lines: _remove_chunks(lines, F.col(chunks_col))
    )
    result = F.struct(
        F.when(F.col(chunks_col).isNull(), F.col("text"))
        .otherwise(deduplicated_text)
        .alias("text"),
        F.when(F.col("text") != "", F.size(_lines()))
        .otherwise(0)
        .cast("long")
        .alias("n_lines"),
        F.aggregate(
            removed_chunks,
            F.lit(0).cast("long"),
            lambda acc, chunk: acc + chunk.n_lines,
        ).alias("n_removed_lines"),
        removed_chunks.alias("removed_chunks"),
    )
    joined = keyed.join(removals, key, "left")
    return with_fields(joined, result).drop(key, chunks_col)
