"""Group duplicate and near-duplicate documents by exact Jaccard similarity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vergence.llm.prefix_join import BLOCK_SETS, similar_set_components
from vergence.llm.shingles import linkable_sets, set_summary
from vergence.llm.tasks import (
    broadcast_if_small,
    document_key,
    join_skewed,
    unique_column_name,
)
from vergence.operators.totals import union_by_name
from vergence.session import checkpointed

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80


def _with_group_representative(
    documents: DataFrame, n_words: int, threshold_percent: int, sets_per_block: int
) -> DataFrame:
    """Return each row's ``document`` key, shingle set ``size`` and its group's ``first`` key."""
    if n_words < 1 or not 0 < threshold_percent <= 100:
        raise ValueError(
            "A shingle needs a word, and the similarity must be 1 to 100 percent"
        )
    summaries = checkpointed(
        documents.select(
            document_key().alias("document"), set_summary(n_words).alias("summary")
        ).select("document", "summary.*")
    )
    texts = documents.select(F.col("text").cast("string"))
    candidate_sets = linkable_sets(texts, summaries, n_words, threshold_percent)
    components = similar_set_components(
        candidate_sets, threshold_percent, sets_per_block
    )

    document_sets = summaries.select(
        "document", "size", F.struct("size", "fingerprint").alias("set")
    )
    distinct_sets = (
        union_by_name(document_sets.where(F.col("size") > 0), components)
        .groupBy("set")
        .agg(F.min("document").alias("copy"), F.min("component").alias("component"))
    )
    by_component = distinct_sets.dropna(subset="component").groupBy("component")
    labelled_sets = join_skewed(
        distinct_sets,
        by_component.agg(F.min("copy").alias("near")),
        "component",
        "left",
    )
    return join_skewed(document_sets, labelled_sets, "set", "left").select(
        "document", "size", F.coalesce("near", "copy", "document").alias("first")
    )


def near_duplicate_groups(
    documents: DataFrame,
    n_words: int = SHINGLE_WORDS,
    threshold_percent: int = MIN_SIMILARITY_PERCENT,
    sets_per_block: int = BLOCK_SETS,
) -> DataFrame:
    """Assign each document to a connected component of near duplicates.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in the component.

    Each document is represented by its set of ``n_words``-word shingles, split on ASCII whitespace
    with A-Z lowercased; a shorter text is a single shingle. Two documents are linked if their
    Jaccard similarity is at least ``threshold_percent``. Texts are read twice and never shuffled.

    A null, empty or blank text has no shingles and forms a singleton group. Long texts are not
    truncated. Each input row produces one output row, so repeated rows are duplicates of each
    other; sharing an id alone does not link rows. ``component_id`` is null only if all ids in the
    group are null. Other columns are ignored. Empty input returns an empty result.
    """
    return _with_group_representative(
        documents, n_words, threshold_percent, sets_per_block
    ).select(
        "document.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    n_words: int = SHINGLE_WORDS,
    threshold_percent: int = MIN_SIMILARITY_PERCENT,
    sets_per_block: int = BLOCK_SETS,
) -> DataFrame:
    """Keep the row with the lowest id in each of the ``near_duplicate_groups``.

    All columns are preserved. Ties on id are broken by a hash of the text. Rows without words are
    always kept.
    """
    key = unique_column_name(documents, "_document")
    duplicate_keys = checkpointed(
        _with_group_representative(
            documents, n_words, threshold_percent, sets_per_block
        )
        .where(F.col("size") > 0)
        .groupBy(
            F.col("document").alias(key),
            (F.col("document") == F.col("first")).alias("stays"),
        )
        .count()
        .where(~F.col("stays") | (F.col("count") > 1))
    )
    keyed = documents.withColumn(key, document_key())
    n_duplicate_keys, n_repeated = duplicate_keys.agg(
        F.count("*"), F.count_if("stays")
    ).first()
    deduplicated = keyed.join(
        broadcast_if_small(duplicate_keys.select(key), n_duplicate_keys),
        key,
        "left_anti",
    )
    if n_repeated:
        repeated_representatives = broadcast_if_small(
            duplicate_keys.where("stays").select(key), n_repeated
        )
        deduplicated = deduplicated.union(
            keyed.join(repeated_representatives, key, "left_semi").dropDuplicates([key])
        )
    return deduplicated.drop(key)
