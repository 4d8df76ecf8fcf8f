"""Score toxicity with a factorization machine over hashed terms.

A term is a lowercased word or one of its prefix stems. Every term that meets a low minimum document
frequency gets a weight and a latent vector, since even a rare term, such as the name of a small
group, may be harmless alone but predictive in combination with another. Terms that are
significantly more frequent in toxic texts are initialized with a positive weight.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vergence.llm.arrays import GOLDEN_RATIO_64, find_sorted, build_struct_array
from vergence.llm.factorization import N_FACTORS, FactorizationMachine, SparseRows, fit
from vergence.llm.tasks import (
    broadcast_model,
    join_skewed,
    apply_text_kernel,
    slice_batches,
    unique_column_name,
)
from vergence.llm.words import ALPHANUMERIC, hash_spans, split_words
from vergence.session import checkpointed

THRESHOLD = 0.7
MAX_TRAINING_TEXTS = 40_000

_HASH_BITS = 22
_STEM_BYTES = (4, 6, 7)

# Rarer terms would only let the model memorize individual training texts.
_MIN_DOCUMENT_FREQUENCY = 3

# Rare terms are numerous enough to overfit, so they are shrunk toward their priors. At this
# document frequency, a term gets half the shrinkage factor of a very common term.
_HALF_SHRINKAGE_TEXTS = 100

# Minimum G statistic for a term to be significant, equivalent to four standard deviations.
_MIN_EVIDENCE = 16.0

# Word count at which the length normalization factor is 1. Longer texts are scaled down.
_TYPICAL_WORD_COUNT = 100


def _hashed_terms(texts: pa.Array) -> SparseRows:
    """Return each text's hashed terms with log-scaled, length-normalized term frequencies."""
    words = split_words(pc.utf8_lower(texts), ALPHANUMERIC)
    hashes = [words.hashes()]
    text_idx = [words.owners()]
    for n_bytes in _STEM_BYTES:
        long_word_idx = np.flatnonzero(words.ends - words.starts > n_bytes)
        starts = words.starts[long_word_idx]
        hashes.append(
            hash_spans(words.data, starts, starts + n_bytes) + GOLDEN_RATIO_64
        )
        text_idx.append(text_idx[0][long_word_idx])
    terms = (np.concatenate(hashes) >> np.uint64(64 - _HASH_BITS)).astype(np.int64)
    keys, counts = np.unique(
        np.concatenate(text_idx) << _HASH_BITS | terms, return_counts=True
    )
    rows, terms = np.divmod(keys, 1 << _HASH_BITS)
    values = (
        np.log1p(counts)
        * np.sqrt(2 * _TYPICAL_WORD_COUNT / (words.counts + _TYPICAL_WORD_COUNT))[rows]
    )
    return SparseRows(np.searchsorted(rows, np.arange(len(texts) + 1)), terms, values)


def _extract_features(texts: pa.Array, terms: np.ndarray) -> SparseRows:
    """Filter ``_hashed_terms`` to the sorted ``terms``, using their positions as feature IDs."""
    hashed = _hashed_terms(texts)
    features = find_sorted(terms, hashed.features)
    hits = np.flatnonzero(features >= 0)
    return SparseRows(
        np.searchsorted(hits, hashed.bounds), features[hits], hashed.values[hits]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed terms and their factorization machine. Uses 48 bytes per term with eight factors."""

    terms: np.ndarray
    machine: FactorizationMachine

    def _score(self, documents: DataFrame) -> Column:
        model_bc = broadcast_model(documents.sparkSession, (self.terms, self.machine))

        def score_batch(texts: pa.Array) -> pa.Array:
            terms, model = model_bc.value
            return pa.array(model.probabilities(_extract_features(texts, terms)))

        return apply_text_kernel(score_batch, "double")

    def score(self, documents: DataFrame) -> DataFrame:
        """Add or replace ``score``, a value from 0 to 1 computed only from the full ``text``.

        A null or empty text scores the same as a text with no known terms. All rows and other
        columns are preserved, and no shuffle is required.
        """
        return documents.withColumn("score", self._score(documents))

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, with all columns unchanged."""
        score_col = unique_column_name(documents, "_score")
        scored = documents.withColumn(score_col, self._score(documents))
        return scored.where(F.col(score_col) < threshold).drop(score_col)


def _sample_training_texts(
    documents: DataFrame, labels: DataFrame, max_texts: int, seed: int
) -> DataFrame:
    """Sample deduplicated labeled texts, taking up to half of ``max_texts`` from each class."""
    texts = documents.select("doc_id", F.col("text").cast("string"))
    texts = texts.withColumn("draw", F.xxhash64(F.lit(seed), "text"))
    valid_labels = labels.select("doc_id", "toxic").where(F.col("toxic").isin(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(F.avg("toxic").alias("toxic"))
    labeled_hashes = (
        join_skewed(texts.drop("text"), valid_labels, "doc_id")
        .groupBy("draw")
        .agg((F.avg("toxic") >= 0.5).cast("int").alias("toxic"))
    )
    clean, toxic = (
        labeled_hashes.where(F.col("toxic") == label)
        .orderBy("draw")
        .limit(max_texts // 2)
        for label in (0, 1)
    )
    sample = texts.drop("doc_id").join(
        F.broadcast(checkpointed(clean.union(toxic))), "draw"
    )
    return checkpointed(sample.dropDuplicates(["draw"]))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << _HASH_BITS), np.int32)
    for batch in slice_batches(batches):
        terms = _hashed_terms(batch["text"])
        labels = np.repeat(batch["toxic"].to_numpy(), np.diff(terms.bounds))
        np.add.at(counts.ravel(), labels << _HASH_BITS | terms.features, np.int32(1))
    seen_terms = np.flatnonzero(counts[0] | counts[1])
    yield pa.record_batch(
        [seen_terms, *counts[:, seen_terms]], ["term", "clean", "toxic"]
    )


def _select_terms(train_df: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted selected terms, their log-odds-ratio priors and their shrinkage factors."""
    counts = checkpointed(
        train_df.mapInArrow(_count_terms, "term long, clean int, toxic int")
        .groupBy("term")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    n_clean, n_toxic = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not n_clean or not n_toxic:
        return np.empty(0, np.int64), np.empty(0), np.empty(0)
    shares = {
        "clean": n_clean / (n_clean + n_toxic),
        "toxic": n_toxic / (n_clean + n_toxic),
    }
    doc_freq = F.col("clean") + F.col("toxic")
    g_statistic = 2 * sum(
        F.zeroifnull(F.col(label) * F.log(F.col(label) / (doc_freq * share)))
        for label, share in shares.items()
    )
    log_odds = F.log1p(F.col("toxic") / shares["toxic"]) - F.log1p(
        F.col("clean") / shares["clean"]
    )
    is_toxic_term = (g_statistic >= _MIN_EVIDENCE) & (log_odds > 0)
    with_priors = counts.withColumn(
        "prior", F.when(is_toxic_term, log_odds / 2).otherwise(0.0)
    )
    selected = with_priors.where(is_toxic_term | (doc_freq >= _MIN_DOCUMENT_FREQUENCY))
    shrinkage_factor = (doc_freq / (doc_freq + _HALF_SHRINKAGE_TEXTS)).alias("freedom")
    term_table = (
        selected.select("term", "prior", shrinkage_factor).toArrow().sort_by("term")
    )
    return tuple(column.to_numpy() for column in term_table.columns)


def _fit_in_task(
    sample: DataFrame,
    priors: np.ndarray,
    shrinkage_factors: np.ndarray,
    n_factors: int,
    seed: int,
) -> FactorizationMachine:
    """Fit on the bounded sample in a single task, so the driver collects only the parameters."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (data := list(batches)):
            return
        data = pa.concat_batches(data)
        entries, labels = data["entries"], data["toxic"].to_numpy()
        rows = SparseRows(
            entries.offsets.to_numpy(),
            *(f.to_numpy() for f in entries.values.flatten()),
        )
        # Partially rebalance the classes so that a minority class can still reach the threshold.
        weights = np.where(
            labels, np.sqrt((1 + np.sum(1 - labels)) / (1 + labels.sum())), 1.0
        )
        model = fit(rows, labels, weights, priors, shrinkage_factors, n_factors, seed)
        del data, entries, labels, rows
        pa.default_memory_pool().release_unused()
        yield pa.record_batch({"parameters": [pickle.dumps(vars(model))]})

    sorted_sample = sample.repartition(1).sortWithinPartitions("draw")
    results = sorted_sample.mapInArrow(fit_partition, "parameters binary").collect()
    if not results:
        return FactorizationMachine(np.zeros(1), np.empty(0), np.empty((0, n_factors)))
    return FactorizationMachine(**pickle.loads(results[0].parameters))


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_texts: int = MAX_TRAINING_TEXTS,
    n_factors: int = N_FACTORS,
    seed: int = 0,
) -> ToxicityModel:
    """Train a toxicity model on the documents listed in ``labels`` (``doc_id``, ``toxic``).

    The training set is sampled by hash, with up to half of ``max_texts`` from each class. Spark
    counts its terms and keeps those that occur in at least three texts. The factorization machine
    is then fitted in a single task. The model does not depend on the input file layout.

    Null IDs and labels other than 0 and 1 are ignored. Texts are deduplicated and assigned their
    majority label, with ties treated as toxic. With only one class, all texts get the same score;
    with no labels, that score is 0.5. Other columns are ignored.
    """
    train_df = _sample_training_texts(documents, labels, max_texts, seed)
    terms, priors, shrinkage_factors = _select_terms(train_df)

    def featurize(texts: pa.Array) -> pa.Array:
        rows = _extract_features(texts, terms)
        entries = build_struct_array(
            feature=rows.features.astype("i4"), value=rows.values.astype("f4")
        )
        return pa.ListArray.from_arrays(rows.bounds, entries)

    entries = apply_text_kernel(
        featurize, "array<struct<feature: int, value: float>>"
    ).alias("entries")
    sample = train_df.select("draw", "toxic", entries)
    return ToxicityModel(
        terms, _fit_in_task(sample, priors, shrinkage_factors, n_factors, seed)
    )
