"""Test that the language models are normalized, train on all text and score prose above noise."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, corpus, prose, with_extra_columns
from tests.support import collect_sorted_tuples
from vergence.llm import language_model, queries, unigrams
from vergence.llm.context_mixing import ContextMixer, extract_byte_ngrams
from vergence.llm.language_model import train_language_model
from vergence.llm.unigrams import MAX_COMMON_WORDS, Vocabulary
from vergence.session import checkpointed

TABLE_BITS = 17


def generate_texts(seed, n_texts):
    rng = random.Random(seed)
    return [prose(rng, 80, vocabulary=300) for _ in range(n_texts)]


def tokenize_text(text):
    return [*(text or "").encode().lower().split(), "end"]


@pytest.fixture(scope="module")
def mixer():
    model = ContextMixer(TABLE_BITS)
    model.read(pa.array(generate_texts(1, 400)))
    return model


def test_ngram_contexts_do_not_cross_document_boundaries():
    ngrams, lengths = extract_byte_ngrams(pa.array(["ab", None, "c"]))
    assert lengths.tolist() == [3, 1, 2]
    ngram_bytes = [int(ngram).to_bytes(6).replace(b"\xff", b"#") for ngram in ngrams]
    assert ngram_bytes == [
        b"#####a",
        b"####ab",
        b"###ab#",
        b"######",
        b"#####c",
        b"####c#",
    ]


@pytest.mark.parametrize("history", [b"ei we", b"\xff" * 5, b"?!?!?"])
def test_next_byte_probabilities_sum_to_one(mixer, history):
    ngrams = np.arange(256, dtype=np.uint64) + (int.from_bytes(history) << 8)
    assert (2 ** -mixer.code_lengths(ngrams)).sum() == pytest.approx(1, abs=1e-5)


def test_held_out_cross_entropy_is_close_to_source_entropy(mixer):
    bits, _ = mixer.text_bits(pa.array(generate_texts(2, 50)))
    assert 1 < bits.mean() / (80 * math.log2(300)) < 1.08


def test_learned_weights_and_refinement_outperform_counts_only_model(mixer):
    counts_only = ContextMixer(TABLE_BITS)
    counts_only.state[: 2 << TABLE_BITS] = mixer.state[: 2 << TABLE_BITS]
    held_out = pa.array(generate_texts(2, 50))
    assert (
        mixer.text_bits(held_out)[0].sum()
        < 0.98 * counts_only.text_bits(held_out)[0].sum()
    )


def test_sharded_training_covers_all_text_regardless_of_partitioning(
    spark, mixer, monkeypatch
):
    monkeypatch.setattr(language_model, "_ADDED_AT_ONCE", 2)
    docs = corpus(spark, enumerate(generate_texts(1, 400)))
    model = train_language_model(docs, TABLE_BITS, shard_bytes=50_000)
    assert (model.state[: 2 << TABLE_BITS] == mixer.state[: 2 << TABLE_BITS]).all()
    repartitioned_model = train_language_model(
        docs.repartition(3), TABLE_BITS, shard_bytes=50_000
    )
    assert (model.state == repartitioned_model.state).all()

    (text,) = generate_texts(3, 1)
    shuffled_text = "".join(random.Random(3).sample(text, len(text)))
    rows = [
        *enumerate([text, text.upper(), shuffled_text, text * 7000, *EDGE_CASE_TEXTS])
    ]
    scored_df = model.score(with_extra_columns(corpus(spark, rows), "score", "_fields"))
    actual = collect_sorted_tuples(
        scored_df, "doc_id", "score", "bits_per_byte", "_fields"
    )
    _, scores, bits_per_byte, extra_values = zip(*actual)
    assert scores[0] == scores[1] > scores[2] / 1.5 and scores[4] == scores[5] < 0
    assert scores[3] == pytest.approx(7000 * scores[0], rel=0.05)
    assert bits_per_byte[0] * (len(text) + 1) == pytest.approx(
        -scores[0] / math.log10(2)
    )
    assert all(map(math.isfinite, scores)) and set(extra_values) == {"_fields"}


def test_hash_table_size_scales_with_corpus_size(spark):
    small_model = train_language_model(corpus(spark, enumerate(generate_texts(1, 10))))
    docs = corpus(spark, enumerate([prose(random.Random(6), 30_000, 10**6)] * 20))
    auto_sized, undersized = (
        train_language_model(docs, bits) for bits in (None, small_model.table_bits)
    )
    assert auto_sized.table_bits == small_model.table_bits + 1
    assert np.count_nonzero(auto_sized.state) > np.count_nonzero(undersized.state)


@pytest.mark.parametrize("common_words", [0, 40, MAX_COMMON_WORDS])
def test_unigram_scores_match_brute_force(spark, common_words):
    train_texts = [*generate_texts(4, 10), *EDGE_CASE_TEXTS, "ONE one"]
    held_out = [*generate_texts(5, 5), "never seen", "one " * 400_000]
    rows = [*enumerate(train_texts + held_out), (99, "a"), (99, "a")]
    counts = Counter(token for text in train_texts for token in tokenize_text(text))
    vocabulary = Vocabulary.of(corpus(spark, enumerate(train_texts)))
    assert (vocabulary.n_tokens, vocabulary.n_distinct) == (counts.total(), len(counts))

    scored_df = vocabulary.score(
        with_extra_columns(corpus(spark, rows), "_row", "count"), common_words
    )
    actual = collect_sorted_tuples(
        scored_df, "doc_id", "n_tokens", "n_known", "base_score", "_row"
    )
    denominator = counts.total() + 0.5 * (len(counts) + 1)
    for row, (doc_id, text) in zip(actual, rows, strict=True):
        token_counts = [counts[token] for token in tokenize_text(text)]
        score = pytest.approx(
            math.fsum(math.log10((n + 0.5) / denominator) for n in token_counts),
            rel=1e-9,
        )
        assert row == (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            score,
            "_row",
        )


def test_both_scores_use_one_python_worker_per_task(
    spark, tmp_path, monkeypatch, capsys
):
    def explain_and_checkpoint(df):
        df.explain()
        return checkpointed(df)

    monkeypatch.setattr(unigrams, "checkpointed", explain_and_checkpoint)
    docs = corpus(spark, enumerate(generate_texts(1, 20)))
    pq.write_table(docs.toArrow(), tmp_path / "documents.parquet")
    assert queries.language_model_scores(spark, str(tmp_path)).count() == 20
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_scoring_with_baseline_matches_sequential_scoring(spark):
    texts = [*generate_texts(1, 20), *EDGE_CASE_TEXTS, "one " * 400_000, "never seen"]
    train_docs = corpus(spark, enumerate(texts[:10]))
    docs = corpus(spark, enumerate(texts))
    model = train_language_model(train_docs, TABLE_BITS)
    vocabulary = Vocabulary.of(train_docs)
    docs = with_extra_columns(docs, "score", "gain").coalesce(1)
    combined_df = model.score(docs, vocabulary)
    sequential_df = vocabulary.score(model.score(docs))
    assert combined_df.columns == sequential_df.columns and collect_sorted_tuples(
        combined_df
    ) == collect_sorted_tuples(sequential_df)


def test_empty_tables(spark):
    empty_df = corpus(spark, [])
    docs = corpus(spark, [(None, "a b")])
    model = train_language_model(empty_df, TABLE_BITS)
    vocabulary = Vocabulary.of(empty_df)
    scored_df = vocabulary.score(model.score(docs))
    assert collect_sorted_tuples(
        scored_df, "n_known", "base_score", "bits_per_byte"
    ) == [(0, 0, pytest.approx(8))]
    assert vocabulary.score(model.score(empty_df)).count() == 0
