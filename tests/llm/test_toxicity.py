"""Test that the toxicity classifier generalizes to held-out data and learns term interactions."""

import random

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    get_physical_plan,
    prose,
    create_dataframe,
    with_extra_columns,
)
from tests.support import collect_sorted_tuples
from vergence.llm import queries
from vergence.llm.factorization import FactorizationMachine, SparseRows
from vergence.llm.tables import read_table
from vergence.llm.toxicity import THRESHOLD, train_toxicity


def create_labelled_dataframes(spark, examples):
    labels = [(n, toxic) for n, (_, toxic) in enumerate(examples)]
    documents = corpus(spark, [(n, text) for n, (text, _) in enumerate(examples)])
    return documents, create_dataframe(spark, "doc_id long, toxic int", labels)


def generate_toxicity_examples(rng, n_texts):
    # "blorg" is a made-up insult.
    return [
        (prose(rng, 30) + " Blorg!" * (n % 5 == 0), int(n % 5 == 0))
        for n in range(n_texts)
    ]


def test_scores_and_gradients_match_reference_formula():
    rng = np.random.default_rng(0)
    dense = rng.random((6, 5)) * (rng.random((6, 5)) < 0.6)
    labels = rng.integers(0, 2, 6)
    dense[2] = 0
    row_ids, feature_ids = dense.nonzero()
    rows = SparseRows(
        np.searchsorted(row_ids, np.arange(7)), feature_ids, dense[row_ids, feature_ids]
    )
    parameters = [rng.normal(size=shape) for shape in (1, 5, (5, 3))]
    model = FactorizationMachine(*parameters)

    def compute_logits():
        interactions = np.triu(model.factors @ model.factors.T, 1)
        return (
            model.bias
            + dense @ model.weights
            + (dense @ interactions * dense).sum(axis=1)
        )

    def compute_loss():
        return (np.logaddexp(0, compute_logits()) - labels * compute_logits()).sum()

    assert model.probabilities(rows) == pytest.approx(
        1 / (1 + np.exp(-compute_logits()))
    )
    for parameter, gradient in zip(
        parameters, model.gradients(rows, labels, np.ones(6))
    ):
        for index in np.ndindex(parameter.shape):
            base_loss = compute_loss()
            parameter[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_learns_interactions_that_are_not_linearly_separable(spark):
    # Made-up groups and slurs. Each slur is toxic for one group, so no word is predictive alone.
    rng = random.Random(1)
    groups = ["zorbs", "quils"]
    slurs = ["flarn", "grunk"]
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(900)]
    examples = [
        (f"{groups[g]} {prose(rng, 12)} {slurs[s]}", int(g == s)) for g, s in pairs
    ]
    documents, labels = create_labelled_dataframes(spark, examples)

    def evaluate_accuracy(n_factors):
        model = train_toxicity(
            documents, labels.where("doc_id < 600"), n_factors=n_factors
        )
        scores = collect_sorted_tuples(model.score(documents), "doc_id", "score")[600:]
        return np.mean([(score >= THRESHOLD) == examples[n][1] for n, score in scores])

    assert evaluate_accuracy(n_factors=8) > 0.97
    assert evaluate_accuracy(n_factors=0) < 0.65


def test_learns_interactions_despite_many_more_frequent_terms(spark):
    # Made-up groups and slurs, none predictive alone, plus 300 words shared by every document.
    rng = random.Random(3)
    groups = ["zorbs", "quils"]
    slurs = ["flarn", "grunk"]
    common_words = " ".join(f"c{n}" for n in range(300))
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(900)]
    examples = [
        (f"{groups[g]} {common_words} {prose(rng, 3)} {slurs[s]}", int(g == s))
        for g, s in pairs
    ]
    documents, labels = create_labelled_dataframes(spark, examples)
    model = train_toxicity(documents, labels.where("doc_id < 600"))
    scores = collect_sorted_tuples(model.score(documents), "doc_id", "score")[600:]
    assert (
        np.mean([(score >= THRESHOLD) == examples[n][1] for n, score in scores]) > 0.97
    )


def test_handles_edge_case_rows_and_samples_independently_of_partitioning(spark):
    rng = random.Random(2)
    examples = [
        *generate_toxicity_examples(rng, 400),
        *((text, 0) for text in EDGE_CASE_TEXTS),
        ("a", None),
        ("b", 7),
    ]
    documents, labels = create_labelled_dataframes(spark, examples)
    model = train_toxicity(
        with_extra_columns(documents, "toxic", "draw"), labels, max_texts=120
    )
    duplicated_inputs = documents.union(documents).repartition(5), labels.union(labels)
    assert (
        train_toxicity(*duplicated_inputs, max_texts=120).machine.weights
        == model.machine.weights
    ).all()

    long_toxic_text = f"{prose(rng, 100_000)} blorg"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (7, "you BLORG"),
        (7, "you BLORG"),
        (None, "fine"),
    ]
    unseen_documents = with_extra_columns(corpus(spark, rows), "score", "_score")
    filtered = model.drop_toxic(unseen_documents)
    assert collect_sorted_tuples(filtered) == [
        (*row, "score", "_score") for row in [rows[-1], *rows[:6]]
    ]
    assert "Exchange" not in get_physical_plan(filtered)
    long_documents = corpus(
        spark, [(0, long_toxic_text.removesuffix("blorg")), (1, long_toxic_text)]
    )
    (_, clean_score), (_, toxic_score) = collect_sorted_tuples(
        model.score(long_documents), "doc_id", "score"
    )
    assert 0 < clean_score < toxic_score < 1


def test_handles_empty_input_and_single_class(spark):
    documents, labels = create_labelled_dataframes(
        spark, [("kind words", 0), (None, 0)]
    )
    untrained_model = train_toxicity(documents, labels.limit(0))
    assert collect_sorted_tuples(untrained_model.score(documents), "score") == [
        (0.5,),
        (0.5,),
    ]
    assert untrained_model.score(corpus(spark, [])).count() == 0
    assert train_toxicity(documents, labels).drop_toxic(documents).count() == 2


def test_held_out_recall_and_false_positive_rate_on_sample_corpus(spark, sample_dir):
    scores = queries.toxicity_scores(spark, sample_dir).where("held_out")
    labelled_scores = scores.join(read_table(spark, sample_dir, "labels"), "doc_id")
    labels, predictions = np.array(
        collect_sorted_tuples(labelled_scores, "toxic", "predicted")
    ).T
    assert predictions[labels == 1].mean() >= 0.75
    assert predictions[labels == 0].mean() <= 0.02
