"""Test that the prefix-filter join finds the same groups as an all-pairs comparison."""

import itertools
import random

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    prose,
    create_dataframe,
    with_extra_columns,
)
from tests.support import collect_sorted_tuples
from vergence.llm import components
from vergence.llm.components import connected_components
from vergence.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def build_shingles(text, n_words):
    words = (text or "").encode().lower().split()
    n = min(n_words, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1) if n}


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def brute_force_duplicate_groups(texts, n_words, threshold_percent):
    shingles = [build_shingles(text, n_words) for text in texts]
    edges = [
        (i, j)
        for (i, a), (j, b) in itertools.combinations(enumerate(shingles), 2)
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    return [
        (i, len(shingles[i]), root)
        for i, root in find_component_roots(range(len(shingles)), edges).items()
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = prose(
            rng, rng.randrange(3), vocabulary=9
        ).split()
    return " ".join(words)


def generate_near_duplicates(seed):
    """Generate near-duplicates of varied similarity, an edit chain, boilerplate and edge cases."""
    rng = random.Random(seed)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "One", "a b c", "A  b\nc", "a b"]
    for length, n_copies in [(12, 15), (60, 20), (150, 120), (900, 5)]:
        original = prose(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(1, 6))
            for _ in range(n_copies)
        ]
    texts += itertools.accumulate(
        range(25), lambda t, _: apply_random_edits(rng, t, 1), initial=prose(rng, 90)
    )
    footer = prose(rng, 70)
    texts += [f"{prose(rng, rng.randrange(30))} {footer}" for _ in range(40)]
    texts += [prose(rng, rng.randrange(60), vocabulary=2) for _ in range(40)]
    texts += rng.choices(texts, k=60)
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "n_words, percent, block_sets", [(4, 85, 512), (4, 85, 8), (5, 80, 3)]
)
def test_groups_match_brute_force(
    spark, few_broadcasts, monkeypatch, n_words, percent, block_sets
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 20 * block_sets)
    texts = generate_near_duplicates(block_sets)
    documents = corpus(spark, enumerate(texts)).repartition(3)
    groups = near_duplicate_groups(documents, n_words, percent, block_sets)
    assert collect_sorted_tuples(groups) == brute_force_duplicate_groups(
        texts, n_words, percent
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = random.Random(1)
    words = [f"w{n}" for n in range(23)]
    long_text = prose(rng, 200_000, vocabulary=10**9)
    other_words = [f"v{n}" for n in range(23)]
    texts = [
        " ".join(part) for part in (words, words[:20], other_words, other_words[:19])
    ]
    texts += [
        long_text,
        f"{long_text} the end",
        f"{long_text[: len(long_text) // 2]} {prose(rng, 100_000)}",
    ]
    groups = near_duplicate_groups(corpus(spark, enumerate(texts)), 4, 85)
    assert [row[2] for row in collect_sorted_tuples(groups)] == [0, 0, 2, 3, 4, 4, 6]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = prose(random.Random(2), 100)
    other_text = prose(random.Random(3), 100)
    rows = [
        (5, text),
        (5, text),
        (5, other_text),
        (7, f"{text} more"),
        (None, text),
        (None, "alone"),
    ]
    rows += [(8, None), (9, ""), (9, "")]
    extra_columns = ("_document", "set", "size", "count")
    documents = with_extra_columns(corpus(spark, rows), *extra_columns)
    expected = [
        (None, "alone"),
        *sorted([(5, text), (5, other_text)]),
        (8, None),
        (9, ""),
        (9, ""),
    ]
    assert collect_sorted_tuples(drop_near_duplicates(documents)) == [
        (*row, *extra_columns) for row in expected
    ]
    assert collect_sorted_tuples(
        near_duplicate_groups(documents), "doc_id", "component_id"
    ) == [
        *[(None, None), (None, 5), (5, 5), (5, 5), (5, 5)],
        *[(7, 5), (8, 8), (9, 9), (9, 9)],
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_input_without_words_is_unchanged(spark, rows):
    assert collect_sorted_tuples(drop_near_duplicates(corpus(spark, rows))) == rows


@pytest.mark.parametrize("links_per_task", [20, components.LINKS_PER_TASK])
def test_connected_components_handles_paths_stars_and_self_loops(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    rng = random.Random(4)
    path = rng.sample(range(100), 100)
    edges = [
        *itertools.pairwise(path),
        *((300, n) for n in range(200, 230)),
        (500, 500),
    ]
    edges += [(rng.randrange(600, 700), rng.randrange(600, 700)) for _ in range(70)]
    roots = find_component_roots(set(itertools.chain(*edges)), edges)
    result = connected_components(
        create_dataframe(spark, "x long, y long", [*edges, (1, None)])
    )
    assert collect_sorted_tuples(result) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
