"""Test that PII rules match their reference patterns and learned contexts detect what they miss.

All addresses, numbers, handles and credentials here are synthetic.
"""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    find_reference_rule_matches,
    prose,
    create_dataframe,
    with_extra_columns,
)
from tests.support import collect_sorted_tuples
from vergence.llm.identifiers import find_rule_matches
from vergence.llm.personal_data import find_personal_data

FRAGMENTS = [
    *"a@._+-() \n07",
    "@b.c",
    "1.2.",
    "0255.",
    "256",
    "+48 ",
    "4111 1111-",
    "11111111",
]


def detect_identifiers(spark, texts, **options):
    rows = find_personal_data(corpus(spark, enumerate(texts)), **options).collect()
    text_spans = [(texts[doc_id], span) for doc_id, spans in rows for span in spans]
    return {
        text[span.start : span.end]
        for text, span in text_spans
        if span.kind == "identifier"
    }


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_rules_match_reference_patterns(text):
    assert list(find_rule_matches(text.encode())) == find_reference_rule_matches(text)


def test_iterations_expand_matches_and_ignore_generic_contexts(spark):
    rng = random.Random(1)
    phrases = [f"ping me user{n}@mail.example" for n in range(12)]
    phrases += [
        f"{context} ghost_{n}" for n in range(6) for context in ("ping me", "gamer tag")
    ]
    phrases += ["Gamer tag: 601 234 567.", "order number AB12345"]
    phrases += [
        *(f"of the 10.0.0.{n}" for n in range(9)),
        "of the ISO9001",
        *["of the"] * 60,
    ]
    texts = [f"żółć {prose(rng, 9)} {phrase} {prose(rng, 9)}" for phrase in phrases]
    handles = {f"ghost_{n}" for n in range(6)}
    assert detect_identifiers(spark, texts, iterations=1) == handles
    assert detect_identifiers(spark, texts) == handles | {"601 234 567"}


def test_seeds_from_known_values_and_ignores_duplicates_and_common_values(spark):
    texts = [f"badge no EMP-{n:04}" for n in range(6)] + ["badge no 2024-01-01"]
    texts += [f"{word} 2024-01-01" for word in "abcdef"]
    texts += ["write to a@b.example"] * 20 + ["write to room_101"]
    seeds = create_dataframe(spark, "text string", [(f"emp-{n:04}",) for n in range(4)])
    assert detect_identifiers(spark, texts, known=seeds) == {
        f"EMP-{n:04}" for n in range(6)
    }


def test_handles_edge_case_rows_and_returns_code_point_offsets(spark):
    mixed_text = "😀 é a@b.pl 1.2.3.4;4111 1111 1111 1111, +1 (555) 010-0199"
    mixed_text += ' token = "abc123xyz" 1.2.3.999; 4111 1111 1111 1112'
    long_text = f"{'a' * 1_500_000} {'7' * 200_000} {'@' * 100_000} x@y.zz"
    rows = [
        (None, "1.1.1.1"),
        *enumerate(EDGE_CASE_TEXTS),
        (7, mixed_text),
        (7, mixed_text),
        (8, long_text),
    ]
    result = find_personal_data(
        with_extra_columns(corpus(spark, rows), "row", "spans", "mentions")
    )
    rule_spans = [("email", 4, 10), ("ip", 11, 18), ("card", 19, 38), ("phone", 40, 57)]
    assert [
        (doc_id, [span[:3] for span in spans])
        for doc_id, spans in collect_sorted_tuples(result)
    ] == [
        (None, [("ip", 0, 7)]),
        *((n, []) for n in range(6)),
        *[(7, [*rule_spans, ("identifier", 67, 76)])] * 2,
        (8, [("email", len(long_text) - 6, len(long_text))]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(corpus(spark, [])).count() == 0
