"""Test that the Wu-Manber search finds exactly the same matches as a brute-force scan."""

import random
import re

import numpy as np
import pyarrow as pa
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
from vergence.llm.decontamination import (
    BENCHMARK_BYTES,
    drop_contaminated,
    find_contamination,
)
from vergence.llm.words import ALPHANUMERIC, split_words
from vergence.llm.wu_manber import PatternTable, pattern_tables

RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def benchmark(spark, items):
    return create_dataframe(spark, "item_id long, text string", items)


def words_of(text):
    return re.findall(f"{ALPHANUMERIC}+", (text or "").encode().lower().decode())


def brute_force_contamination(text, items, window):
    words = words_of(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = words_of(item_text)
        n = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1) if n
        }
        for start in range(len(words) - n + 1):
            if tuple(words[start : start + n]) in ngrams:
                hit_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    item_ids = sorted(str(item_id) for item_id in matched_ids - {None})
    return (
        len(words),
        len(hit_positions),
        item_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize(
    "window, part_bytes", [(13, BENCHMARK_BYTES), (13, 900), (2, 900)]
)
def test_hits_match_brute_force(spark, window, part_bytes):
    rng = random.Random(window)
    items = [(n, prose(rng, n, vocabulary=6 + n)) for n in range(2, 30)]
    items += [
        (30, "ONE"),
        (31, None),
        (32, "?!"),
        (None, "żółć 世界"),
        items[20],
        (33, items[20][1]),
    ]
    texts = [*EDGE_CASE_TEXTS, "żółć, 世界", prose(rng, 30_000) + " " + items[15][1]]
    for _ in range(60):
        excerpt = rng.choice(items[:28])[1].split()[rng.randrange(3) :]
        padding = [prose(rng, rng.randrange(200), vocabulary=30) for _ in range(2)]
        texts.append(f"{padding[0]} {', '.join(excerpt).upper()}\n{padding[1]}")
    rows = [*enumerate(texts), (9, texts[9]), (None, texts[10])]
    result_df = find_contamination(
        corpus(spark, rows), benchmark(spark, items), window, 5, part_bytes
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items, window))
        for doc_id, text in rows
    ]
    assert sorted(
        collect_sorted_tuples(result_df, *RESULT_COLUMNS), key=repr
    ) == sorted(expected, key=repr)


def test_contamination_threshold_is_five_percent_of_words(spark):
    rng = random.Random(3)
    item_text = prose(rng, 13)
    prefix = " ".join(item_text.split()[:6])
    suffix = " ".join(item_text.split()[6:])
    texts = [
        f"{item_text} {prose(rng, 247)}",
        f"{prose(rng, 248)} {item_text}",
        prefix,
        suffix,
    ]
    docs = corpus(spark, enumerate(texts)).coalesce(1)
    result_df = find_contamination(docs, benchmark(spark, [(1, item_text)]))
    assert collect_sorted_tuples(result_df, "doc_id", "hit_spans", "contaminated") == [
        (0, [(0, 13)], True),
        (1, [(248, 261)], False),
        (2, [], False),
        (3, [], False),
    ]


def test_search_skips_most_positions_in_clean_text():
    rng = random.Random(4)
    items = split_words(pa.array([prose(rng, 40) for _ in range(50)]), ALPHANUMERIC)
    (patterns,) = pattern_tables(items, 13)
    hashes = split_words(pa.array([prose(rng, 50_000)]), ALPHANUMERIC).hashes()
    assert len(patterns.stops(hashes)) < 100


def test_hash_collisions_are_resolved_by_byte_comparison():
    items = split_words(pa.array(["a b", "c d", "a b"]), ALPHANUMERIC)
    colliding_hashes = np.zeros(6, np.uint64)
    patterns = PatternTable(
        items.spellings(), colliding_hashes, items.bounds[:-1], np.arange(3), 2
    )
    starts, matches = patterns.search(
        split_words(pa.array(["a d c d b a"]), ALPHANUMERIC), colliding_hashes
    )
    assert (starts.tolist(), patterns.items_of(matches)[0].tolist()) == ([2], [1])


def test_drop_contaminated_preserves_columns_without_shuffle(spark):
    extra_cols = ("contaminated", "_verdict", "_matches0", "a.b")
    docs = with_extra_columns(
        corpus(spark, [(1, "the answer"), (2, "prose"), (3, None)]), *extra_cols
    )
    clean_df = drop_contaminated(docs, benchmark(spark, [(1, "The answer!")]))
    assert collect_sorted_tuples(clean_df) == [
        (2, "prose", *extra_cols),
        (3, None, *extra_cols),
    ]
    assert get_physical_plan(clean_df).count("ArrowEvalPython") == 1
    assert "Exchange" not in get_physical_plan(clean_df)


def test_empty_tables(spark):
    benchmark_df = benchmark(spark, [(1, "the answer")])
    assert find_contamination(corpus(spark, []), benchmark_df).count() == 0
    docs = with_extra_columns(corpus(spark, [(1, "the answer")]), "n_hit")
    result_df = find_contamination(docs, benchmark(spark, []))
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == [(1, 2, 0, [], False)]
