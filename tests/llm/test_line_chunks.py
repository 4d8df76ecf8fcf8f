"""Test that duplicate line chunks are removed at any offset and all other text is preserved."""

import random

from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    get_physical_plan,
    prose,
    with_extra_columns,
)
from tests.support import collect_sorted_tuples
from vergence.llm import line_chunks
from vergence.llm.line_chunks import remove_repeated_chunks


def lines(rng, n_lines):
    return [prose(rng, 6) for _ in range(n_lines)]


def deduplicate_texts(spark, texts):
    return (
        remove_repeated_chunks(corpus(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )


def generate_shifted_copies(seed):
    rng = random.Random(seed)
    passage = lines(rng, 40)
    return passage, [
        "\n".join([*lines(rng, n), *passage, *lines(rng, 5)]) for n in range(3, 15)
    ]


def test_detects_duplicate_passage_at_any_offset(spark):
    passage, texts = generate_shifted_copies(1)
    first_row, *other_rows = deduplicate_texts(spark, texts)
    assert (first_row.text, first_row.removed_chunks) == (texts[0], [])
    for row, text in zip(other_rows, texts[1:]):
        before, after = text.split("\n"), row.text.split("\n")
        assert set(passage[8:-8]) <= set(before) - set(after) <= set(passage)
        removed_indices = {
            n
            for start, n_lines in row.removed_chunks
            for n in range(start, start + n_lines)
        }
        assert after == [
            line for n, line in enumerate(before) if n not in removed_indices
        ]
        assert (row.n_lines, row.n_removed_lines) == (len(before), len(removed_indices))
        assert all(chunk.n_lines > 1 for chunk in row.removed_chunks)


def test_fully_removes_short_duplicate_passage_between_unique_lines(spark):
    rng = random.Random(6)
    word_counts = [
        [25, 26],
        [50, 10, 1],
        [1, 10, 50],
        [3, 60, 3],
        [51, 0, 0, 51],
        [1] * 51,
    ]
    word_counts += [
        [rng.randint(51 // n + 1, 50) for _ in range(n)] for n in [2, 3, 4, 5, 6] * 8
    ]
    texts, expected = [], []
    for words_per_line in word_counts:
        passage = [prose(rng, n_words) for n_words in words_per_line]
        unique_lines = lines(rng, 9)
        first_text = "\n".join([*unique_lines[:2], *passage, *unique_lines[2:4]])
        texts += [
            first_text,
            "\n".join(
                [
                    *unique_lines[4:6],
                    *passage,
                    unique_lines[6],
                    *passage,
                    *unique_lines[7:],
                ]
            ),
        ]
        expected += [
            (first_text, 0),
            ("\n".join(unique_lines[4:]), 2 * len(words_per_line)),
        ]
    assert [
        (row.text, row.n_removed_lines) for row in deduplicate_texts(spark, texts)
    ] == expected


def test_keeps_one_copy_of_self_overlapping_passage(spark):
    line = lines(random.Random(7), 1)
    (row,) = deduplicate_texts(spark, ["\n".join(line * 30)])
    assert (row.text, row.removed_chunks) == ("\n".join(line * 9), [(9, 21)])


def test_keeps_earlier_occurrence_of_every_removed_chunk(spark):
    rng = random.Random(2)
    line_pool = lines(rng, 5)
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randrange(1, 30))) for _ in range(60)
    ]
    rows = deduplicate_texts(spark, texts)
    assert sum(row.n_removed_lines for row in rows) > 300
    for n, row in enumerate(rows):
        for start, n_lines in row.removed_chunks:
            chunk = "\n".join(texts[n].split("\n")[start : start + n_lines])
            assert any(chunk in earlier_row.text for earlier_row in rows[: n + 1])


def test_hash_collisions_do_not_cause_false_duplicates(spark, monkeypatch):
    _, texts = generate_shifted_copies(3)
    expected = deduplicate_texts(spark, texts)
    monkeypatch.setattr(line_chunks, "_chunk_hash", lambda text: F.length(text) % 2)
    assert deduplicate_texts(spark, texts) == expected


def test_removes_single_duplicate_line_only_if_long_enough(spark):
    rng = random.Random(4)
    footer = prose(rng, 50)
    passage = prose(rng, 51)
    unique_lines = lines(rng, 4)
    texts = [footer, footer, "}\n}\n\n", "}\n}\n\n"]
    texts += [
        f"{unique_lines[0]}\n{passage}\n{unique_lines[1]}",
        f"{unique_lines[2]}\n{passage}\n{unique_lines[3]}",
    ]
    assert [row.text for row in deduplicate_texts(spark, texts)] == [
        *texts[:5],
        f"{unique_lines[2]}\n{unique_lines[3]}",
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rng = random.Random(5)
    long_text = "\n".join(lines(rng, 60_000))
    duplicate_text = "\n".join(lines(rng, 9))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, long_text),
        (11, long_text),
        (12, duplicate_text),
        (12, duplicate_text),
        (None, duplicate_text),
    ]
    extra_cols = ("_document", "_chunks", "chunk", "hash")
    result_df = remove_repeated_chunks(
        with_extra_columns(corpus(spark, rows), *extra_cols, "n_lines")
    )
    expected = [
        (None, ""),
        *enumerate(EDGE_CASE_TEXTS),
        (10, long_text),
        (11, ""),
        (12, duplicate_text),
        (12, duplicate_text),
    ]
    actual = collect_sorted_tuples(result_df, "doc_id", "text", *extra_cols, "n_lines")
    assert [row[:-1] for row in actual] == [(*row, *extra_cols) for row in expected]
    assert [row[-1] for row in actual[:4]] == [9, 0, 0, 2]


def test_handles_empty_table_and_uses_no_python_udfs(spark, no_auto_broadcast):
    assert remove_repeated_chunks(corpus(spark, [])).count() == 0
    plan = get_physical_plan(remove_repeated_chunks(corpus(spark, [(1, "a")])))
    assert "Python" not in plan and "Arrow" not in plan
