"""Test production queries against SQL or brute force on a sample corpus with missing values."""

import hashlib
import math
import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.support import find_reference_rule_matches, run_corpus_sql
from tests.support import assert_same_rows
from vergence.definitions import read_report_sql
from vergence.llm import queries
from vergence.llm.__main__ import main


@pytest.fixture(scope="module")
def documents(corpus_dir):
    rows = pq.read_table(Path(corpus_dir) / "documents.parquet").to_pylist()
    return {row["doc_id"]: {**row, "text": row["text"] or ""} for row in rows}


def pair_rows_with_documents(result, documents):
    rows = result.collect()
    assert sorted(row.doc_id for row in rows) == sorted(documents)
    return [(row, documents[row.doc_id]) for row in rows]


@pytest.mark.parametrize(
    "query",
    [queries.benchmark_overlap, queries.duplicate_groups, queries.nearest_embeddings],
)
def test_query_matches_reference_sql(spark, corpus_dir, query):
    assert_same_rows(
        query(spark, corpus_dir), run_corpus_sql(corpus_dir, read_report_sql(query))
    )


def test_language_model_scores(spark, corpus_dir, documents):
    tokens = {
        n: [*row["text"].encode().lower().split(), "end"]
        for n, row in documents.items()
    }
    held_out_ids = {n for n in documents if zlib.crc32(str(n).encode()) % 5 == 1}
    train_counts = Counter(
        token for n in tokens.keys() - held_out_ids for token in tokens[n]
    )
    n_train_tokens = train_counts.total()
    denominator = n_train_tokens + 0.5 * (len(train_counts) + 1)
    scored = pair_rows_with_documents(
        queries.language_model_scores(spark, corpus_dir), documents
    )
    for row, _ in scored:
        token_counts = [train_counts[token] for token in tokens[row.doc_id]]
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(token_counts),
            sum(map(bool, token_counts)),
            n_train_tokens,
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((n + 0.5) / denominator) for n in token_counts)
        )

    held_out = [
        (row.score, document["text"].encode())
        for row, document in scored
        if row.held_out
    ]
    compressed_bits = 8 * len(
        zlib.compress(b"".join(text for _, text in held_out).lower(), 9)
    )
    assert -sum(score for score, _ in held_out) / math.log10(2) < 0.9 * compressed_bits


def test_source_mixture_meets_targets_within_tolerance(spark, corpus_dir, documents):
    sizes = Counter()
    sampled_sizes = Counter()
    targets = {}
    rows = pair_rows_with_documents(
        queries.source_mixture(spark, corpus_dir), documents
    )
    for row, document in rows:
        assert (
            row.size == len(document["text"].encode().split())
            and row.taken <= 3 * row.size
        )
        sizes[document["source"]] += row.size
        sampled_sizes[document["source"]] += row.taken
        targets[document["source"]] = row.target
    assert all(row.source_size == sizes[document["source"]] for row, document in rows)
    assert sum(targets.values()) == pytest.approx(sizes.total())
    assert sampled_sizes == pytest.approx(targets, rel=0.01)

    weights = dict(zip([*sorted(filter(None, sizes)), None], [5, 2, 1] * len(sizes)))
    scale = max(targets[source] / weights[source] for source in sizes)
    assert targets == pytest.approx(
        {s: min(3 * sizes[s], scale * weights[s]) for s in sizes}
    )


def test_personal_data_spans(spark, corpus_dir, documents):
    rows = pair_rows_with_documents(
        queries.personal_data_spans(spark, corpus_dir), documents
    )
    for row, document in rows:
        rule_spans = find_reference_rule_matches(document["text"])
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in rule_spans)
        kind_counts = Counter(kind for kind, _, _ in rule_spans)
        assert row[1:5] == tuple(
            kind_counts[kind] for kind in ("email", "ip", "card", "phone")
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
        assert row.spans.count("identifier") <= document["text"].lower().count("token")
    assert any("identifier" in row.spans for row, _ in rows)


def test_removes_only_duplicate_lines(spark, corpus_dir, documents):
    counts_before = Counter(
        line for row in documents.values() for line in row["text"].split("\n")
    )
    deduplicated = pair_rows_with_documents(
        queries.deduplicated_lines(spark, corpus_dir), documents
    )
    counts_after = Counter(
        line for row, _ in deduplicated for line in (row.text or "").split("\n")
    )
    assert (
        counts_after.keys() == counts_before.keys()
        and counts_after.total() < 0.95 * counts_before.total()
    )
    assert all(
        count == 1 for line, count in counts_after.items() if len(line.split()) > 50
    )


def test_cli_writes_query_result(spark, corpus_dir, tmp_path):
    main(["chat_audit", corpus_dir, str(tmp_path / "audit")])
    conv_ids = pq.read_table(Path(corpus_dir) / "conversations.parquet")[
        "conv_id"
    ].to_pylist()
    audit = pq.read_table(tmp_path / "audit").to_pylist()
    assert {row["conv_id"]: row["n_turns"] for row in audit} == Counter(conv_ids)
