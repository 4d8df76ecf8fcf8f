"""Test that each stage's output propagates to the next stage and to the token shards."""

import random
from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import create_arrow_table, corpus, prose
from tests.support import collect_sorted_tuples
from vergence.llm.tables import read_table

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, source string, score string, _document string"
)


def write_corpus(output_dir, documents, labels=(), benchmark=()):
    tables = {
        "documents": create_arrow_table(
            DOCUMENTS_SCHEMA, [(*row, "kept", None) for row in documents]
        ),
        "labels": create_arrow_table("doc_id long, toxic int", labels),
        "benchmark": create_arrow_table("item_id long, text string", benchmark),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(spark, tmp_path):
    rng = random.Random(1)
    texts = dict(
        enumerate(
            [None, "", prose(rng, 30_000), *(prose(rng, 300) for _ in range(197))]
        )
    )
    question = prose(rng, 40)
    # "blorg" is a placeholder for a toxic word.
    texts |= {
        n: f"{prose(rng, 150)} blorg blorg {prose(rng, 150)}" for n in range(200, 240)
    }
    texts |= {
        300: texts[10],
        301: f"{texts[11]} and more",
        400: f"{prose(rng, 300)} {question}",
    }
    rows = [
        (n, text, ["a", "b", None][n % 3])
        for n, text in [*texts.items(), (12, texts[12])]
    ]
    labels = [(n, int(n >= 200)) for n in range(230)]
    data_dir = write_corpus(tmp_path, rows, labels, [(1, question)])

    docs, ids_by_stage = read_table(spark, data_dir, "documents"), {}
    input_rows = set(collect_sorted_tuples(docs))
    for name, stage in corpus_pipeline.STAGES:
        assert set(collect_sorted_tuples(docs)) <= input_rows
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_tuples(docs, "doc_id")
        ]
    assert ids_by_stage["toxicity"] == sorted([*range(200), 12, 300, 301, 400])
    assert ids_by_stage["near_duplicates"] == [*range(200), 400]
    assert ids_by_stage["decontamination"] == [*range(200)]
    copy_counts = Counter(ids_by_stage["mixing"])
    assert max(copy_counts.values()) == 3 and len(copy_counts) < 200
    assert ids_by_stage["token_shards"] == ids_by_stage["mixing"]
    assert collect_sorted_tuples(
        corpus_pipeline.run_pipeline(spark, data_dir).drop("shard")
    ) == collect_sorted_tuples(docs.drop("shard"))


def test_near_duplicate_threshold_is_80_percent_jaccard_on_five_word_shingles(
    spark, tmp_path
):
    def make_text(prefix, changed_positions=()):
        return " ".join(
            f"{prefix}{n}{'x' * (n in changed_positions)}" for n in range(100)
        )

    # Changing two words gives a Jaccard similarity of 86/106 = 0.811. Also changing the last word
    # gives 85/107 = 0.794, which would be 0.830 with four-word shingles.
    texts = [
        make_text("a"),
        make_text("a", (30, 60)),
        make_text("b"),
        make_text("b", (30, 60, 99)),
    ]
    deduplicated_df = corpus_pipeline.remove_duplicates(
        spark, corpus(spark, enumerate(texts)), str(tmp_path)
    )
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [(0,), (2,), (3,)]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run_pipeline(spark, write_corpus(tmp_path, [])).count() == 0
