"""Test that token ids read from shards exactly match the tokenizer output."""

import itertools
import os
import random
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, corpus, prose, with_extra_columns
from vergence.llm import pfor, queries, tokenization
from vergence.llm.shard_file import ShardReader, ShardWriter
from vergence.llm.tables import read_table
from vergence.llm.token_shards import (
    read_manifest,
    read_token_shards,
    write_token_shards,
)
from vergence.llm.tokenization import Encoder

FRAGMENTS = [*" \n\t,.'!aZ7é世😀  \u0085", "  ", "'s", "'ll", "word", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return Encoder(tokenizer_file)


def encode_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]


def expected_documents(tokenizer, rows):
    start = 0
    for doc_id, text in rows:
        ids = [*encode_reference(tokenizer, text), 2]
        yield doc_id, start, len(ids), zlib.crc32(
            struct.pack(f"<{len(ids)}I", *ids)
        ), ids
        start += len(ids)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**32 - 1) | st.integers(1000, 1020), max_size=400),
    st.sampled_from([0.5, 50, 90, 100]),
)
def test_pfor_blocks_round_trip(values, percentile):
    encoded, block_offsets = pfor.encode(np.array(values, np.uint32), percentile)
    assert pfor.decode(encoded, block_offsets)[: len(values)].tolist() == values


def test_outliers_do_not_increase_block_bit_width():
    values = 70_000 + np.arange(128) % 8
    values[[5, 99]] = 4_000_000_000, 70_300
    encoded, _ = pfor.encode(values)
    assert encoded[: pfor.HEADER_DTYPE.itemsize].view(pfor.HEADER_DTYPE).tolist() == [
        (70_000, 3, 2, 4)
    ]
    assert len(encoded) == 7 + 3 * 16 + 2 + 2 * 4


def test_shard_reader_reads_arbitrary_token_ranges():
    ids = np.random.default_rng(0).integers(0, 50_000, 1000)
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink)
    writer.append(pa.array([4, None]), ids[:300], np.array([1, 299]))
    writer.append(pa.array([-9]), ids[300:], np.array([700]))
    writer.finish()
    buffer = sink.getvalue()
    reader = ShardReader(pa.BufferReader(buffer))
    assert (reader.doc_ids.to_pylist(), reader.bounds.tolist()) == (
        [4, None, -9],
        [0, 1, 300, 1000],
    )
    for start, end in [(0, 1000), (127, 129), (128, 256), (999, 1000), (256, 256)]:
        assert reader.tokens(start, end).tolist() == ids[start:end].tolist()
    with pytest.raises(ValueError, match="not a complete shard"):
        ShardReader(pa.BufferReader(buffer[:-1]))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
)
def test_per_word_encoding_matches_reference(encoder, tokenizer, texts):
    assert encode_texts(encoder, texts) == [
        encode_reference(tokenizer, text) for text in texts
    ]


def test_full_cache_does_not_change_token_ids(monkeypatch, tokenizer_file, tokenizer):
    monkeypatch.setattr(tokenization, "_MEMORY_SLOTS", 4)
    monkeypatch.setattr(tokenization, "MEMORY_BYTES", 3000)
    small_cache_encoder = Encoder(tokenizer_file)
    rng = random.Random(1)
    for text in [prose(rng, 40, vocabulary=60) for _ in range(20)]:
        assert encode_texts(small_cache_encoder, [text]) == [
            encode_reference(tokenizer, text)
        ]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*EDGE_CASE_TEXTS, "Hello,  World. Again"]
    other_tokenizer = Tokenizer.from_file(path)
    assert encode_texts(Encoder(path), texts) == [
        encode_reference(other_tokenizer, text) for text in texts
    ]


def test_edge_case_rows_round_trip_in_order(spark, tmp_path, tokenizer_file, tokenizer):
    rng = random.Random(2)
    rows = [
        (-5, prose(rng, 120_000)),
        *enumerate(EDGE_CASE_TEXTS),
        (7, "a"),
        (7, "a"),
        (7, "b"),
    ]
    rows += [*((10 + n, prose(rng, n)) for n in range(50)), (None, "no id")]
    documents = with_extra_columns(
        corpus(spark, rng.sample(rows, len(rows))), "id_range", "start", "ids"
    )
    write_token_shards(documents, str(tmp_path), tokenizer_file, end_id=2)
    actual = (
        read_token_shards(spark, str(tmp_path)).drop("shard").orderBy("start").collect()
    )
    assert [tuple(row) for row in actual] == list(expected_documents(tokenizer, rows))


def test_full_shards_roll_over_and_orphan_files_are_ignored(
    spark, tmp_path, tokenizer_file
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    documents = corpus(session, [(n, " on" * 400_000) for n in range(6)])
    write_token_shards(
        documents, f"file:{tmp_path}", tokenizer_file, 2, shard_tokens=1000
    )
    # Simulate a partially written shard left by a lost executor.
    (tmp_path / "shards" / "0000000-0000-lost.pfor").write_bytes(b"\x00" * 10)
    expected_offsets = [400_001 * n for n in range(6)]
    assert (
        sorted(row.start for row in read_manifest(spark, str(tmp_path)).collect())
        == expected_offsets
    )
    actual = (
        read_token_shards(spark, str(tmp_path), with_ids=False)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.start for row in actual] == expected_offsets


def test_empty_input_writes_no_shards(spark, tmp_path, tokenizer_file):
    write_token_shards(corpus(spark, []), str(tmp_path), tokenizer_file, end_id=2)
    assert read_token_shards(spark, str(tmp_path)).count() == 0


def test_sample_corpus_round_trips(spark, sample_dir, tokenizer):
    rows = sorted(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    audit = sorted(map(tuple, queries.token_shard_audit(spark, sample_dir).collect()))
    assert audit == [row[:4] for row in expected_documents(tokenizer, rows)]
