"""Tests for filtering wide rows by key without shuffling them."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_tuples
from tests.traffic import measure_shuffle_bytes
from vergence.graph.segments import vip_lookalikes
from vergence.operators import joins
from vergence.operators.vectors import to_arrow_array
from vergence.session import checkpointed


@pytest.mark.parametrize("words", [1, 8, 1 << 20])
def test_bitmap_semi_join_is_exact_despite_hash_collisions(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    rows = [(n, str(n % 1_000) if n % 97 else None) for n in range(2_000)]
    join_keys = [str(n) for n in range(0, 1_500, 7)]
    df = spark.createDataFrame(rows, "n int, id string")
    keys_df = spark.createDataFrame(
        [(key,) for key in [*join_keys, *join_keys, None]], "id string"
    )
    expected = [row for row in rows if row[1] in join_keys]
    assert collect_sorted_tuples(joins.bitmap_semi_join(df, keys_df, "id")) == expected


def test_vip_lookalikes_avoids_shuffling_embeddings(spark, no_auto_broadcast):
    matrix = np.random.default_rng(0).normal(size=(10_000, 128))
    nodes = {
        "node": [f"client_{n}" for n in range(len(matrix))],
        "embedding": to_arrow_array(matrix),
    }
    embeddings = checkpointed(spark.createDataFrame(pa.table(nodes)))
    ltv = spark.range(len(matrix)).selectExpr(
        "string(id) AS client_id", "1 AS orders", "id AS ltv", "id % 10 = 0 AS is_vip"
    )
    clients = embeddings.withColumn("kind", F.lit("client"))
    assert (
        measure_shuffle_bytes(spark, lambda: vip_lookalikes(clients, ltv).count())
        < matrix.nbytes / 10
    )
