"""Tests that batching edges reduces shuffle size without changing the graph or embeddings."""

from collections import Counter

from tests.shoppers import write_shoppers
from tests.support import collect_sorted_tuples
from tests.test_graph import assert_same_vectors, compute_reference_embeddings
from tests.traffic import measure_shuffle_bytes
from vergence.graph import embeddings, queries
from vergence.operators import parcels
from vergence.operators.propagation import embed
from vergence.sources.tables import open_tables


def test_edges_are_counted_across_chunks_and_partitions(spark, monkeypatch):
    monkeypatch.setattr(parcels, "ROWS_AT_ONCE", 2_000)
    edges = [(f"ż{n % 701}" if n % 3 else "", f"h{n % 7}") for n in range(25_000)]
    df = spark.createDataFrame(edges, "src string, dst string").coalesce(1)
    expected = sorted((*edge, weight) for edge, weight in Counter(edges).items())
    assert collect_sorted_tuples(parcels.count_links(df, len(edges))) == expected


def test_partitioning_graph_by_client_preserves_edges(spark, awkward_dir):
    tables = open_tables(spark, awkward_dir)
    sources = tables.visits, tables.order_lines, tables.salons
    edges_by_client = embeddings.build_client_graph(*sources, by_client=True)
    assert collect_sorted_tuples(edges_by_client) == collect_sorted_tuples(
        embeddings.build_client_graph(*sources)
    )


def test_embed_handles_shared_hubs_and_node_degree_above_block_size(spark):
    node_pairs = {(n % 211, n % 13) for n in range(900)} | {
        ("busy", n) for n in range(15)
    }
    edges = [
        {"src": f"c{a}", "dst": f"h{b}", "weight": 1 + b % 3} for a, b in node_pairs
    ]
    graph = spark.createDataFrame(edges).coalesce(2)
    expected = compute_reference_embeddings(edges)
    for block_edges in (14, 20):
        assert_same_vectors(embed(graph, block_edges=block_edges), expected)


def test_embedding_shuffles_less_than_twice_the_raw_edge_size(spark, tmp_path):
    data_dir = write_shoppers(tmp_path, n_clients=10_000, lines_each=8)
    edges = spark.createDataFrame(queries.client_graph(spark, data_dir).toArrow())
    baseline_bytes = measure_shuffle_bytes(
        spark, edges.repartition("src", "dst").toArrow
    )
    assert (
        measure_shuffle_bytes(spark, lambda: queries.graph_embeddings(spark, data_dir))
        < 2 * baseline_bytes
    )
