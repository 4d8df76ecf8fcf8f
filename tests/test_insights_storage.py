"""Tests for the storage footprint and shuffle size of a graph insights refresh."""

from pathlib import Path

from tests.shoppers import write_shoppers
from tests.traffic import measure_shuffle_bytes
from vergence.graph import insights, queries


def test_refresh_shuffles_and_stores_fewer_bytes_than_raw_vectors(
    spark, warehouse, tmp_path, no_auto_broadcast
):
    n_clients = 40_000
    vector_bytes = 128 * 8
    id_bytes = 32
    data_dir = write_shoppers(tmp_path / "sources", n_clients, lines_each=2)

    def get_stored_bytes(table):
        files = Path(warehouse.versions(table).current()).rglob("*.parquet")
        return sum(file.stat().st_size for file in files)

    def run_refresh():
        assert (
            queries.graph_insights_refresh(spark, data_dir, warehouse.root).count()
            > n_clients
        )

    assert measure_shuffle_bytes(spark, run_refresh) < n_clients * vector_bytes
    assert get_stored_bytes(insights.EMBEDDINGS_TABLE) < n_clients * vector_bytes
    assert get_stored_bytes(insights.CLIENT_SEGMENTS_TABLE) < n_clients * id_bytes
