"""Entry points that run the graph jobs on a directory of source tables.

Embeddings and segments are stored in the warehouse at ``target`` and reused as long as the source
tables produce the same graph.
"""

from pyspark.sql import DataFrame, SparkSession

from vergence.graph import embeddings, segments
from vergence.graph.insights import ClientGraph
from vergence.marts.extracts import LAST_YEAR
from vergence.sources.tables import open_tables
from vergence.storage.warehouse import Warehouse


def _open_client_graph(
    spark: SparkSession, data_dir: str, target: str | None, last_year: int
) -> ClientGraph:
    return ClientGraph(
        open_tables(spark, data_dir), Warehouse(spark, target), last_year
    )


def client_graph(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Return the weighted edges from clients to salons, products and cities."""
    tables = open_tables(spark, data_dir)
    return embeddings.build_client_graph(
        tables.visits, tables.order_lines, tables.salons, last_year
    )


def graph_embeddings(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Compute and store an embedding for every client, salon, product and city."""
    return _open_client_graph(spark, data_dir, target, last_year).vectors


def client_segments(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    seed: int = 0,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Assign each client to one of five segments; store the assignments and segment summaries."""
    return _open_client_graph(spark, data_dir, target, last_year).client_segments(seed)


def segment_profiles(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    seed: int = 0,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Return each segment's top three salons by the number of clients who booked there."""
    graph = _open_client_graph(spark, data_dir, target, last_year)
    return segments.top_salons_by_segment(
        graph.client_segments(seed), graph.salon_edges
    )


def vip_lookalikes(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Score non-VIP buyers by their similarity to the VIPs."""
    return _open_client_graph(spark, data_dir, target, last_year).vip_lookalikes()


def node_affinity(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Return the five nearest neighbours of the same kind for each salon and product."""
    return segments.node_affinity(
        _open_client_graph(spark, data_dir, target, last_year).vectors
    )


def graph_insights_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    seed: int = 0,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Refresh embeddings, then store segments, clusters, nearest neighbours and sleeping VIPs."""
    return _open_client_graph(spark, data_dir, target, last_year).refresh_insights(seed)
