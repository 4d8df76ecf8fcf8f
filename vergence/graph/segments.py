"""Embedding-based segmentation and similarity for clients, salons and products.

The results are exploratory: they suggest audiences for campaign tests but do not predict outcomes.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vergence.functions.numbers import safe_divide
from vergence.graph.embeddings import CLIENT, PRODUCT, SALON, strip_node_prefix
from vergence.operators.clustering import kmeans
from vergence.operators.joins import bitmap_semi_join
from vergence.operators.quantiles import exact_quantiles
from vergence.operators.ranking import top_rows
from vergence.operators.similarity import find_nearest_neighbours, cosine_similarity_to
from vergence.operators.vectors import mean_vector
from vergence.session import checkpoint_columnar

N_SEGMENTS = 5

# A one-time buyer at or above this percentile of VIP similarity is a sleeping VIP.
SLEEPING_VIP_PERCENTILE = 0.9


@dataclass(frozen=True)
class Segmentation:
    """The result of clustering clients by their embeddings.

    Attributes:
        clients: ``client_id``, ``segment`` and the ``distance`` to the segment's centroid.
        segments: ``segment``, ``segment_size`` and ``centre``.
    """

    clients: DataFrame
    segments: DataFrame


def _select_client_embeddings(embeddings: DataFrame) -> DataFrame:
    clients = embeddings.where(F.col("kind") == CLIENT)
    return clients.select(
        strip_node_prefix(CLIENT, "node").alias("client_id"), "embedding"
    )


def segment_clients(
    embeddings: DataFrame, k: int = N_SEGMENTS, seed: int = 0
) -> Segmentation:
    """Run k-means on the clients in stored ``embeddings``. Deterministic for a given seed."""
    clustering = kmeans(
        _select_client_embeddings(embeddings), "client_id", "embedding", k, seed
    )
    column_renames = {"cluster": "segment", "size": "segment_size"}
    return Segmentation(
        checkpoint_columnar(clustering.members.withColumnsRenamed(column_renames)),
        clustering.clusters.withColumnsRenamed(column_renames),
    )


def _rank_segment_salons(
    clients: DataFrame, salon_edges: DataFrame, top_n: int
) -> DataFrame:
    """Return each segment's ``top_n`` salons, keeping the segment-level columns of ``clients``."""
    client_salons = salon_edges.select(
        strip_node_prefix(CLIENT, "src").alias("client_id"),
        strip_node_prefix(SALON, "dst").alias("pos"),
    )
    segment_salons = clients.join(client_salons, "client_id").drop("client_id")
    counts = segment_salons.groupBy(*segment_salons.columns).agg(
        F.count("*").alias("clients")
    )
    return top_rows(
        counts, top_n, [F.desc("clients"), "pos"], "salon_rank", per=["segment"]
    )


def top_salons_by_segment(
    clients: DataFrame, salon_edges: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each segment's ``top_n`` salons by client count, with their segment ``share``."""
    assignments = clients.select("client_id", "segment", "segment_size")
    return _rank_segment_salons(assignments, salon_edges, top_n).select(
        "segment",
        "segment_size",
        "salon_rank",
        "pos",
        "clients",
        safe_divide("clients", "segment_size").alias("share"),
    )


def describe_segments(segmentation: Segmentation, salon_edges: DataFrame) -> DataFrame:
    """Return each segment's size, centroid and ``top_salon`` (null if it has no bookings)."""
    top_ranked = _rank_segment_salons(
        segmentation.clients.select("client_id", "segment"), salon_edges, 1
    )
    top_salons = top_ranked.select("segment", F.col("pos").alias("top_salon"))
    return segmentation.segments.join(top_salons, "segment", "left")


def vip_lookalikes(embeddings: DataFrame, ltv: DataFrame) -> DataFrame:
    """Score each non-VIP buyer by cosine similarity to the VIP centroid.

    A sleeping VIP is in the top similarity decile but has ordered only once. Vectors are averaged
    and scored without being shuffled, so the join with the buyers moves only one score per client.
    """
    vectors = _select_client_embeddings(embeddings)
    non_vips = ltv.where(~F.col("is_vip")).select("client_id", "orders", "ltv")
    vip_centroid = mean_vector(
        bitmap_semi_join(vectors, ltv.where("is_vip"), "client_id"), "embedding"
    )
    if vip_centroid is None:
        scored = non_vips.limit(0).withColumn("similarity", F.lit(0.0))
    else:
        similarities = cosine_similarity_to(
            vectors, "client_id", "embedding", vip_centroid
        )
        scored = checkpoint_columnar(non_vips.join(similarities, "client_id"))

    [threshold] = exact_quantiles(scored, "similarity", [SLEEPING_VIP_PERCENTILE])
    is_sleeping_vip = (F.col("orders") == 1) & (F.col("similarity") >= threshold.upper)
    return scored.withColumn("sleeping_vip", is_sleeping_vip)


def node_affinity(embeddings: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` nearest neighbours of the same kind for each salon and product."""
    neighbours = find_nearest_neighbours(
        embeddings.where(F.col("kind").isin(SALON, PRODUCT)), k
    )
    return neighbours.select(
        "node", "neighbour_rank", "kind", "neighbour", "similarity"
    )
