"""Keep the stored embeddings and their derived tables in sync with the source tables."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vergence.customers.value import customer_ltv
from vergence.graph import embeddings, segments
from vergence.graph.embeddings import CLIENT, PRODUCT, SALON, build_node_name
from vergence.marts.extracts import LAST_YEAR
from vergence.operators.clustering import kmeans
from vergence.operators.joins import join_dimension
from vergence.operators.totals import union_by_name
from vergence.session import checkpointed, run_concurrently, checkpoint_columnar
from vergence.sources.tables import Tables
from vergence.storage.store import MissingTableError
from vergence.storage.warehouse import Warehouse

EMBEDDINGS_TABLE = "graph_embeddings"
CLIENT_SEGMENTS_TABLE = "client_segments"
SEGMENTS_TABLE = "segments"
PRODUCT_CLUSTERS_TABLE = "product_clusters"
SLEEPING_VIPS_TABLE = "sleeping_vips"
INSIGHTS_TABLE = "graph_insights"

_EMBEDDINGS_SCHEMA = "node string, kind string, embedding array<double>"
_CLIENT_SEGMENTS_SCHEMA = """
    client_id string, segment int, distance double, segment_size bigint, top_salon string
"""


class ClientGraph:
    """The client graph built from ``tables``, with its derived tables in ``warehouse``.

    The edges are built once. Embeddings and segments are stored with a fingerprint of those edges
    and recomputed whenever it changes.
    """

    def __init__(
        self, tables: Tables, warehouse: Warehouse, last_year: int = LAST_YEAR
    ) -> None:
        self._tables = tables
        # The default codec only compresses repeated sequences, which hashed ids and vectors lack.
        self._warehouse = Warehouse(warehouse.spark, warehouse.root, compression="zstd")
        sources = tables.visits, tables.order_lines, tables.salons
        self._edges = checkpoint_columnar(
            embeddings.build_client_graph(*sources, last_year, by_client=True)
        )
        summary = self._edges.agg(
            F.count("*"), F.hex(F.bit_xor(F.xxhash64(*self._edges.columns)))
        )
        self._fingerprint = "edges-{}-{}".format(*summary.first())
        self.salon_edges = self._edges.where(F.col("kind") == SALON)

    @cached_property
    def vectors(self) -> DataFrame:
        """The stored node embeddings, recomputed if stale."""
        return self._warehouse.keep_current(
            EMBEDDINGS_TABLE,
            _EMBEDDINGS_SCHEMA,
            self._fingerprint,
            lambda: embeddings.graph_embeddings(self._edges),
        )

    def client_segments(self, seed: int) -> DataFrame:
        """Return the stored client segments, rebuilding them and their summaries if stale."""

        def build() -> DataFrame:
            segmentation = segments.segment_clients(self.vectors, seed=seed)
            summaries = segments.describe_segments(segmentation, self.salon_edges)
            stored_summaries = self._warehouse.replace(SEGMENTS_TABLE, summaries)
            return join_dimension(segmentation.clients, stored_summaries, "segment")

        return self._warehouse.keep_current(
            CLIENT_SEGMENTS_TABLE,
            _CLIENT_SEGMENTS_SCHEMA,
            f"{self._fingerprint}-{seed}",
            build,
        )

    def vip_lookalikes(self) -> DataFrame:
        """Score non-VIP buyers by their similarity to the VIPs."""
        return segments.vip_lookalikes(
            self.vectors, customer_ltv(self._tables.order_lines)
        )

    def refresh_insights(self, seed: int) -> DataFrame:
        """Overwrite and return the insights table, with one row per client, salon and product.

        ``is_new`` flags nodes that were absent from the previous run's insights.
        """
        salons_and_products = self.vectors.where(
            F.col("kind").isin(SALON, PRODUCT)
        ).drop("embedding")
        client_node = build_node_name(CLIENT, "client_id").alias("node")

        def client_clusters() -> DataFrame:
            """Return client segments. Every client has one, so this also lists all client nodes."""
            kind = F.lit(CLIENT).alias("kind")
            cluster = F.col("segment").alias("cluster")
            return self.client_segments(seed).select(client_node, kind, cluster)

        def product_clusters() -> DataFrame:
            products = checkpointed(
                self.vectors.where(F.col("kind") == PRODUCT).hint("rebalance")
            )
            clustering = kmeans(
                products, "node", "embedding", segments.N_SEGMENTS, seed
            )
            self._warehouse.replace(PRODUCT_CLUSTERS_TABLE, clustering.clusters)
            return clustering.members.select("node", "cluster")

        def closest() -> DataFrame:
            neighbours = segments.node_affinity(self.vectors, k=1)
            return neighbours.select("node", F.col("neighbour").alias("closest"))

        def lookalikes() -> DataFrame:
            scored = self.vip_lookalikes()
            sleeping_vips = scored.where("sleeping_vip").drop("sleeping_vip")
            self._warehouse.replace(SLEEPING_VIPS_TABLE, sleeping_vips)
            return scored.select(client_node, "similarity", "sleeping_vip")

        jobs = (client_clusters, product_clusters, closest, lookalikes)
        results = run_concurrently(
            self._warehouse.spark, {job.__name__: job for job in jobs}
        )
        insights = (
            union_by_name(salons_and_products, self._known_nodes(), *results.values())
            .groupBy("node")
            .agg(
                F.max("kind").alias("kind"),
                F.max("was_known").isNull().alias("is_new"),
                F.max("cluster").alias("cluster"),
                F.max("closest").alias("closest"),
                F.max("similarity").alias("vip_similarity"),
                F.max("sleeping_vip").eqNullSafe(True).alias("sleeping_vip"),
            )
        )
        return self._warehouse.replace(INSIGHTS_TABLE, insights.dropna(subset="kind"))

    def _known_nodes(self) -> DataFrame:
        try:
            previous_nodes = self._warehouse.read(INSIGHTS_TABLE, "node string")
        except MissingTableError:
            previous_nodes = self._warehouse.spark.createDataFrame([], "node string")
        return previous_nodes.withColumn("was_known", F.lit(True))
