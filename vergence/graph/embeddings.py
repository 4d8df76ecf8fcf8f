"""Build the graph linking clients to salons, products and cities, and its node embeddings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vergence.functions.columns import ColumnLike, as_column
from vergence.functions.text import empty_to_null
from vergence.marts import extracts
from vergence.model import facts
from vergence.model.network import with_salon
from vergence.operators.parcels import count_links
from vergence.operators.propagation import embed
from vergence.operators.totals import union_by_name

CLIENT = "client"
SALON = "salon"
PRODUCT = "product"
CITY = "city"


def build_node_name(kind: str, name: ColumnLike) -> Column:
    """Prefix ``name`` with ``kind``, so a product and a city with the same name do not collide."""
    return F.concat(F.lit(f"{kind}_"), as_column(name))


def strip_node_prefix(kind: str, node: str) -> Column:
    """Strip the ``kind`` prefix from a node name to recover the original id, code or name."""
    return F.substr(node, F.lit(len(f"{kind}_") + 1))


def _extract_node_kind(node: str) -> Column:
    return F.substring_index(node, "_", 1).alias("kind")


def build_client_graph(
    visits: DataFrame,
    order_lines: DataFrame,
    salons: DataFrame,
    last_year: int = extracts.LAST_YEAR,
    by_client: bool = False,
) -> DataFrame:
    """Build edges from clients to their booked salons, purchased products and purchase cities.

    ``weight`` counts an edge's bookings or order lines, and ``kind`` is the node kind of ``dst``.
    ``by_client`` keeps each client's edges contiguous, so that they compress well.
    """
    bookings = facts.bookings(
        extracts.attributed_visits(visits), extracts.event_years(last_year)
    )
    lines = facts.sale_lines(
        extracts.attributed_lines(order_lines), extracts.sale_years(last_year)
    )
    purchase_nodes = F.array(
        build_node_name(PRODUCT, empty_to_null("product_name")),
        build_node_name(CITY, "city"),
    )
    interactions = union_by_name(
        bookings.select("client_id", build_node_name(SALON, "pos").alias("dst")),
        with_salon(lines, salons, "city").select(
            "client_id", F.explode(purchase_nodes).alias("dst")
        ),
    )
    edges = interactions.dropna().select(
        build_node_name(CLIENT, "client_id").alias("src"), "dst"
    )
    if by_client:
        weighted_edges = count_links(edges, visits.count() + 2 * order_lines.count())
    else:
        weighted_edges = edges.groupBy("src", "dst").agg(F.count("*").alias("weight"))
    return weighted_edges.select("src", "dst", _extract_node_kind("dst"), "weight")


def graph_embeddings(
    edges: DataFrame, dimensions: int = 128, steps: int = 4
) -> DataFrame:
    """Embed each node as a unit vector. Nodes with similar neighbourhoods get similar vectors."""
    return embed(edges, dimensions, steps).select(
        "node", _extract_node_kind("node"), "embedding"
    )
