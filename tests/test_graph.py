"""Tests for embeddings, segments and lookalikes against NumPy reference implementations."""

import hashlib
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables
from tests.support import run_sql, collect_sorted_tuples, write_tables
from vergence.customers.queries import customer_ltv
from vergence.definitions import build_reference_sql
from vergence.graph import insights, queries
from vergence.graph.segments import vip_lookalikes
from vergence.operators import propagation
from vergence.operators.clustering import ConvergenceError, kmeans, run_lloyd_iterations
from vergence.operators.propagation import embed
from vergence.operators.similarity import find_nearest_neighbours
from vergence.operators.vectors import to_arrow_array, to_matrix
from vergence.session import checkpointed
from vergence.storage.warehouse import Warehouse


def normalise_vector(vector):
    return vector / (np.linalg.norm(vector) or 1)


def compute_reference_embeddings(edges, dimensions=128, steps=4):
    adjacency = defaultdict(dict)
    for edge in edges:
        adjacency[edge["src"]][edge["dst"]] = adjacency[edge["dst"]][edge["src"]] = (
            edge["weight"]
        )

    def initialise_vector(node):
        digests = [
            hashlib.md5(f"{node}:{k}".encode()).digest()
            for k in range(dimensions // 16)
        ]
        return normalise_vector(np.array(list(b"".join(digests))) / 127.5 - 1)

    vectors = {node: initialise_vector(node) for node in adjacency}
    for _ in range(steps):
        means = {
            node: np.average(
                [vectors[neighbour] for neighbour in weights], 0, list(weights.values())
            )
            for node, weights in adjacency.items()
        }
        vectors = {
            node: normalise_vector(vectors[node] + means[node]) for node in adjacency
        }
    return vectors


def assert_same_vectors(result, expected):
    actual = result.toArrow().sort_by("node")
    nodes = sorted(expected)
    assert actual["node"].to_pylist() == nodes
    expected_vectors = [expected[node] for node in nodes]
    np.testing.assert_allclose(
        to_matrix(actual["embedding"]), expected_vectors, atol=1e-12
    )


def compute_best_kmeans_cost(matrix, k):
    costs = []
    for seed in range(10):
        centroids = np.random.default_rng(seed).choice(matrix, k, replace=False)
        for _ in range(30):
            squared_distances = np.array(
                [((matrix - centroid) ** 2).sum(axis=1) for centroid in centroids]
            )
            labels = squared_distances.argmin(axis=0)
            centroids = [matrix[labels == label].mean(axis=0) for label in set(labels)]
        costs.append(squared_distances.min(axis=0).sum())
    return min(costs)


def brute_force_neighbours(vectors, k):
    rows = []
    for node, vector in vectors.items():
        peers = [name for name in vectors if name != node and name[0] == node[0]]
        scores = [
            (-(normalise_vector(vector) * normalise_vector(vectors[peer])).sum(), peer)
            for peer in peers
        ]
        rows += [
            (node, rank, peer, -s)
            for rank, (s, peer) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(rows)


def assert_same_neighbours(result, expected):
    actual = collect_sorted_tuples(
        result, "node", "neighbour_rank", "neighbour", "similarity"
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-12
    )
    scores = {(node, neighbour): score for node, _, neighbour, score in actual}
    assert all(scores.get((b, a), score) == score for (a, b), score in scores.items())


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def edges(data_dir):
    return run_sql(data_dir, build_reference_sql(queries.client_graph)).to_pylist()


@pytest.fixture(scope="module")
def vectors(edges):
    return compute_reference_embeddings(edges)


@pytest.fixture(scope="module")
def target(spark, data_dir, tmp_path_factory):
    """Write the embeddings for ``data_dir`` to a temporary warehouse and return its path."""
    warehouse_dir = str(tmp_path_factory.mktemp("graph"))
    queries.graph_embeddings(spark, data_dir, warehouse_dir)
    return warehouse_dir


def test_stored_embeddings_match_reference(spark, target, vectors):
    stored = Warehouse(spark, target).read(insights.EMBEDDINGS_TABLE)
    assert_same_vectors(stored, vectors)
    assert all(
        node.startswith(f"{kind}_")
        for node, kind in collect_sorted_tuples(stored, "node", "kind")
    )


@pytest.mark.parametrize("steps", [0, 1, 3])
def test_embeddings_match_reference_across_step_counts(spark, awkward_dir, steps):
    graph = queries.client_graph(spark, awkward_dir)
    expected = compute_reference_embeddings(graph.collect(), dimensions=16, steps=steps)
    assert_same_vectors(embed(graph, dimensions=16, steps=steps), expected)


def test_embed_handles_many_hubs_with_tree_aggregation(
    spark, no_auto_broadcast, monkeypatch
):
    monkeypatch.setattr(propagation, "FAN_IN", 4)
    node_pairs = [(n % 5_000, n) for n in range(40_000)] + [
        (n, "hot") for n in range(5_000)
    ]
    edges = [
        {"src": f"c{a}", "dst": f"h{b}", "weight": 1 + a % 3} for a, b in node_pairs
    ]
    graph = checkpointed(spark.createDataFrame(pa.Table.from_pylist(edges)))
    assert_same_vectors(
        embed(graph, block_edges=4_000), compute_reference_embeddings(edges)
    )


def test_segments_converge_to_low_cost_clustering(
    spark, data_dir, target, vectors, edges
):
    clients = queries.client_segments(spark, data_dir, target).toPandas()
    nodes = "client_" + clients.client_id
    assert sorted(nodes) == sorted(
        node for node in vectors if node.startswith("client_")
    )
    assert set(clients.segment) == set(range(5))

    matrix = np.array([vectors[node] for node in nodes])
    centroids = np.array(
        [matrix[clients.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.linalg.norm(matrix[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        clients.distance, np.choose(clients.segment, distances.T), atol=1e-9
    )
    assert (distances.argmin(axis=1) == clients.segment).mean() >= 0.99
    assert (clients.distance**2).sum() <= 1.05 * compute_best_kmeans_cost(matrix, 5)

    segment_by_node = dict(zip(nodes, clients.segment))
    stored = (
        Warehouse(spark, target)
        .read(insights.SEGMENTS_TABLE)
        .orderBy("segment")
        .collect()
    )
    profiles = (
        queries.segment_profiles(spark, data_dir, target)
        .orderBy("salon_rank")
        .collect()
    )
    for segment, members in clients.groupby("segment"):
        clients_per_salon = Counter(
            edge["dst"].removeprefix("salon_")
            for edge in edges
            if edge["kind"] == "salon" and segment_by_node[edge["src"]] == segment
        )
        top_salons = sorted(
            clients_per_salon.items(), key=lambda entry: (-entry[1], entry[0])
        )[:3]
        top_salon = top_salons[0][0] if top_salons else None
        assert set(zip(members.segment_size, members.top_salon)) == {
            (len(members), top_salon)
        }
        assert [row[3:] for row in profiles if row.segment == segment] == [
            (pos, count, count / len(members)) for pos, count in top_salons
        ]
        np.testing.assert_allclose(
            stored[segment].centre, centroids[segment], atol=1e-9
        )


def test_kmeans_recovers_clusters_regardless_of_partitioning_and_row_order(spark):
    noise = np.random.default_rng(0).normal(0, 0.05, (6_000, 4))
    rows = [(str(n), (np.eye(4)[n % 4] + noise[n]).tolist()) for n in range(len(noise))]
    points = spark.createDataFrame(rows, "id string, v array<double>")
    baseline, repartitioned = (
        collect_sorted_tuples(
            kmeans(df, "id", "v", k=4, seed=3).members, "id", "cluster"
        )
        for df in (points, points.repartition(3).sortWithinPartitions(F.desc("id")))
    )
    assert baseline == repartitioned
    assert len({(int(key) % 4, cluster) for key, cluster in baseline}) == 4
    assert len({cluster for _, cluster in baseline}) == 4


@pytest.mark.parametrize(
    ("k", "sizes"), [(3, [1, 1, 49_998]), (5, [1, 1, 49_998]), (1, [50_000])]
)
def test_kmeans_assigns_outliers_to_separate_clusters(spark, k, sizes):
    vector = F.array(F.least("id", F.lit(2)).cast("double"))
    points = spark.range(50_000).select(F.col("id").cast("string"), vector.alias("v"))
    assert [
        size
        for (size,) in collect_sorted_tuples(
            kmeans(points, "id", "v", k).clusters, "size"
        )
    ] == sizes


@pytest.fixture(scope="module")
def crowds_and_a_distant_few(spark):
    """Return 100,000 points and their k-means cost at the true centroids.

    The points form four large, closely spaced clusters and a distant cluster of 20.
    """
    labels = np.where(np.arange(100_000) < 20, 4, np.arange(100_000) % 4)
    centroids = np.vstack([np.eye(8)[0] + 0.1 * np.eye(8)[1:5], -np.eye(8)[0]])
    noise = np.random.default_rng(1).normal(0, 0.005, (100_000, 8))
    points = {
        "id": np.arange(100_000).astype(str),
        "v": to_arrow_array(centroids[labels] + noise),
    }
    return (
        checkpointed(spark.createDataFrame(pa.table(points)).coalesce(4)),
        (noise**2).sum(),
    )


def test_kmeans_finds_small_distant_cluster_across_seeds(
    spark, crowds_and_a_distant_few
):
    points, reference_cost = crowds_and_a_distant_few

    def compute_cost(seed):
        assignments = kmeans(points, "id", "v", k=5, seed=seed).members
        return assignments.agg(F.sum(F.col("distance") ** 2)).first()[0]

    with ThreadPoolExecutor(3) as pool:
        assert max(pool.map(compute_cost, range(10))) <= 1.15 * reference_cost


def test_lloyd_reinitialises_empty_cluster_and_raises_on_non_convergence(spark):
    rows = [(str(x), [float(x)]) for x in (0, 1, 10, 11, 1000, 1001)]
    points = spark.createDataFrame(rows, "key string, vector array<double>").coalesce(1)
    initial_centroids = np.array([[[0.0], [11.0], [-50.0]]])
    [fit] = run_lloyd_iterations(points, initial_centroids, seed=0, max_passes=9)
    assert fit.means.ravel().tolist() == [0.5, 10.5, 1000.5]
    with pytest.raises(ConvergenceError):
        run_lloyd_iterations(points, initial_centroids, seed=0, max_passes=2)


def test_insights_reflect_source_changes_and_reuse_up_to_date_tables(
    spark, awkward_dir, warehouse, tmp_path
):
    tables = generate_edge_case_tables(seed=1)
    tables |= {name: tables[name][:60] for name in ("visits", "order_lines")}
    initial_dir = write_tables(tmp_path / "earlier", **tables)
    target = warehouse.root
    first_run = queries.graph_insights_refresh(spark, initial_dir, target)
    initial_nodes = {row.node for row in first_run.collect()}
    actual = queries.graph_insights_refresh(spark, awkward_dir, target).collect()

    vectors = compute_reference_embeddings(
        run_sql(awkward_dir, build_reference_sql(queries.client_graph)).to_pylist()
    )
    nodes = {node for node in vectors if not node.startswith("city_")}
    assert {row.node: row.is_new for row in actual} == {
        node: node not in initial_nodes for node in nodes
    }
    assert initial_nodes < nodes
    hub_vectors = {
        node: vectors[node] for node in nodes if not node.startswith("client_")
    }
    nearest_by_node = {
        node: peer for node, _, peer, _ in brute_force_neighbours(hub_vectors, 1)
    }
    assert {row.node: row.closest for row in actual if row.closest} == nearest_by_node

    clients = {
        row.node.removeprefix("client_"): row for row in actual if row.kind == "client"
    }
    segments = collect_sorted_tuples(
        queries.client_segments(spark, awkward_dir, target), "client_id", "segment"
    )
    assert {client_id: row.cluster for client_id, row in clients.items()} == dict(
        segments
    )
    lookalikes = queries.vip_lookalikes(spark, awkward_dir, target).collect()
    expected_scores = dict.fromkeys(clients, (None, False)) | {
        row.client_id: row[3:] for row in lookalikes
    }
    assert all(
        row[5:] == pytest.approx(expected_scores[client_id])
        for client_id, row in clients.items()
    )
    sleeping_vip_ids = collect_sorted_tuples(
        warehouse.read(insights.SLEEPING_VIPS_TABLE), "client_id"
    )
    assert sleeping_vip_ids == sorted(
        (row.client_id,) for row in lookalikes if row.sleeping_vip
    )
    sizes = collect_sorted_tuples(
        warehouse.read(insights.PRODUCT_CLUSTERS_TABLE), "cluster", "size"
    )
    assert dict(sizes) == Counter(
        row.cluster for row in actual if row.kind == "product"
    )

    queries.segment_profiles(spark, awkward_dir, target)
    for table in (insights.EMBEDDINGS_TABLE, insights.CLIENT_SEGMENTS_TABLE):
        assert len(warehouse.versions(table).finished()) == 2


def test_vip_lookalikes(spark, data_dir, target, vectors):
    clients = run_sql(data_dir, build_reference_sql(customer_ltv)).to_pylist()
    enriched = [
        {**client, "v": vectors.get(f"client_{client['client_id']}")}
        for client in clients
    ]
    embedded = [client for client in enriched if client["v"] is not None]
    vip_centroid = normalise_vector(
        np.mean([client["v"] for client in embedded if client["is_vip"]], axis=0)
    )
    non_vips = sorted(
        (c for c in embedded if not c["is_vip"]), key=lambda c: c["client_id"]
    )
    scores = [client["v"] @ vip_centroid for client in non_vips]
    threshold = np.quantile(scores, 0.9)

    actual = collect_sorted_tuples(queries.vip_lookalikes(spark, data_dir, target))
    assert [row[:3] for row in actual] == [
        (c["client_id"], c["orders"], c["ltv"]) for c in non_vips
    ]
    assert [row[3] for row in actual] == pytest.approx(scores, abs=1e-12)
    sleeping_vip_flags = [
        client["orders"] == 1 and score >= threshold
        for client, score in zip(non_vips, scores)
    ]
    assert [row[4] for row in actual] == sleeping_vip_flags


def test_vip_lookalikes_is_empty_without_vips(spark, data_dir, target):
    non_vips = customer_ltv(spark, data_dir).withColumn("is_vip", F.lit(False))
    assert vip_lookalikes(
        queries.graph_embeddings(spark, data_dir, target), non_vips
    ).isEmpty()


def test_node_affinity(spark, data_dir, target, vectors):
    hub_vectors = {
        node: v
        for node, v in vectors.items()
        if node.startswith(("salon_", "product_"))
    }
    actual = queries.node_affinity(spark, data_dir, target)
    assert_same_neighbours(actual, brute_force_neighbours(hub_vectors, 5))
    assert (
        len(Warehouse(spark, target).versions(insights.EMBEDDINGS_TABLE).finished())
        == 1
    )


@pytest.mark.parametrize("block_vectors", [3, 1_000])
def test_nearest_neighbours_handle_ties_zero_vectors_and_small_groups(
    spark, block_vectors
):
    samples = np.random.default_rng(2).normal(size=(6, 5))
    vectors = {f"a{i}": samples[i % 6] for i in range(30)}
    vectors |= {"aż": np.zeros(5), "b1": samples[0], "b2": samples[1], "c1": samples[0]}
    nodes = spark.createDataFrame(
        [(node, node[0], vector.tolist()) for node, vector in vectors.items()],
        "node string, kind string, embedding array<double>",
    )
    actual = find_nearest_neighbours(nodes, 3, block_vectors)
    assert_same_neighbours(actual, brute_force_neighbours(vectors, 3))


@pytest.mark.parametrize(
    "job",
    [
        "graph_embeddings",
        "client_segments",
        "vip_lookalikes",
        "node_affinity",
        "graph_insights_refresh",
    ],
)
def test_empty_graph_returns_no_rows(spark, empty_dir, job):
    assert getattr(queries, job)(spark, empty_dir).isEmpty()
