import random

import numpy as np
import pytest

from askmill.analytics.users.queries import user_expertise_rank
from askmill.operators import graphs
from askmill.operators.graphs import connected_components, pagerank
from askmill.operators.joins import HotKeys
from tests.comparison import exact, to_sorted_rows


def reference_pagerank(edges: list[tuple]) -> dict:
    """Compute PageRank by solving its linear system directly."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: index for index, node in enumerate(nodes)}
    num_nodes = len(nodes)
    transitions = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        transitions[node_index[target], node_index[source]] += weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    ranks = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transitions / transitions.sum(axis=0),
        np.full(num_nodes, 0.15 / num_nodes),
    )
    return dict(zip(nodes, ranks))


def reference_component_labels(edges: list[tuple]) -> dict:
    labels = {
        node: node
        for source, target in edges
        if source != target
        for node in (source, target)
    }
    while unmerged_edges := [
        (a, b) for a, b in edges if a != b and labels[a] != labels[b]
    ]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.fixture
def salted_hub(spark, monkeypatch):
    """Treat node 0 as a hot key, as it would be in a large graph."""
    [hub_hash] = spark.range(1).selectExpr("xxhash64(id)").first()
    monkeypatch.setattr(graphs, "HOT_KEY_ROWS", 0)
    monkeypatch.setattr(
        graphs, "find_hot_keys", lambda df, keys: HotKeys({hub_hash: 3})
    )


def test_pagerank_converges_to_reference_solution(spark, salted_hub):
    rng = random.Random(2)
    pairs = {
        (rng.choice([0, rng.randrange(30)]), rng.randrange(1, 45)) for _ in range(120)
    }
    edges = [(source, target, rng.randint(1, 9)) for source, target in pairs] + [
        (99, 0, 1)
    ]
    actual = pagerank(
        spark.createDataFrame(edges, "source long, target long, weight long")
    ).collect()
    assert {row.node: row.rank for row in actual} == pytest.approx(
        reference_pagerank(edges), rel=1e-3
    )
    assert sum(row.rank for row in actual) == pytest.approx(1)
    assert all(
        row.in_weight == sum(w for _, target, w in edges if target == row.node)
        for row in actual
    )


def test_expertise_matches_pagerank_of_asker_to_answerer_graph(spark, awkward_dir):
    sql = """SELECT q.owner_user_id, a.owner_user_id AS answerer, count(*)
        FROM answers a JOIN questions q ON q.id = a.parent_id
        WHERE q.owner_user_id <> a.owner_user_id GROUP BY ALL"""
    edges = exact(awkward_dir, sql)
    actual = user_expertise_rank(spark, awkward_dir).collect()
    assert {row.user_id: row.expertise for row in actual} == pytest.approx(
        reference_pagerank(edges), rel=1e-3
    )
    assert sum(row.answers_given for row in actual) == sum(
        weight for *_, weight in edges
    )


def test_connected_components_on_star_long_chain_and_small_components(
    spark, salted_hub
):
    star = [(0, leaf) for leaf in range(1, 60)]
    chain = [(node + 1, node) for node in range(1000, 1120)]
    corner_cases = [
        (-7, -9),
        (-9, -7),
        (-7, -9),
        (500, 500),
        (70, 71),
        (71, 72),
        (72, 70),
    ]
    edges = star + chain + corner_cases
    components_df = connected_components(
        spark.createDataFrame(edges + [(None, 3)], "source long, target long")
    )
    assert to_sorted_rows(components_df) == sorted(
        reference_component_labels(edges).items()
    )


def test_graph_operators_handle_empty_edge_list(spark):
    edges_df = spark.createDataFrame([], "source long, target long, weight long")
    assert pagerank(edges_df).count() == 0
    assert connected_components(edges_df).columns == ["node", "component"]
