"""Test graph operators against serial implementations, with edges spread over many partitions."""

import random

import pytest

from cohortscan.operators import graphs
from tests.serial import greedy_prune
from tests.support import create_df, rows_of


@pytest.fixture
def edges(scattered, configure) -> list[tuple[int, int]]:
    """Build a long ascending chain, two stars (hubs visited last and first) and a random graph."""
    configure("spark.sql.shuffle.partitions", 4)
    rng = random.Random(3)
    chain = [(n, n + 1) for n in range(-50, 250)]
    stars = [(n, 5000) for n in range(1000, 1300)] + [
        (2000, n) for n in range(2001, 2100)
    ]
    random_edges = [tuple(sorted(rng.sample(range(3000, 3200), 2))) for _ in range(220)]
    return chain + stars + random_edges + random_edges[:5]


def test_connected_components(spark, edges, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    random.Random(4).shuffle(edges)
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))

    edges_df = create_df(spark, "a bigint, b bigint", edges)
    labelled = rows_of(graphs.connected_components(edges_df, edges_per_task=100))
    roots = dict(labelled)
    assert [node for node, _ in labelled] == sorted(components)
    for node, component in components.items():
        assert roots[node] in component
        assert roots[node] == roots[min(component)]


def test_greedy_pruning_matches_serial_reference(spark, edges, monkeypatch):
    monkeypatch.setattr(graphs, "_EDGES_PER_RANGE", 80)
    ordered_edges_df = create_df(spark, "a bigint, b bigint", edges).selectExpr(
        "struct(a AS id) AS earlier", "struct(b AS id) AS later"
    )
    result_df = graphs.find_nodes_to_prune(ordered_edges_df).select(
        "node.id", "removed_by.id"
    )
    nodes = sorted({node for edge in edges for node in edge})
    assert rows_of(result_df) == sorted(greedy_prune(nodes, edges).items())
