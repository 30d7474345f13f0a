import numpy as np
import pytest

from coursetally.operators.graph import connected_components, page_rank
from tests.support import assert_rows


def solve_page_rank(nodes, edges, damping=0.85):
    """Compute exact PageRank scores by solving the random walk's linear system."""
    node_index = {node: n for n, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transitions[node_index[source], node_index[target]] += weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(len(nodes)) - damping * transitions.T, teleport),
        )
    )


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = [(n, n + 1) for n in range(150)]
    star = [(500, n) for n in range(300, 400)]
    edges_df = spark.createDataFrame(
        [*chain, *star, (601, 600), (600, 601), (700, 700)], "a int, b int"
    )
    components = [range(151), [*range(300, 400), 500], [600, 601], [700]]
    expected = [
        (node, min(component), len(component))
        for component in components
        for node in component
    ]
    assert_rows(connected_components(edges_df), expected)


@pytest.mark.parametrize("partitions", ["2", "8"], ids=["no_hub", "hub"])
def test_page_rank_converges_within_tolerance_on_slowly_mixing_graph(
    spark, configure, partitions
):
    configure({"spark.sql.shuffle.partitions": partitions})
    nodes = list("abcdefgh")
    cycle = [("a", "b", 1), ("b", "c", 1), ("c", "a", 1)]
    isolated_cycle = [("d", "e", 1), ("e", "d", 1)]
    edges = [*cycle, *isolated_cycle, ("f", "a", 5), ("f", "g", 1)]
    scores_df = page_rank(
        spark.createDataFrame([(node,) for node in nodes], "node string"),
        spark.createDataFrame(edges, "source string, target string, weight int"),
        tolerance=1e-4,
    )
    expected = solve_page_rank(nodes, edges)
    actual = dict(scores_df.collect())
    assert actual.keys() == expected.keys()
    assert sum(abs(actual[node] - expected[node]) for node in nodes) <= 1e-4
