"""Test connected components against a reference breadth-first search."""

import random
from collections import defaultdict

import pytest

from tallywatch.operators import components
from tallywatch.operators.components import find_component_roots, connected_components
from tests.support import make_dataframe, values


def find_reference_components(edges):
    neighbours = defaultdict(set)
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    component_sets, unvisited = set(), set(neighbours)
    while unvisited:
        component = frontier = {unvisited.pop()}
        while (
            frontier := {
                neighbour for node in frontier for neighbour in neighbours[node]
            }
            - component
        ):
            component = component | frontier
        component_sets.add(frozenset(component))
        unvisited -= component
    return component_sets


def test_components_match_reference_across_many_small_tasks(spark):
    rng = random.Random(5)
    chain_nodes = rng.sample(range(1000), 1000)
    edges = list(zip(chain_nodes, chain_nodes[1:]))
    edges += [(node, node + 20) for node in range(2000, 2600)]
    edges += [(3000, node) for node in range(3001, 3600)]
    edges += [
        (rng.randrange(4000, 5000), rng.randrange(4000, 5000)) for _ in range(600)
    ]
    roots_df = find_component_roots(
        make_dataframe(spark, "a bigint, b bigint", edges), 200, max_passes=12
    )
    nodes_by_root = defaultdict(set)
    for node, root in values(roots_df):
        nodes_by_root[root].add(node)
    assert set(map(frozenset, nodes_by_root.values())) == find_reference_components(
        edges
    )
    assert roots_df.count() == sum(map(len, nodes_by_root.values()))


def test_labels_handle_self_loops_nulls_and_duplicate_edges(spark):
    edges = [("b", "a"), ("a", "b"), ("b", ""), ("B", "B"), ("x", None), ("～", "🙂")]
    assert values(
        connected_components(make_dataframe(spark, "a string, b string", edges))
    ) == [
        ("", "", 3),
        ("B", "B", 1),
        ("a", "", 3),
        ("b", "", 3),
        ("～", "～", 2),
        ("🙂", "～", 2),
    ]


def test_long_node_ids_respect_bytes_per_task_limit(spark, monkeypatch):
    original_contract = components._contract
    task_bytes = []

    def contract_spy(edges_df, num_tasks, seed):
        task_bytes.append(edges_df.count() * 400 / num_tasks)
        return original_contract(edges_df, num_tasks, seed)

    monkeypatch.setattr(components, "_contract", contract_spy)
    chain_df = spark.range(600).selectExpr(
        "lpad(id, 200, '0') AS a", "lpad(id + 1, 200, '0') AS b"
    )
    roots = values(find_component_roots(chain_df, bytes_per_task=20_000), "root")
    assert len(roots) == 601 and len(set(roots)) == 1
    assert max(task_bytes) <= 20_000


def test_raises_if_not_converged_within_max_passes(spark):
    with pytest.raises(RuntimeError, match="unfinished"):
        find_component_roots(
            spark.range(500).selectExpr("id", "id + 1"), 100, max_passes=1
        )
