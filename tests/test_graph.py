import random
from collections import defaultdict
from itertools import pairwise

import pytest

from starload.operators import graph
from starload.operators.graph import connected_components, nearest_source
from starload.sources.scratch import materialize
from tests.builders import collect_multiset, make_df, collect_dict


@pytest.fixture
def passes(monkeypatch) -> list:
    materialized_dfs = []

    def materialize_and_record(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(graph, "materialize", materialize_and_record)
    return materialized_dfs


def make_test_edges() -> list[tuple[int, int]]:
    """Build long sorted and shuffled paths, a comb, an odd cycle, a star, a random graph and a self-loop."""
    rng = random.Random(3)
    return [
        *pairwise(range(1_000)),
        *pairwise([1_000, *rng.sample(range(1_001, 2_000), 999)]),
        *pairwise(range(2_000, 2_300)),
        *((spine, spine + 300) for spine in range(2_000, 2_300)),
        *pairwise([*range(3_000, 3_101), 3_000]),
        *((4_999, leaf) for leaf in range(4_000, 4_500)),
        *(
            (rng.randrange(5_000, 5_150), rng.randrange(5_000, 5_150))
            for _ in range(170)
        ),
        (6_000, 6_000),
    ]


def search(edges, sources: dict[int, int]) -> dict[int, tuple[int, int]]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    visited, frontier, hops = {}, sources, 0
    while frontier:
        visited |= {node: (hops, label) for node, label in frontier.items()}
        candidates = [
            (label, neighbour)
            for node, label in frontier.items()
            for neighbour in adjacency[node]
        ]
        frontier = {
            neighbour: label
            for label, neighbour in sorted(candidates, reverse=True)
            if neighbour not in visited
        }
        hops += 1
    return visited


def test_connected_components_match_bfs_in_few_iterations(spark, passes):
    edges, labels = make_test_edges(), {}
    for node in sorted({node for edge in edges for node in edge}):
        if node not in labels:
            labels |= dict.fromkeys(search(edges, {node: node}), node)
    result_df = connected_components(make_df(spark, "a bigint, b bigint", edges))
    expected = {
        node: component for node, component in labels.items() if node != component
    }
    assert collect_dict(result_df, "node", "component") == expected
    assert len(passes) <= 15


def test_nearest_source_matches_bfs_in_few_iterations(spark, passes):
    edges = make_test_edges()
    sources = {
        999: 1,
        1_000: 2,
        2_300: 3,
        3_000: 5,
        3_050: 4,
        4_001: 7,
        4_002: 6,
        7_000: 8,
    }
    sources |= {node: 5_150 - node for node in range(5_000, 5_150, 30)}
    result_df = nearest_source(
        make_df(spark, "a bigint, b bigint", edges),
        make_df(spark, "node bigint, label bigint", [*sources.items(), (999, 50)]),
    )
    assert collect_multiset(result_df) == collect_multiset(
        (node, *route) for node, route in search(edges, sources).items()
    )
    assert len([df for df in passes if "hops" in df.columns]) <= 15


def test_later_iterations_materialize_only_unconverged_component(spark, passes):
    ladder_edges = [(node, node + 2) for node in range(16)] + [
        (n, n + 1) for n in range(0, 18, 2)
    ]
    cycle_edges = [
        (n + i, n + (i + 1) % 5) for n in range(100, 9_900, 100) for i in range(5)
    ]
    sources = {node: node for node in range(0, 9_900, 100)}
    result_df = nearest_source(
        make_df(spark, "a bigint, b bigint", ladder_edges + cycle_edges),
        make_df(spark, "node bigint, label bigint", sources.items()),
    )
    assert collect_multiset(result_df) == collect_multiset(
        (n, *route) for n, route in search(ladder_edges + cycle_edges, sources).items()
    )
    assert all(df.filter("node >= 100").isEmpty() for df in passes[-5:])
