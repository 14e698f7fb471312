"""Test graph operators against brute-force results, using the query plans for large tables."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from strongroom.operators.graphs import connected_components, forest_roots, page_rank
from strongroom.operators.overlap import top_overlaps
from strongroom.sources.scratch import materialize
from tests.helpers import to_multiset, sum_operator_metric
from tests.made_up import make_dataframe


def test_connected_components_on_long_path_star_and_random_edges(cluster):
    rng = random.Random(2)
    path = rng.sample(range(1000, 1400), 400)
    edges = list(zip(path, path[1:], strict=False))
    edges += [(leaf, -5) for leaf in range(2000, 2300)]
    edges += [tuple(rng.sample(range(200), 2)) for _ in range(110)] * 2

    reachable = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = reachable[src] | reachable[dst]
        reachable.update(dict.fromkeys(merged, merged))

    actual = defaultdict(list)
    labels = connected_components(
        make_dataframe(cluster, "src bigint, dst bigint", edges)
    )
    for node, component in labels.collect():
        actual[component].append(node)
    expected = {frozenset(nodes) for nodes in reachable.values()}
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def test_forest_roots_on_deep_chain_and_wide_forest(cluster):
    rng = random.Random(3)
    parents = {(1, node): node - 1 if node else None for node in range(70)}
    parents |= {(2, 0): None} | {
        (2, node): rng.choice([None, 0, 0, rng.randrange(node)])
        for node in range(1, 200)
    }

    def find_root(tree: int, node: int, depth: int = 0) -> tuple[int, int]:
        parent = parents[tree, node]
        return (node, depth) if parent is None else find_root(tree, parent, depth + 1)

    rows = [(*key, parent) for key, parent in parents.items()]
    actual = forest_roots(
        make_dataframe(cluster, "tree int, node bigint, parent bigint", rows), ["tree"]
    )
    assert to_multiset(actual) == to_multiset(
        (*row, *find_root(*row[:2])) for row in rows
    )


def test_page_rank_matches_power_iteration(cluster):
    rng = random.Random(4)
    num_nodes = 40
    iterations = 5
    damping = 0.85
    weights = np.zeros((num_nodes, num_nodes))
    weights[0, 1:30] = 1
    for _ in range(40):
        weights[rng.randrange(20), rng.randrange(35)] = rng.randint(1, 9)
    edges = [
        (int(src), int(dst), int(weights[src, dst]))
        for src, dst in np.argwhere(weights)
    ]

    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(iterations):
        scores = (1 - damping) / num_nodes + damping * (
            scores / weights.sum(axis=1)
        ) @ weights

    nodes = cluster.range(num_nodes).toDF("node")
    edges = make_dataframe(cluster, "src bigint, dst bigint, weight bigint", edges)
    actual = dict(page_rank(nodes, edges, iterations, damping).collect())
    assert [actual[node] for node in range(num_nodes)] == pytest.approx(
        scores, rel=1e-12
    )


@pytest.mark.parametrize(
    ("busy_above", "bits"), [(0, 1024), (0, 1), (4, 3), (1000, 1024)]
)
def test_top_overlaps_are_exact_for_any_high_degree_threshold(
    cluster, busy_above, bits
):
    rng, top_k = random.Random(5), 3
    sets = {set_id: {-1} for set_id in range(60)}
    for member in range(90):
        for set_id in rng.sample(
            range(50), rng.choice([1, 2, 2, 3, 6]) if member > 2 else 30
        ):
            sets[set_id].add(member)

    expected = []
    for set_id, members in sets.items():
        candidates = sorted(
            (-len(members & sets[other_id]), other_id)
            for other_id in sets
            if other_id != set_id
        )
        for rank, (neg_overlap, other_id) in enumerate(candidates[:top_k], 1):
            expected.append((set_id, other_id, -neg_overlap, rank))

    rows = [(set_id, member) for set_id, members in sets.items() for member in members]
    memberships = make_dataframe(cluster, "set_id bigint, member_id bigint", rows)
    assert to_multiset(
        top_overlaps(memberships, top_k, busy_above, bits)
    ) == to_multiset(expected)


def test_high_degree_members_in_unrelated_sets_avoid_pairwise_shuffle(spark):
    incidence = np.random.default_rng(0).random((1500, 40)) < 1 / 3
    overlaps = incidence @ incidence.T.astype(int) - 99 * np.eye(
        len(incidence), dtype=int
    )
    top_matches = np.argsort(-overlaps, kind="stable")[:, :5]
    expected = [
        (a, b, overlaps[a, b], rank + 1) for (a, rank), b in np.ndenumerate(top_matches)
    ]

    memberships = make_dataframe(
        spark, "set_id bigint, member_id bigint", np.argwhere(incidence).tolist()
    )
    actual = top_overlaps(materialize(memberships), 5)
    assert to_multiset(actual) == to_multiset(expected)
    assert (
        sum_operator_metric(actual, "Exchange", "shuffleRecordsWritten")
        < overlaps.size / 10
    )
