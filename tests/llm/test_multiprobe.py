from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from strongroom.llm.multiprobe import find_nearest_neighbours
from strongroom.llm.queries import embedding_neighbours
from strongroom.llm.stable_hashing import HashFamily, fit_hash_family
from tests.llm.samples import (
    INVALID_VECTORS,
    make_clustered_vectors,
    stored,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>"


def recall(rows: list, vectors: dict[int, list], query_ids: list[int], k: int) -> float:
    """Return recall@k against exact search. Also assert that distances and ranks are correct."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(matrix - vectors[query_id], axis=1)
        ground_truth = [
            i for i in ids[np.lexsort((ids, distances))[: k + 1]] if i != query_id
        ][:k]
        results = sorted(row[1:] for row in rows if row[0] == query_id)
        ranks, neighbours, scores = zip(*results)
        assert ranks == tuple(range(1, k + 1)) and query_id not in neighbours
        assert list(zip(scores, neighbours)) == sorted(set(zip(scores, neighbours)))
        assert scores == pytest.approx(
            [distances[ids == i][0] for i in neighbours], abs=1e-12
        )
        hits += len(set(neighbours) & set(ground_truth))
    assert len(rows) == k * len(query_ids)
    return hits / len(rows)


def test_earlier_probes_have_higher_hit_rates():
    rng = np.random.default_rng(0)
    queries = rng.standard_normal((4000, 16))
    neighbours = queries + 0.1 * rng.standard_normal(queries.shape)
    family = HashFamily(hashes=6, probes=32, width=1.5)
    probed = family.probed_buckets(queries)
    hit_rates = (probed == family.buckets(neighbours)).mean(axis=0)
    stage_rates = [
        hit_rates[start:end].mean() for start, end in [(0, 1), (1, 3), (3, 8), (8, 32)]
    ]
    assert (
        stage_rates == sorted(stage_rates, reverse=True)
        and hit_rates.sum() > 3 * hit_rates[0]
    )
    assert all(len(set(buckets)) == 32 for buckets in probed)


def test_fitted_hash_family_scans_small_fraction_of_clustered_vectors():
    vectors = make_clustered_vectors(6000, 32, 0.1)[1::3]
    nearest = [
        np.argsort(np.linalg.norm(vectors - query, axis=1))[:2]
        for query in vectors[:100]
    ]
    ground_truth = [
        (vectors[query_idx], vectors[[neighbour_idx]])
        for query_idx, neighbour_idx in nearest
    ]
    family = fit_hash_family(ground_truth, tables=4, probes=32, recall=0.9, seed=0)
    vector_buckets = family.buckets(vectors)
    probed = family.probed_buckets(vectors[100:150])
    assert (
        np.mean(
            [np.isin(vector_buckets, buckets).any(axis=1).mean() for buckets in probed]
        )
        < 0.05
    )


def test_recall_holds_beyond_tuning_queries_with_many_duplicates(cluster):
    matrix = make_clustered_vectors(1500, 16, 0.5)
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    df = cluster.createDataFrame(vectors.items(), SCHEMA)
    queries = df.filter("vec_id % 5 = 0")
    neighbours = find_nearest_neighbours(df, queries, tuning_queries=100, shard_rows=40)
    assert recall(neighbours.collect(), vectors, list(range(0, 1500, 5)), 10) >= 0.9


def test_edge_case_vectors_return_expected_neighbours(spark):
    grid = [
        (10 + n, [float(x), float(y)])
        for n, (x, y) in enumerate(product([1, 2], repeat=2))
    ]
    edge_cases = [
        (13, [9.0, 9.0]),
        (10, [1.0, 1.0]),
        (None, [1.0, 1.1]),
        (20, [1.0, 1.0, 1.0]),
    ]
    rows = [*grid, *edge_cases, (30, [1e6, 1.0]), *enumerate(INVALID_VECTORS)]
    df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA), "id", "rank")
    neighbours = find_nearest_neighbours(
        df, df.filter("vec_id <= 10 or vec_id = 20"), recall=0.1
    )
    expected = [
        (10, 1, 11, 1),
        (10, 2, 12, 1),
        (10, 3, 13, 2**0.5),
        (10, 4, 30, 1e6 - 1),
    ]
    assert sorted(neighbours.collect()) == expected


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], SCHEMA).limit(0)
    assert find_nearest_neighbours(empty_df, empty_df).isEmpty()


def test_query_meets_recall_target(spark, large_dir):
    vectors = dict(stored(large_dir, "embeddings", "vec_id", "embedding"))
    rows = embedding_neighbours(spark, large_dir).collect()
    assert recall(rows, vectors, [i for i in vectors if i % 100 == 0], 10) >= 0.9
