from __future__ import annotations

from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pytest

from strongroom.definitions import sql_definition
from strongroom.llm.pigeonhole import find_near_duplicate_vectors
from strongroom.llm.queries import embedding_dedup
from tests.llm.samples import (
    INVALID_VECTORS,
    VECTOR_SCHEMA,
    assert_clashing_columns_preserved,
    make_clustered_vectors,
    min_id_per_component,
    values,
    with_conflicting_columns,
)


def brute_force(rows: list[tuple], threshold: float) -> Counter:
    unit_vectors = {
        idx: (label, np.array(vector) / np.linalg.norm(vector))
        for idx, (_, vector, label) in enumerate(rows)
        if label is not None and vector not in INVALID_VECTORS
    }
    edges = [
        (left, right)
        for (left, (left_label, left_vec)), (
            right,
            (right_label, right_vec),
        ) in combinations(unit_vectors.items(), 2)
        if left_label == right_label
        and len(left_vec) == len(right_vec)
        and left_vec @ right_vec >= threshold
    ]
    ids = [row[0] for row in rows]
    degrees = Counter(node for edge in edges for node in edge)
    components = zip(ids, min_id_per_component(ids, edges))
    return Counter(
        (vec_id, degrees[idx], min_id, vec_id == min_id)
        for idx, (vec_id, min_id) in enumerate(components)
    )


def near_threshold_rows(dim: int) -> list[tuple]:
    """Generate clusters with cosine similarities on both sides of 0.98 and widely varying norms."""
    matrix = make_clustered_vectors(450, dim, 0.15) * np.logspace(-3, 3, 450)[:, None]
    return [(idx, vector, idx % 2) for idx, vector in enumerate(matrix.tolist())]


@pytest.mark.parametrize("cell_rows", [20, 8192])
def test_edge_case_vectors_match_brute_force(cluster, cell_rows):
    rows = near_threshold_rows(20)
    duplicate = rows[0][1]
    rows += [(1000 + idx, duplicate, 0) for idx in range(50)]
    rows += [
        rows[1],
        (None, duplicate, 0),
        (2, duplicate, 0),
        (2000, duplicate, None),
        (2001, duplicate, None),
    ]
    rows += [(2002, [1.0, 2.0], 0), (2003, [2.0, 4.0], 0), (None, None, None)]
    rows += [(3000 + idx, vector, 0) for idx, vector in enumerate(INVALID_VECTORS * 2)]
    df = with_conflicting_columns(
        cluster.createDataFrame(rows, VECTOR_SCHEMA), "kept", "id"
    )

    actual = find_near_duplicate_vectors(
        df, within="label", cell_rows=cell_rows
    ).collect()
    assert values(actual, "vec_id", "n_links", "component_id", "kept") == brute_force(
        rows, 0.98
    )
    assert_clashing_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(
        spark.createDataFrame([], VECTOR_SCHEMA).limit(0)
    ).isEmpty()


def test_query_matches_sql_definition(spark, tmp_path):
    df = spark.createDataFrame(
        near_threshold_rows(64), VECTOR_SCHEMA.replace("double", "float")
    )
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    with duckdb.connect() as conn:
        conn.read_parquet(f"{tmp_path}/embeddings.parquet/*.parquet").create_view(
            "embeddings"
        )
        expected = conn.sql(sql_definition("embedding_dedup")).fetchall()
    assert sorted(embedding_dedup(spark, str(tmp_path)).collect()) == sorted(expected)
    assert 50 < sum(kept for *_, kept in expected) < 400
