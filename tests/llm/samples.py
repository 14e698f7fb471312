"""Small synthetic test inputs covering edge cases. All texts, pages and vectors are made up."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string"
VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"

# Column names that the operators use internally, plus one that needs quoting.
INTERNAL_COLUMN_NAMES = [
    "row",
    "result",
    "doc",
    "variant",
    "node",
    "key",
    "name",
    "vector",
    "a.`b`",
]

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("inf"), 1.0],
]


def make_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    syllables = ["ta", "ré", "ол", "ing", "or", "字", "st", "e", "Un", "ly"]
    word_ids = (str(rng.randrange(vocabulary)) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids
    )


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    passage = make_text(1, 80)
    base = make_text(2, 300)
    edited = base.split()
    edited[150] = "changed"
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r ",
        "one",
        "One  TWO",
        "zero\x00byte no break em space \x1cseparator",
        base,
        base,
        " ".join(edited),
        base.replace(" ", " \n"),
        f"{passage} {make_text(3, 20)} {passage}",
        "echo " * 120,
        "ab cd " * 60,
        "x" * 700,
        f"{make_text(4, 40_000)} {passage} {make_text(5, 40_000)}",
        *(
            f"{make_text(seed, 12)} {passage} {make_text(-seed, 9)}"
            for seed in range(10, 40)
        ),
    ]
    duplicate_row = (500, make_text(6, 60))
    id_edge_cases = [
        (None, None),
        (None, make_text(7, 50)),
        (6, make_text(8, 50)),
        (-3, passage),
    ]
    return [*enumerate(texts), duplicate_row, duplicate_row, *id_edge_cases]


def make_clustered_vectors(
    count: int, dim: int, cluster_std: float, seed: int = 0
) -> np.ndarray:
    """Generate clustered vectors, skewed so that about a third fall in the first cluster."""
    rng = np.random.default_rng(seed)
    centroids = rng.standard_normal((count // 10, dim))
    cluster_ids = rng.integers(len(centroids), size=count) * (np.arange(count) % 3 > 0)
    return centroids[cluster_ids] + cluster_std * rng.standard_normal((count, dim))


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in [*INTERNAL_COLUMN_NAMES, *extra_columns]
        ),
    )


def assert_clashing_columns_preserved(rows: Iterable) -> None:
    assert {row[name] for row in rows for name in INTERNAL_COLUMN_NAMES} == {"mine"}


def values(rows: Iterable, *columns: str) -> Counter:
    """Count the value tuples of the given columns, for order-independent comparison."""
    return Counter(tuple(row[column] for column in columns) for row in rows)


def stored(folder: str, table: str, *columns: str) -> list[tuple]:
    column_values = pq.read_table(
        f"{folder}/{table}.parquet", columns=list(columns)
    ).to_pydict()
    return list(zip(*column_values.values()))


def min_id_per_component(ids: list, edges: Iterable[tuple[int, int]]) -> list:
    """Return the minimum id in each row's connected component. Edges are pairs of row indices."""
    components = [{node} for node in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return [
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    ]
