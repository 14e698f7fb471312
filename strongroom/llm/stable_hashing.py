"""Locality-sensitive hashing (LSH) with Gaussian projections and multi-probe lookup.

The hash functions follow Datar, Immorlica, Indyk and Mirrokni (SoCG 2004), and the query-directed
probing follows Lv, Josephson, Wang, Charikar and Li (VLDB 2007).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np

from strongroom.llm.arrays import mix64

_MAX_HASHES = 48

# Slot width, as a multiple of the radius that contains most true neighbours.
_WIDTH_IN_DISTANCES = 3
_NEIGHBOUR_QUANTILE = 0.9


@dataclass(frozen=True)
class HashFamily:
    """LSH family of ``tables`` tables, each binning ``hashes`` projections into ``width`` slots.

    A bucket id is a random linear combination of its slot indices, so moving to the next slot adds
    a constant. With zero hashes, each table is a single bucket.
    """

    tables: int = 1
    hashes: int = 0
    probes: int = 1
    width: float = 1.0
    seed: int = 0

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each table."""
        return replace(self, probes=1).probed_buckets(vectors)

    def probed_buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the buckets to probe for each vector, ordered by table, then most likely first."""
        buckets = next(islice(self.probes_by_hashes(vectors), self.hashes, None))
        return mix64(buckets).reshape(len(vectors), -1).view(np.int64)

    def probes_by_hashes(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the best probes, shaped (vector, table, probe), for 0, 1, 2, ... hash functions.

        A probe's cost is the sum of the squared distances to the slot boundaries it crosses.
        Cheaper probes are more likely to contain a neighbour. Staying in a slot costs nothing, so
        the cheapest probes for n hashes extend the cheapest probes for n - 1.
        """
        rng = np.random.default_rng([self.seed, vectors.shape[1]])
        table_offsets = rng.integers(2**64, size=(self.tables, 1), dtype=np.uint64)
        buckets = np.tile(table_offsets, (len(vectors), 1, 1))
        costs = np.zeros(buckets.shape, np.float32)
        yield buckets
        for _ in range(self.hashes):
            directions = rng.standard_normal((vectors.shape[1], self.tables))
            step = rng.integers(2**64, size=(self.tables, 1), dtype=np.uint64)
            projected = vectors @ directions / self.width + rng.random(self.tables)
            slot, frac = np.divmod(
                np.nan_to_num(projected).clip(-(2**62), 2**62)[..., None], 1
            )
            buckets = buckets + slot.astype(np.int64).view(np.uint64) * step
            if self.probes > 1:
                frac = frac.astype(np.float32)
                costs = np.dstack([costs, costs + frac**2, costs + (1 - frac) ** 2])
                buckets = np.dstack([buckets, buckets - step, buckets + step])
                cheapest = np.argsort(costs, kind="stable")[..., : self.probes]
                costs, buckets = (
                    np.take_along_axis(v, cheapest, 2) for v in (costs, buckets)
                )
            yield buckets


def fit_hash_family(
    samples: list[tuple[np.ndarray, np.ndarray]],
    tables: int,
    probes: int,
    recall: float,
    seed: int,
) -> HashFamily:
    """Fit the hash family with the smallest buckets that still meets the target ``recall``.

    Args:
        samples: Ground truth, as pairs of a query vector and the matrix of its true neighbours.
    """
    if not samples:
        return HashFamily()
    distances = np.concatenate(
        [np.linalg.norm(nbrs - query, axis=1) for query, nbrs in samples]
    )
    distances = distances[(distances > 0) & np.isfinite(distances)]
    radius = np.quantile(distances, _NEIGHBOUR_QUANTILE) if len(distances) else 1.0
    family = HashFamily(
        tables, _MAX_HASHES, probes, float(_WIDTH_IN_DISTANCES * radius), seed
    )

    hits = np.zeros(_MAX_HASHES + 1)
    for dim in {len(query) for query, _ in samples}:
        queries, neighbours = zip(*(pair for pair in samples if len(pair[0]) == dim))
        query_idx = np.repeat(
            np.arange(len(queries)), [len(nbrs) for nbrs in neighbours]
        )
        probed = family.probes_by_hashes(np.stack(queries))
        nbr_buckets = replace(family, probes=1).probes_by_hashes(np.vstack(neighbours))
        hits += [
            (p[query_idx] == b).any(axis=(1, 2)).sum()
            for p, b in zip(probed, nbr_buckets)
        ]
    meets_recall = np.logical_and.accumulate(hits >= recall * hits[0])
    return replace(family, hashes=int(meets_recall.sum()) - 1)
