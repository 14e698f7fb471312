"""Exact top-k search over sparse vectors with a block-max index (Ding and Suel, SIGIR 2011)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from strongroom.llm.arrays import concat_ranges, run_bounds

# Term ids in ascending order and their positive weights.
SparseVector = tuple[np.ndarray, np.ndarray]


class BlockMaxIndex:
    """An inverted index whose posting lists are split into aligned blocks of vector ids.

    Each posting list segment stores its maximum weight, giving an upper bound on a block's scores
    without reading its postings. Blocks are scored in descending order of upper bound until no
    remaining block can affect the top k.
    """

    def __init__(
        self, vectors: Sequence[SparseVector], terms: int, block_size: int = 64
    ) -> None:
        vector_ids = np.repeat(
            np.arange(len(vectors)), [len(term_ids) for term_ids, _ in vectors]
        )
        term_ids = np.concatenate(
            [np.empty(0, int), *(term_ids for term_ids, _ in vectors)]
        )
        weights = np.concatenate([np.empty(0), *(weights for _, weights in vectors)])
        order = np.argsort(term_ids, kind="stable")
        self._owners = vector_ids[order].astype(np.int32)
        self._weights = weights[order]

        self._piece_bounds = run_bounds(term_ids[order], self._owners // block_size)
        starts = self._piece_bounds[:-1]
        self._piece_blocks = self._owners[starts] // block_size
        self._piece_maxima = np.maximum.reduceat(self._weights, starts)
        self._term_bounds = np.searchsorted(
            term_ids[order][starts], np.arange(terms + 1)
        )

    def nearest(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and dot products of up to ``k`` top vectors with a positive score.

        Results are sorted by descending score, with ties broken by lowest id.
        """
        terms, weights = query
        counts = self._term_bounds[terms + 1] - self._term_bounds[terms]
        segments = concat_ranges(self._term_bounds[terms], counts)
        query_weights = np.repeat(weights, counts)
        blocks = self._piece_blocks[segments]
        upper_bounds = np.bincount(blocks, query_weights * self._piece_maxima[segments])
        pending_blocks = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]

        top_ids = np.empty(0, int)
        top_scores = np.empty(0)
        batch_size = k
        while len(pending_blocks):
            in_batch = np.isin(blocks, pending_blocks[:batch_size])
            batch_ids, batch_scores = self._score(
                segments[in_batch], query_weights[in_batch]
            )
            top_ids = np.append(top_ids, batch_ids)
            top_scores = np.append(top_scores, batch_scores)
            ranking = np.lexsort((top_ids, -top_scores))[:k]
            top_ids = top_ids[ranking]
            top_scores = top_scores[ranking]

            pending_blocks = pending_blocks[batch_size:]
            batch_size = 2 * batch_size
            if len(top_ids) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= top_scores[-1]
                ]
        return top_ids, top_scores

    def _score(
        self, segments: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the vector ids and dot products for the given posting list segments.

        Terms are summed in the same order as for the upper bounds, so floating-point rounding
        cannot push a score above its bound.
        """
        starts = self._piece_bounds[segments]
        counts = self._piece_bounds[segments + 1] - starts
        postings = concat_ranges(starts, counts)
        vector_ids, inverse = np.unique(self._owners[postings], return_inverse=True)
        return vector_ids, np.bincount(
            inverse, np.repeat(query_weights, counts) * self._weights[postings]
        )
