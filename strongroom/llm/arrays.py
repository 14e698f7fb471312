"""NumPy helpers shared by the executor-side code of several operators."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

# Maximum number of windows processed per chunk, regardless of document length.
_CHUNK_SIZE = 2**16


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIER_2
    return values ^ (values >> np.uint64(31))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the last run's end offset."""
    return np.append(np.flatnonzero(run_starts(*columns)), len(columns[0]))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each ``(start, count)`` pair."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    if not len(starts):
        return []
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = starts[1:] > ends[:-1]
    return list(
        zip(starts[np.r_[True, gaps]].tolist(), ends[np.r_[gaps, True]].tolist())
    )


def gaps_between(spans: list[tuple[int, int]], length: int) -> list[tuple[int, int]]:
    """Return the intervals of ``range(length)`` not covered by the sorted, disjoint spans."""
    bounds = [0, *(bound for span in spans for bound in span), length]
    return [
        (start, end) for start, end in zip(bounds[::2], bounds[1::2]) if start < end
    ]


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of ``left[i]`` and ``right[i]`` in place. Each root is its set's minimum."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows in a document that share the same anchor."""

    document: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def iter_overlapping_chunks(
    tokens: np.ndarray, window: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(offset, chunk)`` pairs, overlapping so each window is in exactly one chunk."""
    for offset in range(0, len(tokens) - window + 1, _CHUNK_SIZE):
        yield offset, tokens[offset : offset + _CHUNK_SIZE + window - 1]


def find_anchor_runs(
    anchors: np.ndarray, offset: int, bounds: np.ndarray, window: int
) -> AnchorRuns:
    """Find the anchor runs in a chunk, excluding windows that cross a document boundary.

    Args:
        anchors: The anchor of each window, starting at token ``offset``.
        bounds: Document boundaries; document ``i`` spans tokens ``bounds[i]:bounds[i + 1]``.
    """
    is_run_start = run_starts(anchors)
    split_points = np.concatenate([bounds, bounds - window + 1]) - offset
    is_run_start[split_points[(split_points >= 0) & (split_points < len(anchors))]] = (
        True
    )

    starts = np.flatnonzero(is_run_start)
    counts = np.diff(starts, append=len(anchors))
    doc_idx = np.searchsorted(bounds, offset + starts, "right") - 1
    in_doc = offset + starts + window <= bounds[doc_idx + 1]
    doc_idx, starts = doc_idx[in_doc], starts[in_doc]
    return AnchorRuns(
        doc_idx, offset + starts - bounds[doc_idx], counts[in_doc], anchors[starts]
    )
