"""Duplicate detection within a single bucket of range-partitioned suffixes.

Only the suffixes with a bucket's lowest or highest prefix (``lead``) can have matches in other
buckets. Their rows include the bytes still to be compared across buckets; other rows have null.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strongroom.llm.arrays import run_starts
from strongroom.llm.frames import KEY
from strongroom.llm.multikey import pack_strings, common_prefix_lengths, multikey_sort
from strongroom.llm.tasks import Columns, flatten_binary, numbers


class _Contexts(NamedTuple):
    """Text spans at ``start``, with ``back`` bytes before the anchor and ``ahead`` bytes from it.

    ``row`` is a context's row index in the bucket and ``place`` is its anchor's corpus-order rank.
    """

    row: np.ndarray
    place: np.ndarray
    doc: np.ndarray
    variant: np.ndarray
    start: np.ndarray
    back: np.ndarray
    ahead: np.ndarray

    @classmethod
    def of(cls, bucket: pa.RecordBatch) -> _Contexts:
        doc, variant, start = numbers(bucket, *KEY, "start")
        back, ahead = (
            pc.binary_length(bucket[name]).to_numpy() for name in ("before", "suffix")
        )
        order = np.lexsort((start + back, variant, doc))
        rank = np.empty(len(bucket), int)
        rank[order] = np.cumsum(
            run_starts(doc[order], variant[order], (start + back)[order])
        )
        return cls(np.arange(len(bucket)), rank, doc, variant, start, back, ahead)

    def take(self, indices: np.ndarray) -> _Contexts:
        return _Contexts(*(values[indices] for values in self))

    def spans(
        self,
        offset: np.ndarray | int,
        length: np.ndarray | int,
        unresolved: list | None = None,
    ) -> tuple:
        start = self.start + offset
        return (
            self.doc,
            self.variant,
            start,
            start + length,
            unresolved or pa.nulls(len(start)),
        )


def shared_leads(bucket: pa.RecordBatch) -> Columns:
    """Yield the rows whose ``lead`` may be duplicated.

    Up to two rows at each bucket boundary keep their ``lead`` for cross-bucket comparison.
    """
    order, is_new = multikey_sort(pack_strings(*flatten_binary(bucket["lead"])))
    run_id = np.cumsum(is_new) - 1
    index_in_run = np.arange(len(run_id)) - np.flatnonzero(is_new)[run_id]
    is_boundary = ((run_id == 0) | (run_id == run_id[-1])) & (index_in_run < 2)

    yield bucket.take(order[is_boundary]).columns
    shared = bucket.take(
        order[(np.bincount(run_id)[run_id] > 1) & ~is_boundary]
    ).drop_columns("lead")
    yield *shared.columns, pa.nulls(len(shared))


def repeated_spans(bucket: pa.RecordBatch, min_bytes: int, lead_bytes: int) -> Columns:
    """Yield spans that duplicate earlier ones in the bucket, and windows to check across buckets."""
    contexts = _Contexts.of(bucket)
    suffixes = pack_strings(*flatten_binary(bucket["suffix"]))
    data, bounds = flatten_binary(bucket["before"])
    reversed_before = pack_strings(data[::-1], len(data) - bounds[::-1])[::-1]

    # Inside a long repeat entire contexts are identical, which resolves all their windows at once.
    lengths = np.stack([contexts.back, contexts.ahead], axis=1).astype(np.uint64)
    corpus_order = np.argsort(contexts.place)
    order, is_new = multikey_sort(
        np.hstack([suffixes, reversed_before, lengths]), corpus_order
    )
    duplicates = contexts.take(
        order[_is_later_occurrence(contexts.place[order], is_new)]
    )
    yield duplicates.spans(0, duplicates.back + duplicates.ahead)

    lcp = common_prefix_lengths(suffixes[order[is_new]])
    prefix_id = np.cumsum(lcp < lead_bytes)
    is_boundary = (prefix_id == 1) | (prefix_id == prefix_id[-1])
    is_pending = is_boundary | (np.bincount(prefix_id)[prefix_id] > 1)
    pending = contexts.take(order[is_new][is_pending])
    window_ids = _assign_window_ids(
        lcp[is_pending], reversed_before[pending.row], min_bytes
    )
    yield from _find_repeated_windows(
        bucket, pending, is_boundary[is_pending], window_ids, min_bytes
    )


def _assign_window_ids(
    forward_lcp: np.ndarray, reversed_before: np.ndarray, min_bytes: int
) -> Iterator[np.ndarray]:
    """Yield ids for the windows that start 0, 1, 2, ... bytes before their anchors.

    Identical windows start the same distance before their anchors, and only they share an id: they
    fall in the same longest common prefix (LCP) interval both forwards and backwards.
    """
    order, _ = multikey_sort(reversed_before)
    backward_lcp = common_prefix_lengths(reversed_before[order])
    rank = np.argsort(order)
    for lookback in range(min_bytes):
        forward_ids = np.cumsum(forward_lcp < min_bytes - lookback)
        yield forward_ids * (len(order) + 1) + np.cumsum(backward_lcp < lookback)[rank]


def _find_repeated_windows(
    bucket: pa.RecordBatch,
    contexts: _Contexts,
    is_boundary: np.ndarray,
    ids_by_lookback: Iterator[np.ndarray],
    min_bytes: int,
) -> Columns:
    boundary_rows = bucket.take(contexts.row[is_boundary])
    texts = pc.binary_join_element_wise(
        boundary_rows["before"], boundary_rows["suffix"], b""
    )
    texts = dict(zip(np.flatnonzero(is_boundary), texts.to_pylist()))

    # Pad with a false column on each side, so every run of repeated windows has a start and an end.
    is_repeated = np.zeros((len(is_boundary), contexts.back.max() + 3), bool)
    for lookback, window_ids in zip(range(contexts.back.max() + 1), ids_by_lookback):
        offsets = contexts.back - lookback
        candidates = np.flatnonzero(
            (offsets >= 0) & (contexts.ahead >= min_bytes - lookback)
        )
        candidates = candidates[
            np.lexsort((contexts.place[candidates], window_ids[candidates]))
        ]
        is_new = run_starts(window_ids[candidates])
        duplicates = candidates[
            _is_later_occurrence(contexts.place[candidates], is_new)
        ]
        is_repeated[duplicates, offsets[duplicates] + 1] = True

        if len(earliest := candidates[is_new & is_boundary[candidates]]):
            substrings = [
                texts[row][offsets[row] : offsets[row] + min_bytes] for row in earliest
            ]
            yield contexts.take(earliest).spans(
                offsets[earliest], min_bytes, substrings
            )

    rows, edges = np.nonzero(np.diff(is_repeated))
    yield contexts.take(rows[::2]).spans(
        edges[::2], edges[1::2] - edges[::2] - 1 + min_bytes
    )


def _is_later_occurrence(positions: np.ndarray, is_new: np.ndarray) -> np.ndarray:
    """Return a mask of the positions that come after the first in their run of equal strings."""
    return positions != positions[is_new][np.cumsum(is_new) - 1]
