"""Sort byte strings with multikey quicksort (Bentley and Sedgewick, SODA 1997)."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from strongroom.llm.arrays import concat_ranges

LETTER_BYTES = 8


def pack_strings(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Pack the strings delimited by ``offsets`` into zero-padded rows of eight-byte keys."""
    lengths = np.diff(offsets).astype(np.int32)
    width = -(-int(lengths.max(initial=1)) // LETTER_BYTES) * LETTER_BYTES
    strings = sliding_window_view(np.pad(data, (0, width)), width)[offsets[:-1]]
    strings *= np.arange(width, dtype=np.int32) < lengths[:, None]
    return strings.view(">u8").astype(np.uint64)


def common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return each padded row's common prefix length in bytes with the prior row; -1 for row 0."""
    string_bytes = strings.astype(">u8").view(np.uint8)
    mismatches = np.pad(
        string_bytes[1:] != string_bytes[:-1], ((0, 0), (0, 1)), constant_values=True
    )
    return np.append(-1, mismatches.argmax(axis=1))


def multikey_sort(
    strings: np.ndarray, tie_order: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and a mask marking the first sorted row of each distinct string.

    Each partition is split three ways on one eight-byte key. Only rows equal to the pivot advance
    to the next key, so a common prefix is read once. Each step is vectorized across all active
    partitions.

    Args:
        tie_order: A permutation of all row indices used to break ties. Defaults to input order.
    """
    num_rows, width = strings.shape
    order = np.arange(num_rows)
    is_run_start = np.zeros(num_rows, bool)
    flat_keys = strings.ravel()
    rng = np.random.default_rng(0)

    indices = np.arange(num_rows) if tie_order is None else tie_order
    starts, sizes, depths = np.array([0]), np.array([num_rows]), np.array([0])
    while len(indices):
        keys = flat_keys[indices * width + np.repeat(depths, sizes)]
        offsets = np.cumsum(sizes) - sizes
        a, b, c = keys[offsets + (rng.random((3, len(sizes))) * sizes).astype(int)]
        medians = np.clip(a, np.minimum(b, c), np.maximum(b, c))
        pivots = np.repeat(medians, sizes)

        masks = keys < pivots, keys == pivots, keys > pivots
        num_less, num_equal, num_greater = (
            np.add.reduceat(mask, offsets, dtype=int) for mask in masks
        )
        indices = np.concatenate([indices.compress(mask) for mask in masks])
        starts = np.concatenate(
            [starts, starts + num_less, starts + num_less + num_equal]
        )
        depths = np.concatenate([depths, depths + 1, depths])
        sizes = np.concatenate([num_less, num_equal, num_greater])

        is_active = (sizes > 1) & (depths < width)
        finished = np.flatnonzero(~is_active & (sizes > 0))
        is_active_row = np.repeat(is_active, sizes)
        order[concat_ranges(starts[finished], sizes[finished])] = indices.compress(
            ~is_active_row
        )
        is_run_start[starts[finished]] = True
        indices = indices.compress(is_active_row)
        starts, sizes, depths = (
            values.compress(is_active) for values in (starts, sizes, depths)
        )
    return order, is_run_start
