"""Hamming distance similarity join on 64-bit fingerprints, using a binary trie self-join.

Node pairs are expanded top-down and pruned once their prefixes exceed the maximum distance, which
eliminates very few pairs near the root. However, by the pigeonhole principle, fingerprints within
distance ``d`` match in at least one of ``d + 1`` bit blocks. One trie is therefore built per block,
with that block rotated to the front, and those first levels must match exactly.

Large node pairs are expanded with Spark joins. A pair that fits in one task is traversed locally.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.llm.arrays import run_bounds, union_sets
from strongroom.llm.tasks import Batches, Columns, map_batches, numbers, rebatch_by_keys
from strongroom.operators.rows import union_all
from strongroom.operators.skew import salted_join
from strongroom.sources.scratch import ScratchSpace

BITS = 64

_PAIR_KEYS = ["trie", "depth", "left", "right"]
_LEVELS_PER_JOIN = 4
_PAIRS_PER_BATCH = 2**14


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, task_rows: int, scratch: ScratchSpace
) -> DataFrame:
    """Return ``src``, ``dst`` edges spanning each cluster of similar fingerprints.

    Clusters are the connected components of the pairs within ``max_distance``. Each task reduces
    its matches to a spanning forest, so a dense cluster's edge count is linear in its size.

    Args:
        fingerprints: Distinct values of ``fingerprint``.
        task_rows: Maximum number of fingerprints under a node pair processed by a single task.
    """
    if not 0 <= max_distance < BITS or task_rows < 2:
        raise ValueError(
            f"max_distance must be below {BITS}, and task_rows at least 2."
        )
    block_bits = depth = BITS // (max_distance + 1)
    rotations = [
        _rotate_left(F.col("fingerprint"), trie * block_bits)
        for trie in range(max_distance + 1)
    ]
    paths = fingerprints.select(
        "fingerprint", F.posexplode(F.array(rotations)).alias("trie", "path")
    )

    roots = _compute_node_sizes(paths, depth).filter("size > 1")
    pairs = roots.selectExpr("trie", "node as left", "node as right", "size")
    leaf_dfs = []
    while True:
        pairs = scratch.keep(pairs)
        leaf_dfs.append(
            _join_leaves(paths, pairs.filter(F.col("size") <= task_rows), depth)
        )
        large_pairs = pairs.filter(F.col("size") > task_rows)
        if large_pairs.isEmpty():
            break
        levels = min(_LEVELS_PER_JOIN, BITS - depth)
        depth += levels
        pairs = _expand_node_pairs(
            large_pairs, _compute_node_sizes(paths, depth), levels, max_distance
        )

    leaves = (
        union_all(leaf_dfs)
        .repartition(*_PAIR_KEYS)
        .sortWithinPartitions(*_PAIR_KEYS, "path")
    )
    build_forests = partial(
        _build_spanning_forests, max_distance=max_distance, depth=block_bits
    )
    return map_batches(leaves, build_forests, "src long, dst long")


def _rotate_left(bits: Column, shift: int) -> Column:
    return F.shiftleft(bits, shift).bitwiseOR(
        F.shiftrightunsigned(bits, (BITS - shift) % BITS)
    )


def _with_trie_node(paths: DataFrame, depth: int) -> DataFrame:
    return paths.withColumn("node", F.shiftrightunsigned("path", BITS - depth))


def _compute_node_sizes(paths: DataFrame, depth: int) -> DataFrame:
    return (
        _with_trie_node(paths, depth)
        .groupBy("trie", "node")
        .agg(F.count("*").alias("size"))
    )


def _expand_node_pairs(
    pairs: DataFrame, children: DataFrame, levels: int, max_distance: int
) -> DataFrame:
    """Expand pairs by ``levels`` levels, keeping those with prefixes within ``max_distance``."""
    children = children.select(
        "trie", F.shiftrightunsigned("node", levels), "node", "size"
    )
    for side in ("left", "right"):
        side_children = children.toDF("trie", side, f"{side}_child", f"{side}_size")
        pairs = pairs.join(side_children, ["trie", side])
    pairs = pairs.selectExpr(
        "trie",
        "left_child as left",
        "right_child as right",
        "left_size + if(left_child = right_child, 0, right_size) as size",
    )
    return pairs.filter(
        f"left <= right and size > 1 and bit_count(left ^ right) <= {max_distance}"
    )


def _join_leaves(paths: DataFrame, pairs: DataFrame, depth: int) -> DataFrame:
    """Join each node pair to the fingerprints in its subtrees."""
    nodes = pairs.withColumn(
        "node", F.explode(F.array_distinct(F.array("left", "right")))
    )
    leaves = salted_join(
        _with_trie_node(paths, depth), nodes, ["trie", "node"], distinct=True
    )
    return leaves.withColumn("depth", F.lit(depth)).select(
        *_PAIR_KEYS, "node", "path", "fingerprint"
    )


def _build_spanning_forests(batches: Batches, max_distance: int, depth: int) -> Columns:
    for leaves in rebatch_by_keys(batches, _PAIR_KEYS):
        *pair_keys, node, path, fingerprint = numbers(
            leaves, *_PAIR_KEYS, "node", "path", "fingerprint"
        )
        pair_bounds = run_bounds(*pair_keys)
        node_bounds = run_bounds(*pair_keys, node)
        node_idx = np.searchsorted(node_bounds, pair_bounds)
        spans = (
            pair_bounds[:-1],
            node_bounds[node_idx[:-1] + 1],
            node_bounds[node_idx[1:] - 1],
            pair_bounds[1:],
        )

        roots = np.arange(len(leaves))
        for left, right in _traverse(
            path.view(np.uint64), np.stack(spans), depth, max_distance
        ):
            union_sets(roots, left, right)
        non_roots = np.flatnonzero(roots != np.arange(len(leaves)))
        yield fingerprint[non_roots], fingerprint[roots[non_roots]]


def _traverse(
    paths: np.ndarray, spans: np.ndarray, depth: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of leaf index pairs whose paths are within ``max_distance``.

    A node is a range of sorted ``paths``. For each pair, ``spans`` holds the start and end offsets
    of the left and right nodes, which share their first ``depth`` bits.
    """
    cumulative_ones = np.zeros((BITS, len(paths) + 1), np.int32)
    for level in range(depth, BITS):
        cumulative_ones[level, 1:] = np.cumsum(
            paths >> np.uint64(BITS - 1 - level) & np.uint64(1)
        )

    stack = [(depth, np.vstack([spans, np.zeros_like(spans[0])]).astype(np.int32))]
    while stack:
        level, pairs = stack.pop()
        if pairs.shape[1] > _PAIRS_PER_BATCH:
            stack += [(level, half) for half in np.array_split(pairs, 2, axis=1)]
            continue
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left = pairs[0, is_leaf_pair]
        right = pairs[2, is_leaf_pair]
        is_match = np.bitwise_count(paths[left] ^ paths[right]) <= max_distance
        yield left[is_match], right[is_match]
        if not is_leaf_pair.all():
            internal_pairs = pairs.compress(~is_leaf_pair, axis=1)
            stack.append(
                (
                    level + 1,
                    _get_child_pairs(
                        internal_pairs, cumulative_ones[level], max_distance
                    ),
                )
            )


def _get_child_pairs(
    pairs: np.ndarray, cumulative_ones: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the child node pairs within ``max_distance``, listing each unordered pair once."""
    left, left_end, right, right_end, distance = pairs
    left_split = left_end - (cumulative_ones[left_end] - cumulative_ones[left])
    right_split = right_end - (cumulative_ones[right_end] - cumulative_ones[right])
    children = np.hstack(
        [
            [left, left_split, right, right_split, distance],
            [left, left_split, right_split, right_end, distance + 1],
            [left_split, left_end, right, right_split, distance + 1],
            [left_split, left_end, right_split, right_end, distance],
        ]
    )
    left, left_end, right, right_end, distance = children
    is_candidate = (
        (left < left_end)
        & (right < right_end)
        & (left <= right)
        & (distance <= max_distance)
    )
    return children.compress(is_candidate, axis=1)
