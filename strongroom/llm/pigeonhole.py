"""Find near-duplicate embeddings using an exact subspace pigeonhole join.

Unit vectors with cosine similarity of at least ``t`` have a squared distance of at most ``2 - 2t``.
When they are split into ``m`` blocks of coordinates, at least one block must therefore be within
``1 / m`` of that bound. A random rotation first spreads the variance evenly, so that no block is
uninformative.

Each block is range-joined on a grid, and every candidate pair is verified on the original vectors.
A pair is processed only in its first matching block and in a single cell of that block, so links
can be counted locally without materializing all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.llm.arrays import mix64, run_bounds, union_sets
from strongroom.llm.components import propagate_component_min
from strongroom.llm.frames import pack_row_struct, passes
from strongroom.llm.tasks import Batches, Columns, map_batches, numbers, rebatch_by_keys
from strongroom.llm.vectors import (
    to_list_array,
    as_matrix,
    rebatch_by_dimension,
    is_valid_vector,
)
from strongroom.operators.skew import salted_join, deterministic_salt
from strongroom.sources.scratch import materialize

_ADDED_COLUMNS = ["n_links", "component_id", "kept"]

_CELL_KEYS = ["scope", "block", "cell"]
_TILE_KEYS = [*_CELL_KEYS, "low_lane", "high_lane"]

# Quantize rotated coordinates to this many steps per unit so comparisons agree across tasks.
_QUANTIZATION_STEPS = 2**14

_CELL_WIDTH_IN_RADII = 2
_STRIP_ROWS = 128


@dataclass(frozen=True)
class _Subspaces:
    """Parameters for splitting vectors into blocks and deriving the per-block match radius."""

    threshold: float
    block_length: int
    seed: int

    def points(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize, rotate and quantize vectors into shape (vector, block, coordinate)."""
        rotation = _random_rotation(vectors.shape[1], self.block_length, self.seed)
        rotated = np.rint(
            _l2_normalize(vectors) @ rotation * _QUANTIZATION_STEPS
        ).astype(np.int16)
        return rotated.reshape(len(vectors), -1, self.block_length)

    def radius(self, num_blocks: int) -> int:
        """Return the per-block radius in quantization steps, with a margin for rounding error."""
        block_radius = np.sqrt((2 - 2 * self.threshold) / num_blocks)
        return int(_QUANTIZATION_STEPS * block_radius + np.sqrt(self.block_length)) + 2


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    block_length: int = 8,
    cell_rows: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Link rows with cosine similarity of at least ``threshold`` and find connected components.

    Vectors that are null, zero or have non-finite values are never linked, and only vectors of the
    same dimension are compared. Every row is counted regardless of its id, so duplicate rows are
    linked to each other.

    Args:
        within: Blocking column. Linked rows must have the same non-null value in it.
        block_length: Coordinates per block. Longer blocks shuffle fewer copies of each vector.
        cell_rows: Target number of distinct vectors per grid cell. Larger cells are joined in
            tiles. Neither this value nor the seed affects the result.

    Returns:
        Every input row with ``n_links``, the number of other rows linked to it; ``component_id``,
        the smallest id in its connected component; and ``kept``, whether that is the row's own id.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine lies between -1 and 1.")
    label = F.col(within) if within else F.lit(0)
    rows = vectors.select(
        pack_row_struct(vectors, _ADDED_COLUMNS),
        F.col("vec_id").cast("long").alias("id"),
        label.alias("label"),
        F.col("embedding").alias("vector"),
        (label.isNotNull() & is_valid_vector("embedding")).alias("usable"),
    )
    valid_df = rows.filter("usable")

    with passes(vectors.sparkSession) as scratch:
        nodes = valid_df.groupBy("label", "vector").agg(
            F.count("*").alias("copies"), F.min("id").alias("component_id")
        )
        nodes = scratch.keep(nodes.withColumn("node", F.monotonically_increasing_id()))
        spaces = _Subspaces(threshold, block_length, seed)
        tiles = _assign_tiles(
            scratch.keep(_with_grid_cells(nodes, spaces, cell_rows)), cell_rows
        )
        link = partial(_link_tiles, spaces=spaces)
        tile_links = scratch.keep(
            map_batches(tiles, link, "node long, root long, links long")
        )

        edges = tile_links.select("node", "root").toDF("src", "dst")
        components = propagate_component_min(
            nodes.select("node", "component_id"), edges, scratch
        )
        link_counts = tile_links.groupBy("node").agg(F.sum("links").alias("links"))
        n_links = (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links")
        nodes = (
            nodes.drop("component_id")
            .join(components, "node")
            .join(link_counts, "node", "left")
        )
        nodes = materialize(nodes.select("label", "vector", n_links, "component_id"))

    linked_df = salted_join(
        valid_df, nodes, ["label", "vector"], salt=deterministic_salt(rows.select("id"))
    )
    linked_df = linked_df.select("row", "id", "n_links", "component_id")
    invalid_df = rows.filter("not usable").select("row", "id", F.lit(0), "id")
    is_canonical = F.equal_null("id", "component_id")
    return (
        linked_df.union(invalid_df)
        .withColumn("kept", is_canonical)
        .select("row.*", *_ADDED_COLUMNS)
    )


def _with_grid_cells(nodes: DataFrame, spaces: _Subspaces, cell_rows: int) -> DataFrame:
    """Add each node's comparison group (``scope``), quantized ``point`` and cells (``places``)."""
    nodes = nodes.withColumn("length", F.size("vector"))
    # Each additional grid axis roughly halves the number of vectors per cell.
    num_axes = F.ceil(F.log2(F.count("*") / cell_rows)).cast("int").alias("axes")
    scopes = nodes.groupBy("label", "length").agg(
        F.min("node").alias("scope"), num_axes
    )
    scoped = salted_join(nodes, scopes, ["label", "length"], distinct=True)
    scoped = scoped.select("scope", "node", "copies", "vector", "axes")
    schema = (
        f"{scoped.schema.toDDL()}, point array<short>, "
        "places array<struct<block: int, cell: long, visiting: long>>"
    )
    return map_batches(scoped, partial(_compute_grid_cells, spaces=spaces), schema)


def _assign_tiles(nodes: DataFrame, cell_rows: int) -> DataFrame:
    """Hash each cell's vectors into buckets (``lane``), replicating into a tile per bucket pair."""
    entries = nodes.select("scope", "node", F.inline("places"))
    cells = entries.groupBy(*_CELL_KEYS).count().filter("count > 1")
    cells = cells.select(*_CELL_KEYS, F.ceil(F.col("count") / cell_rows).alias("lanes"))
    tiled = (
        salted_join(entries, cells, _CELL_KEYS, distinct=True)
        .withColumn("lane", F.pmod(F.xxhash64("node"), F.col("lanes")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)))
        .withColumn("low_lane", F.least("lane", "other"))
        .withColumn("high_lane", F.greatest("lane", "other"))
        .select(*_TILE_KEYS, "lane", "visiting", "node")
    )
    with_vectors = tiled.join(nodes.select("node", "copies", "vector", "point"), "node")
    return with_vectors.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS)


def _compute_grid_cells(batches: Batches, spaces: _Subspaces) -> Columns:
    """Assign each block of a vector to its grid cells.

    A block is also replicated to the next cell along an axis if that cell is within the radius.
    ``visiting`` is a bitmask of the axes along which a replica is offset from its original cell.
    """
    for batch, vectors in rebatch_by_dimension(batches):
        points = spaces.points(vectors)
        num_rows, num_blocks, block_length = points.shape
        radius = spaces.radius(num_blocks)
        num_axes = batch["axes"].to_numpy()
        width = _CELL_WIDTH_IN_RADII * radius

        row, block = np.divmod(
            np.arange(num_rows * num_blocks, dtype=np.int32), num_blocks
        )
        cell, replica_mask = np.zeros(len(row), np.uint64), np.zeros(len(row), np.int64)
        for axis in range(min(num_axes.max(), block_length)):
            coords = points[row, block, axis].astype(np.int64) * (axis < num_axes[row])
            near_boundary = np.flatnonzero(coords % width + radius >= width)
            cell_indices = np.append(
                coords // width, coords[near_boundary] // width + 1
            )
            row, block, cell = (
                np.append(values, values[near_boundary])
                for values in (row, block, cell)
            )
            replica_mask = np.append(
                replica_mask, replica_mask[near_boundary] | 1 << axis
            )
            cell = mix64(cell + np.uint64(1)) + cell_indices.view(np.uint64)

        fields = {"block": block, "cell": cell.view(np.int64), "visiting": replica_mask}
        assignments = pa.record_batch(fields).to_struct_array().take(np.argsort(row))
        point = to_list_array(
            points.ravel(), np.full(num_rows, num_blocks * block_length)
        )
        yield *batch.columns, point, to_list_array(assignments, np.bincount(row))


def _link_tiles(batches: Batches, spaces: _Subspaces) -> Columns:
    """Emit each linked node in a tile with its union-find root and count of linked rows."""
    for tiles in rebatch_by_keys(batches, _TILE_KEYS):
        bounds = run_bounds(*numbers(tiles, *_TILE_KEYS))
        for start, end in zip(bounds, bounds[1:]):
            tile = tiles[start:end]
            node, copies = numbers(tile, "node", "copies")
            roots = np.arange(len(tile))
            link_counts = np.zeros(len(tile), np.int64)
            for left, right in _range_join(tile, spaces):
                np.add.at(link_counts, left, copies[right])
                np.add.at(link_counts, right, copies[left])
                union_sets(roots, left, right)
            linked = np.flatnonzero(link_counts)
            yield node[linked], node[roots[linked]], link_counts[linked]


def _range_join(
    tile: pa.RecordBatch, spaces: _Subspaces
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the matching pairs owned by this tile, using a sweep along the block's last axis."""
    normalized = _l2_normalize(as_matrix(tile["vector"]))
    points = (
        as_matrix(tile["point"])
        .reshape(len(tile), -1, spaces.block_length)
        .swapaxes(0, 1)
    )
    bucket, replica_mask = numbers(tile, "lane", "visiting")
    block = tile["block"][0].as_py()
    radius = spaces.radius(len(points))
    is_diagonal_tile = tile["low_lane"][0] == tile["high_lane"][0]

    order = np.argsort(points[block, :, -1])
    sorted_points = points[block, order]
    window_ends = np.searchsorted(
        sorted_points[:, -1], sorted_points[:, -1] + radius, "right"
    )
    for start in range(0, len(order), _STRIP_ROWS):
        end = min(start + _STRIP_ROWS, len(order))
        pairs = _within_radius(
            sorted_points[start:end],
            sorted_points[start : window_ends[end - 1]],
            radius,
        )
        pairs[:, : end - start] &= ~np.tri(end - start, dtype=bool)
        rows = np.flatnonzero(pairs.any(axis=1))
        columns = np.flatnonzero(pairs.any(axis=0))
        if not len(rows):
            continue
        pairs = pairs[np.ix_(rows, columns)]
        left = order[start + rows]
        right = order[start + columns]

        pairs &= replica_mask[left, None] & replica_mask[right] == 0
        pairs &= (bucket[left, None] != bucket[right]) | is_diagonal_tile
        for earlier_block in points[:block]:
            if pairs.any():
                pairs &= ~_within_radius(
                    earlier_block[left], earlier_block[right], radius
                )
        if pairs.any():
            rows, columns = np.nonzero(
                pairs & (normalized[left] @ normalized[right].T >= spaces.threshold)
            )
            yield left[rows], right[columns]


def _within_radius(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Return a mask of point pairs within ``radius``. Integer coordinates make this exact."""
    products = 2 * left @ right.T - (right**2).sum(axis=1)
    return products >= (left**2).sum(axis=1)[:, None] - radius**2


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    # Scaling by a power of two is exact and keeps the squared norm from over- or underflowing.
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors, -exponents)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@lru_cache(maxsize=8)
def _random_rotation(dim: int, block_length: int, seed: int) -> np.ndarray:
    """Build a random distance-preserving map, padding ``dim`` to a multiple of ``block_length``."""
    padded_dim = -(-dim // block_length) * block_length
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((padded_dim, dim)))
    return (q * np.sign(np.diag(r))).T
