"""Approximate nearest neighbour search under Euclidean distance using multiprobe LSH.

The buckets of all hash tables are partitioned across shards. Each query is routed only to the
shards holding the buckets it probes. Within a shard, candidates from all tables are merged and
ranked by exact distance, so only each shard's top results are shuffled again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.llm.arrays import concat_ranges, run_bounds
from strongroom.llm.frames import passes
from strongroom.llm.stable_hashing import HashFamily, fit_hash_family
from strongroom.llm.tasks import Batches, Columns, map_batches, numbers, rebatch_by_keys
from strongroom.llm.vectors import (
    to_list_array,
    as_matrix,
    rebatch_by_dimension,
    is_valid_vector,
)
from strongroom.operators.rows import top_per_key
from strongroom.operators.skew import salted_join
from strongroom.sources.scratch import ScratchSpace, materialize

_SHARD_KEYS = ["length", "shard"]
_TILE_KEYS = [*_SHARD_KEYS, "row_block", "query_block"]


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    num_tables: int = 4,
    num_probes: int = 128,
    recall: float = 0.96,
    tuning_queries: int = 256,
    shard_rows: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Find each query's ``k`` nearest vectors among the buckets it probes.

    Every vector is indexed. Queries with fewer than ``k`` results fall back to brute-force search.

    Rows are ignored if the id is null or the vector is null, zero or has non-finite values. Only
    vectors of the same dimension are compared. Rows sharing an id are treated as one item, which
    is never its own neighbour and whose distance is the minimum over its vectors.

    Args:
        num_probes: Number of buckets probed per table.
        recall: Target recall. Buckets are made as small as this target allows.
        tuning_queries: Maximum number of queries used to measure recall against brute force.
        shard_rows: Target vectors per shard. Larger shards are searched in blocks twice this size.

    Returns:
        ``query_id``, 1-based ``rank``, ``vec_id`` and the exact ``distance``. Ties are broken by
        the smaller id.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("Ask for at least one neighbour and a recall between 0 and 1.")
    with passes(vectors.sparkSession) as scratch:
        # Among duplicates of a vector, only the k + 1 smallest ids can appear in any result.
        rows = top_per_key(
            _prepare_vectors(vectors), ["vector"], ["id"], k + 1, "copy"
        ).drop("copy")
        rows, queries = scratch.keep(rows), scratch.keep(_prepare_vectors(queries))
        search = partial(_search, rows, k=k, shard_rows=shard_rows, scratch=scratch)

        sample = scratch.keep(
            queries.orderBy(F.xxhash64("id", "vector")).limit(tuning_queries)
        )
        ground_truth = _collect_ground_truth(search(sample, HashFamily()), rows, sample)
        family = fit_hash_family(ground_truth, num_tables, num_probes, recall, seed)
        results = materialize(search(queries, family))

        complete_ids = results.filter(F.col("rank") == k).select(
            F.col("query_id").alias("id")
        )
        fallback_queries = scratch.keep(queries.join(complete_ids, "id", "left_anti"))
        if fallback_queries.isEmpty():
            return results
        complete_results = results.join(
            fallback_queries.select(F.col("id").alias("query_id")),
            "query_id",
            "left_anti",
        )
        return materialize(
            complete_results.union(search(fallback_queries, HashFamily()))
        )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    valid_df = vectors.filter(
        F.col("vec_id").isNotNull() & is_valid_vector("embedding")
    )
    return (
        valid_df.select(F.col("vec_id").cast("long"), "embedding")
        .toDF("id", "vector")
        .distinct()
    )


def _collect_ground_truth(
    exact_results: DataFrame, rows: DataFrame, sample: DataFrame
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Collect each sampled query vector with the vectors of its ``k`` exact neighbours."""
    # The sample size bounds both broadcasts and the data collected to the driver.
    with_queries = exact_results.join(
        F.broadcast(sample.toDF("query_id", "query")), "query_id"
    )
    pairs = rows.toDF("vec_id", "vector").join(F.broadcast(with_queries), "vec_id")
    pairs = pairs.filter(F.size("vector") == F.size("query")).groupBy(
        "query_id", "query", "vec_id"
    )
    by_query = pairs.agg(F.min("vector").alias("vector")).groupBy("query_id", "query")
    return [
        (np.array(query, float), np.array(neighbours, float))
        for _, query, neighbours in by_query.agg(F.collect_list("vector")).collect()
    ]


def _search(
    rows: DataFrame,
    queries: DataFrame,
    family: HashFamily,
    k: int,
    shard_rows: int,
    scratch: ScratchSpace,
) -> DataFrame:
    shards = rows.count() * family.tables // shard_rows + 1
    combined = rows.withColumn("is_query", F.lit(False)).union(
        queries.select("*", F.lit(True))
    )
    schema = f"{combined.schema.toDDL()}, length int, shard long, buckets array<long>"
    route = partial(_route_to_shards, family=family, shards=shards)
    routed = scratch.keep(map_batches(combined, route, schema))

    tiles = (
        _assign_tiles(routed, 2 * shard_rows)
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
    )
    tile_top_k = map_batches(
        tiles, partial(_rerank, k=k), "query_id long, vec_id long, distance double"
    )
    merged = tile_top_k.groupBy("query_id", "vec_id").agg(
        F.min("distance").alias("distance")
    )
    ranked = top_per_key(merged, ["query_id"], ["distance", "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "distance")


def _assign_tiles(routed: DataFrame, block_rows: int) -> DataFrame:
    """Split each shard into vector and query blocks, replicating rows into one tile per pair."""
    is_query = F.col("is_query")
    block_counts = routed.groupBy(*_SHARD_KEYS).agg(
        F.ceil(F.count_if(~is_query) / block_rows).alias("row_blocks"),
        F.ceil(F.count_if(is_query) / block_rows).alias("query_blocks"),
    )
    block_counts = block_counts.filter("row_blocks > 0 and query_blocks > 0")
    tiled = salted_join(routed, block_counts, _SHARD_KEYS, distinct=True)
    for side, is_on_side in (("row", ~is_query), ("query", is_query)):
        num_blocks = F.col(f"{side}_blocks")
        hashed_block = F.array(F.pmod(F.xxhash64("id", "vector"), num_blocks))
        all_blocks = F.sequence(F.lit(0), num_blocks - 1)
        tiled = tiled.withColumn(
            f"{side}_block",
            F.explode(F.when(is_on_side, hashed_block).otherwise(all_blocks)),
        )
    return tiled.select(*_TILE_KEYS, "is_query", "id", "vector", "buckets")


def _route_to_shards(batches: Batches, family: HashFamily, shards: int) -> Columns:
    """Emit one row per shard a vector hashes to or a query probes, with its buckets there."""
    for batch, matrix in rebatch_by_dimension(batches):
        is_query = batch["is_query"].to_numpy(zero_copy_only=False)
        for mask, bucket_fn in (~is_query, family.buckets), (
            is_query,
            family.probed_buckets,
        ):
            if mask.any():
                yield _group_buckets_by_shard(
                    batch.filter(mask), matrix[mask], bucket_fn, shards
                )


def _group_buckets_by_shard(
    batch: pa.RecordBatch,
    matrix: np.ndarray,
    bucket_fn: Callable[[np.ndarray], np.ndarray],
    shards: int,
) -> list:
    buckets = bucket_fn(matrix)
    buckets = np.take_along_axis(
        buckets, np.argsort(buckets % shards, kind="stable"), 1
    )
    row_indices = np.repeat(np.arange(len(batch)), buckets.shape[1])
    buckets = buckets.ravel()
    bounds = run_bounds(row_indices, buckets % shards)
    starts = bounds[:-1]
    shard_keys = np.full(len(starts), matrix.shape[1]), buckets[starts] % shards
    return [
        *batch.take(row_indices[starts]).columns,
        *shard_keys,
        to_list_array(buckets, np.diff(bounds)),
    ]


def _rerank(batches: Batches, k: int) -> Columns:
    for tiles in rebatch_by_keys(batches, _TILE_KEYS):
        bounds = run_bounds(*numbers(tiles, *_TILE_KEYS))
        for start, end in zip(bounds, bounds[1:]):
            tile = tiles[start:end]
            is_query = tile["is_query"].to_numpy(zero_copy_only=False)
            if is_query.any() and not is_query.all():
                yield _nearest_in_tile(tile.filter(~is_query), tile.filter(is_query), k)


def _nearest_in_tile(
    rows: pa.RecordBatch, queries: pa.RecordBatch, k: int
) -> list[np.ndarray]:
    ids = rows["id"].to_numpy()
    matrix = as_matrix(rows["vector"])
    buckets = rows["buckets"].flatten().to_numpy()
    order = np.argsort(buckets)
    row_indices = np.repeat(np.arange(len(rows)), rows["buckets"].value_lengths())[
        order
    ]
    buckets = buckets[order]
    # A shortlist of this size is guaranteed to contain k distinct ids.
    shortlist_size = k + len(ids) - len(np.unique(ids))

    results = []
    query_rows = zip(
        queries["id"].to_numpy(), as_matrix(queries["vector"]), queries["buckets"]
    )
    for query_id, query, probed in query_rows:
        starts, ends = (
            np.searchsorted(buckets, probed.values, side) for side in ("left", "right")
        )
        candidates = np.unique(row_indices[concat_ranges(starts, ends - starts)])
        candidates = candidates[ids[candidates] != query_id]
        diffs = matrix[candidates] - query
        distances = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
        if len(candidates) > shortlist_size:
            in_shortlist = (
                distances
                <= np.partition(distances, shortlist_size - 1)[shortlist_size - 1]
            )
            candidates = candidates[in_shortlist]
            distances = distances[in_shortlist]
        ranking = np.lexsort((ids[candidates], distances))
        top_k = ranking[
            np.sort(np.unique(ids[candidates[ranking]], return_index=True)[1])[:k]
        ]
        results.append(
            (np.full(len(top_k), query_id), ids[candidates[top_k]], distances[top_k])
        )
    return [np.concatenate(column) for column in zip(*results)]
