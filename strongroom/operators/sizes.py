"""Query plan size estimates for choosing join strategies and partition counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_MIN_BYTES_PER_TASK = 2**20

# Approximate ratio of the size of IDs in a join hash table to their file-based size estimate.
_ID_EXPANSION_FACTOR = 32


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the ``explain("cost")`` size estimate: reliable for scans, far too high for joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether the estimated size is within the session's auto-broadcast threshold."""
    return estimate_size_bytes(df) <= _get_broadcast_threshold(df.sparkSession)


def can_broadcast_ids(ids: DataFrame) -> bool:
    """Check whether the IDs fit the broadcast threshold once expanded into a join hash table."""
    return estimate_size_bytes(ids) * _ID_EXPANSION_FACTOR <= _get_broadcast_threshold(
        ids.sparkSession
    )


def with_id_join_hint(ids: DataFrame) -> DataFrame:
    """Hint the right side of a join so that its IDs are broadcast only when there are few.

    Spark estimates size from compressed files, so it would broadcast millions of IDs through the
    driver for every join. Inputs of that size fit in per-task hash tables and use a shuffle hash
    join; larger ones use a sort-merge join, which can spill to disk.
    """
    if can_broadcast_ids(ids):
        return ids
    return ids.hint("shuffle_hash" if is_broadcastable(ids) else "merge")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    return spark._jconf.numShufflePartitions()


def choose_num_partitions(df: DataFrame) -> int:
    """Choose a partition count for a shuffle that will not be coalesced later.

    The count grows with data size from one per core and is capped at ``get_shuffle_partitions``.
    """
    spark = df.sparkSession
    partitions_by_size = estimate_size_bytes(df) // _MIN_BYTES_PER_TASK
    return min(
        max(partitions_by_size, spark.sparkContext.defaultParallelism),
        get_shuffle_partitions(spark),
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jconf.autoBroadcastJoinThreshold()
