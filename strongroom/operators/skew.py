"""Skew-aware joins for tables dominated by a few keys, such as service accounts or large groups.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle,
which rules out an aggregated side, and it never splits a window partition. Hot keys are therefore
detected up front and salted. Broadcasts are never forced: Spark chooses one when a side is small.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from math import ceil, log2
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.operators.sizes import (
    can_broadcast_ids,
    estimate_size_bytes,
    is_broadcastable,
    get_shuffle_partitions,
    with_id_join_hint,
)
from strongroom.sources.scratch import materialize

SALT = "_salt"

# Approximate number of rows per key, from each side, in one tile of a tiled join.
_TILE_ROWS = 512

_MERGE_BUCKETS = 256

# Minimum number of salts a hot key gets for each task's worth of its rows.
_SALTS_PER_TASK = 4

# Target sample size and minimum sample fraction for estimating key frequencies.
_SAMPLE_BYTES_PER_TASK = 32 * 2**10
_MIN_SAMPLE_FRACTION = 0.0001
# Counts below this threshold may be sampling noise.
_MIN_SAMPLE_OCCURRENCES = 16


class HotKeys:
    """The keys that would overload a shuffle task. All columns of ``keys_df`` form the key.

    Hot keys are detected lazily, with one scan of the columns. As in range partitioning,
    frequencies are estimated and only affect how rows are distributed across tasks: every row is
    processed, and results do not depend on which keys are detected. As with range bounds, there
    are fewer hot keys than tasks.
    """

    def __init__(self, keys_df: DataFrame) -> None:
        self._keys = keys_df
        self._lock = Lock()
        self._found: dict[int, list[int]] | None = None

    def __bool__(self) -> bool:
        return bool(self._hashes_by_salts())

    def __or__(self, other: HotKeys) -> HotKeys:
        """Return the hot keys of the union of both tables."""
        return HotKeys(self._keys.union(other._keys))

    def contain(self, keys: Sequence[str]) -> Column:
        """Return a boolean column that is true where the given columns hold a hot key."""
        return self._salts(keys) > 1

    def scatter(
        self, df: DataFrame, keys: Sequence[str], salt: Column | None = None
    ) -> DataFrame:
        """Add a ``SALT`` column that varies across the rows of a hot key and is 0 otherwise."""
        salt = deterministic_salt(df) if salt is None else salt
        return df.withColumn(SALT, F.pmod(salt, self._salts(keys)))

    def copy(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate each row once per ``SALT`` value that ``scatter`` can assign to its key."""
        return df.withColumn(
            SALT, F.explode(F.sequence(F.lit(0), self._salts(keys) - 1))
        )

    def _salts(self, keys: Sequence[str]) -> Column:
        key_hash, num_salts = F.xxhash64(*keys), F.lit(1)
        for count, hashes in self._hashes_by_salts().items():
            num_salts = F.when(key_hash.isin(hashes), count).otherwise(num_salts)
        return num_salts

    def _hashes_by_salts(self) -> dict[int, list[int]]:
        with self._lock:
            if self._found is None:
                self._found = (
                    {} if is_broadcastable(self._keys) else _detect_hot_keys(self._keys)
                )
            return self._found


def deterministic_salt(df: DataFrame, distinct: bool = False) -> Column:
    """Return a salt that varies by row and, even for exact duplicates, by partition.

    Unlike a random salt, it is stable across task retries, so it is safe to use in a shuffle key.
    For ``distinct`` rows it is a plain row hash, which still allows predicate pushdown.
    """
    return (
        F.hash(*df.columns) if distinct else F.hash(*df.columns, F.spark_partition_id())
    )


def merge_bucket() -> Column:
    """Return a secondary grouping column so that no task merges sketches from every input split."""
    return F.pmod(F.spark_partition_id(), _MERGE_BUCKETS)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
    where: Column | None = None,
    distinct: bool = False,
    salt: Column | None = None,
    right_is_ids: bool = False,
) -> DataFrame:
    """Equi-join two DataFrames, salting each hot key of ``left`` across as many tasks as needed.

    Right-side rows are replicated for hot keys only, so ``right`` should have few rows per key.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        hot: The hot keys of the source table, if ``left`` is derived rather than stored.
        where: An additional join condition.
        distinct: Whether ``left`` is known to have no duplicate rows.
        salt: An integer column that varies within a key, for when hashing whole rows is too costly.
        right_is_ids: Whether ``right`` consists mostly of ids, whose size Spark underestimates.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return the copies of the right side.")
    keys = [on] if isinstance(on, str) else list(on)
    if hot is None:
        hot = HotKeys(left.select(*keys))
    can_broadcast = (
        can_broadcast_ids(right) if right_is_ids else is_broadcastable(right)
    )
    if right_is_ids:
        right = with_id_join_hint(right)
    if can_broadcast or not hot:
        return _join(left, right, keys, how, where)
    salt = deterministic_salt(left, distinct) if salt is None else salt
    salted_df = hot.scatter(left, keys, salt)
    replicated_df = hot.copy(right, keys)
    return _join(salted_df, replicated_df, [*keys, SALT], how, where).drop(SALT)


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, where: Column | None = None
) -> DataFrame:
    """Inner join on a key that may have many distinct rows on both sides.

    The cost of such a key is the product of its row counts, which sampling does not reveal. Its
    rows are counted and split into blocks on each side, and each pair of blocks (a tile) is joined
    in its own task.
    """
    sides = {"_left": left, "_right": right}
    block_counts = [
        df.groupBy(key).agg(F.ceil(F.count("*") / _TILE_ROWS).alias(side))
        for side, df in sides.items()
    ]
    large_keys_df = materialize(
        block_counts[0].join(block_counts[1], key).filter("_left > 1 or _right > 1")
    )
    if large_keys_df.isEmpty():
        return _join(left, right, [key], "inner", where)

    def assign_tiles(side: str, other: str) -> DataFrame:
        df = sides[side]
        sized_df = salted_join(df, large_keys_df, key, "left", distinct=True).fillna(
            1, list(sides)
        )
        salted_df = sized_df.withColumn(
            side, F.pmod(F.xxhash64(*df.columns), F.col(side))
        )
        tiled_df = salted_df.withColumn(
            other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        )
        # Repartition explicitly, or Spark would coalesce partitions based on their input size.
        return tiled_df.repartition(
            get_shuffle_partitions(df.sparkSession), key, *sides
        )

    tiled_dfs = assign_tiles("_left", "_right"), assign_tiles("_right", "_left")
    return _join(*tiled_dfs, [key, *sides], "inner", where).drop(*sides)


def _detect_hot_keys(keys_df: DataFrame) -> dict[int, list[int]]:
    """Return hot key hashes grouped by salt count. There are at most as many hashes as tasks."""
    num_tasks = get_shuffle_partitions(keys_df.sparkSession)
    fraction = num_tasks * _SAMPLE_BYTES_PER_TASK / max(estimate_size_bytes(keys_df), 1)
    sample_df = keys_df.sample(min(max(fraction, _MIN_SAMPLE_FRACTION), 1.0), seed=0)
    counts_df = (
        sample_df.select(F.xxhash64(*keys_df.columns).alias("key"))
        .rollup("key")
        .count()
    )
    frequent_df = counts_df.filter(F.col("count") >= _MIN_SAMPLE_OCCURRENCES).orderBy(
        F.desc("count")
    )
    counts = dict(frequent_df.take(num_tasks + 1))
    total = counts.pop(None, 0)

    hashes_by_salt_count = defaultdict(list)
    for key_hash, count in counts.items():
        tasks_needed = num_tasks * count / total
        if tasks_needed > 1:
            # Round up to a power of two so the salt count lookup needs only a few isin() checks.
            hashes_by_salt_count[
                2 ** ceil(log2(_SALTS_PER_TASK * tasks_needed))
            ].append(key_hash)
    return hashes_by_salt_count


def _join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, where: Column | None
) -> DataFrame:
    if where is None:
        return left.join(right, keys, how)
    right_keys = {key: f"_right_{key}" for key in keys}
    key_conditions = [
        F.col(key) == F.col(right_key) for key, right_key in right_keys.items()
    ]
    joined_df = left.join(
        right.withColumnsRenamed(right_keys), [*key_conditions, where], how
    )
    return joined_df.drop(*right_keys.values())
