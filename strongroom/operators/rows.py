"""Operators for filtering, deduplicating and combining rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strongroom.operators.sizes import can_broadcast_ids, with_id_join_hint

# Maximum number of 64-bit words in a bitmap filter, which caps its broadcast at about 30 MB.
_BITMAP_FILTER_WORDS = 2**20

_RANGE_CELLS = 1024
_MAX_RANGES = 32


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the maximum tuple of ``order_by`` columns for each key, plus any ``aggregates``.

    Columns are compared in the given order: nulls sort first, strings compare by code point and
    false sorts before true. This resolves conflicts deterministically regardless of input order,
    and partial aggregation reduces hot keys before the shuffle.
    """
    grouped = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by)).alias("_greatest"), *aggregates
    )
    return grouped.select(*keys, "_greatest.*", *grouped.columns[len(keys) + 1 :])


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``k`` rows per key, numbered from 1 in ``rank_column``.

    Spark applies the limit on both sides of the shuffle (``WindowGroupLimit``), so each task
    shuffles at most ``k`` rows of a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= k)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep rows whose key may be in ``keys_df``, without shuffling ``df``.

    Keys are hashed into a bitmap of bounded size (a single-hash Bloom filter), so there are no
    false negatives. False positives are few up to several million keys and increase beyond that.
    """
    key_hash = F.xxhash64(*keys_df.columns)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_FILTER_WORDS))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) != 0
    )
    return df.join(F.broadcast(bitmap), might_contain, "left_semi")


def covering_ranges(ids: DataFrame) -> list[tuple[int, int]]:
    """Return a few inclusive ranges that cover an integer column and exclude its largest gaps."""
    ids = ids.toDF("id").dropna()
    min_id, max_id = ids.agg(F.min("id"), F.max("id")).first()
    if min_id is None:
        return []
    bucket = F.expr(f"id div {(max_id - min_id) // _RANGE_CELLS + 1}")
    bucket_ranges = sorted(
        row[1:] for row in ids.groupBy(bucket).agg(F.min("id"), F.max("id")).collect()
    )
    gaps = [(end, start) for (_, end), (start, _) in pairwise(bucket_ranges)]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    bounds = sorted([min_id, max_id, *chain.from_iterable(largest_gaps)])
    return list(zip(bounds[::2], bounds[1::2], strict=True))


def filter_new_rows(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    nullable_keys: Sequence[str] = (),
) -> DataFrame:
    """Return the incoming rows whose key is not in ``existing_df``.

    Keys are unique on both sides, so there is no skew. An anti join can broadcast only its right
    side, so a small batch would shuffle a large table. In that case, the table is first semi-joined
    to the incoming keys so that it only needs to be scanned.

    Args:
        nullable_keys: Additional join keys, compared with null-safe equality.
    """
    join_keys = [*keys, *nullable_keys]
    join_condition = [F.col(name) == F.col(f"_other_{name}") for name in keys]
    join_condition += [F.equal_null(name, f"_other_{name}") for name in nullable_keys]

    def alias_keys(df: DataFrame) -> DataFrame:
        return df.select(*(F.col(name).alias(f"_other_{name}") for name in join_keys))

    existing_df = existing_df.select(*join_keys)
    if not can_broadcast_ids(existing_df) and can_broadcast_ids(
        alias_keys(incoming_df)
    ):
        matched_df = existing_df.join(
            alias_keys(incoming_df), join_condition, "left_semi"
        )
        return incoming_df.join(alias_keys(matched_df), join_condition, "left_anti")
    return incoming_df.join(
        with_id_join_hint(alias_keys(existing_df)), join_condition, "left_anti"
    )
