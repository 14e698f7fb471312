"""Exact top-k set overlap: for each set, find the sets that share the most members with it.

A self-join on member is quadratic in the number of sets a member belongs to. Hot members therefore
emit only a few of their sets as candidates, which never loses a top-k match:

1. Sort hot members by descending frequency. Two of a member's sets are *equivalent* if they contain
   the same higher-ranked members. From each equivalence class, the member emits the ``k + 1`` sets
   with the lowest IDs.
2. Consider a set and a match that none of their shared members emits. The last shared member in
   the sort order emitted at least ``k`` other sets that contain all the shared members and have
   lower IDs, so that match cannot be in the top ``k``.
3. Memberships that were not emitted are deferred, then added to the counts of the candidate pairs.

A bot that belongs to every set thus costs ``k + 1`` pairs per set. Hot members with uncorrelated
sets leave few sets equivalent, so the most frequent members are also encoded in a bitmap per set.
The overlap on those members can then be computed within the join. A match that shares no other
member is kept only if it is in the top ``k`` by bitmap overlap, and the rest are not shuffled.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.functions.keys import set_hash_terms
from strongroom.operators.rows import top_per_key
from strongroom.operators.running import running_sum, with_preceding_aggregates
from strongroom.operators.skew import HotKeys, salted_join, tiled_join
from strongroom.sources.scratch import materialize

# Members in at most this many sets emit all of them as candidates. Affects cost, never the result.
HOT_MEMBER_THRESHOLD = 64

# Maximum number of hot members encoded in the bitmaps. Also affects only cost.
BITMAP_MEMBERS = 1024

_WORD_BITS = 64
_MEMBERSHIP_KEYS = ["set_id", "member_id"]
_PAIR_KEYS = ["set_id", "other_id"]


def top_overlaps(
    members: DataFrame,
    k: int,
    hot_threshold: int = HOT_MEMBER_THRESHOLD,
    bitmap_members: int = BITMAP_MEMBERS,
) -> DataFrame:
    """Return the top ``k`` ``other_id`` per ``set_id``, with the ``shared`` count and ``rank``.

    Args:
        members: Distinct pairs of ``set_id`` and ``member_id``. Scanned multiple times.
    """
    hot_members = members.groupBy("member_id").agg(F.count("*").alias("sets"))
    hot_members = hot_members.filter(F.col("sets") > hot_threshold)
    top_member_ids = [
        row.member_id
        for row in hot_members.orderBy(*_hot_member_order()).take(bitmap_members)
    ]
    if not top_member_ids:
        return _top_pairs_per_set(
            _count_shared_members(
                members.join(_alias_as_other_set(members), "member_id")
            ),
            k,
        )

    deferred = materialize(_get_deferred_memberships(members, hot_members, k))
    candidates = materialize(members.join(deferred, _MEMBERSHIP_KEYS, "left_anti"))
    bitmaps = _Bitmaps(members, top_member_ids)

    not_in_bitmap = ~F.col("member_id").isin(top_member_ids)
    pairs = tiled_join(
        members.filter(not_in_bitmap), _alias_as_other_set(candidates), "member_id"
    )
    pair_counts = _add_deferred_overlaps(
        materialize(_count_shared_members(pairs)),
        members,
        deferred.filter(not_in_bitmap),
    )
    overlaps = bitmaps.add_to(materialize(pair_counts)).unionByName(
        bitmaps.best(candidates, k)
    )
    return _top_pairs_per_set(
        overlaps.groupBy(*_PAIR_KEYS).agg(F.max("shared").alias("shared")), k
    )


class _Bitmaps:
    """Per-set bitmaps of the most frequent members, with bits in ``top_member_ids`` order."""

    def __init__(self, members: DataFrame, top_member_ids: list[int]) -> None:
        self._words = [
            f"word_{index}" for index in range(ceil(len(top_member_ids) / _WORD_BITS))
        ]
        self._others = [f"other_{word}" for word in self._words]
        bit = (F.array_position(F.lit(top_member_ids), F.col("member_id")) - 1).cast(
            "int"
        )
        self._members = members.filter(
            F.col("member_id").isin(top_member_ids)
        ).withColumn("bit", bit)
        words = [
            F.expr(
                f"bit_or(shiftleft(bigint(bit div {_WORD_BITS} = {index}), bit))"
            ).alias(word)
            for index, word in enumerate(self._words)
        ]
        self._sets = materialize(self._members.groupBy("set_id").agg(*words))
        self._other_sets = self._sets.toDF("other_id", *self._others)

    def add_to(self, pair_counts: DataFrame) -> DataFrame:
        """Add the bitmap overlap to each pair's ``shared`` count of non-bitmap members."""
        joined = salted_join(pair_counts, self._sets, "set_id", "left")
        hot_keys = HotKeys(pair_counts.select("other_id"))
        joined = salted_join(joined, self._other_sets, "other_id", "left", hot_keys)
        return joined.select(
            *_PAIR_KEYS,
            (F.col("shared") + F.zeroifnull(self._shared())).alias("shared"),
        )

    def best(self, candidates: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` matches for each set by bitmap overlap alone.

        A first pass over each member's densest bitmaps gives a lower bound (``floor``) on the top-k
        overlap. Two sets are then joined only on their last shared member, and the pair is pruned
        if too few members precede that one to reach the bound.
        """
        left = materialize(self._members.join(self._sets, "set_id"))
        right = _alias_as_other_set(
            candidates.join(left, _MEMBERSHIP_KEYS, "left_semi")
        )
        right = materialize(right.join(self._other_sets, "other_id"))
        is_other_set = F.col("set_id") != F.col("other_id")
        overlap = self._shared()

        density_order = [F.desc(sum(map(F.bit_count, self._others))), "other_id"]
        densest_sets = top_per_key(right, ["member_id"], density_order, k + 1, "place")
        initial_pairs = salted_join(left, densest_sets, "member_id", where=is_other_set)
        ranked = _top_pairs_per_set(
            initial_pairs.select(*_PAIR_KEYS, overlap.alias("shared")).distinct(), k
        )
        lower_bounds = ranked.filter(F.col("rank") == k).selectExpr(
            "set_id", "shared as floor"
        )

        suffix_words = [
            F.col(word).bitwiseAND(_bits_after(i)) for i, word in enumerate(self._words)
        ]
        prefix_count = sum(map(F.bit_count, self._words)) - sum(
            map(F.bit_count, suffix_words)
        )
        left = (
            left.join(lower_bounds, "set_id", "left")
            .fillna(0, "floor")
            .filter(prefix_count >= F.col("floor"))
        )
        join_condition = (
            is_other_set
            & (overlap >= F.col("floor"))
            & (self._shared(suffix_words) == 0)
        )
        pairs = tiled_join(materialize(left), right, "member_id", join_condition)
        return _top_pairs_per_set(
            pairs.select(*_PAIR_KEYS, overlap.alias("shared")), k
        ).drop("rank")

    def _shared(self, words: list[Column] | None = None) -> Column:
        word_pairs = zip(words or map(F.col, self._words), self._others, strict=True)
        return sum(
            F.bit_count(left.bitwiseAND(F.col(right))) for left, right in word_pairs
        ).cast("bigint")


def _bits_after(word_index: int) -> Column:
    """Return a mask of a word's bits after the member's ``bit``. Shifts wrap at the word size."""
    member_word_index = F.expr(f"bit div {_WORD_BITS}")
    mask = F.when(member_word_index == word_index, F.expr("shiftleft(-2L, bit)"))
    return mask.when(member_word_index < word_index, -1).otherwise(0)


def _hot_member_order() -> list[Column]:
    return [F.desc("sets"), F.asc("member_id")]


def _top_pairs_per_set(pairs: DataFrame, k: int) -> DataFrame:
    return top_per_key(pairs, ["set_id"], [F.desc("shared"), "other_id"], k, "rank")


def _get_deferred_memberships(
    members: DataFrame, hot_members: DataFrame, k: int
) -> DataFrame:
    """Return the memberships of hot members that are not emitted as candidates."""
    hot_memberships = salted_join(members, hot_members, "member_id")
    prefix_hashes = {
        f"busier_{i}": running_sum(term)
        for i, term in enumerate(set_hash_terms("member_id"))
    }
    hot_sets = HotKeys(members.select("set_id"))
    hashed = with_preceding_aggregates(
        hot_memberships, ["set_id"], _hot_member_order(), prefix_hashes, hot_sets
    )
    candidates = top_per_key(
        hashed, ["member_id", *prefix_hashes], ["set_id"], k + 1, "place"
    )
    return hot_memberships.join(candidates, _MEMBERSHIP_KEYS, "left_anti").select(
        *_MEMBERSHIP_KEYS
    )


def _alias_as_other_set(members: DataFrame) -> DataFrame:
    return members.selectExpr("set_id as other_id", "member_id")


def _count_shared_members(pairs: DataFrame) -> DataFrame:
    return (
        pairs.filter("set_id != other_id")
        .groupBy(*_PAIR_KEYS)
        .agg(F.count("*").alias("shared"))
    )


def _add_deferred_overlaps(
    pair_counts: DataFrame, members: DataFrame, deferred: DataFrame
) -> DataFrame:
    deferred_pairs = salted_join(
        pair_counts.select(*_PAIR_KEYS), _alias_as_other_set(deferred), "other_id"
    )
    increments = deferred_pairs.join(members, _MEMBERSHIP_KEYS, "left_semi").selectExpr(
        *_PAIR_KEYS, "1L as shared"
    )
    return (
        pair_counts.unionByName(increments)
        .groupBy(*_PAIR_KEYS)
        .agg(F.sum("shared").alias("shared"))
    )
