"""The conversion reports, answered from the vault.

A group's conversion sets its members who have written anything, anywhere, against the users who
were added to it. Members who were never added, such as the founder, count too, so it can exceed
100.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.functions.keys import hub_key
from strongroom.functions.ratios import percent
from strongroom.model.entities import ADD
from strongroom.model.vault import (
    H_GROUPS,
    H_USERS,
    L_USER_GROUP_ACTIVITY,
    L_USER_MESSAGE,
    S_AUTH_HISTORY,
)
from strongroom.operators.skew import salted_join
from strongroom.plans.vault.rows import VaultTables

NUM_OLDEST_GROUPS = 10

ADDED_USERS_COL = "cnt_added_users"
WRITERS_COL = "cnt_users_in_group_with_messages"
CONVERSION_COL = "group_conversion"


def oldest_first() -> list[Column]:
    """Groups by age: those without a registration time first, and equal ones by id."""
    return [F.asc_nulls_first("registration_dt"), F.asc("group_id")]


def with_conversion(counts: DataFrame) -> DataFrame:
    """Add the conversion to rows with added users; without writers, count and rate are null."""
    reported = counts.filter(F.col(ADDED_USERS_COL) > 0).withColumn(
        WRITERS_COL, F.nullifzero(WRITERS_COL)
    )
    return reported.withColumn(CONVERSION_COL, percent(WRITERS_COL, ADDED_USERS_COL))


def members_with_messages(vault: VaultTables) -> DataFrame:
    """For every group that has any, its members who have written, fewest first."""
    members = vault[L_USER_GROUP_ACTIVITY].select("user_id", "group_id")
    hot = vault.hot_ids(L_USER_GROUP_ACTIVITY, H_USERS)
    writing = salted_join(
        members, _get_writers(vault), "user_id", "left_semi", hot, distinct=True
    )
    return _with_hash_key(_count_writers(writing)).orderBy(WRITERS_COL)


def added_users(vault: VaultTables, groups: int = NUM_OLDEST_GROUPS) -> DataFrame:
    """For each of the oldest groups that has any, the users ever added, fewest first."""
    counts = _count_added(vault, _build_oldest_groups_filter(vault, groups))
    return _with_hash_key(counts).orderBy(ADDED_USERS_COL, "group_id").limit(groups)


def group_conversion(vault: VaultTables, groups: int = NUM_OLDEST_GROUPS) -> DataFrame:
    """The oldest groups with their added users, writing members and conversion, best first."""
    among_oldest = _build_oldest_groups_filter(vault, groups)
    # A user is in at most ``groups`` of these rows, so none is hot.
    members = vault[L_USER_GROUP_ACTIVITY].filter(among_oldest)
    writers = _count_writers(members.join(_get_writers(vault), "user_id"))
    counts = _count_added(vault, among_oldest).join(writers, "group_id", "left")

    # The limit cuts nothing, but it spares the sort a shuffle.
    report = with_conversion(_with_hash_key(counts))
    return report.orderBy(F.desc_nulls_last(CONVERSION_COL), "group_id").limit(groups)


def get_oldest_groups(vault: VaultTables, groups: int = NUM_OLDEST_GROUPS) -> DataFrame:
    return vault[H_GROUPS].orderBy(*oldest_first()).limit(groups).select("group_id")


def _build_oldest_groups_filter(vault: VaultTables, groups: int) -> Column:
    """A filter on literal ids, which unlike a join reaches the scans of the large tables."""
    return F.col("group_id").isin(
        [row.group_id for row in get_oldest_groups(vault, groups).collect()]
    )


def _get_writers(vault: VaultTables) -> DataFrame:
    return vault.linked_ids(L_USER_MESSAGE, H_USERS)


def _count_writers(writing_members: DataFrame) -> DataFrame:
    return writing_members.groupBy("group_id").agg(F.count("*").alias(WRITERS_COL))


def _count_added(vault: VaultTables, in_groups: Column) -> DataFrame:
    adds = vault[S_AUTH_HISTORY].filter(in_groups & (F.col("event") == ADD))
    return adds.groupBy("group_id").agg(
        F.count_distinct("user_id").alias(ADDED_USERS_COL)
    )


def _with_hash_key(counts: DataFrame) -> DataFrame:
    key = hub_key("group_id").alias(H_GROUPS.hash_key)
    return counts.select("group_id", key, *counts.columns[1:])
