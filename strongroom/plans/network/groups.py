"""Invitation trees and group similarity derived from the group log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.model.entities import ADD, CREATE
from strongroom.operators.graphs import forest_roots
from strongroom.operators.overlap import top_overlaps
from strongroom.operators.skew import salted_join
from strongroom.plans import facts
from strongroom.sources.scratch import materialize
from strongroom.sources.staging import Staging

NUM_SIMILAR_GROUPS = 5


def build_invitation_trees(staging: Staging) -> DataFrame:
    """Return each group member's inviter and depth, and the root and size of their invitation tree.

    Only a user's first join is used. An inviter counts only if they joined strictly earlier,
    which prevents cycles.
    """
    join_events = staging.group_log.filter(
        F.col("event").isin(ADD, CREATE) & F.isnotnull("datetime")
    )
    first_event = F.min(F.struct("datetime", "user_id_from")).alias("first")
    first_joins = join_events.groupBy("group_id", "user_id").agg(first_event)
    first_joins = materialize(
        facts.filter_known_members(
            staging, first_joins.select("group_id", "user_id", "first.*")
        )
    )

    inviters = first_joins.selectExpr(
        "group_id", "user_id as user_id_from", "datetime as inviter_dt"
    )
    nodes = salted_join(
        first_joins, inviters, ["group_id", "user_id_from"], "left"
    ).selectExpr(
        "group_id",
        "user_id as node",
        "if(inviter_dt < datetime, user_id_from, null) as parent",
    )

    rooted_nodes = forest_roots(nodes, ["group_id"])
    tree_sizes = rooted_nodes.groupBy("group_id", "root").agg(
        F.count("*").alias("chain_size")
    )
    trees = salted_join(rooted_nodes, tree_sizes, ["group_id", "root"])
    column_mapping = {"node": "user_id", "parent": "parent_id", "root": "root_id"}
    return trees.withColumnsRenamed(column_mapping).select(
        "group_id", *column_mapping.values(), "depth", "chain_size"
    )


def find_similar_groups(staging: Staging, top_n: int = NUM_SIMILAR_GROUPS) -> DataFrame:
    """For each group, return the ``top_n`` groups by shared members, with their Jaccard similarity."""
    known_memberships = facts.filter_known_members(
        staging, facts.get_memberships(staging).drop("added")
    )
    members = materialize(
        known_memberships.selectExpr("group_id as set_id", "user_id as member_id")
    )
    group_sizes = members.groupBy("set_id").agg(F.count("*").alias("size"))
    overlaps = materialize(top_overlaps(members, top_n))
    # Salt the join: a very large group is a top match for nearly every other, which skews the key.
    overlaps_with_size = salted_join(
        overlaps, group_sizes.toDF("other_id", "other_size"), "other_id"
    )
    return overlaps_with_size.join(group_sizes, "set_id").selectExpr(
        "set_id as group_id",
        "other_id as other_group_id",
        "shared as shared_members",
        "shared / (size + other_size - shared) as overlap",
        "rank as overlap_rank",
    )
