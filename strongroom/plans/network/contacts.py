"""User communities and influence scores derived from the direct message graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.model.entities import DIALOGS
from strongroom.operators.graphs import connected_components, page_rank
from strongroom.operators.skew import salted_join
from strongroom.plans import facts
from strongroom.sources.scratch import materialize
from strongroom.sources.staging import Staging

INFLUENCE_ITERATIONS = 20
DAMPING = 0.85


def find_communities(staging: Staging) -> DataFrame:
    """Assign each known user to a connected component of contacts, labelled by its lowest user id.

    Two users are contacts if each has messaged the other. One-way messages, such as those from a
    service account, do not create an edge.
    """
    edges = _get_direct_messages(staging).select("src", "dst").distinct()
    edges = _filter_known_user_edges(staging, edges)
    direction_counts = edges.groupBy(
        F.least("src", "dst"), F.greatest("src", "dst")
    ).count()
    contacts = materialize(
        direction_counts.filter("count = 2").drop("count").toDF("src", "dst")
    )

    labels = connected_components(contacts)
    summaries = labels.groupBy("component").agg(
        F.min("node").alias("community_id"), F.count("*").alias("community_size")
    )
    members = salted_join(labels, summaries, "component").withColumnRenamed(
        "node", "user_id"
    )
    endpoints = contacts.select(F.explode(F.array("src", "dst")).alias("user_id"))
    return (
        facts.get_user_ids(staging)
        .join(members, "user_id", "left")
        .join(endpoints.groupBy("user_id").count(), "user_id", "left")
        .selectExpr(
            "user_id",
            "coalesce(community_id, user_id) as community_id",
            "coalesce(community_size, 1) as community_size",
            "coalesce(count, 0) as contacts",
        )
    )


def compute_influence(
    staging: Staging, iterations: int = INFLUENCE_ITERATIONS
) -> DataFrame:
    """Compute each known user's PageRank, with edges weighted by direct message count."""
    weight = F.count_distinct("message_id").alias("weight")
    edges = _get_direct_messages(staging).groupBy("src", "dst").agg(weight)
    known_edges = _filter_known_user_edges(staging, edges)
    scores = page_rank(
        facts.get_user_ids(staging, "node"), known_edges, iterations, DAMPING
    )
    return scores.withColumnRenamed("node", "user_id")


def _get_direct_messages(staging: Staging) -> DataFrame:
    direct_messages = staging.dialogs.filter(
        "message_group is null and message_from != message_to"
    )
    return direct_messages.selectExpr(
        "message_id", "message_from as src", "message_to as dst"
    )


def _filter_known_user_edges(staging: Staging, edges: DataFrame) -> DataFrame:
    for endpoint, column in (("src", "message_from"), ("dst", "message_to")):
        hot_keys = staging.hot_keys(DIALOGS, column)
        edges = salted_join(
            edges,
            facts.get_user_ids(staging, endpoint),
            endpoint,
            "left_semi",
            hot_keys,
        )
    return edges
