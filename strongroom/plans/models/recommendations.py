"""Group recommendations: suggest large groups whose members overlap with a user's existing groups.

Groups are first clustered into topics by label propagation. The model assumes that a user picks a
topic in proportion to their past memberships, or occasionally any topic, and then picks a group
within it in proportion to its size. This defines a score for every user-group pair, but neither step
cross joins users with groups or self-joins their memberships, so the cost is linear in the number
of memberships.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.operators.rows import top_per_key, union_all
from strongroom.operators.running import (
    running_sum,
    with_global_preceding_aggregates,
    with_preceding_aggregates,
)
from strongroom.operators.sizes import choose_num_partitions
from strongroom.operators.skew import HotKeys, salted_join
from strongroom.plans.facts import MEMBERSHIP_KEY
from strongroom.sources.scratch import ScratchSpace, materialize

NUM_RECOMMENDATIONS = 10

# Maximum rank positions per chunk, so a user with very many groups is spread across tasks.
_PLACES_PER_CHUNK = 4096


@dataclass(frozen=True)
class TopicParams:
    """Label propagation parameters for clustering groups into topics.

    Attributes:
        size_penalty: Votes deducted from a topic per user, scaled by the topic's share of all
            memberships. Without it, the topic of a very large group absorbs all others.
        echo_votes: Weight of a member's vote for the group's current topic, versus ``other_votes``
            for any other topic. It is discounted because it partly reflects the group's own label.
    """

    passes: int = 4
    size_penalty: float = 10
    echo_votes: int = 2
    other_votes: int = 10


@dataclass(frozen=True)
class InterestParams:
    """Parameters for estimating a user's topic interest from their memberships.

    Attributes:
        shrinkage: Smoothing term added to a topic's size to avoid overconfident scores for groups
            in very small topics.
        general: Weight, in memberships, of every user's prior interest in large groups of any topic.
    """

    shrinkage: float = 10
    general: float = 8


def compute_hit_rate(recommendations: DataFrame, holdout: DataFrame) -> float:
    """Return the fraction of users present in both inputs who joined a recommended group."""
    eligible = recommendations.join(holdout.select("user_id").distinct(), "user_id")
    labelled = eligible.join(
        holdout.select(*MEMBERSHIP_KEY, F.lit(1).alias("hit")), MEMBERSHIP_KEY, "left"
    )
    user_hits = labelled.groupBy("user_id").agg(F.zeroifnull(F.max("hit")).alias("hit"))
    return user_hits.agg(F.avg("hit")).first()[0] or 0.0


def learn_topics(
    memberships: DataFrame, params: TopicParams = TopicParams()
) -> DataFrame:
    """Return each ``group_id`` with its ``size``, ``topic`` and ``topic_size`` in memberships.

    Every group starts as its own topic. In each iteration, users are assigned the most common topic
    among their groups, and groups are assigned the most common topic among their members.

    Args:
        memberships: Distinct pairs of ``user_id`` and ``group_id``. Scanned multiple times.
    """
    num_memberships = max(memberships.count(), 1)
    hot_users, hot_groups = (HotKeys(memberships.select(key)) for key in MEMBERSHIP_KEY)
    group_sizes = memberships.groupBy("group_id").agg(F.count("*").alias("size"))
    topics = group_sizes.selectExpr("*", "group_id as topic", "size as topic_size")

    with ScratchSpace(memberships.sparkSession) as scratch:
        for seed in range(params.passes):
            members = salted_join(
                memberships, scratch.keep(topics), "group_id", hot=hot_groups
            )
            user_topics = _assign_user_topics(
                members, params.size_penalty / num_memberships, seed
            )
            members = salted_join(members, user_topics, "user_id", "left", hot_users)
            group_topics = scratch.keep(_assign_group_topics(members, params, seed))
            topic_sizes = group_topics.groupBy("topic").agg(
                F.sum("size").alias("topic_size")
            )
            topics = salted_join(group_topics, topic_sizes, "topic")
        return materialize(topics)


def generate_recommendations(
    memberships: DataFrame,
    topics: DataFrame,
    top_n: int = NUM_RECOMMENDATIONS,
    params: InterestParams = InterestParams(),
) -> DataFrame:
    """Return the ``top_n`` groups each user has not joined, or fewer only if no others remain.

    The score is the group's size times the user's interest in its topic. Restricting candidates to
    the largest groups in the user's topics and the largest overall therefore gives exact results.
    """
    prior_interest = params.general / max(memberships.count(), 1)
    interest = F.count("*") / (F.max("topic_size") + params.shrinkage) + prior_interest
    interests = materialize(
        salted_join(memberships, topics, "group_id")
        .groupBy("user_id", "topic")
        .agg(F.count("*").alias("own"), interest.alias("interest"))
    )
    users = interests.groupBy("user_id").agg(F.sum("own").alias("own"))

    order_by = [F.desc("size"), "group_id"]
    rank_aggs = {"larger": running_sum(F.lit(1))}
    hot_topics = HotKeys(topics.select("topic"))
    topic_ranking = with_preceding_aggregates(
        topics, ["topic"], order_by, rank_aggs, hot_topics
    )
    global_ranking = with_global_preceding_aggregates(topics, order_by, rank_aggs)

    topic_candidates = _get_top_candidates(
        interests, topic_ranking, ["topic"], top_n
    ).join(memberships, MEMBERSHIP_KEY, "left_anti")
    global_candidates = _get_top_candidates(users, global_ranking, [], top_n).join(
        interests, ["user_id", "topic"], "left_anti"
    )
    score = (F.col("size") * F.coalesce("interest", F.lit(prior_interest))).alias(
        "score"
    )
    scored = union_all([topic_candidates, global_candidates]).select(
        *MEMBERSHIP_KEY, score
    )
    recommendations = top_per_key(
        scored, ["user_id"], [F.desc("score"), "group_id"], top_n, "suggestion_rank"
    )
    return recommendations.select("user_id", "suggestion_rank", "group_id", "score")


def _assign_user_topics(members: DataFrame, penalty: float, seed: int) -> DataFrame:
    """Return the highest-scoring topic as ``choice`` for each user in at least two groups."""
    topic_score = F.count("*") - penalty * F.max("topic_size")
    candidates = members.groupBy("user_id", "topic").agg(
        F.count("*").alias("groups"), topic_score.alias("appeal")
    )
    best_topic = F.max_by(
        "topic", F.col("appeal") + _tie_breaker(seed, "user_id", "topic")
    )
    user_topics = candidates.groupBy("user_id").agg(
        best_topic.alias("choice"), F.sum("groups").alias("groups")
    )
    return user_topics.filter("groups > 1").drop("groups")


def _assign_group_topics(
    members: DataFrame, params: TopicParams, seed: int
) -> DataFrame:
    user_topic = F.col("choice")
    current_topic = F.col("topic")
    same_topic_votes = F.when(user_topic == current_topic, params.echo_votes)
    votes = same_topic_votes.when(
        user_topic != current_topic, params.other_votes
    ).otherwise(0)
    candidates = members.groupBy(
        "group_id", F.coalesce(user_topic, current_topic).alias("topic")
    ).agg(F.sum(votes).alias("votes"), F.count("*").alias("members"))
    best_topic = F.max_by("topic", F.col("votes") + _tie_breaker(seed, "topic"))
    return candidates.groupBy("group_id").agg(
        F.sum("members").alias("size"), best_topic.alias("topic")
    )


def _tie_breaker(seed: int, *columns: str) -> Column:
    """Return a deterministic tie-breaker between -0.25 and 0.25 votes."""
    return F.xxhash64(F.lit(seed), *columns) / 2.0**65


def _get_top_candidates(
    users: DataFrame, ranking: DataFrame, keys: list[str], top_n: int
) -> DataFrame:
    """Return the ``top_n`` ranked groups per user, plus one for each group they already joined."""
    last_position = F.col("own") + top_n - 1
    chunk_start = F.col("chunk")
    chunk_starts = F.sequence(F.lit(0), last_position, F.lit(_PLACES_PER_CHUNK))
    positions = F.sequence(
        chunk_start, F.least(last_position, chunk_start + _PLACES_PER_CHUNK - 1)
    )
    user_positions = (
        users.withColumn("chunk", F.explode(chunk_starts))
        .repartition(choose_num_partitions(users), "user_id", *keys, "chunk")
        .withColumn("larger", F.explode(positions))
        .drop("own", "chunk")
    )
    ranking = materialize(ranking.drop("topic_size").fillna(0, ["larger"]))
    return salted_join(user_positions, ranking, [*keys, "larger"], distinct=True)
