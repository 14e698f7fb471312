"""Group membership history derived from the group log.

``add`` and ``create`` start a membership and ``leave`` ends it. When events share a timestamp,
``leave`` takes precedence. Users start as non-members, and an event that repeats the current state
is a no-op.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strongroom.functions.times import month_of
from strongroom.model.entities import ADD, CREATE, DIALOGS, GROUP_LOG, LEAVE
from strongroom.operators.rows import union_all
from strongroom.operators.running import (
    running_max,
    running_sum,
    with_preceding_aggregates,
)
from strongroom.plans import facts
from strongroom.plans.facts import MEMBERSHIP_KEY
from strongroom.plans.posts import Posts
from strongroom.sources.staging import Staging

_LAST_EVENTS = {
    "last_entered": running_max("entered_dt"),
    "last_left": running_max("left_dt"),
}


def get_membership_events(group_log_df: DataFrame) -> DataFrame:
    """Return valid membership events, with ``entered_dt`` or ``left_dt`` set by event type."""
    events_df = group_log_df.filter(F.col("event").isin(ADD, CREATE, LEAVE)).dropna(
        subset=[*MEMBERSHIP_KEY, "datetime"]
    )
    is_leave = F.col("event") == LEAVE
    return events_df.select(
        *MEMBERSHIP_KEY,
        "datetime",
        F.when(~is_leave, F.col("datetime")).alias("entered_dt"),
        F.when(is_leave, F.col("datetime")).alias("left_dt"),
    )


def is_active_member(last_entered_col: str, last_left_col: str) -> Column:
    """Return whether a user is a member, given their latest join and leave times (nullable)."""
    return F.coalesce(
        F.col(last_entered_col) > F.col(last_left_col), F.isnotnull(last_entered_col)
    )


def build_membership_timeline(staging: Staging) -> DataFrame:
    """Return one row per known user, known group and event timestamp.

    ``were_inside`` indicates whether the user was a member just before that timestamp.
    """
    events_df = (
        get_membership_events(staging.group_log)
        .groupBy(*MEMBERSHIP_KEY, "datetime")
        .agg(F.max("entered_dt").alias("entered_dt"), F.max("left_dt").alias("left_dt"))
    )
    prior_state_df = with_preceding_aggregates(
        facts.filter_known_members(staging, events_df),
        MEMBERSHIP_KEY,
        ["datetime"],
        _LAST_EVENTS,
        staging.hot_keys(GROUP_LOG, *MEMBERSHIP_KEY),
    )
    return prior_state_df.withColumn("were_inside", is_active_member(*_LAST_EVENTS))


def get_membership_transitions(staging: Staging) -> DataFrame:
    """Return membership changes for known users and groups; ``joins`` is false for a leave."""
    is_join = F.isnull("left_dt")
    transitions_df = build_membership_timeline(staging).filter(
        is_join != F.col("were_inside")
    )
    return transitions_df.select(*MEMBERSHIP_KEY, "datetime", is_join.alias("joins"))


def build_membership_periods(staging: Staging) -> DataFrame:
    """Return the membership periods of each user and group, numbered from 1.

    ``left_dt`` is null while the membership is active.
    """
    is_join = F.col("joins")
    transitions_df = with_preceding_aggregates(
        get_membership_transitions(staging),
        MEMBERSHIP_KEY,
        ["datetime"],
        {"earlier_joins": running_sum(is_join.cast("int"))},
        staging.hot_keys(GROUP_LOG, *MEMBERSHIP_KEY),
    )
    period_no = (F.zeroifnull("earlier_joins") + is_join.cast("int")).cast("int")
    periods_df = transitions_df.groupBy(
        *MEMBERSHIP_KEY, period_no.alias("period_no")
    ).agg(
        F.min("datetime").alias("joined_dt"),
        F.max(F.when(~is_join, F.col("datetime"))).alias("left_dt"),
    )
    return periods_df.select(*MEMBERSHIP_KEY, "joined_dt", "left_dt", "period_no")


def compute_monthly_group_sizes(staging: Staging) -> DataFrame:
    """Return joins, leaves and month-end size for each group and month with a membership change."""
    monthly_df = (
        get_membership_transitions(staging)
        .groupBy("group_id", month_of("datetime").alias("month_start"))
        .agg(
            F.count_if("joins").alias("joins"),
            F.count_if(~F.col("joins")).alias("leaves"),
        )
    )
    # Each window partition has at most one row per month, regardless of group size.
    cumulative_window = Window.partitionBy("group_id").orderBy("month_start")
    return monthly_df.withColumn(
        "members_at_end", F.sum(F.expr("joins - leaves")).over(cumulative_window)
    )


def find_non_member_posts(staging: Staging) -> DataFrame:
    """Return posts in known groups by known senders who had not joined or had already left.

    Posts and events are unioned into one timeline per user and group, so each post gets the
    preceding membership state without being joined to every event.
    """
    posts_df = Posts(staging).all(known_only=True).dropna()
    events_df = get_membership_events(staging.group_log).distinct()
    timeline_df = union_all(
        [posts_df, events_df.withColumnRenamed("datetime", "message_ts")]
    )
    hot_keys = facts.hot(staging, GROUP_LOG, *MEMBERSHIP_KEY) | facts.hot(
        staging, DIALOGS, *MEMBERSHIP_KEY
    )
    # Events have a null message id, so they sort before posts with the same timestamp.
    order_by = ["message_ts", F.asc_nulls_first("message_id")]
    prior_state_df = with_preceding_aggregates(
        timeline_df, MEMBERSHIP_KEY, order_by, _LAST_EVENTS, hot_keys
    )

    non_member_df = prior_state_df.filter(
        F.isnotnull("message_id") & ~is_active_member(*_LAST_EVENTS)
    )
    reason = F.when(F.isnull("last_left"), "not_joined").otherwise("after_leaving")
    return non_member_df.select(
        "message_id",
        *MEMBERSHIP_KEY,
        "message_ts",
        reason.alias("reason"),
        F.col("last_left").alias("left_dt"),
    )
