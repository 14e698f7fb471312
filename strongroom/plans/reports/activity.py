"""Messaging activity reports: posting funnel, retention, active senders and top posters."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strongroom.functions.times import day_of, month_of, add_interval
from strongroom.operators.records import is_first
from strongroom.plans import facts
from strongroom.plans.facts import MEMBERSHIP_KEY
from strongroom.plans.posts import Posts
from strongroom.sources.staging import Staging

ACTIVITY_WINDOWS = (1, 7, 30)
TOP_POSTERS = 3


def compute_posting_funnel(staging: Staging) -> DataFrame:
    """Count each group's added users and those who posted anywhere, in it, and in it within a week."""
    posted_within_week = F.col("first_post_ts") <= add_interval(
        "added_dt", timedelta(weeks=1)
    )
    additions = Posts(staging).with_first_after(facts.additions(staging))
    funnel = facts.flag_known_writers(staging, additions)
    counts = funnel.groupBy("group_id").agg(
        F.count("*").alias("added_users"),
        F.count("wrote").alias("wrote_anywhere"),
        F.count("posted").alias("posted_in_group"),
        F.count_if(posted_within_week).alias("posted_within_week"),
    )
    return counts.join(facts.get_group_ids(staging), "group_id")


def compute_cohort_retention(staging: Staging) -> DataFrame:
    """Compute the share of each registration-month cohort that sent a message, by month offset."""
    cohorts = facts.users(staging).dropna()
    cohorts = cohorts.select(
        "user_id", month_of("registration_dt").alias("cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )

    messages = facts.messages(staging, "user_id")
    # Deduplicate to one row per user and month so high-volume senders don't skew later stages.
    active_months = messages.select(
        "user_id", month_of("message_ts").alias("month")
    ).distinct()
    month_offset = (
        F.months_between("month", "cohort_month").cast("int").alias("month_offset")
    )
    active_counts = (
        active_months.join(cohorts, "user_id")
        .filter("month >= cohort_month")
        .groupBy("cohort_month", month_offset)
        .agg(F.count("*").alias("active_users"))
    )
    return active_counts.join(cohort_sizes, "cohort_month").selectExpr(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "active_users",
        "active_users / cohort_size as retention",
    )


def count_active_senders(
    staging: Staging, windows: Sequence[int] = ACTIVITY_WINDOWS
) -> DataFrame:
    """Compute exact rolling counts of distinct known senders for each day with messages.

    ``windows`` gives the window lengths in days. On any date, only a sender's latest active day
    is counted: each active day covers the span until the next one. This turns distinct counts
    into sums, so spans can be exploded into dates after aggregation rather than before.
    """
    active_days = (
        facts.get_messages_with_known_senders(staging)
        .dropna()
        .groupBy("user_id", day_of("message_ts").alias("day"))
        .agg(F.count_if(is_first("user_id")).alias("messages"))
    )
    next_day = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    spans = (
        active_days.withColumn(
            "days", F.least(F.datediff(next_day, "day"), F.lit(max(windows)))
        )
        .groupBy("day", "days")
        .agg(F.count("*").alias("senders"), F.sum("messages").alias("messages"))
    )

    def rolling_sum(days: int, column: str) -> Column:
        return F.sum(F.when(F.col("days_ago") < days, F.col(column)))

    return (
        spans.withColumn("days_ago", F.explode(F.sequence(F.lit(0), F.col("days") - 1)))
        .groupBy(F.date_add("day", "days_ago").alias("activity_date"))
        .agg(
            rolling_sum(1, "messages").alias("messages"),
            *(
                rolling_sum(days, "senders").alias(f"senders_{days}d")
                for days in windows
            ),
        )
        .dropna(subset="messages")
    )


def get_top_posters(staging: Staging, top_n: int = TOP_POSTERS) -> DataFrame:
    """Return the top known senders in each known group, with message share and an admin flag."""
    posts = Posts(staging)
    totals = posts.group_totals().selectExpr("group_id", "messages as total")
    admins = staging.groups.selectExpr(
        "id as group_id", "admin_id as user_id", "true as is_admin"
    )
    return (
        posts.top_senders(top_n)
        .join(facts.get_group_ids(staging), "group_id")
        .join(totals, "group_id")
        .join(admins.distinct(), MEMBERSHIP_KEY, "left")
        .selectExpr(
            "group_id",
            "user_id",
            "poster_rank",
            "messages",
            "messages / total as message_share",
            "is_admin is not null as is_admin",
        )
    )
