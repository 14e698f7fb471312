"""Conversion breakdowns by group, delivery, user profile and inviter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.functions.ratios import percent
from strongroom.functions.times import timestamps_in_period
from strongroom.model.entities import ADD, ENTITIES, GROUP_LOG, MAX_PLAUSIBLE_AGE
from strongroom.operators.rows import max_row_per_key, top_per_key, union_all
from strongroom.operators.running import running_sum, with_global_preceding_aggregates
from strongroom.operators.skew import salted_join
from strongroom.plans import facts
from strongroom.plans.facts import MEMBERSHIP_KEY
from strongroom.plans.posts import Posts
from strongroom.plans.reports.conversion import (
    ADDED_USERS_COL,
    CONVERSION_COL,
    NUM_OLDEST_GROUPS,
    WRITERS_COL,
    oldest_first,
    with_conversion,
)
from strongroom.sources.scratch import materialize
from strongroom.sources.staging import Staging


def rank_groups_by_conversion(staging: Staging) -> DataFrame:
    """Rank all groups with added users by conversion rate; ties share a rank.

    Ranks are computed over the distinct rates to avoid a global sort of the groups.
    """
    members = facts.flag_known_writers(staging, facts.get_memberships(staging))
    counts = members.groupBy("group_id").agg(
        F.count_if("added").alias(ADDED_USERS_COL), F.count("wrote").alias(WRITERS_COL)
    )
    report = materialize(
        with_conversion(counts).join(facts.get_group_ids(staging), "group_id")
    )

    group_rates = report.withColumn("rate", F.coalesce(CONVERSION_COL, F.lit(-1.0)))
    rate_counts = with_global_preceding_aggregates(
        group_rates.groupBy("rate").count(),
        [F.desc("rate")],
        {"better": running_sum("count")},
    )
    ranks = rate_counts.select(
        "rate", (F.zeroifnull("better") + 1).alias("conversion_rank")
    )
    return salted_join(group_rates, ranks, "rate").select(
        *report.columns, "conversion_rank"
    )


def compute_conversion_by_delivery(
    staging: Staging, groups: int = NUM_OLDEST_GROUPS
) -> DataFrame:
    """Compute the conversion report for the oldest groups as of each delivery.

    Once a fact about a member is true it stays true, so only the first delivery in which it holds
    is needed. A single pass over the group log and the dialogs therefore covers all deliveries.
    """
    oldest_groups = _get_oldest_groups_by_delivery(staging, groups)

    add_batch_dt = F.when(F.col("event") == ADD, F.col("batch_dt"))
    hot_groups = facts.hot(staging, GROUP_LOG, "group_id")
    members = (
        salted_join(
            staging.group_log, oldest_groups, "group_id", "left_semi", hot_groups
        )
        .groupBy("group_id", "user_id")
        .agg(
            F.min("batch_dt").alias("member_since"),
            F.min(add_batch_dt).alias("added_since"),
        )
        .join(_get_first_delivery(staging.users, "id", "known_since"), "user_id")
        .join(
            _get_first_delivery(staging.dialogs, "message_from", "wrote_since"),
            "user_id",
            "left",
        )
        .withColumn("member_since", F.greatest("member_since", "known_since"))
    )
    cohorts = members.groupBy(
        "group_id", "member_since", "added_since", "wrote_since"
    ).count()

    def count_members_as_of(since_column: str) -> Column:
        return F.sum(F.when(F.col(since_column) <= F.col("as_of"), F.col("count")))

    counts = (
        cohorts.join(oldest_groups, "group_id")
        .filter("member_since <= as_of")
        .groupBy("as_of", "group_id")
        .agg(
            count_members_as_of("added_since").alias(ADDED_USERS_COL),
            count_members_as_of("wrote_since").alias(WRITERS_COL),
        )
    )
    return with_conversion(counts)


def compute_conversion_by_profile(staging: Staging) -> DataFrame:
    """Compute added-user-to-writer conversion by current country and age band, with subtotals."""
    profiles = max_row_per_key(staging.users, ["id"], ["batch_dt", "country", "age"])
    add_events = facts.filter_known_groups(
        staging, facts.get_add_events(staging).select(*MEMBERSHIP_KEY)
    )
    age = F.col("age")
    age_band = F.when(age.between(0, MAX_PLAUSIBLE_AGE), (age - age % 10).cast("int"))
    users = (
        profiles.select(
            F.col("id").alias("user_id"), "country", age_band.alias("age_band")
        )
        .join(add_events.select("user_id").distinct(), "user_id")
        .join(facts.writers(staging), "user_id", "left")
    )

    breakdown_labels = F.lit(["country_age", "country", "age", "total"])
    segments = users.cube("country", "age_band").agg(
        F.get(breakdown_labels, F.grouping_id().cast("int")).alias("breakdown"),
        F.count("*").alias("added_users"),
        F.count("wrote").alias("writers"),
    )
    conversion = percent("writers", "added_users").alias("conversion")
    return segments.select(
        "breakdown", "country", "age_band", "added_users", "writers", conversion
    )


def compute_conversion_by_inviter(staging: Staging) -> DataFrame:
    """Compute each known inviter's invitation counts and the share that led to a post in the group."""
    invitations = facts.invitations(staging).filter("inviter_id != user_id")
    posts = Posts(staging).of_members(invitations.select(*MEMBERSHIP_KEY).distinct())
    posters = posts.select(*MEMBERSHIP_KEY).distinct().withColumn("posted", F.lit(True))
    outcomes = salted_join(
        invitations,
        posters,
        MEMBERSHIP_KEY,
        "left",
        staging.hot_keys(GROUP_LOG, *MEMBERSHIP_KEY),
    )
    inviters = outcomes.groupBy("inviter_id").agg(
        F.count("*").alias("invitations"),
        F.count_distinct("user_id").alias("invitees"),
        F.count_distinct("group_id").alias("group_count"),
        F.count("posted").alias("converted"),
    )
    known_inviters = inviters.join(
        facts.get_user_ids(staging, "inviter_id"), "inviter_id"
    )
    return known_inviters.withColumn("conversion", percent("converted", "invitations"))


def _get_oldest_groups_by_delivery(staging: Staging, groups: int) -> DataFrame:
    """Return the oldest groups ``as_of`` each delivery.

    There are only two kinds of candidate: the oldest dated groups in a delivery, from that
    delivery onward, and groups with a null registration date, until a delivery supplies one.
    """
    staged_groups = staging.groups.selectExpr(
        "id as group_id", "registration_dt", "batch_dt"
    )
    min_registration = F.min("registration_dt").alias("registration_dt")
    dated_groups = (
        staged_groups.dropna().groupBy("batch_dt", "group_id").agg(min_registration)
    )
    first_dated_batch = F.min(F.when(F.isnotnull("registration_dt"), F.col("batch_dt")))
    undated_periods = staged_groups.groupBy("group_id").agg(
        F.min("batch_dt").alias("batch_dt"), first_dated_batch.alias("until_dt")
    )
    candidates = [
        top_per_key(dated_groups, ["batch_dt"], oldest_first(), groups, "age_rank"),
        undated_periods.filter(~F.equal_null("batch_dt", "until_dt")),
    ]
    as_of = F.explode(
        timestamps_in_period(staging.delivery_dates(*ENTITIES), "batch_dt", "until_dt")
    )
    grouped = (
        union_all(candidates).withColumn("as_of", as_of).groupBy("as_of", "group_id")
    )
    oldest_groups = top_per_key(
        grouped.agg(min_registration), ["as_of"], oldest_first(), groups, "age_rank"
    )
    # Materialize so Spark knows the result's size and can join it without shuffling the log.
    return materialize(oldest_groups.select("as_of", "group_id"))


def _get_first_delivery(
    df: DataFrame, user_column: str, output_column: str
) -> DataFrame:
    return df.groupBy(user_column).agg(F.min("batch_dt")).toDF("user_id", output_column)
