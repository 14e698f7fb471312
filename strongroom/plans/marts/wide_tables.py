"""Denormalized tables with one row per group, user or message."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strongroom.functions.times import instant
from strongroom.model.entities import DIALOGS
from strongroom.operators.rows import max_row_per_key
from strongroom.operators.skew import salted_join
from strongroom.plans import facts
from strongroom.plans.history.current_groups import get_latest_group_states
from strongroom.plans.posts import Posts
from strongroom.plans.vault.rows import VaultTables, as_activity_staging
from strongroom.sources.staging import Staging


def build_wide_groups(staging: Staging, vault: VaultTables | None = None) -> DataFrame:
    """Return each known group's current state with its member, message and poster counts.

    Every measure is aggregated to one row per group before it is joined.

    Args:
        vault: Optional source for the measures instead of staging. Group state always comes from
            staging, since the satellites do not record which name belongs with which admin.
    """
    activity_staging = staging if vault is None else as_activity_staging(vault)
    member_counts_df = (
        facts.filter_known_users(
            activity_staging, facts.get_memberships(activity_staging)
        )
        .groupBy("group_id")
        .agg(F.count("*").alias("members"), F.count_if("added").alias("added_users"))
    )

    state_cols = ["group_id", "admin_id", "group_name", "is_private", "registration_dt"]
    count_cols = ["members", "added_users", "messages", "posters"]
    mart_df = get_latest_group_states(staging)
    for measures_df in (member_counts_df, Posts(activity_staging).group_totals()):
        mart_df = mart_df.join(measures_df, "group_id", "left")
    return mart_df.fillna(0, count_cols).select(
        *state_cols, *count_cols, "last_message_ts"
    )


def build_wide_users(staging: Staging) -> DataFrame:
    """Return each known user's current profile with their group and message counts.

    Every measure is aggregated to one row per user before it is joined.
    """
    added_df = facts.filter_known_groups(
        staging, facts.additions(staging).select(*facts.MEMBERSHIP_KEY)
    )
    administered_df = staging.groups.selectExpr("id", "admin_id as user_id").distinct()
    received_df = (
        staging.dialogs.selectExpr("message_id", "message_to as user_id")
        .dropna()
        .distinct()
    )
    sent_stats_df = (
        facts.messages(staging, "user_id")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("messages_sent"),
            F.max("message_ts").alias("last_message_ts"),
        )
    )

    profile_cols = ["chat_name", "country", "age"]
    count_cols = [
        "groups_added",
        "groups_administered",
        "messages_sent",
        "messages_received",
    ]
    mart_df = max_row_per_key(
        staging.users.withColumnRenamed("id", "user_id"),
        ["user_id"],
        ["batch_dt", *profile_cols],
        F.min("registration_dt").alias("registration_dt"),
    )
    for measures_df in (
        _count_per_user(added_df, "groups_added"),
        _count_per_user(administered_df, "groups_administered"),
        _count_per_user(received_df, "messages_received"),
        sent_stats_df,
    ):
        mart_df = mart_df.join(measures_df, "user_id", "left")
    return mart_df.fillna(0, count_cols).select(
        "user_id", *profile_cols, "registration_dt", *count_cols, "last_message_ts"
    )


def build_wide_messages(staging: Staging) -> DataFrame:
    """Return each message as first loaded, with sender and group attributes as of that load.

    Later batches never change a row, so downstream reports are reproducible.
    """
    # Reverse the time order so that taking the max selects the earliest batch.
    reverse_sort_key = instant(datetime(2000, 1, 1)) - F.col("batch_dt")
    dialogs_df = staging.dialogs.withColumns(
        {"earliness": reverse_sort_key, "load_dt": F.col("batch_dt")}
    )
    message_cols = ["load_dt", "message_ts", "message_from", "message_group"]
    mart_df = max_row_per_key(
        dialogs_df, ["message_id"], ["earliness", *message_cols]
    ).drop("earliness")

    sender_aliases = {"country": "sender_country", "age": "sender_age"}
    group_aliases = {"group_name": "group_name", "is_private": "group_is_private"}
    mart_df = _with_attributes_as_of(
        mart_df, staging, "message_from", staging.users, sender_aliases
    )
    mart_df = _with_attributes_as_of(
        mart_df, staging, "message_group", staging.groups, group_aliases
    )
    return mart_df.select(
        "message_id", *message_cols, *sender_aliases.values(), *group_aliases.values()
    )


def _with_attributes_as_of(
    messages_df: DataFrame,
    staging: Staging,
    join_key: str,
    dimension_df: DataFrame,
    aliases: Mapping[str, str],
) -> DataFrame:
    """Add the latest attributes from ``dimension_df`` as of each message's load time.

    An id has at most one version per batch, so the as-of join is an equi-join on the id with an
    extra predicate on the version's validity interval.
    """
    next_batch_dt = F.lead("batch_dt").over(
        Window.partitionBy("id").orderBy("batch_dt")
    )
    versions_df = (
        max_row_per_key(dimension_df, ["id", "batch_dt"], list(aliases))
        .withColumn("next_dt", next_batch_dt)
        .withColumnsRenamed({"id": join_key, **aliases})
    )
    is_effective = F.expr(
        "batch_dt <= load_dt and (next_dt is null or load_dt < next_dt)"
    )
    hot_keys = staging.hot_keys(DIALOGS, join_key)
    return salted_join(
        messages_df, versions_df, join_key, "left", hot_keys, is_effective
    ).drop("batch_dt", "next_dt")


def _count_per_user(df: DataFrame, output_col: str) -> DataFrame:
    return df.groupBy("user_id").agg(F.count("*").alias(output_col))
