"""Deduplicated views of staging, and helpers to filter out unknown ids.

A user or group is *known* if its id exists in its own staging table. A *message* is a distinct
``message_id`` with its earliest timestamp; if its rows conflict, it is attributed to every
sender and every group that appears in any of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.model.entities import ADD, DIALOGS, GROUP_LOG, Entity
from strongroom.operators.records import merge_records
from strongroom.operators.skew import HotKeys, salted_join
from strongroom.sources.staging import Staging

MEMBERSHIP_KEY = ["user_id", "group_id"]

# Maps the user and group keys to their column names in the dialogs table.
_DIALOG_COLUMNS = {"user_id": "message_from", "group_id": "message_group"}


def users(staging: Staging) -> DataFrame:
    """Return each known ``user_id`` with its earliest ``registration_dt``."""
    return _get_earliest_registrations(staging.users, "user_id")


def groups(staging: Staging) -> DataFrame:
    """Return each known ``group_id`` with its earliest ``registration_dt``."""
    return _get_earliest_registrations(staging.groups, "group_id")


def get_user_ids(staging: Staging, id_column: str = "user_id") -> DataFrame:
    return users(staging).select("user_id").toDF(id_column)


def get_group_ids(staging: Staging) -> DataFrame:
    return groups(staging).select("group_id")


def hot(staging: Staging, source: Entity, *keys: str) -> HotKeys:
    """Return the hot keys of the group log or dialogs by ``user_id``, ``group_id`` or both."""
    columns = [_DIALOG_COLUMNS[key] if source is DIALOGS else key for key in keys]
    return staging.hot_keys(source, *columns)


def filter_known_users(
    staging: Staging, df: DataFrame, source: Entity = GROUP_LOG
) -> DataFrame:
    """Filter rows derived from the group log or dialogs to those with a known ``user_id``."""
    hot_users = hot(staging, source, "user_id")
    return salted_join(df, get_user_ids(staging), "user_id", "left_semi", hot_users)


def filter_known_groups(
    staging: Staging, df: DataFrame, source: Entity = GROUP_LOG
) -> DataFrame:
    """Filter rows derived from the group log or dialogs to those with a known ``group_id``."""
    hot_groups = hot(staging, source, "group_id")
    return salted_join(df, get_group_ids(staging), "group_id", "left_semi", hot_groups)


def filter_known_members(
    staging: Staging, df: DataFrame, source: Entity = GROUP_LOG
) -> DataFrame:
    return filter_known_groups(staging, filter_known_users(staging, df, source), source)


def flag_known_senders(staging: Staging, dialogs_df: DataFrame) -> DataFrame:
    """Add a ``known`` column that is true if the ``user_id`` is known and null otherwise."""
    users_df = get_user_ids(staging).withColumn("known", F.lit(True))
    return salted_join(
        dialogs_df, users_df, "user_id", "left", hot(staging, DIALOGS, "user_id")
    )


def writers(staging: Staging) -> DataFrame:
    """Return each ``user_id``, known or not, that has sent any message, with ``wrote`` true."""
    senders_df = (
        staging.dialogs.selectExpr("message_from as user_id").dropna().distinct()
    )
    return senders_df.withColumn("wrote", F.lit(True))


def flag_known_writers(staging: Staging, log_df: DataFrame) -> DataFrame:
    """Filter to known users and add ``wrote``: true if they sent any message, null otherwise."""
    users_df = get_user_ids(staging).join(writers(staging), "user_id", "left")
    return salted_join(
        log_df, users_df, "user_id", hot=hot(staging, GROUP_LOG, "user_id")
    )


def get_memberships(staging: Staging) -> DataFrame:
    """Return each user-group pair in the log, known or not, and whether it was ever ``added``."""
    added = F.bool_or(F.col("event").eqNullSafe(ADD)).alias("added")
    return (
        staging.group_log.dropna(subset=MEMBERSHIP_KEY)
        .groupBy(*MEMBERSHIP_KEY)
        .agg(added)
    )


def get_add_events(staging: Staging) -> DataFrame:
    """Return the log rows that add a user to a group, including those with unknown ids."""
    return staging.group_log.filter(F.col("event") == ADD).dropna(subset=MEMBERSHIP_KEY)


def additions(staging: Staging) -> DataFrame:
    """Return the first add event time, ``added_dt``, for each user-group pair, known or not."""
    return (
        get_add_events(staging)
        .groupBy(*MEMBERSHIP_KEY)
        .agg(F.min("datetime").alias("added_dt"))
    )


def invitations(staging: Staging) -> DataFrame:
    """Return distinct ``(inviter_id, user_id, group_id)`` rows. Only the inviter may be unknown."""
    invites_df = get_add_events(staging).selectExpr(
        "user_id_from as inviter_id", *MEMBERSHIP_KEY
    )
    return filter_known_members(staging, invites_df.dropna().distinct())


def messages(staging: Staging, id_column: str) -> DataFrame:
    """Return each ``message_id`` and ``message_ts`` once per distinct value of ``id_column``.

    ``id_column`` is ``user_id`` or ``group_id``. The id need not be known, and is null if none of
    the message's rows has one.
    """
    return _deduplicate_messages(
        staging, select_dialog_rows(staging, id_column), id_column
    )


def get_messages_with_known_senders(staging: Staging) -> DataFrame:
    """Return ``messages`` by ``user_id``, nulling unknown senders before deduplication."""
    df = flag_known_senders(staging, select_dialog_rows(staging, "user_id"))
    df = df.withColumn("user_id", F.when(F.col("known"), F.col("user_id")))
    return _deduplicate_messages(staging, df, "user_id")


def select_dialog_rows(staging: Staging, *id_columns: str) -> DataFrame:
    """Select staged ``message_id`` and ``message_ts`` with ``user_id``, ``group_id`` or both."""
    aliased_columns = [F.col(_DIALOG_COLUMNS[name]).alias(name) for name in id_columns]
    return staging.dialogs.select("message_id", "message_ts", *aliased_columns)


def _deduplicate_messages(staging: Staging, df: DataFrame, id_column: str) -> DataFrame:
    hot_messages = staging.hot_keys(DIALOGS, "message_id")
    return merge_records(df, "message_id", "message_ts", [id_column], hot_messages)


def _get_earliest_registrations(staged_df: DataFrame, id_column: str) -> DataFrame:
    earliest = F.min("registration_dt").alias("registration_dt")
    return staged_df.groupBy("id").agg(earliest).withColumnRenamed("id", id_column)
