"""Queries that replay a directory of tables through a streaming job and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.functions.times import now
from strongroom.model.entities import DIALOGS, GROUP_LOG
from strongroom.model.vault import H_DIALOGS, H_GROUPS, H_USERS
from strongroom.operators.rows import union_all
from strongroom.plans.vault.load import Vault
from strongroom.sources.extracts import read_archive
from strongroom.sources.staging import Staging
from strongroom.sources.warehouse import Warehouse
from strongroom.streaming import aggregates
from strongroom.streaming.loads import MESSAGE_LINKS, start_message_vault
from strongroom.streaming.quick_posts import QUICK_POSTS, start_quick_posts
from strongroom.streaming.replay import replay_archive, replay_deliveries


def stream_ingest_dialogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dialog line once, either as a typed row or unchanged in ``rejected_line``."""
    warehouse = Warehouse.temporary(spark)
    replay_archive(read_archive(spark, data_dir, DIALOGS), DIALOGS, warehouse)
    staged_df = (
        warehouse.table(DIALOGS.staging_table).read().select(*DIALOGS.field_names)
    )
    rejected_df = (
        warehouse.table(DIALOGS.rejects_table)
        .read()
        .selectExpr("raw_line as rejected_line")
    )
    return union_all([staged_df, rejected_df])


def stream_message_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hash keys of the message hub and both message links, with their business keys."""
    history = Staging.in_folder(spark, data_dir)
    vault = _load_user_and_group_hubs(spark, history)
    replay_deliveries(history, [DIALOGS], start_message_vault, vault.warehouse)

    dfs_by_table = {H_DIALOGS: vault[H_DIALOGS].withColumn("parent_id", F.lit(None))}
    for link in MESSAGE_LINKS:
        parent_id_col = link.foreign_ends[0].hub.business_key
        dfs_by_table[link] = vault[link].withColumnRenamed(parent_id_col, "parent_id")
    return union_all(
        df.selectExpr(
            f"'{table.name}' as table_name",
            "message_id",
            "parent_id",
            f"{table.hash_key} hash_key",
        )
        for table, df in dfs_by_table.items()
    )


def stream_group_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversion report after all events and messages have been processed."""
    history = Staging.in_folder(spark, data_dir)
    warehouse = _load_user_and_group_hubs(spark, history).warehouse
    replay_deliveries(
        history, [GROUP_LOG, DIALOGS], aggregates.start_group_conversion, warehouse
    )
    return warehouse.table(aggregates.LIVE_CONVERSION).read()


def stream_membership_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the membership status per user and group, based on event time."""
    history = Staging.in_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    replay_deliveries(
        history, [GROUP_LOG], aggregates.start_membership_state, warehouse
    )
    return warehouse.table(aggregates.MEMBERSHIP_STATE).read()


def stream_daily_group_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct message and poster counts per group and day."""
    history = Staging.in_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    replay_deliveries(
        history, [DIALOGS], aggregates.start_daily_group_activity, warehouse
    )
    return warehouse.table(aggregates.DAILY_GROUP_ACTIVITY).read()


def stream_posts_after_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the add events after which the user posted in the group within 24 hours."""
    history = Staging.in_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    replay_deliveries(history, [GROUP_LOG, DIALOGS], start_quick_posts, warehouse)
    return warehouse.table(QUICK_POSTS).read()


def _load_user_and_group_hubs(spark: SparkSession, staging: Staging) -> Vault:
    vault = Vault(Warehouse.temporary(spark))
    vault.load(staging, now(), [H_USERS, H_GROUPS])
    return vault
