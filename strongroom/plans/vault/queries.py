"""Queries that load a directory of staging tables into a vault in a new warehouse.

Each ``load_<table>`` query returns one table after two loads: an initial load of the deliveries up
to ``FIRST_LOAD``, then an incremental load of the later ones.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.functions.times import instant
from strongroom.model import vault as model
from strongroom.model.entities import ENTITIES
from strongroom.plans.load_dates import FIRST_LOAD, LAST_LOAD
from strongroom.plans.vault.load import Vault
from strongroom.plans.vault.readback import (
    build_load_log,
    reconcile_memberships,
    summarize_rebuild,
    compute_table_sizes,
)
from strongroom.sources.staging import Staging
from strongroom.sources.warehouse import Warehouse


def build_core_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the twelve tables for users, groups and messages, and return their sizes."""
    vault = _create_temporary_vault(spark)
    vault.recreate(model.CORE_TABLES)
    vault.load(Staging.in_folder(spark, data_dir), LAST_LOAD, model.CORE_TABLES)
    return compute_table_sizes(vault, model.CORE_TABLES)


def build_membership_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the membership link and its history, and reconcile them with each group's log."""
    vault = _create_temporary_vault(spark)
    staging = Staging.in_folder(spark, data_dir)
    vault.recreate(model.MEMBERSHIP_TABLES)
    vault.load(staging, LAST_LOAD, model.with_ancestors(model.MEMBERSHIP_TABLES))
    return reconcile_memberships(vault, staging)


def refresh_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load, then a load of all staging data, and count the rows added by each."""
    vault = _create_temporary_vault(spark)
    staging = Staging.in_folder(spark, data_dir)
    vault.load(staging.until(FIRST_LOAD), FIRST_LOAD)
    vault.load(staging, LAST_LOAD)

    load_dates = {"first_load_rows": FIRST_LOAD, "second_load_rows": LAST_LOAD}
    counts = [
        F.sum(F.when(F.col("load_dt") == instant(load_dt), F.col("rows_added"))).alias(
            name
        )
        for name, load_dt in load_dates.items()
    ]
    return (
        build_load_log(vault, list(load_dates.values()))
        .groupBy("table_name")
        .agg(*counts)
    )


def load_vault_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the vault one delivery at a time and report the rows added to each table."""
    vault = _create_temporary_vault(spark)
    staging = Staging.in_folder(spark, data_dir)
    return build_load_log(vault, vault.backfill(staging.split_by_delivery(*ENTITIES)))


def resume_vault_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a load interrupted after its first satellite, rerun it twice, and count the rows."""
    vault = _create_temporary_vault(spark)
    staging = Staging.in_folder(spark, data_dir)
    vault.load(staging, LAST_LOAD, (*model.HUBS, *model.LINKS, model.S_USER_SOCDEM))
    vault.load(staging, LAST_LOAD)
    vault.load(staging, LAST_LOAD)
    return build_load_log(vault, [LAST_LOAD]).selectExpr(
        "table_name", "rows_added as row_count"
    )


def rebuild_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the vault after two incremental loads and count the keys those loads missed."""
    vault = _create_temporary_vault(spark)
    staging = Staging.in_folder(spark, data_dir)
    vault.load(staging.until(FIRST_LOAD), FIRST_LOAD)
    vault.load(staging.after(FIRST_LOAD), LAST_LOAD)
    # Dropped rows remain readable until their directories expire.
    before_rebuild = {table: vault[table] for table in (*model.HUBS, *model.LINKS)}
    vault.rebuild(staging, LAST_LOAD + timedelta(days=1))
    return summarize_rebuild(vault, before_rebuild)


def load_h_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user hub: one row per user, with the timestamp of its first load."""
    return _read_after_two_loads(spark, data_dir, model.H_USERS)


def load_h_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the group hub: one row per group, with the timestamp of its first load."""
    return _read_after_two_loads(spark, data_dir, model.H_GROUPS)


def load_h_dialogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the message hub: one row per message, with the timestamp of its first load."""
    return _read_after_two_loads(spark, data_dir, model.H_DIALOGS)


def load_l_user_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the link between messages and their known senders."""
    return _load_link(
        spark, data_dir, model.L_USER_MESSAGE, model.H_USERS, model.H_DIALOGS
    )


def load_l_groups_dialogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the link between messages and the known groups they were posted in."""
    return _load_link(
        spark, data_dir, model.L_GROUPS_DIALOGS, model.H_DIALOGS, model.H_GROUPS
    )


def load_l_admins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the link between groups and every known user who has been their admin."""
    return _load_link(spark, data_dir, model.L_ADMINS, model.H_USERS, model.H_GROUPS)


def load_l_user_group_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the link between users and groups from the group log."""
    return _load_link(
        spark, data_dir, model.L_USER_GROUP_ACTIVITY, model.H_USERS, model.H_GROUPS
    )


def load_s_user_socdem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user country and age satellite, with one snapshot per load."""
    return _load_satellite(spark, data_dir, model.S_USER_SOCDEM, "user_id")


def load_s_user_chatinfo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user chat name satellite, with one snapshot per load."""
    return _load_satellite(spark, data_dir, model.S_USER_CHATINFO, "user_id")


def load_s_group_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the group name satellite, with one snapshot per load."""
    return _load_satellite(spark, data_dir, model.S_GROUP_NAME, "group_id")


def load_s_group_private_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the group privacy status satellite, with one snapshot per load."""
    return _load_satellite(spark, data_dir, model.S_GROUP_PRIVATE_STATUS, "group_id")


def load_s_dialog_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the message text, sender and recipient satellite, with one snapshot per load."""
    return _load_satellite(spark, data_dir, model.S_DIALOG_INFO, "message_id")


def load_s_admins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the admin satellite (effective from group registration), with one snapshot per load."""
    return _load_satellite(spark, data_dir, model.S_ADMINS, "group_id", "user_id")


def load_s_auth_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the membership event satellite, deduplicated within each load."""
    return _load_satellite(spark, data_dir, model.S_AUTH_HISTORY, "user_id", "group_id")


def _create_temporary_vault(spark: SparkSession) -> Vault:
    return Vault(Warehouse.temporary(spark, as_of=LAST_LOAD.date()))


def _read_after_two_loads(
    spark: SparkSession, data_dir: str, table: model.VaultTable
) -> DataFrame:
    vault = _create_temporary_vault(spark)
    staging = Staging.in_folder(spark, data_dir)
    tables = model.with_ancestors([table])
    vault.load(staging.until(FIRST_LOAD), FIRST_LOAD, tables)
    vault.load(staging.after(FIRST_LOAD), LAST_LOAD, tables)
    return vault[table]


def _load_link(
    spark: SparkSession, data_dir: str, link: model.Link, *hubs: model.Hub
) -> DataFrame:
    df = _read_after_two_loads(spark, data_dir, link)
    key_columns = [hub.hash_key for hub in hubs] + [hub.business_key for hub in hubs]
    return df.select(link.hash_key, *key_columns, *model.LOAD_COLUMNS)


def _load_satellite(
    spark: SparkSession, data_dir: str, satellite: model.Satellite, *business_keys: str
) -> DataFrame:
    df = _read_after_two_loads(spark, data_dir, satellite)
    return df.select(
        satellite.hash_key, *business_keys, *satellite.attributes, *model.LOAD_COLUMNS
    )
