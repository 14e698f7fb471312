"""Entry points that run the history jobs over every delivery in a folder of staging tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.functions.times import now
from strongroom.model.entities import DIALOGS, GROUP_LOG, GROUPS, USERS, Entity
from strongroom.model.vault import HUBS, LINKS, S_AUTH_HISTORY, S_DIALOG_INFO
from strongroom.operators.rows import union_all
from strongroom.plans.history.admins import build_admin_tenures
from strongroom.plans.history.auth_events import AUTH_EVENTS, merge_events
from strongroom.plans.history.current_groups import CURRENT_GROUPS, upsert_groups
from strongroom.plans.history.satellite_changes import (
    append_changes,
    build_changes_spec,
)
from strongroom.plans.history.user_versions import (
    USER_HISTORY,
    merge_profiles,
    build_point_in_time_table,
)
from strongroom.plans.history.waiting_rows import (
    PENDING_LOG_ROWS,
    link_with_retries,
    relink,
)
from strongroom.plans.load_dates import FIRST_LOAD, LAST_LOAD
from strongroom.plans.vault.load import Vault
from strongroom.sources.staging import Staging
from strongroom.sources.warehouse import Warehouse, batch_name


def user_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each user's profile with its validity period."""
    return _apply(merge_profiles, spark, data_dir, USERS).table(USER_HISTORY).read()


def upsert_current_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of each group as of its latest delivery."""
    return _apply(upsert_groups, spark, data_dir, GROUPS).table(CURRENT_GROUPS).read()


def merge_auth_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each membership event once, timestamped by the first delivery that resolved it."""
    warehouse = _apply(merge_events, spark, data_dir, USERS, GROUPS, GROUP_LOG)
    return warehouse.table(AUTH_EVENTS).read().drop(S_AUTH_HISTORY.hash_key)


def replay_unresolved_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log rows deferred for a missing user or group, and when each was linked, if ever."""
    warehouse = _apply(link_with_retries, spark, data_dir, USERS, GROUPS, GROUP_LOG)
    deferred_df = warehouse.table(PENDING_LOG_ROWS).read()
    return deferred_df.select(
        "id", "user_id", "group_id", "waiting_for", "set_aside_dt", "resolved_dt"
    )


def link_late_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two loads, then relink and return the pairs they missed due to late-arriving parents."""
    warehouse = Warehouse.temporary(spark)
    staging = Staging.in_folder(spark, data_dir)
    vault = Vault(warehouse)
    tables = (*HUBS, *LINKS, S_AUTH_HISTORY)
    relinked_dt = now()
    vault.load(staging.until(FIRST_LOAD), FIRST_LOAD, tables)
    vault.load(staging.after(FIRST_LOAD), LAST_LOAD, tables)
    relink(vault, staging, relinked_dt)
    return union_all(
        warehouse.table(link.spec)
        .read_batch(batch_name(relinked_dt))
        .select(F.lit(link.name), *link.business_keys)
        .toDF("table_name", "first_id", "second_id")
        for link in LINKS
    )


def user_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions of both user satellites in effect after each delivery."""
    df = build_point_in_time_table(Staging.in_folder(spark, data_dir))
    return Warehouse.temporary(spark).publish("user_point_in_time", df)


def load_dialog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's text, sender and recipient, with a new version only on change."""
    warehouse = _apply(partial(append_changes, S_DIALOG_INFO), spark, data_dir, DIALOGS)
    versions_df = warehouse.table(build_changes_spec(S_DIALOG_INFO)).read()
    return versions_df.drop("hash_diff")


def admin_tenures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end delivery of each admin tenure in each group."""
    return build_admin_tenures(Staging.in_folder(spark, data_dir))


def _apply(
    step: Callable[[Warehouse, Staging, datetime], None],
    spark: SparkSession,
    data_dir: str,
    *entities: Entity,
) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    staging = Staging.in_folder(spark, data_dir).split_by_delivery(*entities)
    for batch_dt, delivery in staging.deliveries(*entities):
        step(warehouse, delivery, batch_dt)
    return warehouse
