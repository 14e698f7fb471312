"""Deferred linking of rows that reference a late-arriving user or group."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.concurrency import run_concurrently
from strongroom.functions.times import instant
from strongroom.model.entities import GROUP_LOG
from strongroom.model.tables import STRING, TIMESTAMP, TableSpec
from strongroom.model.vault import L_USER_GROUP_ACTIVITY, LINKS, S_AUTH_HISTORY
from strongroom.operators.rows import union_all
from strongroom.plans.history.auth_events import append_new_events
from strongroom.plans.vault.load import Vault
from strongroom.plans.vault.rows import flag_parents
from strongroom.sources.staging import Staging
from strongroom.sources.warehouse import Warehouse, batch_name

PENDING_LOG_ROWS = TableSpec(
    "waiting_log_rows",
    GROUP_LOG.record_columns
    | {"waiting_for": STRING, "set_aside_dt": TIMESTAMP, "resolved_dt": TIMESTAMP},
    key=("id",),
)


def link_with_retries(
    warehouse: Warehouse, delivery: Staging, batch_dt: datetime
) -> None:
    """Load one delivery into the membership link and retry the rows that are still pending.

    A row whose user or group is unknown is stored in ``waiting_log_rows``. When a later delivery
    resolves it, the row is linked and its ``resolved_dt`` is set, so it is no longer retried.
    """
    link = L_USER_GROUP_ACTIVITY
    vault = Vault(warehouse)
    batch = batch_name(batch_dt)
    vault.load(delivery, batch_dt, link.parents)

    pending_table = warehouse.keyed(PENDING_LOG_ROWS)
    retry_df = pending_table.read_before(batch).filter(F.isnull("resolved_dt"))
    staging = Staging.of({GROUP_LOG: union_all([delivery.group_log, retry_df])})
    load = vault.start_load(staging, batch_dt)
    changes_df = _get_status_changes(
        flag_parents(staging.group_log, link, staging, vault), batch_dt
    )
    steps = [
        partial(load.add_rows, link),
        partial(pending_table.upsert, changes_df, batch),
    ]
    run_concurrently(warehouse.spark, steps)


def relink(vault: Vault, staging: Staging, load_dt: datetime) -> None:
    """Backfill link rows and membership events that earlier loads of ``staging`` left unresolved.

    Afterwards all four links match the result of a single full load. No snapshot is taken and
    no text is read, so this is far cheaper than reloading all of staging.
    """
    load = vault.start_load(staging, load_dt)
    run_concurrently(
        vault.warehouse.spark, [partial(load.add_rows, link) for link in LINKS]
    )
    append_new_events(load, S_AUTH_HISTORY.spec)


def _get_status_changes(flagged_df: DataFrame, batch_dt: datetime) -> DataFrame:
    """Return new rows that are unresolved and pending rows that are now resolved."""
    user_known = F.col("user_id_known")
    group_known = F.col("group_id_known")
    is_resolved = user_known & group_known
    missing_parent = (
        F.when(user_known, "group").when(group_known, "user").otherwise("both")
    )
    return flagged_df.filter(is_resolved == F.isnotnull("set_aside_dt")).withColumns(
        {
            "waiting_for": F.coalesce("waiting_for", missing_parent),
            "set_aside_dt": F.coalesce("set_aside_dt", instant(batch_dt)),
            "resolved_dt": F.when(is_resolved, instant(batch_dt)),
        }
    )
