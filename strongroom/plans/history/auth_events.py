"""Membership event history, deduplicated across overlapping deliveries."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial

from strongroom.concurrency import run_concurrently
from strongroom.model.tables import TableSpec
from strongroom.model.vault import L_USER_GROUP_ACTIVITY, S_AUTH_HISTORY
from strongroom.operators.rows import filter_new_rows
from strongroom.plans.facts import MEMBERSHIP_KEY
from strongroom.plans.vault.load import VaultLoad, Vault
from strongroom.plans.vault.rows import build_auth_history_rows
from strongroom.sources.staging import Staging
from strongroom.sources.warehouse import Warehouse

AUTH_EVENTS = replace(S_AUTH_HISTORY.spec, name="auth_events")


def merge_events(warehouse: Warehouse, delivery: Staging, batch_dt: datetime) -> None:
    """Insert the delivery's events that are not yet in ``auth_events``, regardless of their age.

    The user and group hubs are loaded first. Log rows whose user or group is still unknown are
    then written to the membership link's side output.
    """
    link = L_USER_GROUP_ACTIVITY
    load = Vault(warehouse).start_load(delivery, batch_dt)
    load.run(link.parents)
    steps = [
        partial(append_new_events, load, AUTH_EVENTS),
        partial(load.set_aside, link),
    ]
    run_concurrently(warehouse.spark, steps)


def append_new_events(load: VaultLoad, spec: TableSpec) -> None:
    """Append the load's resolved membership events that are not yet in the target table."""
    resolved_df = build_auth_history_rows(load.staging, load.parents)
    existing_df = load.vault.warehouse.table(spec).read()
    load.append(
        spec,
        filter_new_rows(
            resolved_df, existing_df, MEMBERSHIP_KEY, list(S_AUTH_HISTORY.attributes)
        ),
    )
