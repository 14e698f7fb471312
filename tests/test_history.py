"""Test that duplicate batches, out-of-order batches and crash retries yield the same history."""

from __future__ import annotations

from functools import partial

import pytest

from strongroom.model.vault import L_USER_GROUP_ACTIVITY, S_DIALOG_INFO
from strongroom.plans.history.auth_events import AUTH_EVENTS, merge_events
from strongroom.plans.history.current_groups import CURRENT_GROUPS, upsert_groups
from strongroom.plans.history.satellite_changes import (
    append_changes,
    build_changes_spec,
)
from strongroom.plans.history.user_versions import USER_HISTORY, merge_profiles
from strongroom.plans.history.waiting_rows import PENDING_LOG_ROWS, link_with_retries
from strongroom.plans.vault.load import Vault
from strongroom.plans.vault.rows import VaultView
from strongroom.sources.staging import Staging
from tests.helpers import assert_matches_definition, to_multiset, crash_while_writing
from tests.made_up import LOAD_TIMESTAMPS


@pytest.fixture
def staging(spark, awkward_dir):
    return Staging.in_folder(spark, awkward_dir)


@pytest.mark.parametrize(
    ("step", "spec"),
    [
        (merge_profiles, USER_HISTORY),
        (merge_events, AUTH_EVENTS),
        (partial(append_changes, S_DIALOG_INFO), build_changes_spec(S_DIALOG_INFO)),
    ],
    ids=["profiles", "events", "dialogs"],
)
def test_replaying_a_batch_is_idempotent(warehouse, staging, step, spec):
    batch = staging.delivery(LOAD_TIMESTAMPS[0])
    step(warehouse, batch, LOAD_TIMESTAMPS[0])
    initial_rows = to_multiset(warehouse.table(spec).read())
    for batch_dt in LOAD_TIMESTAMPS[:2]:
        step(warehouse, batch, batch_dt)
    assert initial_rows and to_multiset(warehouse.table(spec).read()) == initial_rows


def test_current_groups_are_independent_of_batch_order(warehouse, staging, awkward_dir):
    for index in (3, 0, 2, 0, 1):
        upsert_groups(
            warehouse, staging.delivery(LOAD_TIMESTAMPS[index]), LOAD_TIMESTAMPS[index]
        )
    current_df = warehouse.table(CURRENT_GROUPS).read()
    assert_matches_definition(current_df, "upsert_current_groups", awkward_dir)


def test_link_with_retries_matches_single_load(warehouse, staging, awkward_dir):
    link = L_USER_GROUP_ACTIVITY
    for batch_dt, table in zip(
        LOAD_TIMESTAMPS, [link.name, PENDING_LOG_ROWS.name] * 2, strict=True
    ):
        with crash_while_writing(table):
            link_with_retries(warehouse, staging.delivery(batch_dt), batch_dt)
        link_with_retries(warehouse, staging.delivery(batch_dt), batch_dt)

    single_load = VaultView(staging)[link]
    assert to_multiset(
        Vault(warehouse)[link].select(*single_load.columns)
    ) == to_multiset(single_load)
    pending_df = warehouse.table(PENDING_LOG_ROWS).read()
    pending_df = pending_df.select(
        "id", "user_id", "group_id", *pending_df.columns[-3:]
    )
    assert_matches_definition(pending_df, "replay_unresolved_log_rows", awkward_dir)
