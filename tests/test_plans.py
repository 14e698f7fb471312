"""Tests for scans and shuffles in the core jobs when no table is small enough to broadcast."""

from __future__ import annotations

import re
from datetime import datetime
from functools import partial

import pytest

from strongroom.catalog import all_queries
from strongroom.model.entities import DIALOGS, GROUP_LOG, GROUPS, USERS
from strongroom.model.vault import (
    H_DIALOGS,
    L_GROUPS_DIALOGS,
    L_USER_MESSAGE,
    S_AUTH_HISTORY,
    S_DIALOG_INFO,
    with_ancestors,
)
from strongroom.operators.rows import filter_new_rows
from strongroom.plans.history.satellite_changes import append_changes
from strongroom.plans.history.user_versions import merge_profiles
from strongroom.plans.posts import Posts
from strongroom.plans.quality.hash_keys import audit_keys, derive_hash_keys
from strongroom.plans.reports.conversion import added_users, group_conversion
from strongroom.plans.vault.load import Vault
from strongroom.plans.vault.rows import VaultView, build_hub_rows, link_rows
from strongroom.sources.scratch import materialize
from strongroom.sources.staging import Staging
from strongroom.sources.warehouse import Warehouse
from tests.helpers import (
    sum_operator_metric,
    get_physical_plan,
    settings,
    watching_writes,
    write_plans,
)

MAY, JUNE, JULY = (datetime(2024, month, 1) for month in (5, 6, 7))
MESSAGE_TABLES = (H_DIALOGS, L_USER_MESSAGE, L_GROUPS_DIALOGS)
NUM_ROWS = 20_000


@pytest.fixture
def staging(cluster, data_dir):
    with settings(cluster, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield Staging.in_folder(cluster, data_dir)


def count_shuffles_on(column: str, df) -> int:
    return len(
        re.findall(rf"Exchange hashpartitioning\(\w*{column}#", get_physical_plan(df))
    )


def test_report_pushes_group_filter_down_to_log_scan(staging):
    plan = get_physical_plan(group_conversion(VaultView(staging)))
    scans = [line for line in plan.splitlines() if "stg_group_log" in line]
    assert scans and all(
        re.search(r"PushedFilters: .*In\(group_id", scan) for scan in scans
    )
    assert "message_id" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "check_foreign_keys",
        "check_timeline",
        "group_posting_funnel",
        "cohort_retention",
    ],
)
def test_unused_message_text_column_is_pruned(cluster, data_dir, staging, name):
    plan = get_physical_plan(all_queries()[name](cluster, data_dir))
    assert "stg_dialogs" in plan and "message:string" not in plan


def test_dialog_satellite_is_built_without_shuffle(staging):
    assert "Exchange" not in get_physical_plan(VaultView(staging)[S_DIALOG_INFO])


def test_messages_are_deduplicated_in_one_shuffle(staging):
    assert count_shuffles_on("message_id", Posts(staging).all()) == 1


def test_staged_and_stored_keys_are_shuffled_once_each(staging):
    vault = VaultView(staging)
    hub = materialize(vault[H_DIALOGS])
    link = materialize(vault[L_USER_MESSAGE])
    new_messages = filter_new_rows(
        build_hub_rows(H_DIALOGS, staging), hub, ["message_id"]
    )
    assert count_shuffles_on("message_id", new_messages) == 2
    assert (
        count_shuffles_on("message_id", link_rows(L_USER_MESSAGE, staging, vault, link))
        == 2
    )


def make_synthetic_staging(ids_df) -> Staging:
    """Build synthetic staging data with one user, group, add event and group post per id."""
    timestamp_expr = "timestamp_ntz '2024-01-01'"
    column_exprs = {
        USERS: ["id", "'u'", timestamp_expr, "'FI'", "30L"],
        GROUPS: ["id", "id", "'g'", timestamp_expr, "false"],
        DIALOGS: ["id", timestamp_expr, "id", "id", "'hello'", "id"],
        GROUP_LOG: ["id", "id", "id", "id", "'add'", timestamp_expr],
    }
    return Staging(
        lambda entity: ids_df.selectExpr(*column_exprs[entity]).toDF(
            *entity.record_columns
        )
    )


def max_shuffled_rows(job) -> int:
    shuffle_counts = []

    def record_metrics(df, path: str) -> None:
        shuffle_counts.append(
            sum_operator_metric(df, "Exchange", "shuffleRecordsWritten")
        )

    with watching_writes(record_metrics):
        job()
    return max(shuffle_counts)


@pytest.fixture(scope="module")
def large_vault(cluster):
    """Build a vault with many Parquet pages per file to simulate large tables."""
    session = cluster.newSession()
    session.conf.set("parquet.page.row.count.limit", "200")
    vault = Vault(Warehouse.temporary(session))
    tables = with_ancestors([*MESSAGE_TABLES, S_AUTH_HISTORY])
    vault.load(
        make_synthetic_staging(session.range(NUM_ROWS, numPartitions=1)), JUNE, tables
    )
    return Vault(Warehouse(cluster, vault.warehouse.folder))


def test_small_incremental_load_does_not_shuffle_stored_message_tables(
    cluster, large_vault
):
    increment = make_synthetic_staging(
        cluster.range(NUM_ROWS - 5, NUM_ROWS + 5).union(cluster.range(3, 4))
    )
    load = large_vault.start_load(increment, JULY)
    assert max_shuffled_rows(lambda: load.run(MESSAGE_TABLES)) < 100
    assert large_vault[H_DIALOGS].count() == NUM_ROWS + 5


def test_load_does_not_broadcast_ids_that_are_only_small_on_disk(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1m")
    vault = Vault(Warehouse.temporary(session))
    vault.load(make_synthetic_staging(session.range(NUM_ROWS)), JUNE)

    # The last ten posts and events reference users and groups that have not arrived yet.
    parents, activity = (
        make_synthetic_staging(session.range(100, NUM_ROWS + n_new))
        for n_new in (90, 100)
    )
    increment = Staging(
        lambda entity: (parents if entity in (USERS, GROUPS) else activity)[entity]
    )
    broadcast_counts, shuffle_counts = {}, {}

    def record_metrics(df, path: str) -> None:
        broadcast_counts[path] = sum_operator_metric(
            df, "BroadcastExchange", "numOutputRows"
        )
        shuffle_counts[path] = sum_operator_metric(
            df, "Exchange", "shuffleRecordsWritten"
        )

    with watching_writes(record_metrics):
        vault.load(increment, JULY)
    assert max(broadcast_counts.values()) <= 20
    assert (
        max(count for path, count in shuffle_counts.items() if "_unresolved/" in path)
        == 10
    )
    assert [vault[table].count() for table in MESSAGE_TABLES] == [
        NUM_ROWS + 100,
        NUM_ROWS + 90,
        NUM_ROWS + 90,
    ]
    unresolved_senders = sorted(
        row.message_from for row in vault.unresolved(L_USER_MESSAGE).collect()
    )
    assert unresolved_senders == list(range(NUM_ROWS + 90, NUM_ROWS + 100))


def test_stored_vault_report_skips_parquet_pages_of_other_groups(large_vault):
    assert (
        10
        <= sum_operator_metric(added_users(large_vault), "Scan", "numOutputRows")
        < NUM_ROWS / 10
    )


@pytest.mark.parametrize(
    "step", [merge_profiles, partial(append_changes, S_DIALOG_INFO)]
)
def test_history_merge_shuffles_only_incoming_keys(cluster, step):
    warehouse = Warehouse.temporary(cluster)
    step(warehouse, make_synthetic_staging(cluster.range(NUM_ROWS)), MAY)
    step(warehouse, make_synthetic_staging(cluster.range(NUM_ROWS, NUM_ROWS + 9)), JUNE)
    sparse_increment = make_synthetic_staging(cluster.range(0, NUM_ROWS, 200))
    assert max_shuffled_rows(lambda: step(warehouse, sparse_increment, JULY)) < 1000


def test_hash_key_audit_repartitions_each_table_before_aggregating(cluster):
    keys = derive_hash_keys(make_synthetic_staging(cluster.range(NUM_ROWS)))
    with write_plans() as plans:
        audit = audit_keys(Warehouse.temporary(cluster), keys)
    assert [row[1:] for row in audit.collect()] == [(NUM_ROWS, 0, NUM_ROWS, 0)] * 7

    shuffle_pattern = re.compile(
        r"Exchange hashpartitioning\(([^\n]*hash_key#[^\n]*)(.*)", re.DOTALL
    )
    shuffles = [
        match.groups()
        for plan in plans.values()
        if (match := shuffle_pattern.search(plan))
    ]
    assert len(shuffles) == 7
    for shuffle, upstream_plan in shuffles:
        assert "REPARTITION_BY_NUM" in shuffle
        assert not re.search("partial_count|table_name|Union", upstream_plan)
