"""Tests for loads, data quality checks and reports on a stored vault, using synthetic data."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from strongroom.model import vault as model
from strongroom.operators.rows import union_all
from strongroom.plans.marts.wide_tables import build_wide_groups
from strongroom.plans.quality.consistency import find_dialog_mismatches
from strongroom.plans.quality.constraints import count_constraint_violations
from strongroom.plans.quality.hash_keys import COLLISIONS, audit_keys
from strongroom.plans.reports.conversion import (
    added_users,
    group_conversion,
    members_with_messages,
)
from strongroom.plans.vault.load import Vault, get_output_specs
from strongroom.plans.vault.rows import VaultView
from strongroom.sources.staging import Staging
from strongroom.sources.warehouse import Warehouse
from tests import made_up
from tests.helpers import assert_matches_definition, to_multiset, crash_while_writing

JUNE = datetime(2024, 6, 1)
JULY = datetime(2024, 7, 1)


@pytest.fixture(scope="module")
def staging(spark):
    return made_up.staging(
        spark,
        users=[(1, "ann", JUNE, "FI", 30, JULY), (1, "anne", None, None, None, JULY)],
        groups=[(7, 1, "all", JUNE, False, JULY), (8, 99, "stray", None, None, JULY)],
        dialogs=[(5, JUNE, 1, None, "hello", 7, JULY)] * 2
        + [(6, None, None, 1, "", 99, JULY)],
        group_log=[
            (1, 7, 1, None, "add", JUNE, JULY),
            (2, 7, 1, None, "add", JUNE, JULY),
            (3, 99, 1, None, "add", JUNE, JULY),
            (4, 7, None, None, None, None, JULY),
        ],
    )


@pytest.fixture(scope="module")
def loaded(spark, staging):
    vault = Vault(Warehouse.temporary(spark, as_of=JULY.date()))
    vault.load(staging, JULY)
    return vault


def read_vault_rows(vault: Vault):
    return to_multiset(
        union_all(
            vault.warehouse.table(spec)
            .read()
            .select(F.lit(spec.name).alias("table"), "*")
            for spec in get_output_specs()
        )
    )


def test_orphan_rows_are_written_to_unresolved_tables(loaded):
    assert to_multiset(
        loaded.unresolved(model.L_ADMINS).select("id", "admin_id")
    ) == to_multiset([(8, 99)])
    assert to_multiset(
        loaded.unresolved(model.L_USER_MESSAGE).select("message_id")
    ) == to_multiset([(6,)])
    assert to_multiset(
        loaded.unresolved(model.L_USER_GROUP_ACTIVITY).select("id")
    ) == to_multiset([(3,), (4,)])
    assert [loaded[link].count() for link in model.LINKS] == [1, 1, 1, 1]


def test_every_table_is_partitioned_by_load_date_tier(loaded):
    partition_dirs = {
        file.parent for file in Path(loaded.warehouse.folder).rglob("part-*")
    }
    assert {folder.name for folder in partition_dirs} == {"tier_start=2024-07-01"}
    table_names = {
        folder.relative_to(loaded.warehouse.folder).parts[0]
        for folder in partition_dirs
    }
    assert table_names == {spec.name for spec in get_output_specs()}


def test_key_segments_are_stable_and_satellites_are_colocated_with_parents(
    spark, awkward_dir
):
    warehouse = Warehouse.temporary(spark, segments=3)
    history = Staging.in_folder(spark, awkward_dir)
    tables = model.with_ancestors([model.S_USER_SOCDEM, model.S_AUTH_HISTORY])
    Vault(warehouse).load(history.until(JUNE), JUNE, tables)
    Vault(Warehouse(spark, warehouse.folder)).load(history, JULY, tables)

    def get_key_segments(table) -> set:
        df = warehouse.table(table.spec).read_with_segment()
        return set(to_multiset(df.select(table.hash_key, "segment")))

    for satellite in (model.S_USER_SOCDEM, model.S_AUTH_HISTORY):
        assert get_key_segments(satellite) == get_key_segments(satellite.parent)
        assert {segment for _, segment in get_key_segments(satellite)} == {0, 1, 2}
    for table in tables:
        for file in Path(warehouse.path(table.name)).rglob("part-*"):
            ids = pq.ParquetFile(file).read()[table.spec.sort_by[-1]].to_pylist()
            assert ids == sorted(ids)
    with pytest.raises(ValueError, match="has 3 segments"):
        Vault(Warehouse(spark, warehouse.folder, segments=4)).load(
            history, datetime.max, tables
        )


def test_backfill_fails_until_interrupted_rebuild_is_rerun(warehouse, staging, loaded):
    vault = Vault(warehouse)
    with crash_while_writing("l_admins"), patch.object(Vault, "recreate"):
        vault.rebuild(staging, JULY)
    with pytest.raises(RuntimeError, match="stopped midway"):
        vault.backfill(staging)

    vault.rebuild(staging, JULY)
    vault.backfill(staging)
    assert read_vault_rows(vault) == read_vault_rows(loaded)


@pytest.mark.parametrize(
    "table", ["h_users", "l_admins", "l_admins_unresolved", "s_dialog_info"]
)
def test_load_recovers_from_crash_and_is_idempotent(warehouse, staging, loaded, table):
    with crash_while_writing(table):
        Vault(warehouse).load(staging, JULY)
    Vault(warehouse).load(staging, JULY)
    assert read_vault_rows(Vault(warehouse)) == read_vault_rows(loaded)

    paths_before = set(Path(warehouse.folder).rglob("*"))
    Vault(warehouse).load(staging, JULY)
    assert set(Path(warehouse.folder).rglob("*")) == paths_before


def test_unchanged_staging_adds_only_satellite_snapshots(warehouse, staging):
    vault = Vault(warehouse)
    vault.load(staging, JUNE)
    vault.load(staging, JULY)
    for table in model.VAULT_TABLES:
        row_counts = to_multiset(vault[table].select("load_dt"))
        assert row_counts[JULY,] == (
            row_counts[JUNE,] if table in model.SATELLITES else 0
        )


def test_detects_primary_and_foreign_key_violations(warehouse, staging):
    vault = Vault(warehouse)
    vault.load(staging, JULY)
    warehouse.table(model.H_GROUPS.spec).append(
        vault[model.H_GROUPS].filter("group_id = 7"), "copy"
    )
    null_key_df = vault[model.S_USER_SOCDEM].withColumn(
        "hk_user_id", F.lit(None).cast("bigint")
    )
    warehouse.table(model.S_USER_SOCDEM.spec).append(null_key_df, "nulls")
    vault.recreate([model.L_ADMINS])

    assert to_multiset(
        count_constraint_violations(vault).filter("violations > 0")
    ) == to_multiset(
        [
            ("primary_key", "h_groups", None, 3, 2),
            ("foreign_key", "s_user_socdem", "h_users", 4, 2),
            ("foreign_key", "s_admins", "l_admins", 1, 1),
        ]
    )


def test_detects_row_missing_from_stored_satellite(warehouse, staging):
    vault = Vault(warehouse)
    vault.load(
        staging,
        JULY,
        model.with_ancestors([model.L_GROUPS_DIALOGS, model.S_DIALOG_INFO]),
    )
    assert find_dialog_mismatches(staging, vault).filter("message_id = 5").isEmpty()

    satellite = warehouse.table(model.S_DIALOG_INFO.spec)
    satellite.replace(satellite.read().filter("message_id != 5"))
    missing_df = find_dialog_mismatches(staging, vault).filter("message_id = 5")
    assert to_multiset(missing_df) == to_multiset(
        [("staging_only", 5, JUNE, 1, None, "hello", 7)]
    )


def test_group_mart_from_vault_tables_matches_definition(spark, warehouse, awkward_dir):
    vault = Vault(warehouse)
    history = Staging.in_folder(spark, awkward_dir)
    vault.load(history, JULY, [*model.HUBS, *model.LINKS, model.S_AUTH_HISTORY])
    assert_matches_definition(
        build_wide_groups(history, vault), "group_mart", awkward_dir
    )


def test_hash_key_collisions_are_persisted(spark, warehouse):
    colliding = [("l_admins", 42, 1, 2), ("l_admins", 42, 2, 1)]
    non_colliding = [
        ("l_admins", 43, 1, 3),
        ("l_admins", None, 1, 4),
        ("h_users", 42, 1, None),
    ]
    audit = audit_keys(
        warehouse,
        made_up.make_dataframe(spark, COLLISIONS.columns, colliding + non_colliding),
    )
    assert to_multiset(audit.filter("colliding_keys > 0")) == to_multiset(
        [("l_admins", 4, 1, 2, 1)]
    )
    assert to_multiset(warehouse.table(COLLISIONS).read()) == to_multiset(colliding)


def test_null_hash_keys_are_counted_and_never_collide(spark, warehouse):
    colliding = [("h_users", 42, 1, None), ("h_users", 42, 2, None)]
    null_keys = [("h_users", None, 3, None)] * 2 + [("h_users", None, None, None)]
    audit = audit_keys(
        warehouse,
        made_up.make_dataframe(spark, COLLISIONS.columns, colliding + null_keys),
    )
    empty_table_stats = [
        (table.name, 0, 0, 0, 0)
        for table in (model.H_GROUPS, model.H_DIALOGS, *model.LINKS)
    ]
    assert to_multiset(audit) == to_multiset(
        [("h_users", 5, 3, 1, 1), *empty_table_stats]
    )
    assert to_multiset(warehouse.table(COLLISIONS).read()) == to_multiset(colliding)


def test_reports_break_ties_round_half_up_and_sort_results(spark):
    # Group 20 has a null creation time and the rest tie, so the ten oldest exclude groups 10 and 11.
    groups = [(key, 1, "g", JUNE, True, JULY) for key in range(1, 12)]
    groups.append((20, 1, "g", None, True, JULY))
    members = {1: range(80), 2: [50, 51], 20: [0], 10: range(5)}
    group_log = [
        (0, key, user, None, "add", None, JULY)
        for key in members
        for user in members[key]
    ]
    group_log += [
        (0, 20, 1, None, "create", None, JULY),
        (0, 3, 1, None, "ADD", None, JULY),
    ]
    vault = VaultView(
        made_up.staging(
            spark,
            users=[(user, "u", JUNE, None, None, JULY) for user in range(80)],
            groups=groups,
            dialogs=[
                (user, None, user, None, "hello", None, JULY) for user in range(23)
            ],
            group_log=group_log,
        )
    )

    def collect_rows(report):
        return [tuple(row) for row in report(vault).drop("hk_group_id").collect()]

    assert collect_rows(group_conversion) == [
        (20, 1, 2, 200.0),
        (1, 80, 23, 28.8),
        (2, 2, None, None),
    ]
    assert collect_rows(added_users) == [(20, 1), (2, 2), (1, 80)]
    assert collect_rows(members_with_messages) == [(3, 1), (20, 2), (10, 5), (1, 23)]
