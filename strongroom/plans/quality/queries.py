"""Data quality checks and audits that run on a directory of staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.model.entities import DIALOGS, ENTITIES, GROUPS, USERS, Entity
from strongroom.model.vault import L_GROUPS_DIALOGS, S_DIALOG_INFO, with_ancestors
from strongroom.operators.rows import union_all
from strongroom.plans.load_dates import FIRST_LOAD, LAST_LOAD
from strongroom.plans.quality import consistency, constraints
from strongroom.plans.quality.hash_keys import audit_keys, derive_hash_keys
from strongroom.plans.quality.profile import profile_columns, profile_deliveries
from strongroom.plans.vault.load import Vault
from strongroom.plans.vault.rows import VaultView
from strongroom.sources.staging import Staging
from strongroom.sources.warehouse import Warehouse


def profile_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staging column: nulls, distinct values, most frequent value and text size."""
    staging = Staging.in_folder(spark, data_dir)
    return union_all(
        _with_table_name(entity, profile_columns(staging[entity]))
        for entity in ENTITIES
    )


def audit_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, resent, conflicting and late-arriving keys in each delivery."""
    staging = Staging.in_folder(spark, data_dir)
    return union_all(
        _with_table_name(entity, profile_deliveries(staging, entity))
        for entity in (USERS, GROUPS, DIALOGS)
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate hub and link keys in staging."""
    return constraints.find_duplicate_keys(Staging.in_folder(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that would be orphaned by restoring parent tables to their first load."""
    staging = Staging.in_folder(spark, data_dir)
    restored = VaultView(staging.until(FIRST_LOAD))
    return constraints.count_orphans(children=VaultView(staging), parents=restored)


def check_not_null_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report staged rows whose sender, admin, member or group is null or unknown."""
    return constraints.missing_parents(Staging.in_folder(spark, data_dir))


def verify_stored_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vault and validate all primary and foreign keys of the stored tables."""
    vault = Vault(Warehouse.temporary(spark))
    vault.load(Staging.in_folder(spark, data_dir), LAST_LOAD)
    return constraints.count_constraint_violations(vault)


def audit_hash_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each hub and link for null hash keys and hash collisions."""
    return audit_keys(
        Warehouse.temporary(spark), derive_hash_keys(Staging.in_folder(spark, data_dir))
    )


def reconcile_dialogs_with_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dialog rows that are missing or changed after a round trip through the stored vault."""
    vault = Vault(Warehouse.temporary(spark))
    staging = Staging.in_folder(spark, data_dir)
    vault.load(staging, LAST_LOAD, with_ancestors([L_GROUPS_DIALOGS, S_DIALOG_INFO]))
    return consistency.find_dialog_mismatches(staging, vault)


def check_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that predate a user or group they reference."""
    return consistency.find_timeline_violations(Staging.in_folder(spark, data_dir))


def check_event_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find adds of existing members, leaves by non-members, and simultaneous adds and leaves."""
    return consistency.find_sequence_violations(Staging.in_folder(spark, data_dir))


def _with_table_name(entity: Entity, df: DataFrame) -> DataFrame:
    return df.select(F.lit(entity.staging_table.name).alias("table_name"), "*")
