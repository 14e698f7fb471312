"""Consistency checks: vault-to-staging reconciliation and event order validation."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.keys import row_hash
from strongroom.model.entities import DIALOGS, GROUP_LOG, GROUPS, Entity
from strongroom.model.vault import H_DIALOGS, L_GROUPS_DIALOGS, S_DIALOG_INFO
from strongroom.operators.records import merge_records
from strongroom.operators.rows import prefilter_by_keys, union_all
from strongroom.operators.skew import salted_join, tiled_join
from strongroom.plans import facts
from strongroom.plans.marts.membership import build_membership_timeline
from strongroom.plans.vault.rows import VaultTables
from strongroom.sources.scratch import materialize
from strongroom.sources.staging import Staging


def rebuild_dialogs(vault: VaultTables, message_ids: DataFrame) -> DataFrame:
    """Reconstruct the distinct rows for ``message_ids`` from the hub, group link and satellite."""
    key = H_DIALOGS.business_key
    details = vault[S_DIALOG_INFO].select(key, *S_DIALOG_INFO.attributes)
    details = materialize(prefilter_by_keys(details, message_ids).distinct())
    messages = (
        vault[H_DIALOGS].select(key, "message_ts").join(message_ids, key, "left_semi")
    )
    groups = vault[L_GROUPS_DIALOGS].selectExpr(key, "group_id as message_group")
    groups = prefilter_by_keys(groups, message_ids)
    hot_keys = vault.hot_ids(L_GROUPS_DIALOGS, H_DIALOGS)

    direct_messages = messages.join(groups.select(key).distinct(), key, "left_anti")
    all_messages = materialize(
        union_all([salted_join(groups, messages, key, hot=hot_keys), direct_messages])
    )
    return tiled_join(details, all_messages, key).select(*DIALOGS.field_names)


def find_dialog_mismatches(staging: Staging, vault: VaultTables) -> DataFrame:
    """Return the distinct dialog rows found only in staging or only in the vault reconstruction.

    The vault stores one timestamp per message and links only known groups, so conflicting rows and
    unknown groups do not round-trip unchanged. Text is shuffled only for messages whose hashes
    differ.
    """
    columns = DIALOGS.field_names
    candidate_ids = materialize(_find_mismatch_candidates(staging, vault))
    staged = prefilter_by_keys(staging.dialogs.select(*columns), candidate_ids)
    hot_keys = staging.hot_keys(DIALOGS, "message_id")
    staged = salted_join(
        staged,
        candidate_ids.withColumn("staged", F.lit(True)),
        "message_id",
        hot=hot_keys,
    )
    rebuilt = rebuild_dialogs(vault, candidate_ids).withColumn("staged", F.lit(False))
    comparison = (
        staged.unionByName(rebuilt)
        .groupBy(*columns)
        .agg(
            F.bool_and("staged").alias("only_staged"),
            F.bool_or("staged").alias("staged"),
        )
    )
    side = F.when(F.col("only_staged"), "staging_only").otherwise("vault_only")
    return comparison.filter("only_staged or not staged").select(
        side.alias("side"), *columns
    )


def find_timeline_violations(staging: Staging) -> DataFrame:
    """Find messages, events and groups that predate a referenced user's or group's registration."""
    users = facts.users(staging)
    groups = facts.groups(staging)
    rules = {
        "message_before_sender": (DIALOGS, "message_from", users),
        "message_before_group": (DIALOGS, "message_group", groups),
        "event_before_user": (GROUP_LOG, "user_id", users),
        "event_before_group": (GROUP_LOG, "group_id", groups),
        "group_before_admin": (GROUPS, "admin_id", users),
    }

    def find_violations(
        entity: Entity, column: str, registrations: DataFrame
    ) -> DataFrame:
        return salted_join(
            _get_record_timestamps(staging, entity, column),
            registrations.toDF("parent_id", "parent_registration_dt"),
            "parent_id",
            hot=staging.hot_keys(entity, column),
        ).filter("record_dt < parent_registration_dt")

    violations = union_all(
        find_violations(*args).withColumn("rule", F.lit(rule))
        for rule, args in rules.items()
    )
    return violations.select(
        "rule", "record_id", "parent_id", "record_dt", "parent_registration_dt"
    )


def find_sequence_violations(staging: Staging) -> DataFrame:
    """Find membership events that are invalid state transitions, indicating gaps in the log.

    The marts silently ignore these events, so this check is where missing leaves and adds surface.
    """
    is_entry = F.isnotnull("entered_dt")
    is_exit = F.isnotnull("left_dt")
    violation_type = (
        F.when(is_entry & is_exit, "enter_and_leave_at_once")
        .when(is_entry & F.col("were_inside"), "enter_while_inside")
        .when(is_exit & ~F.col("were_inside"), "leave_while_outside")
    )
    timeline = build_membership_timeline(staging).withColumns(
        {"event_dt": F.col("datetime"), "fault": violation_type}
    )
    return timeline.select(*facts.MEMBERSHIP_KEY, "event_dt", "fault").dropna(
        subset="fault"
    )


def _find_mismatch_candidates(staging: Staging, vault: VaultTables) -> DataFrame:
    """Find message ids missing from a table or with conflicting timestamps, groups or content."""
    hashes = {
        "time": row_hash(["message_ts"]),
        "place": row_hash(["message_group"]),
        "content": row_hash(list(S_DIALOG_INFO.attributes)),
    }
    links = vault[L_GROUPS_DIALOGS].withColumnRenamed("group_id", "message_group")
    tables = {
        "staged": (staging.dialogs, list(hashes)),
        "in_hub": (vault[H_DIALOGS], ["time"]),
        "linked": (links, ["place"]),
        "described": (vault[S_DIALOG_INFO], ["content"]),
    }
    hashed = union_all(
        df.withColumns(
            {name: hashes[name] for name in hash_names} | {flag: F.lit(True)}
        )
        for flag, (df, hash_names) in tables.items()
    )
    hash_checks = [F.min(name) == F.max(name) for name in hashes]
    presence_checks = [F.count(flag) > 0 for flag in ("staged", "in_hub", "described")]
    link_check = (F.count("linked") > 0) | (F.count("message_group") == 0)
    is_consistent = reduce(and_, [*presence_checks, link_check, *hash_checks])
    check_results = hashed.groupBy("message_id").agg(is_consistent.alias("sound"))
    return check_results.filter("not sound").select("message_id")


def _get_record_timestamps(
    staging: Staging, entity: Entity, parent_column: str
) -> DataFrame:
    """Return one row per record and referenced parent, with the record's earliest timestamp."""
    columns = (entity.id_column, parent_column, entity.time_column)
    records = (
        staging[entity].select(*columns).toDF("record_id", "parent_id", "record_dt")
    )
    if entity.generates_ids:
        return records
    hot_keys = staging.hot_keys(entity, entity.id_column)
    return merge_records(
        records, "record_id", "record_dt", ["parent_id"], hot_keys
    ).select(*records.columns)
