"""Stateful streaming aggregations for membership, daily activity and conversion.

The cost of a micro-batch is proportional to its row count, and only changed results are written.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strongroom.functions.times import day_of
from strongroom.model.entities import ADD
from strongroom.model.tables import BIGINT, BOOLEAN, DATE, DOUBLE, TIMESTAMP, TableSpec
from strongroom.model.vault import H_USERS
from strongroom.operators.rows import union_all
from strongroom.plans.facts import MEMBERSHIP_KEY
from strongroom.plans.marts.membership import is_active_member, get_membership_events
from strongroom.plans.reports.conversion import (
    ADDED_USERS_COL,
    CONVERSION_COL,
    WRITERS_COL,
    get_oldest_groups,
    with_conversion,
)
from strongroom.plans.vault.load import Vault
from strongroom.sources.staging import Staging
from strongroom.sources.warehouse import Warehouse
from strongroom.streaming.runner import start, upsert_changes

MEMBERSHIP_STATE = TableSpec(
    "membership_state",
    {
        "user_id": BIGINT,
        "group_id": BIGINT,
        "first_event_dt": TIMESTAMP,
        "last_event_dt": TIMESTAMP,
        "is_member": BOOLEAN,
    },
    key=("user_id", "group_id"),
)
DAILY_GROUP_ACTIVITY = TableSpec(
    "daily_group_activity",
    {"group_id": BIGINT, "activity_date": DATE, "messages": BIGINT, "posters": BIGINT},
    key=("group_id", "activity_date"),
)
LIVE_CONVERSION = TableSpec(
    "live_conversion",
    {
        "group_id": BIGINT,
        ADDED_USERS_COL: BIGINT,
        WRITERS_COL: BIGINT,
        CONVERSION_COL: DOUBLE,
    },
)

_TRACKED_MEMBERS = TableSpec(
    "live_conversion_members",
    {"user_id": BIGINT, "group_id": BIGINT, "added": BOOLEAN, "wrote": BOOLEAN},
    key=("user_id", "group_id"),
)


def start_membership_state(
    streams: Staging, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain ``membership_state`` using min and max aggregates, which ignore arrival order."""
    event_times_df = (
        get_membership_events(streams.group_log)
        .groupBy(*MEMBERSHIP_KEY)
        .agg(
            F.min("datetime").alias("first_event_dt"),
            F.max("entered_dt").alias("last_entered"),
            F.max("left_dt").alias("last_left"),
        )
    )
    last_cols = ("last_entered", "last_left")
    state_df = event_times_df.withColumns(
        {
            "last_event_dt": F.greatest(*last_cols),
            "is_member": is_active_member(*last_cols),
        }
    )
    return _start_upsert_stream(state_df, warehouse, MEMBERSHIP_STATE, every)


def start_daily_group_activity(
    streams: Staging, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain exact message and poster counts per group and day in ``daily_group_activity``.

    Each message and poster has its own state store entry, so a skewed group and day is spread
    across all tasks. Rows are deduplicated before they are counted.
    """
    group_cols = ["group_id", "activity_date"]
    posts_df = streams.dialogs.withColumnRenamed("message_group", "group_id")
    distinct_ids_df = (
        posts_df.withColumn("activity_date", day_of("message_ts"))
        .unpivot(group_cols, ["message_id", "message_from"], "kind", "id")
        .dropna()
        .dropDuplicates()
    )
    counts_df = distinct_ids_df.groupBy(*group_cols).agg(
        F.count_if(F.col("kind") == "message_id").alias("messages"),
        F.count_if(F.col("kind") == "message_from").alias("posters"),
    )
    return _start_upsert_stream(counts_df, warehouse, DAILY_GROUP_ACTIVITY, every)


def start_group_conversion(
    streams: Staging, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the conversion report for the stored vault's oldest groups in ``live_conversion``.

    After each micro-batch, the report is recomputed from only those groups' members. State is tied
    to the selected groups: if the hub gains older ones before a restart, all rows are reprocessed.
    """
    vault = Vault(warehouse)
    group_ids = sorted(row.group_id for row in get_oldest_groups(vault).collect())
    name = (
        f"{_TRACKED_MEMBERS.name}_{sha256(repr(group_ids).encode()).hexdigest()[:16]}"
    )
    members_table = warehouse.keyed(replace(_TRACKED_MEMBERS, name=name))

    def publish_report() -> None:
        known_members_df = members_table.read().join(
            vault[H_USERS], "user_id", "left_semi"
        )
        counts_df = known_members_df.groupBy("group_id").agg(
            F.count_if("added").alias(ADDED_USERS_COL),
            F.count_if("wrote").alias(WRITERS_COL),
        )
        warehouse.table(LIVE_CONVERSION).replace(with_conversion(counts_df))

    def write_batch(changes_df: DataFrame, batch: str) -> None:
        upsert_changes(members_table, changes_df, batch)
        publish_report()

    if members_table.batches():
        # Members may have been added to the user hub while the stream was stopped.
        publish_report()
    return start(
        _compute_member_flags(streams, group_ids), warehouse, name, write_batch, every
    )


def _compute_member_flags(streams: Staging, group_ids: list[int]) -> DataFrame:
    """Compute the ``added`` and ``wrote`` flags for each member of the given groups.

    Both streams update one state entry per user, so arrival order does not matter. The entry
    holds one flag per group: null for a non-member, otherwise whether the member was added.
    """
    log_df = streams.group_log.filter(F.col("group_id").isin(group_ids))
    events_df = union_all(
        [
            log_df.select(
                "user_id", "group_id", F.col("event").eqNullSafe(ADD).alias("added")
            ),
            streams.dialogs.selectExpr("message_from as user_id", "true as wrote"),
        ]
    )
    flags = [
        F.max(F.when(F.col("group_id") == group_id, F.col("added")))
        for group_id in group_ids
    ]
    flags_by_group = F.map_from_arrays(F.lit(group_ids), F.array(*flags)).cast(
        "map<bigint, boolean>"
    )
    events_by_user = events_df.dropna(subset="user_id").groupBy("user_id")
    state_df = events_by_user.agg(
        F.max(F.isnotnull("wrote")).alias("wrote"), flags_by_group.alias("groups")
    )
    members_df = state_df.select(
        "user_id", F.explode("groups").alias("group_id", "added"), "wrote"
    )
    return members_df.dropna(subset="added")


def _start_upsert_stream(
    stream_df: DataFrame, warehouse: Warehouse, spec: TableSpec, every: str | None
) -> StreamingQuery:
    write_batch = partial(upsert_changes, warehouse.keyed(spec))
    return start(stream_df, warehouse, spec.name, write_batch, every)
