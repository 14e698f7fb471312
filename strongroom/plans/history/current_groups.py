"""The current state of every group."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.model.tables import BIGINT, BOOLEAN, STRING, TIMESTAMP, TableSpec
from strongroom.operators.rows import max_row_per_key
from strongroom.sources.staging import Staging
from strongroom.sources.warehouse import Warehouse, batch_name

_STATE_COLUMNS = {"admin_id": BIGINT, "group_name": STRING, "is_private": BOOLEAN}
_DATE_COLUMNS = dict.fromkeys(
    ("registration_dt", "first_batch_dt", "last_batch_dt"), TIMESTAMP
)

CURRENT_GROUPS = TableSpec(
    "current_groups",
    {"group_id": BIGINT} | _STATE_COLUMNS | _DATE_COLUMNS,
    key=("group_id",),
)


def get_latest_group_states(staging: Staging) -> DataFrame:
    """Return one row per staged group, with the state from its latest delivery."""
    df = staging.groups.withColumnsRenamed(
        {"id": "group_id", "batch_dt": "last_batch_dt"}
    )
    return _merge_states(df.withColumn("first_batch_dt", F.col("last_batch_dt")))


def upsert_groups(warehouse: Warehouse, delivery: Staging, batch_dt: datetime) -> None:
    """Upsert one delivery into ``current_groups``, writing only the groups that it contains."""
    table = warehouse.keyed(CURRENT_GROUPS)
    incoming_df = get_latest_group_states(delivery)
    ids_df = incoming_df.select("group_id")
    existing_df = table.read_around(ids_df).join(ids_df, "group_id", "left_semi")
    table.upsert(
        _merge_states(incoming_df.unionByName(existing_df)), batch_name(batch_dt)
    )


def _merge_states(states_df: DataFrame) -> DataFrame:
    """Merge states into one row per group. Uses only min and max, so row order is irrelevant."""
    return max_row_per_key(
        states_df,
        ["group_id"],
        ["last_batch_dt", *_STATE_COLUMNS],
        F.min("registration_dt").alias("registration_dt"),
        F.min("first_batch_dt").alias("first_batch_dt"),
    )
