"""User profile history across deliveries: SCD Type 2 versions and a point-in-time table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strongroom.functions.times import instant, timestamps_in_period
from strongroom.model.entities import USERS
from strongroom.model.tables import BIGINT, INT, STRING, TIMESTAMP, TableSpec
from strongroom.model.vault import S_USER_CHATINFO, S_USER_SOCDEM
from strongroom.operators.rows import max_row_per_key
from strongroom.sources.staging import Staging
from strongroom.sources.warehouse import Warehouse, batch_name

PROFILE_COLUMNS = {"chat_name": STRING, "country": STRING, "age": BIGINT}

USER_HISTORY = TableSpec(
    "user_history",
    {
        "user_id": BIGINT,
        "valid_from": TIMESTAMP,
        "valid_to": TIMESTAMP,
        "version_no": INT,
    }
    | PROFILE_COLUMNS,
    key=("user_id", "valid_from"),
)

_SATELLITES = {"socdem": S_USER_SOCDEM, "chatinfo": S_USER_CHATINFO}


def merge_profiles(warehouse: Warehouse, delivery: Staging, batch_dt: datetime) -> None:
    """Merge one delivery into ``user_history`` (SCD Type 2), writing only new or changed users.

    A changed profile closes the user's current version and opens a new one. Deliveries must be in
    chronological order; a user is skipped if the delivery is not newer than their current version.
    """
    history_table = warehouse.keyed(USER_HISTORY)
    incoming_df = max_row_per_key(delivery.users, ["id"], list(PROFILE_COLUMNS)).select(
        F.col("id").alias("user_id"), F.struct(*PROFILE_COLUMNS).alias("delivered")
    )
    existing_df = history_table.read_around(delivery.users.selectExpr("id as user_id"))
    current_df = existing_df.filter(F.isnull("valid_to")).withColumn(
        "current", F.struct(*PROFILE_COLUMNS)
    )

    batch_ts = instant(batch_dt)
    is_new = F.isnull("valid_from")
    has_changed = (F.col("valid_from") < batch_ts) & (
        F.col("delivered") != F.col("current")
    )
    changes_df = incoming_df.join(current_df, "user_id", "left").filter(
        is_new | has_changed
    )

    closed_version = F.struct(
        "valid_from",
        batch_ts.alias("valid_to"),
        "version_no",
        F.col("current").alias("profile"),
    )
    new_version = F.struct(
        batch_ts.alias("valid_from"),
        F.lit(None).cast(TIMESTAMP).alias("valid_to"),
        (F.zeroifnull("version_no") + 1).alias("version_no"),
        F.col("delivered").alias("profile"),
    )
    versions = F.when(is_new, F.array(new_version)).otherwise(
        F.array(closed_version, new_version)
    )
    upserts_df = changes_df.select("user_id", F.inline(versions)).select(
        "*", "profile.*"
    )
    history_table.upsert(upserts_df, batch_name(batch_dt))


def build_point_in_time_table(staging: Staging) -> DataFrame:
    """Return both satellites' effective versions for each delivery and each user known by then.

    A version starts when a satellite's attributes differ from the user's previous delivery. Rows
    are first deduplicated per user and delivery, so the delivery count bounds each window's size.
    """
    aggregates = [
        F.max(F.struct(*sat.attributes)).alias(name)
        for name, sat in _SATELLITES.items()
    ]
    profiles_df = staging.users.groupBy("id", "batch_dt").agg(*aggregates)

    user_window = Window.partitionBy("id").orderBy("batch_dt")
    load_dates = {
        f"{name}_load_dt": F.when(
            ~F.equal_null(name, F.lag(name).over(user_window)), F.col("batch_dt")
        )
        for name in _SATELLITES
    }
    versions_df = profiles_df.withColumns(
        load_dates | {"next_dt": F.lead("batch_dt").over(user_window)}
    )
    versions_df = versions_df.withColumns(
        {name: F.max(name).over(user_window) for name in load_dates}
    )

    snapshot_dates = timestamps_in_period(
        staging.delivery_dates(USERS), "batch_dt", "next_dt"
    )
    snapshots_df = versions_df.withColumn("snapshot_dt", F.explode(snapshot_dates))
    return snapshots_df.selectExpr(
        "snapshot_dt", "id as user_id", *load_dates, "socdem.*", "chatinfo.*"
    )
