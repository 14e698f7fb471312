"""Approximate queries that run on a directory of staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.model.entities import DIALOGS, GROUP_LOG
from strongroom.operators.rows import union_all
from strongroom.plans.sketches.distinct_users import (
    DAILY_SENDERS,
    estimate_group_reach,
    estimate_senders_by_period,
    sketch_daily_senders,
)
from strongroom.plans.sketches.distributions import (
    find_heavy_hitters,
    estimate_first_post_delays,
)
from strongroom.sources.staging import Staging
from strongroom.sources.warehouse import Warehouse

MONITORED_COLUMNS = {
    DIALOGS: ("message_from", "message_group"),
    GROUP_LOG: ("user_id", "group_id"),
}


def approx_group_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct members, added users and writers of each group."""
    return estimate_group_reach(Staging.in_folder(spark, data_dir))


def approx_active_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sender sketches and merge them to estimate active senders per period."""
    sketch_table = Warehouse.temporary(spark).table(DAILY_SENDERS)
    sketch_table.replace(
        sketch_daily_senders(Staging.in_folder(spark, data_dir).dialogs)
    )
    return estimate_senders_by_period(sketch_table.read())


def approx_first_post_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of added users' time to first post, by month added."""
    return estimate_first_post_delays(Staging.in_folder(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and groups that account for at least 1% of the dialogs or the group log."""
    staging = Staging.in_folder(spark, data_dir)
    return union_all(
        find_heavy_hitters(staging[entity], columns).withColumn(
            "source_column",
            F.concat_ws(".", F.lit(entity.staging_table.name), "source_column"),
        )
        for entity, columns in MONITORED_COLUMNS.items()
    )
