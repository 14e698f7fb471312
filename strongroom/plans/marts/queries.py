"""Queries that build the data marts from a directory of staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strongroom.plans.marts.membership import (
    build_membership_periods,
    find_non_member_posts,
    compute_monthly_group_sizes,
)
from strongroom.plans.marts.wide_tables import (
    build_wide_groups,
    build_wide_messages,
    build_wide_users,
)
from strongroom.sources.staging import Staging
from strongroom.sources.warehouse import Warehouse


def group_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a denormalized table with one row per group."""
    mart_df = build_wide_groups(Staging.in_folder(spark, data_dir))
    return Warehouse.temporary(spark).publish("group_mart", mart_df)


def user_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a denormalized table with one row per user."""
    mart_df = build_wide_users(Staging.in_folder(spark, data_dir))
    return Warehouse.temporary(spark).publish("user_mart", mart_df)


def message_mart_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a table of messages with sender and group attributes as of load time."""
    mart_df = build_wide_messages(Staging.in_folder(spark, data_dir))
    return Warehouse.temporary(spark).publish("message_mart", mart_df)


def membership_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a table of membership periods for each user and group."""
    periods_df = build_membership_periods(Staging.in_folder(spark, data_dir))
    return Warehouse.temporary(spark).publish("membership_periods", periods_df)


def monthly_group_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's monthly joins, leaves and month-end member count."""
    return compute_monthly_group_sizes(Staging.in_folder(spark, data_dir))


def posts_outside_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts whose sender was not a group member at the time of posting."""
    return find_non_member_posts(Staging.in_folder(spark, data_dir))
