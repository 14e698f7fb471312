"""Report queries that run on a directory of staging tables or archived extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strongroom.model.entities import ENTITIES
from strongroom.plans.end_to_end import load_and_report
from strongroom.plans.reports import activity, conversion, conversion_views
from strongroom.plans.vault.rows import VaultView
from strongroom.sources.extracts import Landing
from strongroom.sources.staging import Staging
from strongroom.sources.warehouse import Warehouse


def extracts_to_conversion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four extracts into staging and the vault, then build the conversion report."""
    landing = Landing.from_archives(spark, data_dir, ENTITIES)
    return load_and_report(landing, Warehouse.temporary(spark))


def report_members_with_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members of each group who have sent a message anywhere."""
    return conversion.members_with_messages(
        VaultView(Staging.in_folder(spark, data_dir))
    )


def report_added_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users ever added to each of the ten oldest groups."""
    return conversion.added_users(VaultView(Staging.in_folder(spark, data_dir)))


def report_group_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten oldest groups sorted by conversion rate (writers per 100 added users)."""
    return conversion.group_conversion(VaultView(Staging.in_folder(spark, data_dir)))


def rank_all_groups_by_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all groups with added users by conversion rate."""
    return conversion_views.rank_groups_by_conversion(
        Staging.in_folder(spark, data_dir)
    )


def conversion_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion report as of each delivery."""
    return conversion_views.compute_conversion_by_delivery(
        Staging.in_folder(spark, data_dir)
    )


def conversion_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of added users who have sent a message, by country and age band."""
    return conversion_views.compute_conversion_by_profile(
        Staging.in_folder(spark, data_dir)
    )


def inviter_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute invitation-to-post conversion for each inviter."""
    return conversion_views.compute_conversion_by_inviter(
        Staging.in_folder(spark, data_dir)
    )


def group_posting_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's user funnel, from being added to posting in the group."""
    return activity.compute_posting_funnel(Staging.in_folder(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly messaging retention for each registration-month cohort."""
    return activity.compute_cohort_retention(Staging.in_folder(spark, data_dir))


def rolling_active_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active sender counts for each day with messages."""
    return activity.count_active_senders(Staging.in_folder(spark, data_dir))


def top_posters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most active posters in each group."""
    return activity.get_top_posters(Staging.in_folder(spark, data_dir))
