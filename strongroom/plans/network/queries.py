"""Entry points for running the graph jobs on a directory of staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strongroom.plans.network.contacts import find_communities, compute_influence
from strongroom.plans.network.groups import find_similar_groups, build_invitation_trees
from strongroom.sources.staging import Staging


def invite_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group member's position in their invitation tree."""
    return build_invitation_trees(Staging.in_folder(spark, data_dir))


def group_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five groups that share the most members with each group."""
    return find_similar_groups(Staging.in_folder(spark, data_dir))


def contact_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the communities of users connected by two-way direct messaging."""
    return find_communities(Staging.in_folder(spark, data_dir))


def user_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's influence, measured by PageRank on the direct message graph."""
    return compute_influence(Staging.in_folder(spark, data_dir))
