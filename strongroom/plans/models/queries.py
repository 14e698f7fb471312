"""Queries that train and apply the models on a directory of staging tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.functions.times import instant
from strongroom.plans import facts
from strongroom.plans.models.conversion import build_examples, score, train
from strongroom.plans.models.recommendations import (
    learn_topics,
    generate_recommendations,
)
from strongroom.plans.models.segments import assign_segments, compute_behaviour_counts
from strongroom.sources.scratch import materialize
from strongroom.sources.staging import Staging
from strongroom.sources.warehouse import Warehouse

# Training ends a month before scoring begins, so that every training label is final by then.
TRAIN_BEFORE = datetime(2023, 12, 1)
PREDICT_FROM = datetime(2024, 1, 1)
PREDICT_BEFORE = datetime(2024, 6, 1)


def predict_member_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of posting within 30 days for users added January to May 2024."""
    examples_df = build_examples(Staging.in_folder(spark, data_dir))
    added_dt = F.col("added_dt")
    train_df = examples_df.filter(added_dt < instant(TRAIN_BEFORE))
    scoring_df = examples_df.filter(added_dt >= instant(PREDICT_FROM))
    scoring_df = scoring_df.filter(added_dt < instant(PREDICT_BEFORE))

    model_path = Warehouse.temporary(spark).path("member_conversion_model")
    train(train_df, model_path)
    return score(scoring_df, model_path)


def recommend_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ten group recommendations per user, based on memberships from before 2024."""
    staging = Staging.in_folder(spark, data_dir)
    history_df = facts.additions(staging).filter(
        F.col("added_dt") < instant(PREDICT_FROM)
    )
    memberships_df = materialize(
        facts.filter_known_members(staging, history_df.select(*facts.MEMBERSHIP_KEY))
    )
    recommendations_df = generate_recommendations(
        memberships_df, learn_topics(memberships_df)
    )
    return Warehouse.temporary(spark).publish("group_suggestions", recommendations_df)


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's behaviour counts and use them to assign one of six segments."""
    counts_df = compute_behaviour_counts(Staging.in_folder(spark, data_dir))
    return assign_segments(Warehouse.temporary(spark), counts_df)
