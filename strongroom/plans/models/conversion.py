"""Conversion model: predict whether a newly added user will post in the group within 30 days.

Features use only data available when the user was added: the earliest loaded profiles, the add
event itself, and user and group activity up to the previous day.
"""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strongroom.functions.times import day_of, add_interval
from strongroom.model.entities import MAX_PLAUSIBLE_AGE
from strongroom.operators.rows import union_all
from strongroom.operators.skew import HotKeys, salted_join
from strongroom.plans import facts
from strongroom.plans.facts import MEMBERSHIP_KEY
from strongroom.plans.posts import Posts
from strongroom.sources.scratch import materialize
from strongroom.sources.staging import Staging

CONVERSION_WINDOW = timedelta(days=30)

_ACTIVITIES = ("additions", "first_posts", "messages")

log = logging.getLogger(__name__)


def build_examples(staging: Staging) -> DataFrame:
    """Build ``label`` and ``features`` for the first timestamped add per known user and group."""
    additions_df = materialize(_label_additions(staging))
    dimensions = (
        ("user", staging.users, "age"),
        ("group", staging.groups, "is_private"),
    )
    examples_df = additions_df
    for entity_name, profiles_df, attribute in dimensions:
        key = f"{entity_name}_id"
        activity_df = _compute_prior_activity(
            additions_df, facts.messages(staging, key), entity_name
        )
        activity_df = activity_df.join(
            _get_first_delivered_value(profiles_df, key, attribute), key
        )
        hot_keys = HotKeys(additions_df.select(key, "day"))
        examples_df = salted_join(examples_df, activity_df, [key, "day"], hot=hot_keys)
    features = F.array(*_build_features()).alias("features")
    return materialize(
        examples_df.select(*MEMBERSHIP_KEY, "added_dt", "label", features)
    )


def train(examples_df: DataFrame, model_path: str) -> None:
    """Fit a logistic regression and save it to a new directory.

    One all-zero example per class is added as a prior that makes both outcomes equally likely.
    """
    if examples_df.isEmpty():
        log.warning(
            "There is nothing to learn from: %s will hold only the prior.", model_path
        )
    zero_features = F.array_repeat(F.lit(0.0), len(_build_features()))
    prior_df = examples_df.sparkSession.range(2, numPartitions=1).select(
        F.col("id") == 1, zero_features
    )
    train_df = examples_df.select("label", "features").union(prior_df)
    train_df = train_df.select(
        F.col("label").cast("double"),
        array_to_vector(F.col("features")).alias("features"),
    )
    LogisticRegression(regParam=0.001, tol=1e-4).fit(train_df).save(model_path)


def score(examples_df: DataFrame, model_path: str) -> DataFrame:
    """Apply the saved model and return the predicted conversion probability as ``score``."""
    vectorized_df = examples_df.withColumn(
        "features", array_to_vector(F.col("features"))
    )
    predictions_df = LogisticRegressionModel.load(model_path).transform(vectorized_df)
    probability = F.get(vector_to_array(F.col("probability")), 1).alias("score")
    return predictions_df.select(*MEMBERSHIP_KEY, "added_dt", "label", probability)


def _label_additions(staging: Staging) -> DataFrame:
    add_events_df = facts.get_add_events(staging).dropna(subset="datetime")
    first_additions_df = add_events_df.groupBy(*MEMBERSHIP_KEY).agg(
        F.min("datetime").alias("added_dt"),
        F.min(F.when(F.expr("user_id_from != user_id"), F.col("datetime"))).alias(
            "invited_dt"
        ),
    )
    is_converted = F.col("first_post_ts") <= add_interval("added_dt", CONVERSION_WINDOW)
    with_first_post_df = Posts(staging).with_first_after(first_additions_df)
    return with_first_post_df.select(
        *MEMBERSHIP_KEY,
        "added_dt",
        "first_post_ts",
        day_of("added_dt").alias("day"),
        F.equal_null("invited_dt", "added_dt").alias("invited"),
        F.coalesce(is_converted, F.lit(False)).alias("label"),
    )


def _get_first_delivered_value(
    staged_df: DataFrame, key: str, attribute: str
) -> DataFrame:
    first_value = F.min(F.struct("batch_dt", attribute)).getField(attribute)
    return staged_df.groupBy("id").agg(first_value).toDF(key, attribute)


def _compute_prior_activity(
    additions_df: DataFrame, messages_df: DataFrame, entity_name: str
) -> DataFrame:
    """For each day with an addition, sum the user's or group's activity over all earlier days."""
    key = f"{entity_name}_id"
    event_sources = (
        (additions_df, "added_dt"),
        (additions_df, "first_post_ts"),
        (messages_df, "message_ts"),
    )
    events_df = union_all(
        df.select(
            key, day_of(time_col).alias("day"), F.lit(True).alias(activity)
        ).dropna()
        for activity, (df, time_col) in zip(_ACTIVITIES, event_sources, strict=True)
    )
    daily_df = events_df.groupBy(key, "day").agg(
        *(F.count(name).alias(name) for name in _ACTIVITIES)
    )
    # Each window partition has at most one row per day, regardless of activity volume.
    prior_days_window = (
        Window.partitionBy(key)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = {
        f"{entity_name}_{name}": F.sum(name).over(prior_days_window)
        for name in _ACTIVITIES
    }
    return (
        daily_df.withColumns(totals).filter("additions > 0").select(key, "day", *totals)
    )


def _build_features() -> list[Column]:
    age = F.when(F.col("age").between(0, MAX_PLAUSIBLE_AGE), F.col("age"))
    features = [F.col("invited"), F.col("is_private"), age, F.isnull(age)]
    for entity_name in ("user", "group"):
        counts = [F.zeroifnull(f"{entity_name}_{name}") for name in _ACTIVITIES]
        additions, first_posts, messages = counts
        features += [
            *map(F.log1p, counts),
            messages == 0,
            (first_posts + 1) / (additions + 3),
        ]
    return [F.zeroifnull(feature.cast("double")) for feature in features]
