"""Tests for the ML models, including evaluation on holdout data."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from strongroom.functions.times import instant
from strongroom.model.entities import DIALOGS, GROUP_LOG, GROUPS, USERS
from strongroom.plans import facts
from strongroom.plans.models import queries, recommendations
from strongroom.plans.models.conversion import build_examples, score, train
from strongroom.plans.models.segments import BEHAVIOUR_COLUMNS
from strongroom.sources.staging import Staging
from tests.helpers import to_multiset
from tests.made_up import make_dataframe


def test_conversion_scores_meet_auc_and_calibration_thresholds(spark, large_dir):
    scored = queries.predict_member_conversion(spark, large_dir).toPandas()
    n_pos = scored["label"].sum()
    n_neg = (~scored["label"]).sum()
    u_statistic = (
        scored["score"].rank()[scored["label"]].sum() - n_pos * (n_pos + 1) / 2
    )

    assert u_statistic / (n_pos * n_neg) >= 0.65
    assert scored["score"].mean() == pytest.approx(scored["label"].mean(), abs=0.07)
    assert scored["score"].between(0, 1).all()


def test_saved_model_predicts_prior_without_training_data(
    spark, awkward_dir, tmp_path, caplog
):
    examples = build_examples(Staging.in_folder(spark, awkward_dir))
    model_path = str(tmp_path / "model")
    train(examples.limit(0), model_path)
    assert "nothing to learn" in caplog.text
    assert set(to_multiset(score(examples, model_path).select("score"))) == {(0.5,)}


def test_features_do_not_leak_future_activity(spark, data_dir):
    staging = Staging.in_folder(spark, data_dir)
    cutoff = instant(queries.PREDICT_FROM)
    earlier_messages = facts.messages(staging, "user_id").where(
        F.col("message_ts") <= cutoff
    )
    staging_at_cutoff = Staging.of(
        {
            USERS: staging.users,
            GROUPS: staging.groups,
            DIALOGS: staging.dialogs.join(earlier_messages, "message_id", "left_semi"),
            GROUP_LOG: staging.group_log.where(F.col("datetime") <= cutoff),
        }
    )

    def collect_features(source: Staging):
        examples = build_examples(source).where(F.col("added_dt") <= cutoff)
        return to_multiset(
            examples.select(*facts.MEMBERSHIP_KEY, F.col("features").cast("string"))
        )

    assert collect_features(staging) == collect_features(staging_at_cutoff)


def test_recommendations_exclude_joined_groups_and_beat_popularity_baseline(
    spark, large_dir
):
    staging = Staging.in_folder(spark, large_dir)
    training = defaultdict(set)
    holdout = defaultdict(set)
    additions = facts.filter_known_members(staging, facts.additions(staging)).dropna()
    for row in additions.collect():
        (training if row.added_dt < queries.PREDICT_FROM else holdout)[row.user_id].add(
            row.group_id
        )

    recommended = defaultdict(dict)
    for row in (
        queries.recommend_groups(spark, large_dir).orderBy("suggestion_rank").collect()
    ):
        recommended[row.user_id][row.group_id] = row.score
    assert recommended.keys() == training.keys()
    for user, scores in recommended.items():
        assert len(scores) == 10 and not training[user] & scores.keys()
        assert list(scores.values()) == sorted(scores.values(), reverse=True)

    sizes = Counter(group for groups in training.values() for group in groups)
    ranked_groups = sorted(sizes, key=lambda group: (-sizes[group], group))

    def recommend_popular(user: int) -> set[int]:
        return set(
            islice(
                (group for group in ranked_groups if group not in training[user]), 10
            )
        )

    returning_users = training.keys() & holdout.keys()
    hits = sum(
        bool(holdout[user] & recommended[user].keys()) for user in returning_users
    )
    assert hits >= 1.1 * sum(
        bool(holdout[user] & recommend_popular(user)) for user in returning_users
    )


def test_hit_rate_counts_returning_users_once(spark):
    schema = "user_id bigint, group_id bigint"
    recommended_df = make_dataframe(spark, schema, [(1, 7), (1, 8), (2, 7), (3, 7)])
    holdout_df = make_dataframe(spark, schema, [(1, 7), (1, 8), (2, 9), (4, 7)])
    assert recommendations.compute_hit_rate(recommended_df, holdout_df) == 0.5


def test_recommendations_match_brute_force_scoring(cluster, monkeypatch):
    monkeypatch.setattr(recommendations, "_PLACES_PER_CHUNK", 4)
    # Synthetic memberships: user 0 is in every group, user 1 in all but two; group 0 is a hot key.
    rng = random.Random(7)
    groups = range(40)
    top_k = 3
    memberships = {0: set(groups), 1: set(groups[2:])}
    memberships |= {
        user: {rng.choice([0, 1]), *rng.sample(groups, user % 5)}
        for user in range(2, 80)
    }
    sizes = Counter(
        group for user_groups in memberships.values() for group in user_groups
    )
    topic = {group: min(group % 9, 5) for group in groups}
    topic_sizes = Counter(topic[group] for group in sizes.elements())

    expected = []
    params = recommendations.InterestParams()
    for user, user_groups in memberships.items():
        user_topic_counts, scores = Counter(topic[group] for group in user_groups), {}
        for group in set(groups) - user_groups:
            interest = user_topic_counts[topic[group]] / (
                topic_sizes[topic[group]] + params.shrinkage
            )
            interest += params.general / sizes.total()
            scores[group] = sizes[group] * interest
        top_groups = sorted(scores, key=lambda group: (-scores[group], group))[:top_k]
        expected += [
            (user, rank, group, scores[group])
            for rank, group in enumerate(top_groups, 1)
        ]

    membership_rows = [
        (user, group)
        for user, user_groups in memberships.items()
        for group in user_groups
    ]
    topic_rows = [
        (group, sizes[group], topic[group], topic_sizes[topic[group]])
        for group in groups
    ]
    actual_df = recommendations.generate_recommendations(
        make_dataframe(cluster, "user_id bigint, group_id bigint", membership_rows),
        make_dataframe(
            cluster,
            "group_id bigint, size bigint, topic bigint, topic_size bigint",
            topic_rows,
        ),
        top_k,
    )
    assert to_multiset(actual_df) == to_multiset(expected)


@pytest.mark.parametrize("folder", ["data_dir", "large_dir"])
def test_segments_are_compact_and_assign_users_to_nearest_centroid(
    request, spark, folder
):
    users = queries.segment_users(spark, request.getfixturevalue(folder)).toPandas()
    log_features = np.log1p(users[BEHAVIOUR_COLUMNS].to_numpy())
    segments = users["segment"].to_numpy()
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(6)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)

    assert users.groupby(BEHAVIOUR_COLUMNS)["segment"].nunique().max() == 1
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.45 * (points**2).sum()
