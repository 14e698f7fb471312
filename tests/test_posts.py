"""Tests for message ids reused across many senders and groups, using synthetic data."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import product
from statistics import median

import pytest
from pyspark.sql import functions as F

from strongroom.model.entities import DIALOGS, GROUP_LOG, USERS
from strongroom.plans.posts import Posts
from strongroom.sources.staging import Staging
from tests import made_up
from tests.helpers import to_multiset, settings

JULY = datetime(2024, 7, 1)


@pytest.mark.parametrize("session", ["spark", "cluster"])
def test_results_match_brute_force_cross_product(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(6)
    known_users = range(2, 40)
    dialogs = []
    for message_id in [-1, -2, -3] * 30 + rng.choices(range(150), k=200):
        sender, group = (rng.choice([None, *range(size)]) for size in (45, 30))
        sent = datetime(2024, 1, rng.randint(1, 31))
        dialogs.append((message_id, sent, sender, None, "hello", group, JULY))
    users = [(user, "u", None, None, None, JULY) for user in known_users]
    posts = Posts(made_up.staging(spark, users=users, dialogs=dialogs))

    combinations, timestamps_by_group = [], defaultdict(list)
    for message_id in {row[0] for row in dialogs}:
        _, timestamps, senders, _, _, groups, _ = zip(
            *(r for r in dialogs if r[0] == message_id)
        )
        for group in set(groups) - {None}:
            timestamps_by_group[group].append(min(timestamps))
            combinations += [
                (message_id, min(timestamps), u, group) for u in set(senders) - {None}
            ]
    assert to_multiset(posts.all()) == to_multiset(combinations)

    memberships = rng.sample(list(product(range(45), range(30))), 300)
    actual_df = posts.of_members(
        made_up.make_dataframe(spark, "user_id bigint, group_id bigint", memberships)
    )
    assert to_multiset(actual_df) == to_multiset(
        (*row[2:], row[1]) for row in combinations if row[2:] in memberships
    )

    expected_totals, expected_top = [], []
    for group, timestamps in timestamps_by_group.items():
        sent = Counter(
            user
            for _, _, user, group_id in combinations
            if group_id == group and user in known_users
        )
        expected_totals.append((group, len(timestamps), len(sent), max(timestamps)))
        top_senders = sorted(sent, key=lambda user: (-sent[user], user))[:3]
        expected_top += [
            (user, group, sent[user], rank) for rank, user in enumerate(top_senders, 1)
        ]
    assert to_multiset(posts.group_totals()) == to_multiset(expected_totals)
    assert to_multiset(posts.top_senders(3)) == to_multiset(expected_top)


def test_queries_do_not_materialize_sender_group_cross_product(spark):
    size = 50_000
    ids_df = spark.range(size)
    dialogs = ids_df.selectExpr(
        "5L as message_id",
        "timestamp_ntz '2024-01-01' as message_ts",
        "id as message_from",
        "id as message_group",
    )
    memberships = ids_df.selectExpr("id as user_id", "id as group_id")
    users = ids_df.selectExpr("id", "null as registration_dt")
    posts = Posts(Staging.of({USERS: users, DIALOGS: dialogs, GROUP_LOG: memberships}))

    assert posts.of_members(memberships).count() == size
    assert (
        posts.group_totals().filter(f"messages = 1 and posters = {size}").count()
        == size
    )
    assert to_multiset(posts.top_senders(2).select("user_id")) == {
        (0,): size,
        (1,): size,
    }


def test_cross_product_of_rarely_reused_id_is_balanced_across_partitions(cluster):
    # One id accounts for 0.5% of the input rows but about 90% of the output combinations.
    dialogs = cluster.range(400_000).selectExpr(
        "if(id % 200 = 0, -1, id) as message_id",
        "timestamp_ntz '2024-01-01' as message_ts",
        "id as message_from",
        "id as message_group",
    )
    with settings(cluster, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        posts = Posts(Staging.of({DIALOGS: dialogs})).all()
        partition_counts = (
            posts.groupBy(F.spark_partition_id(), F.col("message_id") == -1)
            .count()
            .collect()
        )
    reused_counts = [count for _, is_reused, count in partition_counts if is_reused]
    assert (
        sum(count for *_, count in partition_counts) - 398_000
        == sum(reused_counts)
        == 2000 * 2000
    )
    assert len(reused_counts) > 4 and max(reused_counts) <= 3 * median(reused_counts)
