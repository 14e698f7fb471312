"""Behavioural user segmentation using k-means on join, invite, post and direct message counts."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.operators.rows import union_all
from strongroom.operators.skew import salted_join
from strongroom.plans import facts
from strongroom.sources.scratch import materialize
from strongroom.sources.staging import Staging
from strongroom.sources.warehouse import Warehouse

NUM_SEGMENTS = 6
BEHAVIOUR_COLUMNS = ["groups_added", "invitees", "group_posts", "direct_messages"]


def compute_behaviour_counts(staging: Staging) -> DataFrame:
    """Count each known user's groups, invitees, group posts and direct messages."""
    additions = facts.filter_known_groups(
        staging, facts.additions(staging).select(*facts.MEMBERSHIP_KEY)
    )
    invitations = facts.invitations(staging).select("inviter_id", "user_id").distinct()
    messages = staging.dialogs.selectExpr(
        "message_from", "message_id", "message_group is null as direct"
    ).distinct()
    events = union_all(
        [
            additions.selectExpr("user_id", "1 as groups_added"),
            invitations.selectExpr("inviter_id as user_id", "1 as invitees"),
            messages.selectExpr(
                "message_from as user_id",
                "int(not direct) as group_posts",
                "int(direct) as direct_messages",
            ),
        ]
    )
    counts = events.groupBy("user_id").agg(
        *(F.sum(name).alias(name) for name in BEHAVIOUR_COLUMNS)
    )
    return (
        facts.get_user_ids(staging)
        .join(counts, "user_id", "left")
        .fillna(0, BEHAVIOUR_COLUMNS)
    )


def assign_segments(
    warehouse: Warehouse, counts: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Add a ``segment`` to each user's counts and publish centroids and sizes as ``user_segments``.

    Most users have the same counts as many others. Clustering the distinct points, weighted by
    user count, minimises the same objective on a small fraction of the rows.
    """
    counts = materialize(counts)
    points = _standardise_features(
        counts.groupBy(*BEHAVIOUR_COLUMNS).agg(F.count("*").alias("users")), counts
    )
    clustered = _cluster(materialize(points), num_segments)

    centroid_columns = [
        (F.sum(F.get("point", index) * F.col("users")) / F.sum("users")).alias(
            f"{name}_centre"
        )
        for index, name in enumerate(BEHAVIOUR_COLUMNS)
    ]
    summary = clustered.groupBy("segment").agg(
        F.sum("users").alias("users"), *centroid_columns
    )
    warehouse.publish("user_segments", summary)

    assigned = salted_join(
        counts, clustered.select(*BEHAVIOUR_COLUMNS, "segment"), BEHAVIOUR_COLUMNS
    )
    return assigned.select(*counts.columns, "segment")


def _standardise_features(points: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``point``: the log-transformed counts, scaled to mean 0 and variance 1 over all users."""
    log_counts = [F.log1p(name) for name in BEHAVIOUR_COLUMNS]
    stats = counts.agg(
        *(
            F.struct(F.avg(log_count), F.stddev_pop(log_count))
            for log_count in log_counts
        )
    ).first()
    features = [
        (log_count - mean) / stddev if stddev else F.lit(0.0)
        for log_count, (mean, stddev) in zip(log_counts, stats, strict=True)
    ]
    return points.withColumn("point", F.array(*features)).sortWithinPartitions(
        *BEHAVIOUR_COLUMNS
    )


def _cluster(points: DataFrame, num_segments: int) -> DataFrame:
    if points.isEmpty():
        return points.withColumn("segment", F.lit(0))
    vectors = points.withColumn("features", array_to_vector(F.col("point")))
    kmeans = KMeans(
        k=num_segments, weightCol="users", predictionCol="segment", maxIter=100, seed=1
    )
    return kmeans.fit(vectors).transform(vectors).drop("features")
