"""Approximate distinct user counts using theta sketches.

A theta sketch retains the smallest hashes of its input. It is exact and compact at low cardinality
and depends only on the distinct values, so duplicates and partitioning do not affect the estimate.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.functions.times import day_of
from strongroom.model.entities import ADD, GROUP_LOG
from strongroom.model.tables import BINARY, DATE, TableSpec
from strongroom.operators.skew import merge_bucket
from strongroom.plans import facts
from strongroom.sources.staging import Staging

# 2^13 hashes: at most 64 KiB per sketch, for a standard error of 1.1%.
LOG2_SKETCH_SIZE = 13

DAILY_SENDERS = TableSpec("daily_sender_sketches", {"day": DATE, "senders": BINARY})


def estimate_group_reach(staging: Staging) -> DataFrame:
    """Estimate the distinct members, added users and writers of each known group."""
    events = staging.group_log.select(
        "group_id", "user_id", (F.col("event") == ADD).alias("added")
    )
    flagged_events = facts.flag_known_writers(staging, events)

    user_id = F.col("user_id")
    columns = {
        "members_estimate": user_id,
        "added_estimate": F.when(F.col("added"), user_id),
        "writers_estimate": F.when(F.col("wrote"), user_id),
    }
    hot_groups = facts.hot(staging, GROUP_LOG, "group_id")
    bucket = (
        F.when(hot_groups.contain(["group_id"]), merge_bucket()) if hot_groups else None
    )
    estimates = _sketch_by(flagged_events, "group_id", columns, bucket).withColumns(
        {name: F.theta_sketch_estimate(name) for name in columns}
    )
    return estimates.join(facts.get_group_ids(staging), "group_id")


def sketch_daily_senders(dialogs: DataFrame) -> DataFrame:
    """Build one sender sketch per day. Sketches from later deliveries can be appended as is."""
    messages = dialogs.select(
        day_of("message_ts").alias("day"), "message_from"
    ).dropna()
    return _sketch_by(
        messages, "day", {"senders": F.col("message_from")}, merge_bucket()
    )


def estimate_senders_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct senders per day, month, year and overall by merging daily sketches."""
    periods = daily_sketches.selectExpr(
        "senders",
        """stack(4, 'day', day, 'month', trunc(day, 'month'), 'year', trunc(day, 'year'),
                 'all', null) as (grain, period_start)""",
    )
    merged = F.theta_union_agg("senders", LOG2_SKETCH_SIZE)
    return periods.groupBy("grain", "period_start").agg(
        F.theta_sketch_estimate(merged).alias("senders_estimate")
    )


def _sketch_by(
    df: DataFrame, key: str, columns: Mapping[str, Column], bucket: Column | None
) -> DataFrame:
    """Build a sketch of each column per key, pre-aggregating by ``bucket`` if one is given."""
    sketches = [
        F.theta_sketch_agg(columns[name], LOG2_SKETCH_SIZE).alias(name)
        for name in columns
    ]
    if bucket is None:
        return df.groupBy(key).agg(*sketches)
    merged = [F.theta_union_agg(name, LOG2_SKETCH_SIZE).alias(name) for name in columns]
    return df.groupBy(key, bucket).agg(*sketches).groupBy(key).agg(*merged)
