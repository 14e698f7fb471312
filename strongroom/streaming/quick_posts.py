"""Find users who post in a group within 24 hours of being added to it.

Either side may arrive arbitrarily late, so a stream-stream join would keep every post in state
forever. It would also pair each add with each post. Instead, both sides are stored in date tiers,
and each micro-batch recomputes only the affected users, groups and days.
"""

from __future__ import annotations

from datetime import MAXYEAR, MINYEAR, date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strongroom.functions.times import day_of, add_interval
from strongroom.model.entities import ADD
from strongroom.model.tables import BIGINT, TIMESTAMP, TableSpec
from strongroom.operators.rows import union_all
from strongroom.operators.running import (
    running_max,
    running_min,
    running_sum,
    with_preceding_aggregates,
)
from strongroom.operators.skew import HotKeys, salted_join
from strongroom.sources.scratch import materialize
from strongroom.sources.staging import Staging
from strongroom.sources.warehouse import Warehouse
from strongroom.streaming.runner import start

QUICK_POSTS = TableSpec(
    "quick_posts",
    {
        "group_id": BIGINT,
        "user_id": BIGINT,
        "added_dt": TIMESTAMP,
        "first_post_ts": TIMESTAMP,
        "posts": BIGINT,
    },
    key=("group_id", "user_id", "added_dt"),
)

# A null message_id identifies an add event.
_EVENTS = TableSpec(
    "quick_posts_events",
    {"group_id": BIGINT, "user_id": BIGINT, "at": TIMESTAMP, "message_id": BIGINT},
    tier_column="at",
    sort_by=("at",),
)

_ONE_DAY = timedelta(days=1)
_ADD_DAY_KEY = ["group_id", "user_id", "add_day"]
_MESSAGE_KEY = [*_ADD_DAY_KEY, "message_id"]

# Tie-break order for sweep events at the same time; makes both ends of the 24-hour window inclusive.
_BEFORE_ADDS, _ADDS, _AFTER_ADDS = range(3)


def start_quick_posts(
    streams: Staging, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain ``quick_posts``, the add events followed by a post within 24 hours."""
    events_table = warehouse.tiered(_EVENTS)
    matches_table = warehouse.keyed(QUICK_POSTS)

    def write_batch(batch_df: DataFrame, batch: str) -> None:
        events_table.append(batch_df, batch)
        new_df = events_table.read_batch(batch)
        matches_table.upsert(
            _recompute_affected_adds(
                new_df, events_table.read_tiers_of(_get_surrounding_days(new_df))
            ),
            batch,
        )

    adds_df = streams.group_log.filter(F.col("event") == ADD)
    adds_df = adds_df.selectExpr("group_id", "user_id", "datetime as at")
    posts_df = streams.dialogs.selectExpr(
        "message_group as group_id",
        "message_from as user_id",
        "message_ts as at",
        "message_id",
    )
    stream_df = union_all([adds_df.dropna(), posts_df.dropna()])
    return start(stream_df, warehouse, QUICK_POSTS.name, write_batch, every)


def _get_surrounding_days(events_df: DataFrame) -> list[date]:
    """Collect the distinct event dates and adjacent days, bounded by the supported date range."""
    day = day_of("at")
    days_df = events_df.select(
        F.explode(F.array(day - 1, day, day + 1)).alias("day")
    ).distinct()
    return [
        row.day
        for row in days_df.filter(F.year("day").between(MINYEAR, MAXYEAR)).collect()
    ]


def _explode_by_add_day(events_df: DataFrame) -> DataFrame:
    """Emit each event per affected ``add_day``: its own day and, for posts, the previous day."""
    day = day_of("at")
    days = F.when(F.isnull("message_id"), F.array(day)).otherwise(
        F.array(day, F.date_sub(day, 1))
    )
    return events_df.withColumn("add_day", F.explode(days))


def _recompute_affected_adds(new_df: DataFrame, surrounding_df: DataFrame) -> DataFrame:
    """Recompute the adds affected by new events, using all events from the surrounding days."""
    affected_keys_df = _explode_by_add_day(new_df).select(*_ADD_DAY_KEY).distinct()
    events_df = _explode_by_add_day(surrounding_df)
    hot_keys = HotKeys(events_df.select(*_ADD_DAY_KEY))

    adds_df = salted_join(
        events_df.filter(F.isnull("message_id")),
        affected_keys_df,
        _ADD_DAY_KEY,
        "left_semi",
        hot_keys,
    )
    # Materialize the adds so Spark knows their size and, if small, avoids shuffling the posts.
    adds_df = materialize(adds_df.distinct())
    add_days_df = adds_df.select(*_ADD_DAY_KEY).distinct()
    posts_df = salted_join(
        events_df.dropna(subset="message_id"),
        add_days_df,
        _ADD_DAY_KEY,
        "left_semi",
        hot_keys,
    )
    # A message key can be hot only if its add-day key is hot.
    hot_message_keys = hot_keys and HotKeys(events_df.dropna().select(*_MESSAGE_KEY))
    previous_ts_agg = {"twin": running_max("at")}
    posts_df = with_preceding_aggregates(
        posts_df.distinct(), _MESSAGE_KEY, ["at"], previous_ts_agg, hot_message_keys
    )
    return _match_posts_to_adds(adds_df, posts_df, hot_keys)


def _match_posts_to_adds(
    adds_df: DataFrame, posts_df: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Count the distinct messages for each add with a reverse-chronological sweep line.

    A post increments the running count at its timestamp and decrements it 24 hours earlier, or at
    its previous duplicate (``twin``) to avoid double counting. Each add reads the running count.
    """
    day_before = add_interval("at", -_ONE_DAY)
    end_event = F.when(
        F.col("twin") >= day_before, _build_sweep_event(F.col("twin"), _BEFORE_ADDS, -1)
    ).otherwise(_build_sweep_event(day_before, _AFTER_ADDS, -1))
    deltas_df = posts_df.select(
        *_MESSAGE_KEY,
        F.inline(F.array(_build_sweep_event(F.col("at"), _BEFORE_ADDS, 1), end_event)),
    )
    adds_df = adds_df.withColumn("turn", F.lit(_ADDS))

    running_aggs = {
        "posts": running_sum("change"),
        "first_post_ts": running_min(F.when(F.col("change") > 0, F.col("at"))),
    }
    order_by = [F.desc("at"), "turn", "message_id"]
    running_df = with_preceding_aggregates(
        union_all([deltas_df, adds_df]), _ADD_DAY_KEY, order_by, running_aggs, hot_keys
    )
    matched_df = running_df.filter((F.col("turn") == _ADDS) & (F.col("posts") > 0))
    return matched_df.withColumnRenamed("at", "added_dt")


def _build_sweep_event(timestamp: Column, tie_breaker: int, delta: int) -> Column:
    return F.struct(
        timestamp.alias("at"),
        F.lit(tie_breaker).alias("turn"),
        F.lit(delta).alias("change"),
    )
