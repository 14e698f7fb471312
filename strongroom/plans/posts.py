"""Attribution of group posts to senders and groups.

A message is attributed to every sender and group referenced by its rows, which is nearly always one
of each. However, an id that an exporter has reused across many rows can reference thousands of both.
To avoid a full cross product, the senders and groups of these high-fanout (``crowded``) messages are
stored separately, and only the combinations that a query needs are generated.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.functions.keys import set_hash_terms
from strongroom.model.entities import DIALOGS, GROUP_LOG
from strongroom.operators.records import merge_records, is_first
from strongroom.operators.rows import top_per_key, union_all
from strongroom.operators.skew import salted_join, tiled_join
from strongroom.plans import facts
from strongroom.plans.facts import MEMBERSHIP_KEY
from strongroom.sources.scratch import materialize
from strongroom.sources.staging import Staging

_MESSAGE_COLUMNS = ("message_id", "message_ts")

# A message is high-fanout if its sender and group counts both exceed this threshold. Any other
# message produces at most this many sender-group pairs per input row.
HIGH_FANOUT_THRESHOLD = 4


class Posts:
    """Queries over group messages. Unknown users and groups are included unless stated otherwise."""

    def __init__(self, staging: Staging) -> None:
        self._staging = staging
        self._rows = facts.select_dialog_rows(staging, *MEMBERSHIP_KEY)
        self._hot = staging.hot_keys(DIALOGS, "message_id")
        self._crowded = self._crowded_ids()
        low_fanout_rows = (
            self._rows
            if self._crowded is None
            else self._rows_by(self._crowded, "left_anti")
        )
        self._plain = merge_records(
            low_fanout_rows, *_MESSAGE_COLUMNS, MEMBERSHIP_KEY, self._hot
        )
        self._crowded_with = cache(self._fold_crowded)

    def all(self, known_only: bool = False) -> DataFrame:
        """Return one row per ``message_id``, ``user_id`` and ``group_id``, with ``message_ts``."""
        staging = self._staging
        posts = self._plain.select(*_MESSAGE_COLUMNS, *MEMBERSHIP_KEY).dropna(
            subset=MEMBERSHIP_KEY
        )
        if known_only:
            posts = facts.filter_known_members(staging, posts, DIALOGS)
        if self._crowded is not None:
            senders, groups = map(self._crowded_with, MEMBERSHIP_KEY)
            if known_only:
                senders = materialize(
                    facts.filter_known_users(staging, senders, DIALOGS)
                )
                groups = materialize(
                    facts.filter_known_groups(staging, groups, DIALOGS)
                )
            posts = posts.unionByName(
                tiled_join(senders, groups.drop("message_ts"), "message_id")
            )
        return posts.select(*_MESSAGE_COLUMNS, *MEMBERSHIP_KEY)

    def of_members(self, memberships: DataFrame) -> DataFrame:
        """Join distinct user-group pairs from the log to the ``message_ts`` of each of their posts."""
        staging = self._staging
        post_times = self._plain.select("message_ts", *MEMBERSHIP_KEY).dropna(
            subset=MEMBERSHIP_KEY
        )
        low_fanout_posts = salted_join(
            post_times,
            memberships,
            MEMBERSHIP_KEY,
            hot=facts.hot(staging, DIALOGS, *MEMBERSHIP_KEY),
        )
        if self._crowded is None:
            return low_fanout_posts

        hot_users, hot_groups = (
            facts.hot(staging, GROUP_LOG, key) for key in MEMBERSHIP_KEY
        )
        sent_messages = salted_join(
            memberships, self._crowded_with("user_id"), "user_id", hot=hot_users
        )
        groups = self._crowded_with("group_id").selectExpr(
            "group_id", "message_id as posted_id"
        )
        same_message = F.col("message_id") == F.col("posted_id")
        high_fanout_posts = salted_join(
            sent_messages, groups, "group_id", "inner", hot_groups, same_message
        )
        return low_fanout_posts.unionByName(
            high_fanout_posts.select(*low_fanout_posts.columns)
        )

    def first_after(self, additions: DataFrame) -> DataFrame:
        """Filter distinct additions to those whose user has posted in the group at any time.

        ``first_post_ts`` is their first post in the group at or after ``added_dt``, or null if none.
        """
        ts_since_added = F.when(
            F.col("message_ts") >= F.col("added_dt"), F.col("message_ts")
        )
        return (
            self.of_members(additions.select(*MEMBERSHIP_KEY, "added_dt"))
            .groupBy(*MEMBERSHIP_KEY)
            .agg(
                F.min("added_dt").alias("added_dt"),
                F.min(ts_since_added).alias("first_post_ts"),
            )
        )

    def with_first_after(self, additions: DataFrame) -> DataFrame:
        """Add ``first_post_ts`` and a ``posted`` flag (true or null) to distinct additions."""
        first_posts = (
            self.first_after(additions)
            .drop("added_dt")
            .withColumn("posted", F.lit(True))
        )
        return additions.join(first_posts, MEMBERSHIP_KEY, "left")

    def group_totals(self) -> DataFrame:
        """Aggregate ``messages``, known ``posters`` and ``last_message_ts`` per ``group_id``."""
        senders, partial_totals = self._plain_senders, []
        is_poster = F.col("known")
        if self._crowded is not None:
            senders = self._with_crowded_counts(senders)
            is_poster &= F.isnull("crowded_messages")
            poster_counts = self._crowded_senders.groupBy("kind").agg(
                F.count("*").alias("posters")
            )
            partial_totals.append(
                salted_join(self._crowded_groups, poster_counts, "kind", "left")
            )
        partial_totals.append(senders.withColumn("posters", is_poster.cast("bigint")))
        return (
            union_all(partial_totals)
            .groupBy("group_id")
            .agg(
                F.sum("credited").alias("messages"),
                F.zeroifnull(F.sum("posters")).alias("posters"),
                F.max("last_message_ts").alias("last_message_ts"),
            )
        )

    def top_senders(self, top_n: int) -> DataFrame:
        """Return each group's ``top_n`` known senders with their ``messages`` and ``poster_rank``."""
        order_by = [F.desc("messages"), "user_id"]
        candidates = self._plain_senders.filter("known").select(
            *MEMBERSHIP_KEY, "messages"
        )
        if self._crowded is not None:
            # A sender with only high-fanout messages in a group must be in the top N for those
            # messages to reach the group's overall top N.
            top_fanout_senders = top_per_key(
                self._crowded_senders, ["kind"], order_by, top_n, "place"
            )
            total_messages = F.col("messages") + F.zeroifnull("crowded_messages")
            candidate_dfs = [
                self._with_crowded_counts(candidates).withColumn(
                    "messages", total_messages
                ),
                salted_join(self._crowded_groups, top_fanout_senders, "kind"),
            ]
            candidates = (
                union_all(candidate_dfs)
                .groupBy(*MEMBERSHIP_KEY)
                .agg(F.max("messages").alias("messages"))
            )
        return top_per_key(candidates, ["group_id"], order_by, top_n, "poster_rank")

    @cached_property
    def _plain_senders(self) -> DataFrame:
        """Low-fanout message counts per group and sender, including null senders.

        ``credited`` attributes each message to only one of its senders to avoid double counting.
        """
        senders = (
            self._plain.dropna(subset="group_id")
            .groupBy(*MEMBERSHIP_KEY)
            .agg(
                F.count("*").alias("messages"),
                F.count_if(is_first("user_id")).alias("credited"),
                F.max("message_ts").alias("last_message_ts"),
            )
        )
        return materialize(facts.flag_known_senders(self._staging, senders))

    @cached_property
    def _crowded_groups(self) -> DataFrame:
        """Groups with high-fanout messages. ``kind`` is a hash of the set of those message ids."""
        message_set_hash = F.struct(*map(F.sum, set_hash_terms("message_id"))).cast(
            "string"
        )
        groups = (
            self._crowded_with("group_id")
            .groupBy("group_id")
            .agg(
                message_set_hash.alias("kind"),
                F.count("*").alias("credited"),
                F.max("message_ts").alias("last_message_ts"),
            )
        )
        return materialize(groups)

    @cached_property
    def _crowded_senders(self) -> DataFrame:
        """The number of high-fanout ``messages`` per known user and group ``kind``."""
        staging = self._staging
        group_messages = self._crowded_with("group_id")
        representative_groups = self._crowded_groups.groupBy("kind").agg(
            F.min("group_id").alias("group_id")
        )
        kind_messages = salted_join(
            group_messages, representative_groups, "group_id"
        ).select("kind", "message_id")
        sent_messages = facts.filter_known_users(
            staging, self._crowded_with("user_id"), DIALOGS
        )
        sent_by_kind = tiled_join(
            materialize(sent_messages), materialize(kind_messages), "message_id"
        )
        return materialize(
            sent_by_kind.groupBy("kind", "user_id").agg(F.count("*").alias("messages"))
        )

    def _with_crowded_counts(self, senders: DataFrame) -> DataFrame:
        group_kinds = self._crowded_groups.select("group_id", "kind")
        hot_users, hot_groups = (
            facts.hot(self._staging, DIALOGS, key) for key in MEMBERSHIP_KEY
        )
        senders = salted_join(senders, group_kinds, "group_id", "left", hot_groups)
        counts = self._crowded_senders.toDF(
            "sender_kind", "user_id", "crowded_messages"
        )
        same_kind = F.col("kind") == F.col("sender_kind")
        return salted_join(senders, counts, "user_id", "left", hot_users, same_kind)

    def _crowded_ids(self) -> DataFrame | None:
        """Return the high-fanout message ids, or ``None`` if there are none.

        Distinct counts are computed only for ids with enough rows to exceed the threshold.
        """

        def find_ids_above_threshold(
            df: DataFrame, count_fn: Callable[[str], Column]
        ) -> DataFrame:
            fanout = df.groupBy("message_id").agg(
                F.least(*map(count_fn, MEMBERSHIP_KEY)).alias("size")
            )
            return fanout.filter(F.col("size") > HIGH_FANOUT_THRESHOLD).select(
                "message_id"
            )

        candidate_ids = materialize(find_ids_above_threshold(self._rows, F.count))
        if candidate_ids.isEmpty():
            return None
        high_fanout_ids = materialize(
            find_ids_above_threshold(
                self._rows_by(candidate_ids, "left_semi"), F.count_distinct
            )
        )
        return None if high_fanout_ids.isEmpty() else high_fanout_ids

    def _rows_by(self, message_ids: DataFrame, how: str) -> DataFrame:
        return salted_join(self._rows, message_ids, "message_id", how, self._hot)

    def _fold_crowded(self, key_column: str) -> DataFrame:
        """Return one row per high-fanout message and ``key_column`` value (sender or group)."""
        high_fanout_rows = self._rows_by(self._crowded, "left_semi")
        merged = merge_records(
            high_fanout_rows, *_MESSAGE_COLUMNS, [key_column], self._hot
        )
        return materialize(
            merged.select(*_MESSAGE_COLUMNS, key_column).dropna(subset=key_column)
        )
