"""Approximate percentiles and heavy hitters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.times import month_of, seconds_between
from strongroom.operators.skew import merge_bucket
from strongroom.plans import facts
from strongroom.plans.posts import Posts
from strongroom.sources.staging import Staging

DELAY_PERCENTILES = (50, 90, 99)
# The relative rank error of a reported delay is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

# IDs with this share of a column's non-null rows are always reported; IDs with half of it never are.
HEAVY_HITTER_SHARE = 0.01


def estimate_first_post_delays(staging: Staging) -> DataFrame:
    """Estimate percentiles of seconds from being added to first posting in a group, by month added."""
    first_posts = facts.filter_known_members(
        staging, Posts(staging).first_after(facts.additions(staging))
    )
    delays = first_posts.select(
        month_of("added_dt").alias("add_month"),
        seconds_between("added_dt", "first_post_ts").alias("delay"),
    )
    quantiles = [percentile / 100 for percentile in DELAY_PERCENTILES]
    monthly_stats = (
        delays.dropna()
        .groupBy("add_month")
        .agg(
            F.count("*").alias("pairs"),
            F.percentile_approx("delay", quantiles, PERCENTILE_ACCURACY).alias(
                "delays"
            ),
        )
    )
    percentile_columns = [
        F.get("delays", index).alias(f"p{percentile}_seconds")
        for index, percentile in enumerate(DELAY_PERCENTILES)
    ]
    return monthly_stats.select("add_month", "pairs", *percentile_columns)


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find IDs in at least ``share`` of a column's non-null rows with a one-pass frequency sketch.

    With 40 counters per possible heavy hitter, the estimation error is below a tenth of ``share``,
    so a threshold of ``0.75 * share`` keeps every heavy hitter and excludes rare IDs.
    """
    num_counters = int(40 / share)
    top_k = int(2 / share)
    ids = df.unpivot([], list(columns), "source_column", "key_id").dropna()
    partial_sketches = ids.groupBy("source_column", merge_bucket()).agg(
        F.expr(f"approx_top_k_accumulate(key_id, {num_counters}) as sketch"),
        F.count("*").alias("rows"),
    )
    merged_sketches = partial_sketches.groupBy("source_column").agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters}) as sketch"),
        F.sum("rows").alias("non_null_rows"),
    )
    frequent_ids = merged_sketches.selectExpr(
        "source_column",
        f"inline(approx_top_k_estimate(sketch, {top_k})) as (key_id, rows_estimate)",
        "non_null_rows",
    )
    return frequent_ids.filter(
        F.col("rows_estimate") >= 0.75 * share * F.col("non_null_rows")
    )
