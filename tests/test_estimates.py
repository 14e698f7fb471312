"""Compare estimates with exact values on tables large enough to show approximation error."""

from __future__ import annotations

import pytest

from strongroom.model.entities import DIALOGS, GROUP_LOG, GROUPS, USERS
from strongroom.plans.sketches import queries
from strongroom.plans.sketches.distinct_users import (
    estimate_group_reach,
    estimate_senders_by_period,
    sketch_daily_senders,
)
from strongroom.plans.sketches.distributions import (
    DELAY_PERCENTILES,
    PERCENTILE_ACCURACY,
    find_heavy_hitters,
    estimate_first_post_delays,
)
from strongroom.sources.staging import Staging
from tests.helpers import to_multiset, get_expected_rows

NUM_MEMBERS = 150_000


@pytest.fixture
def giant_group(spark):
    """Build a synthetic group too large for exact sketch counts. User n first posts after n seconds."""
    ids = spark.range(NUM_MEMBERS)
    start = "timestamp_ntz '2024-01-01'"
    columns = {
        USERS: ["id", "null", "null", "null", "null"],
        GROUPS: ["7L", "null", "null", "null", "null"],
        DIALOGS: [
            "id",
            f"{start} + make_dt_interval(0, 0, 0, id)",
            "id",
            "null",
            "null",
            "7L",
        ],
        GROUP_LOG: ["id", "7L", "id", "null", "'add'", start],
    }
    return Staging(
        lambda entity: ids.selectExpr(*columns[entity]).toDF(*entity.record_columns)
    )


def test_large_group_reach_estimate_is_within_five_percent(giant_group):
    ((_, *estimates),) = estimate_group_reach(giant_group).collect()
    assert NUM_MEMBERS not in estimates and estimates == pytest.approx(
        [NUM_MEMBERS] * 3, rel=0.05
    )


def test_delay_percentiles_are_within_rank_error_bound(giant_group):
    ((_, pair_count, *delays),) = estimate_first_post_delays(giant_group).collect()
    exact = [NUM_MEMBERS * percentile / 100 - 1 for percentile in DELAY_PERCENTILES]
    assert pair_count == NUM_MEMBERS and delays == pytest.approx(
        exact, abs=NUM_MEMBERS / PERCENTILE_ACCURACY
    )


@pytest.mark.parametrize(
    ("query", "key_width"),
    [(queries.approx_group_reach, 1), (queries.approx_active_senders, 2)],
)
def test_distinct_user_estimates_are_within_five_percent(
    spark, large_dir, query, key_width
):
    exact = {
        row[:key_width]: row[key_width:]
        for row in get_expected_rows(query.__name__, large_dir)
    }
    estimates = {
        row[:key_width]: row[key_width:] for row in query(spark, large_dir).collect()
    }
    assert estimates.keys() == exact.keys()
    for key, counts in exact.items():
        assert estimates[key] == pytest.approx(counts, rel=0.05)


def test_daily_sketches_have_bounded_size_and_ignore_duplicates(spark):
    dialogs = spark.range(400_000).selectExpr(
        "make_timestamp_ntz(2024, 1 + id % 2, 1, 0, 0, 0) as message_ts",
        "id div 3 as message_from",
    )
    daily_sketches = sketch_daily_senders(dialogs)
    assert all(len(row.senders) < 66_000 for row in daily_sketches.collect())

    estimates = to_multiset(estimate_senders_by_period(daily_sketches))
    assert all(
        count == pytest.approx(400_000 / 3, rel=0.04) for _, _, count in estimates
    )
    duplicate_sketches = sketch_daily_senders(dialogs.union(dialogs).repartition(3))
    assert (
        to_multiset(
            estimate_senders_by_period(daily_sketches.union(duplicate_sketches))
        )
        == estimates
    )


def test_finds_heavy_hitters_in_long_tail_distribution(spark):
    # ID -1 accounts for a third of the rows, -2 for exactly 1% and -3 for just under 0.5%.
    df = spark.range(600_000, numPartitions=7).selectExpr(
        """case when id % 3 = 0 then -1 when id % 300 in (1, 4, 7) then -2
                when id % 201 = 2 then -3 else id end as key"""
    )
    estimates = {
        row.key_id: row.rows_estimate
        for row in find_heavy_hitters(df, ["key"]).collect()
    }
    assert estimates == pytest.approx({-1: 200_000, -2: 6000}, abs=600)
