"""Tests that skew handling redistributes hot keys across tasks without changing results."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strongroom.operators.records import merge_records, is_first
from strongroom.operators.rows import (
    covering_ranges,
    filter_new_rows,
    prefilter_by_keys,
)
from strongroom.operators.running import (
    running_max,
    running_sum,
    with_global_preceding_aggregates,
    with_preceding_aggregates,
)
from strongroom.operators.skew import HotKeys, salted_join, tiled_join
from tests.helpers import to_multiset, get_physical_plan, settings
from tests.made_up import make_dataframe

NUM_ROWS = 30_000


@pytest.fixture
def skewed(cluster):
    """Yield a skewed DataFrame (1/3 key 7, 1/6 null keys) using eight shuffle partitions."""
    key_expr = "case when id % 3 = 0 then 7 when id % 6 != 1 then id % 1000 end as key"
    with settings(cluster, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield cluster.range(NUM_ROWS).selectExpr(
            key_expr, "id", "nullif(id % 11, 3) as value"
        )


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_only_skewed_keys_are_detected_as_hot(skewed):
    hot_keys = HotKeys(skewed.select("key"))
    assert set(to_multiset(skewed.filter(hot_keys.contain(["key"])).select("key"))) == {
        (7,),
        (None,),
    }
    assert not HotKeys(skewed.select("id"))


def test_hot_key_detection_skips_small_tables(spark):
    assert not HotKeys(
        spark.range(100).select(F.raise_error("was read").cast("int").alias("key"))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("first_key", [0, 8])
def test_salted_join_matches_plain_join(cluster, skewed, how, first_key):
    right = cluster.range(2 * first_key, 1000).selectExpr(
        "id div 2 as key", "id as other"
    )
    assert to_multiset(salted_join(skewed, right, "key", how)) == to_multiset(
        skewed.join(right, "key", how)
    )


def test_salted_join_balances_partitions(cluster, skewed):
    right = cluster.range(1000).toDF("key")
    assert largest_task_share(skewed.join(right, "key", "left")) > 0.33
    assert largest_task_share(salted_join(skewed, right, "key", "left")) < 0.22


def test_id_join_broadcasts_small_tables_and_salts_large_ones(cluster, skewed):
    def join_ids(num_ids: int):
        ids_df = cluster.range(num_ids).toDF("key")
        return salted_join(skewed, ids_df, "key", "left", right_is_ids=True)

    with settings(cluster, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        assert "BroadcastHashJoin" in get_physical_plan(join_ids(10))
        assert "Broadcast" not in get_physical_plan(join_ids(1000))
        assert largest_task_share(join_ids(1000)) < 0.22
        assert to_multiset(join_ids(1000)) == to_multiset(skewed)


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError):
        salted_join(skewed, skewed, "key", "full")


def test_running_aggregates_match_plain_window(skewed):
    df = skewed.dropna(subset="key")
    aggregates = {"total": running_sum("value"), "highest": running_max("value")}
    actual_df = with_preceding_aggregates(
        df, ["key"], [F.desc("id")], aggregates, HotKeys(df.select("key"))
    )

    window = Window.partitionBy("key").orderBy(F.desc("id"))
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*", F.sum("value").over(window), F.max("value").over(window)
    )
    assert to_multiset(actual_df) == to_multiset(expected_df)
    assert largest_task_share(actual_df.filter("total >= 0")) < 0.3


def test_global_ranking_avoids_single_partition(skewed):
    ranked_df = with_global_preceding_aggregates(
        skewed, ["id"], {"before": running_sum(F.lit(1))}
    )
    assert ranked_df.filter("id = coalesce(before, 0)").count() == NUM_ROWS
    assert "SinglePartition" not in get_physical_plan(ranked_df)


@pytest.mark.parametrize("session", ["spark", "cluster"])
def test_merge_records_emits_all_value_combinations_per_key(request, session):
    rng = random.Random(1)
    values = [None, None, 1, 2, 3]
    rows = [
        (rng.choice([0, rng.randrange(150)]), *rng.choices(values, k=3))
        for _ in range(500)
    ]
    rows += [(-1, None, 1, None)] * 300

    rows_by_key = defaultdict(list)
    for key, *rest in rows:
        rows_by_key[key].append(rest)
    expected = []
    for key, key_rows in rows_by_key.items():
        columns = zip(*key_rows, strict=True)
        times, *distinct_values = (
            sorted(set(column) - {None}) or [None] for column in columns
        )
        expected += [
            (key, times[0], a, b, a == distinct_values[0][0])
            for a, b in product(*distinct_values)
        ]

    staged_df = make_dataframe(
        request.getfixturevalue(session), "key int, time int, a int, b int", rows
    )
    merged_df = merge_records(
        staged_df, "key", "time", ["a", "b"], HotKeys(staged_df.select("key"))
    )
    assert to_multiset(
        merged_df.select("key", "time", "a", "b", is_first("a"))
    ) == to_multiset(expected)


def test_small_load_does_not_shuffle_large_table(spark):
    stored_df = spark.range(3_000_000).selectExpr("2 * id as key")
    new_df = filter_new_rows(spark.range(6).toDF("key"), stored_df, ["key"])
    assert sorted(row.key for row in new_df.collect()) == [1, 3, 5]
    assert "LeftSemi, BuildRight" in get_physical_plan(new_df)


def test_tiled_join_matches_plain_join(cluster):
    left = cluster.range(3000).selectExpr(
        "if(id < 1500, 7, id % 90) as key", "id as one"
    )
    right = cluster.range(2000).selectExpr(
        "if(id < 1100, 7, id % 70) as key", "id as other"
    )
    condition = F.abs(F.col("one") - F.col("other")) < 3
    assert to_multiset(tiled_join(left, right, "key", condition)) == to_multiset(
        left.join(right, "key").filter(condition)
    )


def test_prefilter_has_no_false_negatives_and_few_false_positives(cluster):
    keys_df = cluster.range(-500, 500, 2)
    filtered_df = prefilter_by_keys(cluster.range(-1000, 200_000), keys_df)
    assert {row.id for row in filtered_df.collect()} >= set(range(-500, 500, 2))
    assert filtered_df.count() < 510


def test_ranges_cover_all_ids_and_exclude_large_gaps(spark):
    ids = [-(2**63), *range(1000), 2**62, 2**63 - 1]
    df = make_dataframe(spark, "id bigint", [(key,) for key in [*ids, None]])
    assert covering_ranges(df) == [
        (ids[0],) * 2,
        (0, 999),
        (ids[-2],) * 2,
        (ids[-1],) * 2,
    ]
    assert covering_ranges(df.limit(0)) == []
