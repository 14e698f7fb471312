"""Running aggregates that avoid sorting all rows of a hot key in a single task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strongroom.operators.rows import union_all
from strongroom.operators.skew import HotKeys
from strongroom.sources.scratch import materialize

Order = Sequence[Column | str]

_RANGE_PARTITION_ID = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate that can be computed per partition. ``merge`` combines two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def running_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least)


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    aggregates: Mapping[str, RunningAggregate],
    hot_keys: HotKeys,
) -> DataFrame:
    """Add a column for each aggregate, computed over the preceding rows with the same key.

    The first row of each key gets null. Non-hot keys use a regular window. Rows with hot keys are
    range-partitioned by the sort order; each partition is aggregated independently and then merged
    with the aggregates of the preceding partitions.

    Args:
        keys: Grouping columns, which must not contain nulls.
        order_by: Should be unique within a key, since tied rows stay in the same partition.
    """
    if not hot_keys:
        return _aggregate_over_window(df, keys, order_by, aggregates)
    is_hot = hot_keys.contain(keys)
    partitioned_df = union_all(
        [_range_partition(df.filter(is_hot), [*keys, *order_by]), df.filter(~is_hot)]
    )
    return _aggregate_across_partitions(partitioned_df, keys, order_by, aggregates)


def with_global_preceding_aggregates(
    df: DataFrame, order_by: Order, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Like ``with_preceding_aggregates``, but over a global ordering, e.g. to rank a whole table."""
    partitioned_df = _range_partition(df, order_by).withColumn("_all", F.lit(0))
    return _aggregate_across_partitions(
        partitioned_df, ["_all"], order_by, aggregates
    ).drop("_all")


def _aggregate_over_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {
            name: agg.aggregate(agg.value).over(window)
            for name, agg in aggregates.items()
        }
    )


def _range_partition(df: DataFrame, order_by: Order) -> DataFrame:
    return df.repartitionByRange(*order_by).withColumn(
        _RANGE_PARTITION_ID, F.spark_partition_id()
    )


def _aggregate_across_partitions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Aggregate within each range partition of a key, then merge in the preceding partitions.

    Keys that were not range-partitioned have a null partition ID.
    """
    # Range boundaries vary between evaluations, so materialize to keep the partition IDs stable.
    df = materialize(df)
    partition_keys = [*keys, _RANGE_PARTITION_ID]

    partial_aggs = {f"_carried_{name}": agg for name, agg in aggregates.items()}
    partials_df = (
        df.dropna(subset=_RANGE_PARTITION_ID)
        .groupBy(*partition_keys)
        .agg(
            *(
                agg.aggregate(agg.value).alias(name)
                for name, agg in partial_aggs.items()
            )
        )
    )
    offset_aggs = {name: replace(agg, value=name) for name, agg in partial_aggs.items()}
    # Safe to broadcast: at most one row per partition plus one per hot key.
    offsets_df = F.broadcast(
        _aggregate_over_window(partials_df, keys, [_RANGE_PARTITION_ID], offset_aggs)
    )

    merged_columns = [
        agg.merge(F.col(f"_carried_{name}"), F.col(name)).alias(name)
        for name, agg in aggregates.items()
    ]
    joined_df = _aggregate_over_window(df, partition_keys, order_by, aggregates).join(
        offsets_df, partition_keys, "left"
    )
    return joined_df.select(*df.drop(_RANGE_PARTITION_ID).columns, *merged_columns)
