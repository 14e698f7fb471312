"""Merge duplicate and conflicting rows that share a record key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.operators.skew import HotKeys, salted_join


def merge_records(
    df: DataFrame,
    key: str,
    time_column: str,
    foreign_keys: Sequence[str],
    hot_keys: HotKeys,
) -> DataFrame:
    """Merge rows by key, keeping the earliest time and every distinct foreign key value.

    The result has one row per combination of values. A foreign key is null only if it is null in
    all of the record's rows. Use ``is_first`` to select one value and count each record once.
    """
    if not hot_keys:
        return merge_non_hot_records(df, key, time_column, foreign_keys)
    is_hot = hot_keys.contain([key])
    non_hot_df = merge_non_hot_records(
        df.filter(~is_hot), key, time_column, foreign_keys
    )
    return non_hot_df.unionByName(
        merge_hot_records(df.filter(is_hot), key, time_column, foreign_keys, hot_keys)
    )


def merge_non_hot_records(
    df: DataFrame, key: str, time_column: str, foreign_keys: Sequence[str]
) -> DataFrame:
    """Merge rows without hot keys in a single shuffle. See ``merge_records``.

    Nearly every record has a single row, so map-side aggregation would gain nothing.
    """
    value_sets = [F.collect_set(name).alias(name) for name in foreign_keys]
    min_values = [F.min(name).alias(_min_column_name(name)) for name in foreign_keys]
    records = (
        df.repartition(key)
        .groupBy(key)
        .agg(F.min(time_column).alias(time_column), *value_sets, *min_values)
    )
    for name in foreign_keys:
        records = records.withColumn(name, F.explode_outer(name))
    return records


def merge_hot_records(
    df: DataFrame,
    key: str,
    time_column: str,
    foreign_keys: Sequence[str],
    hot_keys: HotKeys,
) -> DataFrame:
    """Merge rows with hot keys using pre-aggregation and salted joins. See ``merge_records``."""
    min_values = [F.min(name).alias(_min_column_name(name)) for name in foreign_keys]
    records = df.groupBy(key).agg(F.min(time_column).alias(time_column), *min_values)
    for name in foreign_keys:
        distinct_values = df.select(key, name).distinct()
        records = salted_join(distinct_values, records, key, hot=hot_keys)
        records = records.filter(F.isnotnull(name) | is_first(name))
    return records


def is_first(foreign_key: str) -> Column:
    """Check whether a ``merge_records`` row has its record's minimum value of ``foreign_key``."""
    return F.equal_null(foreign_key, _min_column_name(foreign_key))


def _min_column_name(foreign_key: str) -> str:
    return f"lowest_{foreign_key}"
