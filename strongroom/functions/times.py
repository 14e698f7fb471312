"""Helpers for timezone-naive timestamps, all independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from strongroom.model.tables import TIMESTAMP


def now() -> datetime:
    """Return the current UTC time as a naive datetime, as used for load timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def instant(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. ``F.lit`` would apply the local time zone."""
    return F.expr(f"timestamp_ntz '{timestamp.isoformat(sep=' ')}'")


def timestamp_array(timestamps: Iterable[datetime]) -> Column:
    """Return an array of timestamp literals."""
    return F.array(*map(instant, timestamps)).cast(f"array<{TIMESTAMP}>")


def timestamps_in_period(
    timestamps: Iterable[datetime], start_col: str, end_col: str
) -> Column:
    """Return the timestamps within each row's ``[start_col, end_col)``. A null end is unbounded."""

    def is_in_period(ts: Column) -> Column:
        return (F.col(start_col) <= ts) & (F.isnull(end_col) | (ts < F.col(end_col)))

    return F.filter(timestamp_array(timestamps), is_in_period)


def day_of(timestamp_col: str) -> Column:
    return F.col(timestamp_col).cast("date")


def month_of(timestamp_col: str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(day_of(timestamp_col), "month")


def add_interval(timestamp_col: str, interval: timedelta) -> Column:
    return F.col(timestamp_col) + F.lit(interval)


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the elapsed time from ``start_col`` to ``end_col`` in whole seconds."""
    return (F.col(end_col) - F.col(start_col)).cast("bigint")
