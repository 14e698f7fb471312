"""Tiered date partitioning: daily for recent data, monthly for older and yearly for the oldest.

Tiering keeps the partition count near a hundred as history grows, while preserving day-level
partition pruning for recent data, which is read most often.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Daily partitions are retained for three calendar months and monthly partitions for two calendar
# years, including the current month and year.
DAILY_MONTHS = 3
MONTHLY_YEARS = 2


def _tier_boundaries(as_of: date) -> tuple[Column, Column]:
    """Return the start dates of the monthly and daily tiers."""
    year, month_index = divmod(12 * as_of.year + as_of.month - DAILY_MONTHS, 12)
    monthly_start = date(as_of.year - MONTHLY_YEARS + 1, 1, 1)
    return F.lit(monthly_start), F.lit(date(year, month_index + 1, 1))


def tier_name(day: Column, as_of: date) -> Column:
    """Return the tier: ``year``, ``month``, ``day`` (also for future dates) or ``none`` if null."""
    monthly_start, daily_start = _tier_boundaries(as_of)
    return (
        F.when(day.isNull(), "none")
        .when(day < monthly_start, "year")
        .when(day < daily_start, "month")
        .otherwise("day")
    )


def tier_start(day: Column, as_of: date) -> Column:
    """Return the start date of the partition containing ``day``."""
    monthly_start, daily_start = _tier_boundaries(as_of)
    return (
        F.when(day < monthly_start, F.trunc(day, "year"))
        .when(day < daily_start, F.trunc(day, "month"))
        .otherwise(day)
    )


def candidate_partition_starts(days: Iterable[date]) -> list[date]:
    """Return the start dates of all partitions that could contain ``days``, in any tier."""
    starts = {
        start
        for day in days
        for start in (day, day.replace(day=1), date(day.year, 1, 1))
    }
    return sorted(starts)
