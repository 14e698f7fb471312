"""Ratios of counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(count_col: str, total_col: str) -> Column:
    """Return ``100 * count / total`` rounded half up to one decimal; null if the count is null.

    Rounding uses integer arithmetic because in floating point 23 out of 80 evaluates to just
    below 28.75 and would round down.
    """
    tenths = F.call_function(
        "div", 2000 * F.col(count_col) + F.col(total_col), 2 * F.col(total_col)
    )
    return tenths / 10
