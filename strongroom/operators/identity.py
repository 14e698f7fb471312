"""Surrogate key generation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_new_ids(
    df: DataFrame, id_column: str, existing_tables: Iterable[DataFrame]
) -> DataFrame:
    """Assign IDs above the maximum ID in the first of ``existing_tables`` that contains any.

    Each task numbers its rows from a separate range, so the IDs have gaps but require neither
    a shuffle nor a single partition.
    """
    max_ids = (table.agg(F.max(id_column)).first()[0] for table in existing_tables)
    start_id = 1 + next((max_id for max_id in max_ids if max_id is not None), 0)
    return df.withColumn(id_column, F.monotonically_increasing_id() + start_id)
