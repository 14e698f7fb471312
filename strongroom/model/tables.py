"""Table specifications and Spark SQL type names."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import KW_ONLY, dataclass

BIGINT = "bigint"
BINARY = "binary"
BOOLEAN = "boolean"
DATE = "date"
DOUBLE = "double"
INT = "int"
STRING = "string"
TIMESTAMP = "timestamp_ntz"


@dataclass(frozen=True, eq=False)
class TableSpec:
    """The name, schema and layout of a stored table.

    Attributes:
        columns: Column names mapped to Spark types, in storage order.
        partition_by: Columns whose values define the partition directories.
        segment_by: The ID or hash key that determines a row's segment, also a directory.
        tier_column: The timestamp column whose date tier partitions the table.
        stamped: Whether ``tier_column`` is constant within a write, so rows do not need to be
            grouped by tier.
        sort_by: The sort order within each file.
        key: The columns that uniquely identify a row, for tables that support upserts.
        format: The Spark data source format used to write the files.
    """

    name: str
    columns: Mapping[str, str]
    _: KW_ONLY
    partition_by: tuple[str, ...] = ()
    segment_by: str | None = None
    tier_column: str | None = None
    stamped: bool = False
    sort_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    format: str = "parquet"


def schema_ddl(columns: Mapping[str, str]) -> str:
    """Format the columns as a DDL string for ``DataFrameReader.schema``."""
    return ", ".join(f"`{name}` {spark_type}" for name, spark_type in columns.items())
