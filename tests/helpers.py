"""Helpers for comparing results with their SQL definitions, and other test utilities."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import duckdb
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from strongroom.definitions import sql_definition
from strongroom.model.entities import ENTITIES

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def crash_while_writing(table: str, finished: bool = False) -> Iterator[None]:
    """Inject and expect a crash after a write to ``table``, uncommitted unless ``finished``."""
    original_save = DataFrameWriter.save

    def save_and_crash(writer: DataFrameWriter, path: str | None = None) -> None:
        original_save(writer, path)
        if path and f"/{table}/" in path:
            if not finished:
                Path(urlparse(path).path, "_SUCCESS").unlink()
            raise OSError("made-up crash")

    with patch.object(DataFrameWriter, "save", save_and_crash):
        with pytest.raises(Exception, match="made-up crash"):
            yield


@contextmanager
def watching_writes(callback: Callable[[DataFrame, str], None]) -> Iterator[None]:
    """Call ``callback`` with the DataFrame and path before each table or intermediate write."""

    def patch_writer(method_name: str):
        original_write = getattr(DataFrameWriter, method_name)

        def intercept_write(
            writer: DataFrameWriter, *path: str, **options: str
        ) -> None:
            callback(writer._df, "".join(path))
            original_write(writer, *path, **options)

        return patch.object(DataFrameWriter, method_name, intercept_write)

    with patch_writer("save"), patch_writer("parquet"), patch_writer("text"):
        yield


@contextmanager
def write_plans() -> Iterator[dict[str, str]]:
    """Capture the physical plan of each write, keyed by output path."""
    plans = {}
    with watching_writes(lambda df, path: plans.update({path: get_physical_plan(df)})):
        yield plans


def sum_operator_metric(df: DataFrame, operator: str, metric_name: str) -> int:
    """Execute the DataFrame and sum a metric over the executed operators of the given type."""

    def sum_subtree(node) -> int:
        node_name = node.nodeName()
        if node_name == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node_name.endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric_name).value()
            if node_name.startswith(operator)
            else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``folder``."""
    connection = duckdb.connect()
    for entity in ENTITIES:
        for table in (entity.staging_table.name, f"{entity.name}_csv"):
            connection.sql(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    return connection


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to an unordered multiset, rounding floats to ten significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def get_expected_rows(query_name: str, folder: str) -> list[tuple]:
    with connect_duckdb(folder) as connection:
        return connection.sql(sql_definition(query_name)).fetchall()


def assert_matches_definition(
    result_df: DataFrame, query_name: str, folder: str, ignored_cols: Iterable[str] = ()
) -> None:
    """Assert that the schema and rows match the SQL definition, excluding ``ignored_cols``."""
    with connect_duckdb(folder) as connection:
        reference = connection.sql(sql_definition(query_name))
        expected_types = [_SPARK_TYPES[str(dtype)] for dtype in reference.types]
        actual_df = result_df.drop(*ignored_cols)
        assert actual_df.dtypes == list(
            zip(reference.columns, expected_types, strict=True)
        )
        actual = to_multiset(actual_df)
        expected = to_multiset(reference.fetchall())
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (unexpected[:5], missing[:5]) == ([], [])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final executed plan once ``df`` is collected."""
    return df._jdf.queryExecution().executedPlan().toString()
