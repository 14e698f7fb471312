"""Row counts and reconciliation reports for loads, computed from the stored vault tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strongroom.functions.times import timestamp_array
from strongroom.model.vault import (
    L_USER_GROUP_ACTIVITY,
    S_AUTH_HISTORY,
    SATELLITES,
    VAULT_TABLES,
    VaultTable,
)
from strongroom.operators.rows import union_all
from strongroom.plans.vault.load import Vault, get_required_links
from strongroom.sources.staging import Staging


def compute_table_sizes(
    vault: Vault, tables: Collection[VaultTable] = VAULT_TABLES
) -> DataFrame:
    """Count the rows, distinct hash keys and unresolved staged rows of each table."""
    key_dfs = [
        _with_table_number(table, vault[table].select(table.hash_key).toDF("key"))
        for table in tables
    ]
    unresolved_dfs = [
        _with_table_number(
            link, vault.unresolved(link).selectExpr("true as unresolved")
        )
        for link in get_required_links(tables)
    ]
    combined = union_all(
        [_build_table_numbers(vault, tables), *key_dfs, *unresolved_dfs]
    )
    sizes = combined.groupBy("table_no").agg(
        F.count("key").alias("row_count"),
        F.count_distinct("key").alias("key_count"),
        F.count("unresolved" if unresolved_dfs else F.lit(None)).alias(
            "unresolved_rows"
        ),
    )
    return sizes.select(_table_name(), "*").drop("table_no")


def build_load_log(vault: Vault, load_dates: Sequence[datetime]) -> DataFrame:
    """Return the number of rows added (possibly zero) and the running total per load and table."""
    load_grid = _build_table_numbers(vault).withColumn(
        "load_dt", F.explode(timestamp_array(load_dates))
    )
    stored_dfs = [
        _with_table_number(table, vault[table].selectExpr("load_dt", "true as stored"))
        for table in VAULT_TABLES
    ]
    added_counts = (
        union_all([load_grid, *stored_dfs])
        .groupBy("load_dt", "table_no")
        .agg(F.count("stored").alias("rows_added"))
    )
    running_total = F.sum("rows_added").over(
        Window.partitionBy("table_no").orderBy("load_dt")
    )
    return added_counts.select(
        "load_dt", _table_name(), "rows_added", running_total.alias("rows_total")
    )


def summarize_rebuild(
    vault: Vault, before: Mapping[VaultTable, DataFrame]
) -> DataFrame:
    """Return each table's row count, first load date and number of keys added since ``before``.

    Satellites report the number of keys added to their parent.
    """
    dfs = [_build_table_numbers(vault)]
    dfs += [
        _with_table_number(table, vault[table].select("load_dt"))
        for table in VAULT_TABLES
    ]
    for table, previous in before.items():
        affected_tables = [
            table,
            *(satellite for satellite in SATELLITES if satellite.parent is table),
        ]
        table_numbers = F.explode(
            F.lit([VAULT_TABLES.index(affected) for affected in affected_tables])
        )
        new_rows = vault[table].join(previous, table.hash_key, "left_anti")
        dfs.append(
            new_rows.select(
                table_numbers.alias("table_no"), F.lit(True).alias("gained")
            )
        )
    summary = (
        union_all(dfs)
        .groupBy("table_no")
        .agg(
            F.count("load_dt").alias("row_count"),
            F.count("gained").alias("keys_gained"),
            F.min("load_dt").alias("first_load_dt"),
        )
    )
    return summary.select(_table_name(), "*").drop("table_no")


def reconcile_memberships(vault: Vault, staging: Staging) -> DataFrame:
    """Count the log, link, history and unresolved rows per group id, including unknown groups."""
    tables = {
        "log_rows": staging.group_log,
        "link_rows": vault[L_USER_GROUP_ACTIVITY],
        "history_rows": vault[S_AUTH_HISTORY],
        "unresolved_rows": vault.unresolved(L_USER_GROUP_ACTIVITY),
    }
    combined = union_all(
        df.selectExpr("group_id", f"1 as {name}") for name, df in tables.items()
    )
    return combined.groupBy("group_id").agg(
        *(F.count(name).alias(name) for name in tables)
    )


def _with_table_number(table: VaultTable, df: DataFrame) -> DataFrame:
    """Add a ``table_no`` column, which is cheaper to group by than the table name."""
    return df.withColumn("table_no", F.lit(VAULT_TABLES.index(table)))


def _build_table_numbers(
    vault: Vault, tables: Collection[VaultTable] = VAULT_TABLES
) -> DataFrame:
    """Return one row per table, so that empty tables still appear in the counts."""
    table_numbers = F.lit([VAULT_TABLES.index(table) for table in tables])
    return vault.warehouse.spark.tvf.explode(table_numbers).toDF("table_no")


def _table_name() -> Column:
    return F.get(F.lit([table.name for table in VAULT_TABLES]), "table_no").alias(
        "table_name"
    )
