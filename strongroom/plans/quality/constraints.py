"""Primary key, foreign key and required-parent checks for the vault."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.model.vault import HUBS, LINKS, VAULT_TABLES, Hub, Link, VaultTable
from strongroom.operators.rows import union_all
from strongroom.operators.skew import salted_join
from strongroom.plans.vault.load import get_required_links
from strongroom.plans.vault.rows import (
    VaultTables,
    VaultView,
    get_hub_ids,
    filter_known_parents,
)
from strongroom.sources.staging import Staging


def find_duplicate_keys(staging: Staging) -> DataFrame:
    """Return the hub and link keys that are duplicated in staging, with their row counts.

    The loads deduplicate these rows; a plain insert would violate the primary key.
    """
    vault = VaultView(staging)

    def find_duplicates(table: Hub | Link) -> DataFrame:
        columns = (
            table.staged_columns
            if isinstance(table, Link)
            else [table.entity.id_column]
        )
        key_counts = (
            staging[table.entity].groupBy(*columns).agg(F.count("*").alias("copies"))
        )
        duplicate_keys = key_counts.filter("copies > 1")
        if isinstance(table, Link):
            duplicate_keys = filter_known_parents(duplicate_keys, table, staging, vault)
        renamed = duplicate_keys.withColumnsRenamed(
            dict(zip(columns, ("first_id", "second_id"), strict=False))
        )
        return renamed.withColumn("table_name", F.lit(table.name))

    duplicates = union_all(find_duplicates(table) for table in (*HUBS, *LINKS))
    return duplicates.select("table_name", "first_id", "second_id", "copies")


def count_orphans(children: VaultTables, parents: VaultTables) -> DataFrame:
    """Count child rows, orphan rows and missing parents for each declared foreign key.

    Pass the same vault twice to check it against itself.
    """
    parent_tables = dict.fromkeys(
        parent for table in VAULT_TABLES for parent in table.parents
    )
    return union_all(
        _count_orphans_for_parent(parent_table, children, parents)
        for parent_table in parent_tables
    )


def count_constraint_violations(vault: VaultTables) -> DataFrame:
    """Count checked rows and violations for each primary and foreign key.

    A null violates either constraint, since every reference in the vault is required.
    """

    def check_primary_key(table: Hub | Link) -> DataFrame:
        key_counts = vault[table].groupBy(table.hash_key).count()
        violation_count = F.when(
            F.isnull(table.hash_key) | (F.col("count") > 1), F.col("count")
        )
        return key_counts.agg(
            F.lit("primary_key").alias("rule"),
            F.lit(table.name).alias("table_name"),
            F.zeroifnull(F.sum("count")).alias("checked_rows"),
            F.zeroifnull(F.sum(violation_count)).alias("violations"),
        )

    foreign_key_results = count_orphans(vault, vault).selectExpr(
        "'foreign_key' as rule",
        "child_table as table_name",
        "parent_table",
        "child_rows as checked_rows",
        "orphan_rows as violations",
    )
    return union_all([foreign_key_results, *map(check_primary_key, (*HUBS, *LINKS))])


def missing_parents(staging: Staging) -> DataFrame:
    """Return each staged row and column with a null or unknown parent id for a required link."""
    vault = VaultView(staging)
    orphan_dfs = []
    for link in get_required_links(LINKS):
        for link_end in link.foreign_ends:
            source_id = F.col(link.entity.id_column).alias("source_id")
            staged = staging[link.entity].select(source_id, "batch_dt", link_end.column)
            hot_keys = staging.hot_keys(link.entity, link_end.column)
            parent_ids = get_hub_ids(link, link_end, staging, vault)
            orphans = salted_join(
                staged, parent_ids, link_end.column, "left_anti", hot_keys
            )
            orphan_dfs.append(
                orphans.select(
                    F.lit(link.name).alias("link_table"),
                    F.lit(link_end.column).alias("source_column"),
                    "source_id",
                    "batch_dt",
                    F.col(link_end.column).alias("missing_id"),
                )
            )
    reason = F.when(F.isnull("missing_id"), "null_id").otherwise("unknown_id")
    return union_all(orphan_dfs).withColumn("reason", reason)


def _count_orphans_for_parent(
    parent: Hub | Link, children: VaultTables, parents: VaultTables
) -> DataFrame:
    """Count orphans for all foreign keys to one parent in a single, skew-resistant aggregation."""

    def select_keys(table: VaultTable, df: DataFrame) -> DataFrame:
        column = parent.hash_key if table is parent else table.reference_to(parent)
        return df.select(F.col(column).alias("key"), F.lit(table.name).alias("source"))

    child_tables = [table for table in VAULT_TABLES if parent in table.parents]
    all_keys = union_all(
        [
            select_keys(parent, parents[parent]),
            *(select_keys(child, children[child]) for child in child_tables),
        ]
    )
    counts = [
        F.count_if(F.col("source") == table.name).alias(table.name)
        for table in (parent, *child_tables)
    ]
    rows_per_key = all_keys.groupBy("key").agg(*counts)

    def build_summary(child: VaultTable) -> Column:
        orphan_count = F.when(
            F.isnull("key") | (F.col(parent.name) == 0), F.col(child.name)
        )
        return F.struct(
            F.lit(child.name).alias("child_table"),
            F.lit(parent.name).alias("parent_table"),
            F.zeroifnull(F.sum(child.name)).alias("child_rows"),
            F.zeroifnull(F.sum(orphan_count)).alias("orphan_rows"),
            F.count_if(orphan_count > 0).alias("missing_parents"),
        )

    summaries = rows_per_key.agg(
        F.array(*map(build_summary, child_tables)).alias("summaries")
    )
    return summaries.select(F.inline("summaries"))
