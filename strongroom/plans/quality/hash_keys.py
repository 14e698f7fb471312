"""Hash collision audit: check that every hash key maps to exactly one business key."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.concurrency import run_concurrently
from strongroom.functions.keys import row_hash
from strongroom.model.tables import BIGINT, STRING, TableSpec
from strongroom.model.vault import HUBS, LINKS, Hub, Link
from strongroom.operators.rows import union_all
from strongroom.operators.sizes import choose_num_partitions
from strongroom.plans.vault.rows import VaultView
from strongroom.sources.scratch import materialize
from strongroom.sources.staging import Staging
from strongroom.sources.warehouse import Warehouse

COLLISIONS = TableSpec(
    "hash_key_collisions",
    {"table_name": STRING, "hash_key": BIGINT, "first_id": BIGINT, "second_id": BIGINT},
)

_COLLISION_CONDITION = "has_key and uses > 1"


def derive_hash_keys(staging: Staging) -> DataFrame:
    """Return every hub and link business key with the hash key that a load would assign to it."""
    vault = VaultView(staging)

    def select_keys(table: Hub | Link) -> DataFrame:
        first_id, second_id, *_ = (*table.business_keys, F.lit(None).cast(BIGINT))
        keys = vault[table].select(
            F.lit(table.name), table.hash_key, first_id, second_id
        )
        return keys.toDF(*COLLISIONS.columns)

    return union_all(select_keys(table) for table in (*HUBS, *LINKS))


def audit_keys(warehouse: Warehouse, keys: DataFrame) -> DataFrame:
    """Count keys and collisions for each hub and link, and store the colliding business keys.

    Each table is counted in a separate job. In a single job, Spark would split one task per core
    across all tables, leaving even the largest with only a few. The keys are scanned a second time
    only for tables with collisions.
    """
    table_names = [table.name for table in (*HUBS, *LINKS)]
    keys_by_table = {
        name: keys.filter(F.col("table_name") == name) for name in table_names
    }
    jobs = [
        partial(materialize, _summarize_keys(name, df))
        for name, df in keys_by_table.items()
    ]
    audit = warehouse.publish(
        "hash_key_audit", union_all(run_concurrently(warehouse.spark, jobs))
    )

    tables_with_collisions = [
        keys_by_table[row.table_name] for row in audit.collect() if row.colliding_keys
    ]
    warehouse.table(COLLISIONS).replace(
        union_all([keys.limit(0), *map(_find_colliding_keys, tables_with_collisions)])
    )
    return audit


def _summarize_keys(table_name: str, keys: DataFrame) -> DataFrame:
    return _count_rows_per_hash_key(keys).select(
        F.lit(table_name).alias("table_name"),
        F.expr("coalesce(sum(uses), 0) as business_keys"),
        F.expr("coalesce(sum(uses) filter (where not has_key), 0) as null_keys"),
        F.count_if("has_key").alias("hash_keys"),
        F.count_if(F.expr(_COLLISION_CONDITION)).alias("colliding_keys"),
    )


def _find_colliding_keys(keys: DataFrame) -> DataFrame:
    return keys.join(
        _count_rows_per_hash_key(keys).filter(_COLLISION_CONDITION),
        "hash_key",
        "left_semi",
    )


def _count_rows_per_hash_key(keys: DataFrame) -> DataFrame:
    """Count one table's rows per hash key, distributing null-key rows by their ids to avoid skew.

    Hash keys are nearly unique, so map-side aggregation would hold all of a task's keys in memory
    without reducing the shuffle. The partition count is explicit so that Spark does not coalesce
    the partitions.
    """
    filled_keys = keys.select(
        F.coalesce("hash_key", row_hash(["first_id", "second_id"])).alias("hash_key"),
        F.isnotnull("hash_key").alias("has_key"),
    )
    repartitioned = filled_keys.repartition(choose_num_partitions(keys), "hash_key")
    return repartitioned.groupBy("hash_key", "has_key").agg(F.count("*").alias("uses"))
