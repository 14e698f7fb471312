"""Queries that apply the storage layouts to a directory of staging tables."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.concurrency import run_concurrently
from strongroom.functions.tiers import tier_name, tier_start
from strongroom.functions.times import day_of
from strongroom.model.entities import DIALOGS, ENTITIES, GROUP_LOG, Entity
from strongroom.model.tables import TableSpec
from strongroom.model.vault import VAULT_TABLES
from strongroom.operators.rows import union_all
from strongroom.plans.layout.segments import read_segments, write_segments
from strongroom.plans.load_dates import LAST_LOAD
from strongroom.plans.vault.load import Vault
from strongroom.sources.scratch import new_scratch_path
from strongroom.sources.staging import Staging
from strongroom.sources.warehouse import SEGMENT, TIER_START, TieredTable, Warehouse

WRITE_DATE = LAST_LOAD.date()
REPARTITION_DATE = date(2025, 1, 15)
SCAN_FROM = date(2022, 12, 15)
SCAN_TO = date(2024, 5, 10)
NUM_SEGMENTS = 8


def write_date_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dialogs partitioned by date tier and return statistics for each partition."""
    tiered_df = _write_tiered_copy(spark, data_dir, DIALOGS).read_with_tier()
    partition_stats_df = tiered_df.groupBy(TIER_START).agg(
        F.count("*").alias("row_count"),
        F.min("message_ts").alias("first_ts"),
        F.max("message_ts").alias("last_ts"),
    )
    return partition_stats_df.select(
        tier_name(F.col(TIER_START), WRITE_DATE).alias("tier"), "*"
    )


def roll_date_tiers(
    spark: SparkSession, data_dir: str, as_of: date = REPARTITION_DATE
) -> DataFrame:
    """Write the log in date tiers, repartition it for ``as_of``, and map old partitions to new."""
    table = _write_tiered_copy(spark, data_dir, GROUP_LOG)
    table.regroup(as_of)

    old_start = tier_start(day_of("datetime"), WRITE_DATE).alias("old_start")
    mapping_df = (
        table.read_with_tier()
        .groupBy(old_start, F.col(TIER_START).alias("new_start"))
        .count()
    )
    return mapping_df.select(
        tier_name(F.col("old_start"), WRITE_DATE).alias("old_tier"),
        "old_start",
        tier_name(F.col("new_start"), as_of).alias("new_tier"),
        "new_start",
        F.col("count").alias("row_count"),
        (~F.equal_null("old_start", "new_start")).alias("moved"),
    )


def scan_date_range(
    spark: SparkSession,
    data_dir: str,
    start_date: date = SCAN_FROM,
    end_date: date = SCAN_TO,
) -> DataFrame:
    """Count rows, messages and senders per day, pruning partitions outside the date range."""
    dialogs_df = _write_tiered_copy(spark, data_dir, DIALOGS).read_dates(
        start_date, end_date
    )
    return dialogs_df.groupBy(day_of("message_ts").alias("message_date")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("message_id").alias("messages"),
        F.count_distinct("message_from").alias("senders"),
    )


def write_segmented_sorted(
    spark: SparkSession, data_dir: str, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Write the dialogs in hash segments sorted by message id and return each row's position."""
    dialogs_df = Staging.in_folder(spark, data_dir).dialogs
    folder = new_scratch_path(spark, "segments")
    write_segments(dialogs_df, folder, "message_id", num_segments)
    return read_segments(spark, folder, dialogs_df.schema).select(
        "message_id", "message_ts", "message_from", "batch_dt", "segment", "row_no"
    )


def lay_out_warehouse(
    spark: SparkSession, data_dir: str, num_segments: int = 4
) -> DataFrame:
    """Write segmented staging and vault tables, and count rows and distinct keys per segment."""
    warehouse = Warehouse.temporary(spark, WRITE_DATE, num_segments)
    staging = Staging.in_folder(spark, data_dir)
    steps = [partial(staging.copy_to, warehouse, entity) for entity in ENTITIES]
    run_concurrently(
        spark, [*steps, partial(Vault(warehouse).load, staging, LAST_LOAD)]
    )

    specs = [entity.staging_table for entity in ENTITIES] + [
        table.spec for table in VAULT_TABLES
    ]
    keys_df = union_all(
        warehouse.table(spec)
        .read_with_segment()
        .select(
            F.lit(spec.name).alias("table_name"),
            SEGMENT,
            F.col(spec.segment_by).alias("key"),
        )
        for spec in specs
    )
    return keys_df.groupBy("table_name", SEGMENT).agg(
        F.count("*").alias("row_count"), F.count_distinct("key").alias("key_count")
    )


def _write_tiered_copy(
    spark: SparkSession, data_dir: str, entity: Entity
) -> TieredTable:
    sort_by = (entity.id_column,)
    spec = TableSpec(
        entity.name,
        entity.staged_columns,
        tier_column=entity.time_column,
        sort_by=sort_by,
    )
    table = Warehouse.temporary(spark, as_of=WRITE_DATE).tiered(spec)
    table.replace(Staging.in_folder(spark, data_dir)[entity])
    return table
