"""Queries that ingest a directory of archived extracts into a temporary warehouse."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.concurrency import run_concurrently
from strongroom.functions.times import instant, now
from strongroom.model.entities import (
    DIALOGS,
    ENTITIES,
    GROUP_LOG,
    GROUPS,
    USERS,
    Entity,
)
from strongroom.operators.parsing import parse_lines
from strongroom.operators.rows import union_all
from strongroom.plans.ingest.inspection import get_first_lines, find_truncated_values
from strongroom.plans.ingest.load import ingest, load_lines, log_preview, store_rejected
from strongroom.plans.ingest.positions import build_located_rejects_spec
from strongroom.plans.ingest.repair import repair_dialogs
from strongroom.plans.ingest.resumable import ingest_new_files, count_rows_by_file
from strongroom.plans.load_dates import LAST_LOAD
from strongroom.sources.extracts import Landing, read_archive
from strongroom.sources.staging import Staging
from strongroom.sources.warehouse import Warehouse

_ARCHIVE_BATCH = "archive"


def ingest_messenger_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load users, groups and dialogs, and report row counts from the staging and rejects tables."""
    entities = (USERS, GROUPS, DIALOGS)
    warehouse = _ingest_archives(spark, data_dir, *entities)

    def summarize_load(entity: Entity) -> DataFrame:
        staged_df = (
            warehouse.table(entity.staging_table).read().select(entity.id_column)
        )
        rejects_df = warehouse.table(entity.rejects_table).read().select("reason")
        return union_all([staged_df, rejects_df]).agg(
            F.count("*").alias("lines_read"),
            F.count_if(F.isnull("reason")).alias("rows_loaded"),
            F.count("reason").alias("rows_rejected"),
            F.count_distinct(entity.id_column).alias("distinct_ids"),
        )

    return _union_by_entity(summarize_load, entities)


def ingest_group_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the group log, generating an id for each event, and return its staging table."""
    return _read_staged_records(_ingest_archives(spark, data_dir, GROUP_LOG), GROUP_LOG)


def stage_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the users extract and return its staging table."""
    return _stage_entity(spark, data_dir, USERS)


def stage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the groups extract and return its staging table."""
    return _stage_entity(spark, data_dir, GROUPS)


def stage_dialogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dialogs extract and return its staging table."""
    return _stage_entity(spark, data_dir, DIALOGS)


def resume_extract_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest one file per entity, rerun the ingest twice, and count rows by file."""
    landing = Landing.from_archives(spark, data_dir, ENTITIES)
    warehouse = Warehouse.temporary(spark)
    ingest_new_files(landing, warehouse, max_files=1)
    ingest_new_files(landing, warehouse)
    ingest_new_files(landing, warehouse)
    return count_rows_by_file(warehouse)


def append_log_with_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a log extract to a populated staging table.

    Existing rows also return their id as ``previous_id``.
    """
    warehouse = Warehouse.temporary(spark)
    table = warehouse.table(GROUP_LOG.staging_table)
    existing_df = Staging.in_folder(spark, data_dir).group_log.withColumn(
        "batch_dt", instant(LAST_LOAD)
    )
    Staging.of({GROUP_LOG: existing_df}).copy_to(warehouse, GROUP_LOG)

    lines_df = read_archive(spark, data_dir, GROUP_LOG)
    load_lines(warehouse, GROUP_LOG, lines_df, _ARCHIVE_BATCH, now())
    previous_id = F.when(F.isnull("source_file"), F.col("id")).alias("previous_id")
    return table.read().select("id", previous_id, *GROUP_LOG.field_names)


def capture_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every line that a load would reject, with the rejection reason."""
    warehouse = Warehouse.temporary(spark)

    def write_rejects(entity: Entity) -> None:
        parsed_df = parse_lines(read_archive(spark, data_dir, entity), entity)
        store_rejected(warehouse, entity, parsed_df, _ARCHIVE_BATCH)

    run_concurrently(spark, [partial(write_rejects, entity) for entity in ENTITIES])
    rejects_df = _union_by_entity(
        lambda entity: warehouse.table(entity.rejects_table).read()
    )
    return rejects_df.selectExpr(
        "entity",
        "line_id",
        "source_file as file_name",
        "raw_line",
        "field_count",
        "reason",
    )


def locate_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all extracts and return the line number and byte offset of every rejected line."""
    landing = Landing.from_archives(spark, data_dir, ENTITIES, ordered=True)
    warehouse = Warehouse.temporary(spark)
    ingest(landing, warehouse, preview_lines=0, locate=True)
    return _union_by_entity(
        lambda entity: warehouse.table(build_located_rejects_spec(entity)).read()
    )


def repair_rejected_dialogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dialogs, then recover and return the messages rejected for unescaped commas."""
    warehouse = Warehouse.temporary(spark)
    batch_dt = now()
    load_lines(
        warehouse,
        DIALOGS,
        read_archive(spark, data_dir, DIALOGS),
        _ARCHIVE_BATCH,
        batch_dt,
    )
    recovered_df = repair_dialogs(warehouse, _ARCHIVE_BATCH, batch_dt)
    return recovered_df.select("line_id", *DIALOGS.field_names)


def preview_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten lines of every archived file."""
    return _union_by_entity(
        lambda entity: get_first_lines(read_archive(spark, data_dir, entity))
    )


def audit_truncated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that a load truncates without rejecting the line."""
    return _union_by_entity(
        lambda entity: find_truncated_values(
            read_archive(spark, data_dir, entity), entity
        )
    )


def _ingest_archives(
    spark: SparkSession, data_dir: str, *entities: Entity
) -> Warehouse:
    """Unpack the entities' archives to text files and ingest them into a temporary warehouse.

    The preview reads from the archives because they provide line order without a sort.
    """
    warehouse = Warehouse.temporary(spark)
    for entity in entities:
        log_preview(read_archive(spark, data_dir, entity))
    ingest(
        Landing.from_archives(spark, data_dir, entities),
        warehouse,
        entities,
        preview_lines=0,
    )
    return warehouse


def _stage_entity(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Load one entity and return its staged records.

    Unlike ``_ingest_archives``, this skips the preview and the load report.
    """
    warehouse = Warehouse.temporary(spark)
    lines_df = Landing.from_archives(spark, data_dir, [entity]).lines(entity)
    load_lines(warehouse, entity, lines_df, _ARCHIVE_BATCH, now())
    return _read_staged_records(warehouse, entity)


def _read_staged_records(warehouse: Warehouse, entity: Entity) -> DataFrame:
    return warehouse.table(entity.staging_table).read().select(*entity.record_columns)


def _union_by_entity(
    build_df: Callable[[Entity], DataFrame], entities: Iterable[Entity] = ENTITIES
) -> DataFrame:
    return union_all(
        build_df(entity).select(F.lit(entity.name).alias("entity"), "*")
        for entity in entities
    )
