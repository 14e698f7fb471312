"""Resumable ingestion that loads each landed file exactly once across restarts.

A run first records a manifest of its files for all entities in a single write, then loads the files
and marks them as finished. A restart resumes an unfinished batch with the same files and timestamp.
Existing outputs are therefore kept, missing ones are written, and users stay in the same batch as
their messages.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.concurrency import run_concurrently
from strongroom.functions.times import instant, now
from strongroom.model.entities import ENTITIES, Entity
from strongroom.model.tables import STRING, TIMESTAMP, TableSpec
from strongroom.operators.rows import union_all
from strongroom.plans.ingest.load import load_lines
from strongroom.sources.extracts import Landing
from strongroom.sources.warehouse import Warehouse, batch_name

_FILE_LOG_COLUMNS = {
    "entity": STRING,
    "source_file": STRING,
    "file_name": STRING,
    "batch_dt": TIMESTAMP,
}
STARTED_FILES = TableSpec("started_files", _FILE_LOG_COLUMNS)
FINISHED_FILES = TableSpec("finished_files", _FILE_LOG_COLUMNS)

log = logging.getLogger(__name__)


def ingest_new_files(
    landing: Landing,
    warehouse: Warehouse,
    entities: Iterable[Entity] = ENTITIES,
    max_files: int | None = None,
) -> None:
    """Load newly landed files as a single batch and resume any unfinished batches.

    ``max_files`` limits the number of new files per entity, selected in file name order. The
    remaining files are left for the next run.
    """
    started_table = warehouse.table(STARTED_FILES)
    batch_dt = now()
    new_files_df = union_all(
        _find_new_files(landing, entity, started_table.read(), max_files)
        for entity in entities
    )
    if not new_files_df.isEmpty():
        manifest_df = new_files_df.withColumn("batch_dt", instant(batch_dt)).hint(
            "rebalance"
        )
        started_table.append(manifest_df, batch_name(batch_dt))
    for batch in list_unfinished_batches(warehouse):
        _complete_batch(landing, warehouse, batch)


def list_unfinished_batches(warehouse: Warehouse) -> list[str]:
    """Return the batches that have started but not finished, oldest first."""
    started_batches = warehouse.table(STARTED_FILES).batches()
    finished_batches = warehouse.table(FINISHED_FILES).batches()
    return sorted(set(started_batches) - set(finished_batches))


def count_rows_by_file(
    warehouse: Warehouse, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Count the staged and rejected rows for each finished file."""
    entity_names = [entity.name for entity in entities]
    finished_df = (
        warehouse.table(FINISHED_FILES)
        .read()
        .filter(F.col("entity").isin(entity_names))
    )
    count_cols = ("rows_loaded", "rows_rejected")
    row_flags_df = union_all(
        warehouse.table(spec).read().selectExpr("source_file", f"true as {name}")
        for entity in entities
        for name, spec in zip(
            count_cols, (entity.staging_table, entity.rejects_table), strict=True
        )
    )
    counts_df = row_flags_df.groupBy("source_file").agg(
        *(F.count(name).alias(name) for name in count_cols)
    )
    return (
        finished_df.join(counts_df, "source_file", "left")
        .groupBy("entity", "file_name")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in count_cols))
    )


def _find_new_files(
    landing: Landing, entity: Entity, started_df: DataFrame, max_files: int | None
) -> DataFrame:
    new_files_df = landing.files(entity).join(started_df, "source_file", "left_anti")
    if max_files is not None:
        selected_files_df = (
            new_files_df.select("file_name")
            .distinct()
            .orderBy("file_name")
            .limit(max_files)
        )
        new_files_df = new_files_df.join(selected_files_df, "file_name", "left_semi")
    return new_files_df.withColumn("entity", F.lit(entity.name))


def _complete_batch(landing: Landing, warehouse: Warehouse, batch: str) -> None:
    manifest_df = warehouse.table(STARTED_FILES).read_batch(batch)
    # Spark needs the input paths on the driver; only this batch's manifest is collected.
    files, steps = manifest_df.collect(), []
    for entity in ENTITIES:
        if uris := [file.source_file for file in files if file.entity == entity.name]:
            log.info(
                "Staging %d files of %s as batch %s.", len(uris), entity.name, batch
            )
            lines_df = landing.lines_of(uris)
            steps.append(
                partial(
                    load_lines, warehouse, entity, lines_df, batch, files[0].batch_dt
                )
            )
    run_concurrently(warehouse.spark, steps)
    warehouse.table(FINISHED_FILES).append(manifest_df, batch)
