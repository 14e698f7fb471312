"""Load extracts: valid lines go to staging, invalid lines to a rejects table with a reason."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strongroom.concurrency import run_concurrently
from strongroom.functions.times import instant, now
from strongroom.model.entities import ENTITIES, Entity
from strongroom.operators.identity import with_new_ids
from strongroom.operators.parsing import get_valid_rows, parse_lines, get_rejected_rows
from strongroom.plans.ingest.inspection import PREVIEW_LINES, get_first_lines
from strongroom.plans.ingest.positions import locate_rejects, build_located_rejects_spec
from strongroom.sources.extracts import Landing
from strongroom.sources.warehouse import Warehouse, batch_name

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    entity: str
    rows_loaded: int
    rows_rejected: int


def ingest(
    landing: Landing,
    warehouse: Warehouse,
    entities: Iterable[Entity] = ENTITIES,
    batch_dt: datetime | None = None,
    preview_lines: int = PREVIEW_LINES,
    locate: bool = False,
) -> list[LoadResult]:
    """Preview and load all landed files for the given entities as one delivery.

    Rows are appended to staging. Rerunning with the same ``batch_dt`` completes an interrupted load
    and is otherwise a no-op; ``batch_dt`` defaults to the current time. The preview costs an extra
    scan, which ``preview_lines=0`` skips. ``locate`` also costs an extra scan, and stores the line
    number and byte offset of every rejected line.
    """
    delivery_dt = batch_dt or now()
    batch = batch_name(delivery_dt)

    def ingest_entity(entity: Entity) -> LoadResult:
        if preview_lines:
            log_preview(landing.beginnings(entity), preview_lines)
        load_lines(warehouse, entity, landing.lines(entity), batch, delivery_dt)
        if locate:
            warehouse.table(build_located_rejects_spec(entity)).append(
                locate_rejects(landing, entity), batch
            )
        return summarize_load(warehouse, entity, batch)

    return run_concurrently(
        warehouse.spark, [partial(ingest_entity, entity) for entity in entities]
    )


def log_preview(lines: DataFrame, num_lines: int = PREVIEW_LINES) -> None:
    """Log the first lines of each file to surface format changes before they cause mass rejects."""
    if log.isEnabledFor(logging.INFO):
        for line in get_first_lines(lines, num_lines).toLocalIterator():
            log.info("%s:%d: %s", line.file_name, line.line_no, line.raw_line)


def load_lines(
    warehouse: Warehouse,
    entity: Entity,
    lines: DataFrame,
    batch: str,
    batch_dt: datetime,
) -> None:
    """Write each line to either the staging table or the rejects table.

    Each output scans the lines separately, which is cheaper than caching the parsed data.
    """
    parsed_df = parse_lines(lines, entity)
    steps = [
        partial(stage_accepted, warehouse, entity, parsed_df, batch, batch_dt),
        partial(store_rejected, warehouse, entity, parsed_df, batch),
    ]
    run_concurrently(warehouse.spark, steps)


def stage_accepted(
    warehouse: Warehouse,
    entity: Entity,
    parsed_df: DataFrame,
    batch: str,
    batch_dt: datetime,
) -> None:
    staging_table = warehouse.table(entity.staging_table)
    valid_df = get_valid_rows(parsed_df, entity).withColumn(
        "batch_dt", instant(batch_dt)
    )
    if entity.generates_ids:
        # Ids increase across batches, so reading the last batch usually avoids a full table scan.
        existing_dfs = (
            read() for read in (staging_table.read_last_append, staging_table.read)
        )
        valid_df = with_new_ids(valid_df, entity.id_column, existing_dfs)
    staging_table.append(valid_df, batch)


def store_rejected(
    warehouse: Warehouse, entity: Entity, parsed_df: DataFrame, batch: str
) -> None:
    """Write rejected lines with their positions and reasons, then copy them out as plain text."""
    rejects_table = warehouse.table(entity.rejects_table)
    rejects_table.append(_number_rejects_in_blocks(parsed_df, entity), batch)
    warehouse.table(entity.rejected_lines_table).append(
        rejects_table.read_batch(batch), batch
    )


def summarize_load(warehouse: Warehouse, entity: Entity, batch: str) -> LoadResult:
    """Log and return the loaded and rejected row counts for a batch."""
    rows_loaded = warehouse.table(entity.staging_table).read_batch(batch).count()
    rows_rejected = warehouse.table(entity.rejects_table).read_batch(batch).count()
    log.info(
        "Loaded %d rows of %s and rejected %d lines.",
        rows_loaded,
        entity.name,
        rows_rejected,
    )
    return LoadResult(entity.name, rows_loaded, rows_rejected)


def _number_rejects_in_blocks(parsed_df: DataFrame, entity: Entity) -> DataFrame:
    """Return rejected lines, filling a missing ``line_id`` with the line's position in its block.

    Each task assigns consecutive ids to all the lines it reads. A block's valid lines are collapsed
    to a single row before the shuffle, which is enough to determine the block's first id.
    """
    block_key = ["source_file", "block_start"]
    reject_columns = [
        F.when(F.isnotnull("reason"), F.col(name)).alias(name)
        for name in entity.rejects_table.columns
        if name not in block_key
    ]
    numbered_df = parsed_df.select(
        *block_key, *reject_columns, F.monotonically_increasing_id().alias("number")
    )
    reject_id = F.when(F.isnotnull("reason"), F.col("number"))
    lines = numbered_df.groupBy(*numbered_df.columns[:-1], reject_id)
    lines = lines.agg(F.min("number").alias("number"))
    first_id = F.min("number").over(Window.partitionBy(*block_key, "line_id"))
    return get_rejected_rows(
        lines.withColumn(
            "line_id", F.coalesce("line_id", F.col("number") - first_id + 1)
        )
    )
