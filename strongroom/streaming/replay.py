"""Backfill a streaming job by replaying historical data in increments, in arrival order.

The job is started for each increment and stops when it has caught up, so every increment after
the first resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strongroom.concurrency import run_concurrently
from strongroom.functions.times import instant
from strongroom.model.entities import Entity
from strongroom.operators.sizes import choose_num_partitions
from strongroom.sources.extracts import Landing
from strongroom.sources.scratch import new_scratch_path
from strongroom.sources.staging import Staging, export_path
from strongroom.sources.warehouse import Warehouse
from strongroom.streaming.loads import start_ingest

INCREMENTS = 3

# Skip the message text: it is most of the data, and no stream downstream of staging reads it.
_UNREAD_COLUMNS = ("message",)


def replay_deliveries(
    history: Staging,
    entities: Sequence[Entity],
    start_job: Callable[[Staging, Warehouse], StreamingQuery],
    warehouse: Warehouse,
    num_increments: int = INCREMENTS,
) -> None:
    """Replay all deliveries of the entities through a job, in consecutive date ranges."""
    spark = warehouse.spark
    input_dir = new_scratch_path(spark, "inbox")

    def write_increment(entity: Entity, in_increment: Column) -> None:
        df = history[entity].filter(in_increment).drop(*_UNREAD_COLUMNS)
        df.write.mode("append").parquet(export_path(input_dir, entity))

    num_partitions = max(choose_num_partitions(history[entity]) for entity in entities)
    for first, last in _ranges(history.delivery_dates(*entities), num_increments):
        in_increment = F.col("batch_dt").between(instant(first), instant(last))
        run_concurrently(
            spark,
            [partial(write_increment, entity, in_increment) for entity in entities],
        )
        start_job(
            Staging.arriving_in(spark, input_dir, num_partitions), warehouse
        ).awaitTermination()


def replay_archive(
    archive_df: DataFrame,
    entity: Entity,
    warehouse: Warehouse,
    num_increments: int = INCREMENTS,
) -> None:
    """Replay all files in an archive through the streaming ingest, in increments."""
    landing = Landing.temporary(warehouse.spark)
    # Assign files to increments by file name hash, using its quantiles as boundaries.
    file_hash = F.hash("source_file")
    quantiles = [(i + 1) / num_increments for i in range(num_increments)]
    files_df = archive_df.select("source_file").distinct()
    boundaries = sorted(
        set(files_df.agg(F.percentile_approx(file_hash, quantiles)).first()[0] or [])
    )
    for lower, upper in pairwise([-(2**32), *boundaries]):
        landing.unpack(
            entity, archive_df.filter((file_hash > lower) & (file_hash <= upper))
        )
        start_ingest(landing, warehouse, entity).awaitTermination()


def _ranges(values: Sequence, max_chunks: int) -> list[tuple]:
    """Split values into up to ``max_chunks`` consecutive chunks; return each one's endpoints."""
    chunk_size = max(ceil(len(values) / max_chunks), 1)
    chunks = [
        values[start : start + chunk_size]
        for start in range(0, len(values), chunk_size)
    ]
    return [(chunk[0], chunk[-1]) for chunk in chunks]
