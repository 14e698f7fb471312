"""Access to the four staging tables for all jobs downstream of ingestion."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from datetime import datetime
from functools import cache, partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.concurrency import run_concurrently
from strongroom.functions.times import instant
from strongroom.model.entities import (
    DIALOGS,
    GROUP_LOG,
    GROUPS,
    LINEAGE_COLUMNS,
    USERS,
    Entity,
)
from strongroom.model.tables import schema_ddl
from strongroom.operators.rows import covering_ranges, union_all
from strongroom.operators.sizes import estimate_size_bytes, is_broadcastable
from strongroom.operators.skew import HotKeys
from strongroom.session import build_stream_session
from strongroom.sources.files import STREAM_OPTIONS
from strongroom.sources.scratch import materialize
from strongroom.sources.warehouse import Warehouse


def export_path(folder: str, entity: Entity) -> str:
    return f"{folder}/{entity.staging_table.name}.parquet"


class Staging:
    """Staging tables by entity, opened lazily on first access.

    Staging is append-only and never cleaned: expect duplicates, conflicts, nulls and orphaned
    foreign keys. ``batch_dt`` identifies the batch that delivered a row.
    """

    def __init__(self, read: Callable[[Entity], DataFrame]) -> None:
        self._read = cache(read)
        self._ranges = cache(
            lambda entity, column: covering_ranges(self[entity].select(column))
        )
        self._hot_keys: dict[tuple[Entity, tuple[str, ...]], HotKeys] = {}

    @classmethod
    def of(cls, tables: Mapping[Entity, DataFrame]) -> Staging:
        return cls(tables.__getitem__)

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Staging:
        """Read the folder's warehouse if it has one, else its ``stg_<entity>.parquet`` exports."""
        warehouse = Warehouse(spark, folder)
        if warehouse.exists():
            return cls.in_warehouse(warehouse)

        def read(entity: Entity) -> DataFrame:
            reader = spark.read.schema(schema_ddl(entity.staged_columns))
            return reader.parquet(export_path(folder, entity))

        return cls(read)

    @classmethod
    def arriving_in(
        cls, spark: SparkSession, folder: str, state_partitions: int | None = None
    ) -> Staging:
        """Stream the Parquet files under ``stg_<entity>*``. Each must be complete on arrival."""
        session = build_stream_session(spark, state_partitions)

        def read(entity: Entity) -> DataFrame:
            return _read_stream(
                session, entity, f"{folder}/{entity.staging_table.name}*"
            )

        return cls(read)

    @classmethod
    def arrived_in(cls, warehouse: Warehouse) -> Staging:
        """Stream the batches that a warehouse has staged so far, reading each row once.

        Spark's file source cannot wait for a commit marker, so these streams list the committed
        writes explicitly. Restart the job from its checkpoint to pick up later writes.
        """
        session = build_stream_session(warehouse.spark)

        def read(entity: Entity) -> DataFrame:
            table = warehouse.table(entity.staging_table)
            return _read_stream(session, entity, table.arrivals_pattern())

        return cls(read)

    @classmethod
    def in_warehouse(cls, warehouse: Warehouse) -> Staging:
        """Read the warehouse's staging tables, as populated by ingestion."""

        def read(entity: Entity) -> DataFrame:
            return (
                warehouse.table(entity.staging_table)
                .read()
                .select(*entity.staged_columns)
            )

        return cls(read)

    def __getitem__(self, entity: Entity) -> DataFrame:
        return self._read(entity)

    @property
    def users(self) -> DataFrame:
        return self[USERS]

    @property
    def groups(self) -> DataFrame:
        return self[GROUPS]

    @property
    def dialogs(self) -> DataFrame:
        return self[DIALOGS]

    @property
    def group_log(self) -> DataFrame:
        return self[GROUP_LOG]

    def until(self, cutoff: datetime) -> Staging:
        """Return the rows delivered at or before ``cutoff``."""
        return self._where(F.col("batch_dt") <= instant(cutoff))

    def after(self, cutoff: datetime) -> Staging:
        return self._where(F.col("batch_dt") > instant(cutoff))

    def delivery(self, batch_dt: datetime) -> Staging:
        return self._where(F.col("batch_dt") == instant(batch_dt))

    def split_by_delivery(self, *entities: Entity) -> Staging:
        """Materialize these tables partitioned by ``batch_dt``, like a warehouse's staging tables.

        This avoids a full scan per batch when a job iterates over all batches of an export.
        """
        steps = [partial(materialize, self[entity], "batch_dt") for entity in entities]
        partitioned_dfs = run_concurrently(self[entities[0]].sparkSession, steps)
        return Staging.of(dict(zip(entities, partitioned_dfs, strict=True)))

    def delivery_dates(self, *entities: Entity) -> list[datetime]:
        """Collect these entities' batch timestamps in ascending order, one value per past load."""
        batch_dates = union_all(
            self[entity].select("batch_dt") for entity in entities
        ).distinct()
        return sorted(row.batch_dt for row in batch_dates.collect())

    def deliveries(self, *entities: Entity) -> Iterator[tuple[datetime, Staging]]:
        """Yield ``(batch_dt, staging)`` for each batch of these entities, oldest first."""
        for batch_dt in self.delivery_dates(*entities):
            yield batch_dt, self.delivery(batch_dt)

    def hot_keys(self, entity: Entity, *columns: str) -> HotKeys:
        """Return the hot keys of these columns, computed once and shared by all joins.

        Filtering or aggregating never increases a key's row count, so the result also applies to
        rows derived from the table. Computing it costs only a scan of the columns.
        """
        return self._hot_keys.setdefault(
            (entity, columns), HotKeys(self[entity].select(*columns))
        )

    def near(
        self, entity: Entity, column: str, stored: DataFrame, key: str
    ) -> DataFrame:
        """Return a superset of the stored rows whose ``key`` appears in a staged column.

        The id range filter is pushed down to the scan, enabling data skipping in sorted files.
        """
        if is_broadcastable(stored) or not estimate_size_bytes(stored):
            return stored
        range_filters = [
            F.col(key).between(*bounds) for bounds in self._ranges(entity, column)
        ]
        return stored.filter(reduce(or_, range_filters, F.lit(False)))

    def copy_to(self, warehouse: Warehouse, entity: Entity) -> None:
        """Overwrite a warehouse's staging table with these rows.

        The lineage columns are null because the rows have no source file.
        """
        null_lineage = {
            name: F.lit(None).cast(dtype) for name, dtype in LINEAGE_COLUMNS.items()
        }
        warehouse.table(entity.staging_table).replace(
            self[entity].withColumns(null_lineage)
        )

    def _where(self, condition: Column) -> Staging:
        return Staging(lambda entity: self[entity].filter(condition))


def _read_stream(spark: SparkSession, entity: Entity, pattern: str) -> DataFrame:
    reader = spark.readStream.options(recursiveFileLookup="true", **STREAM_OPTIONS)
    return reader.schema(schema_ddl(entity.record_columns)).parquet(pattern)
