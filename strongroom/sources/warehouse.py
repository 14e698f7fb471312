"""Crash-safe table storage.

Every write is a plain Spark write into a new, numbered directory::

    <warehouse>/<table>/write=00000002-append-<batch>/segment=1/tier_start=2024-07-01/part-...

A write is committed once Spark creates its ``_SUCCESS`` marker, so partial writes are never read
and a restarted job can tell which batches are complete. Nothing is renamed, overwritten or deleted,
which keeps the tables safe on object stores. Each table supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.functions.keys import segment_id
from strongroom.functions.tiers import candidate_partition_starts, tier_start
from strongroom.functions.times import day_of
from strongroom.model.tables import DATE, INT, STRING, TableSpec, schema_ddl
from strongroom.operators.rows import prefilter_by_keys
from strongroom.sources import files
from strongroom.sources.scratch import new_scratch_path

TIER_START = "tier_start"
SEGMENT = "segment"

# Every task writes one file per segment, so a higher count only pays off for large deliveries.
DEFAULT_SEGMENTS = 2

# A keyed table is compacted when an upsert would exceed this many active writes.
MAX_UPSERT_WRITES = 16

# Minimum number of appends that makes a merge worthwhile.
MIN_MERGED_APPENDS = 64

_WRITE = "write"
_APPEND = "append"
_REPLACE = "replace"
_COMPACT = "compact"
_REGROUP = "regroup"
_MERGE = "merge"
_EMPTY = "empty"


def batch_name(timestamp: datetime) -> str:
    """Return the batch name for a load or delivery timestamp."""
    return timestamp.isoformat().replace("-", "").replace(":", "")


@dataclass(frozen=True)
class _Write:
    folder: str
    label: str
    kind: str
    batch: str

    @classmethod
    def of(cls, folder: str) -> _Write:
        label = folder.rpartition(f"/{_WRITE}=")[2]
        _, kind, batch = label.split("-", 2)
        return cls(folder, label, kind, batch)

    @property
    def number(self) -> int:
        return int(self.label.partition("-")[0])

    @property
    def is_empty(self) -> bool:
        return (self.kind, self.batch) == (_REPLACE, _EMPTY)


class Table:
    """A table with atomic, idempotent appends of named batches."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.folder = warehouse.path(spec.name)
        self.spec = spec

    def read(self) -> DataFrame:
        return self._rows(self._live_writes())

    def read_with_segment(self) -> DataFrame:
        """Read the table with its ``segment`` column, which supports partition pruning."""
        return self._scan(self._live_writes()).select(*self.spec.columns, SEGMENT)

    def read_batch(self, batch: str) -> DataFrame:
        """Read the rows written by one batch."""
        return self._rows([write for write in self._history() if write.batch == batch])

    def read_last_append(self) -> DataFrame:
        """Read the latest write if it was an append; otherwise return an empty DataFrame."""
        return self._rows(
            [write for write in self._history()[-1:] if write.kind == _APPEND]
        )

    def read_before(self, batch: str) -> DataFrame:
        """Read the table as it was before a batch, so a retried step sees the same input."""
        earlier_writes = list(
            takewhile(lambda write: write.batch != batch, self._history())
        )
        return self._rows(_get_active_writes(earlier_writes))

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return [write.batch for write in self._history() if write.kind == _APPEND]

    def arrivals_pattern(self) -> str:
        """Return a glob matching the committed appends and replacements, excluding rewrites."""
        writes = [
            write for write in self._history() if write.kind in (_APPEND, _REPLACE)
        ]
        write_numbers = ",".join(f"{write.number:08d}" for write in writes)
        return f"{self.folder}/{_WRITE}={{{write_numbers}}}-*"

    def append(self, df: DataFrame, batch: str) -> None:
        """Append the rows, unless a batch with this name is already committed."""
        if batch not in self.batches():
            self._write(df, _APPEND, batch)

    def merge_appends(self) -> None:
        """Compact the trailing appends into one write for scans, once enough have accumulated.

        No row is copied twice. The appends are kept because restarts and streams read by batch.
        """
        appends = _get_trailing_appends(self._live_writes())
        if len(appends) >= MIN_MERGED_APPENDS:
            self._write(self._rows(appends).hint("rebalance"), _MERGE, "all")

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents. The old rows stay readable until the write commits."""
        self._write(df, _REPLACE, "all")

    def recreate(self) -> None:
        """Truncate the table, clear its batch history and reset it to its declared schema."""
        self._write(self._rows([]), _REPLACE, _EMPTY)

    def obsolete_folders(self) -> list[str]:
        """List uncommitted and superseded directories a retention job may delete between runs."""
        retained = {
            write.folder for write in _get_writes_since_last(_COMPACT, self._history())
        }
        return [folder for folder in self._write_folders() if folder not in retained]

    def _write_folders(self) -> list[str]:
        return files.glob(self.spark, f"{self.folder}/{_WRITE}=*")

    def _history(self) -> list[_Write]:
        """Return the committed writes from the last replacement onwards."""
        markers = files.glob(self.spark, f"{self.folder}/{_WRITE}=*/_SUCCESS")
        return _get_writes_since_last(
            _REPLACE, [_Write.of(path.rpartition("/")[0]) for path in markers]
        )

    def _live_writes(self) -> list[_Write]:
        return _get_active_writes(self._history())

    def _partition_columns(self) -> dict[str, str]:
        segment = {SEGMENT: INT} if self.spec.segment_by else {}
        return {
            name: self.spec.columns[name] for name in self.spec.partition_by
        } | segment

    def _scan(self, writes: list[_Write]) -> DataFrame:
        """Read the given writes, including their partition columns."""
        columns = {**self.spec.columns, _WRITE: STRING, **self._partition_columns()}
        # Spark eliminates joins with a statically empty relation, but not with an empty directory.
        folders = [write.folder for write in writes if not write.is_empty]
        if not folders:
            null_exprs = [
                f"cast(null as {dtype}) as `{name}`" for name, dtype in columns.items()
            ]
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        return self.spark.read.load(
            folders,
            format=self.spec.format,
            schema=schema_ddl(columns),
            basePath=self.folder,
            lineSep="\n",
        )

    def _rows(self, writes: list[_Write]) -> DataFrame:
        return self._scan(writes).select(*self.spec.columns)

    def _arrange(self, df: DataFrame) -> DataFrame:
        if self.spec.segment_by:
            segment = segment_id(self.spec.segment_by, self.warehouse.segments)
            df = df.withColumn(SEGMENT, segment)
        if not self.spec.sort_by:
            return df
        # The writer substitutes its own sort if ours starts with a constant, such as a delivery's
        # timestamp. Passing the column through a generator hides that it is constant.
        if partition_cols := list(self._partition_columns()):
            df = df.select(
                *df.drop(*partition_cols).columns,
                F.inline(F.array(F.struct(*partition_cols))),
            )
        return df.sortWithinPartitions(*partition_cols, *self.spec.sort_by)

    def _write(self, df: DataFrame, kind: str, batch: str) -> None:
        self._save(self._arrange(df.select(*self.spec.columns)), kind, batch)

    def _save(self, df: DataFrame, kind: str, batch: str) -> None:
        expected_schema = {**self.spec.columns, **self._partition_columns()}
        if dict(df.dtypes) != expected_schema:
            raise TypeError(
                f"{self.spec.name} takes {expected_schema}, not {dict(df.dtypes)}"
            )
        number = 1 + max(
            (_Write.of(folder).number for folder in self._write_folders()), default=0
        )
        folder = f"{self.folder}/{_WRITE}={number:08d}-{kind}-{batch}"
        (
            df.write.format(self.spec.format)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .partitionBy(*self._partition_columns())
            .save(folder)
        )
        if not files.glob(self.spark, f"{folder}/_SUCCESS"):
            raise RuntimeError(
                f"The committer left no _SUCCESS in {folder}, so it cannot be read."
            )


class TieredTable(Table):
    """A table partitioned by the date tier of its ``tier_column``, as of the warehouse's date."""

    def read_with_tier(self) -> DataFrame:
        """Read the table with its ``tier_start`` partition column."""
        return self._scan(self._live_writes()).drop(_WRITE)

    def read_dates(self, start_date: date, end_date: date) -> DataFrame:
        """Read the rows in an inclusive date range, pruning partitions outside it."""
        start = F.col(TIER_START)
        partition_filter = start.between(start_date, end_date) | start.isin(
            candidate_partition_starts([start_date])
        )
        in_range = day_of(self.spec.tier_column).between(start_date, end_date)
        return (
            self.read_with_tier().filter(partition_filter & in_range).drop(TIER_START)
        )

    def read_tiers_of(self, days: Iterable[date]) -> DataFrame:
        """Read all rows from the partitions that may contain any of the given days."""
        starts = ", ".join(
            f"date '{start.isoformat()}'" for start in candidate_partition_starts(days)
        )
        return (
            self.read_with_tier()
            .filter(f"{TIER_START} in ({starts or 'null'})")
            .drop(TIER_START)
        )

    def regroup(self, as_of: date) -> None:
        """Compact day and month partitions that have aged by ``as_of`` into months and years.

        Only the affected partitions are read and rewritten. Once committed, the write supersedes
        them in earlier directories, so their rows are never missing or duplicated.
        """
        aged_df = self.read_with_tier().filter(_needs_coarser_tier(as_of))
        if not aged_df.isEmpty():
            self._save(self._in_tiers(aged_df, as_of), _REGROUP, as_of.isoformat())

    def obsolete_folders(self) -> list[str]:
        writes = self._live_writes()
        superseded_df = (
            super()
            ._scan(writes)
            .filter(_is_superseded(writes))
            .select(_WRITE, TIER_START)
        )
        parent_glob = "/*" * (len(self._partition_columns()) - 1)
        patterns = [
            f"{self.folder}/{_WRITE}={label}{parent_glob}/{TIER_START}={start}"
            for label, start in sorted(superseded_df.distinct().collect())
        ]
        superseded_folders = [
            folder for pattern in patterns for folder in files.glob(self.spark, pattern)
        ]
        return super().obsolete_folders() + superseded_folders

    def _partition_columns(self) -> dict[str, str]:
        return super()._partition_columns() | {TIER_START: DATE}

    def _scan(self, writes: list[_Write]) -> DataFrame:
        return super()._scan(writes).filter(~_is_superseded(writes))

    def _arrange(self, df: DataFrame) -> DataFrame:
        return self._in_tiers(df, self.warehouse.as_of or date.today())

    def _in_tiers(self, df: DataFrame, as_of: date) -> DataFrame:
        df = df.withColumn(TIER_START, tier_start(day_of(self.spec.tier_column), as_of))
        if self.spec.sort_by and not self.spec.stamped:
            # Rebalance to coalesce a small tier into one file and split a large one across tasks.
            df = df.hint("rebalance", TIER_START)
        return super()._arrange(df)


class KeyedTable(Table):
    """A merge-on-read table: upserts write only their rows; reads return the latest per ``key``."""

    def upsert(self, df: DataFrame, batch: str) -> None:
        """Upsert the rows, which must be unique by key, unless the batch is already committed."""
        if batch in self.batches():
            return
        if len(self._live_writes()) >= MAX_UPSERT_WRITES:
            self._write(self.read(), _COMPACT, "all")
        self._write(df, _APPEND, batch)

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Read a superset of the rows matching ``keys_df``, prefiltering to reduce merge work."""
        return self._rows(self._live_writes(), keys_df)

    def _rows(
        self, writes: list[_Write], keys_df: DataFrame | None = None
    ) -> DataFrame:
        stored_df = (
            self._scan(writes)
            if keys_df is None
            else prefilter_by_keys(self._scan(writes), keys_df)
        )
        if len(writes) <= 1:
            return stored_df.select(*self.spec.columns)
        value_cols = [name for name in self.spec.columns if name not in self.spec.key]
        write_number = F.substring_index(_WRITE, "-", 1).cast("int")
        versioned_df = stored_df.withColumn(_WRITE, write_number)
        latest_values = [F.max_by(name, _WRITE).alias(name) for name in value_cols]
        return (
            versioned_df.groupBy(*self.spec.key)
            .agg(*latest_values)
            .select(*self.spec.columns)
        )


class Warehouse:
    """A directory of tables.

    Args:
        as_of: Reference date for assigning date tiers. Defaults to today.
        segments: Number of segments per table. Cannot be changed after the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        as_of: date | None = None,
        segments: int | None = None,
    ) -> None:
        if segments is not None and segments < 2:
            raise ValueError(
                f"A segmented table needs at least 2 segments, not {segments}."
            )
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.as_of = as_of
        self._wanted_segments = segments

    @classmethod
    def temporary(
        cls, spark: SparkSession, as_of: date | None = None, segments: int | None = None
    ) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"), as_of, segments)

    @cached_property
    def segments(self) -> int:
        """The segment count, persisted so that a key always maps to the same segment."""
        marker_prefix = self.path("_segments=")
        stored_counts = [
            int(path.rpartition("=")[2])
            for path in files.glob(self.spark, f"{marker_prefix}*")
        ]
        count = self._wanted_segments or min(stored_counts, default=DEFAULT_SEGMENTS)
        if stored_counts not in ([], [count]):
            raise ValueError(
                f"{self.folder} has {stored_counts[0]} segments, not {count}."
            )
        file_system, path = files.locate(self.spark, f"{marker_prefix}{count}")
        file_system.mkdirs(path)
        return count

    def exists(self) -> bool:
        """Return whether any table has been written to this warehouse."""
        return bool(files.glob(self.spark, f"{self.folder}/*/{_WRITE}=00000001-*"))

    def table(self, spec: TableSpec) -> Table:
        if spec.tier_column:
            return self.tiered(spec)
        if spec.key:
            return self.keyed(spec)
        return Table(self, spec)

    def tiered(self, spec: TableSpec) -> TieredTable:
        return TieredTable(self, spec)

    def keyed(self, spec: TableSpec) -> KeyedTable:
        return KeyedTable(self, spec)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the named table with a job's result and read it back."""
        table = self.table(TableSpec(name, dict(df.dtypes)))
        table.replace(df)
        return table.read()

    def create_views(self, specs: Iterable[TableSpec]) -> None:
        """Register each table's current snapshot as a temporary view of the same name."""
        for spec in specs:
            self.table(spec).read().createOrReplaceTempView(spec.name)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"


def _get_writes_since_last(kind: str, writes: list[_Write]) -> list[_Write]:
    positions = [
        position for position, write in enumerate(writes) if write.kind == kind
    ]
    return writes[max(positions, default=0) :]


def _get_trailing_appends(writes: list[_Write]) -> list[_Write]:
    """Return the appends after the last write of any other kind."""
    return list(takewhile(lambda write: write.kind == _APPEND, reversed(writes)))[::-1]


def _get_active_writes(history: list[_Write]) -> list[_Write]:
    """Return the writes not superseded by a later compaction or merge."""
    active: list[_Write] = []
    for write in _get_writes_since_last(_COMPACT, history):
        if write.kind == _MERGE:
            del active[len(active) - len(_get_trailing_appends(active)) :]
        active.append(write)
    return active


def _needs_coarser_tier(as_of: date) -> Column:
    """Return whether a stored partition belongs in a coarser tier as of the given date."""
    return ~tier_start(F.col(TIER_START), as_of).eqNullSafe(F.col(TIER_START))


def _is_superseded(writes: list[_Write]) -> Column:
    """Return whether a later write superseded a partition, using only partition columns."""
    superseded = F.lit(False)
    for write in writes:
        if write.kind == _REGROUP:
            superseded |= (F.col(_WRITE) < write.label) & _needs_coarser_tier(
                date.fromisoformat(write.batch)
            )
    return superseded
