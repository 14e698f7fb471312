"""The landing zone for extract files, and Parquet archives of their raw lines."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.concurrency import run_concurrently
from strongroom.model.entities import Entity
from strongroom.sources import files
from strongroom.sources.scratch import new_scratch_path

_ARCHIVE_SCHEMA = "line_id bigint, file_name string, raw_line string"

# File extensions of the compression codecs that Spark can read.
_COMPRESSIONS = ("bz2", "deflate", "gz", "lz4", "snappy", "zst")

# An unpacked extract is a folder of part files. Extract names are arbitrary, so the folder uses a
# hash of the name.
_UNPACKED_PATH_PATTERN = "/extract=([0-9a-f]{64})/"

# Spark strips a byte-order mark (BOM) at the start of a file. To preserve it, an unpacked line that
# starts with a BOM is preceded by a sentinel line of invalid UTF-8, which the reader filters out.
_BYTE_ORDER_MARK = "\ufeff"
_SENTINEL_LINE = b"\xff"


def read_archive(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    """Read ``<entity>_csv.parquet`` like ``Landing.lines``, but with ``line_id`` populated."""
    archive = spark.read.schema(_ARCHIVE_SCHEMA).parquet(
        f"{folder}/{entity.name}_csv.parquet"
    )
    lines = archive.withColumnRenamed("file_name", "source_file")
    return lines.withColumn("block_start", F.lit(None).cast("bigint"))


class Landing:
    """A folder or bucket that extracts are delivered to; executors read them in place.

    An entity's extracts are ``<entity>.csv``, optionally compressed, and all files in the folder
    ``<entity>/``. Backups and other sibling files are ignored.
    """

    def __init__(
        self, spark: SparkSession, location: str, line_end: str = "\n"
    ) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self.line_end = line_end
        self._options = {"lineSep": line_end, "recursiveFileLookup": "true"}

    @classmethod
    def temporary(cls, spark: SparkSession) -> Landing:
        """Return an empty landing zone in the cluster's shared folder."""
        return cls(spark, new_scratch_path(spark, "landing"))

    @classmethod
    def from_archives(
        cls,
        spark: SparkSession,
        folder: str,
        entities: Iterable[Entity],
        ordered: bool = False,
    ) -> Landing:
        """Unpack the entities' archives into a temporary landing zone and return it."""
        landing = cls.temporary(spark)
        archives = [
            (entity, read_archive(spark, folder, entity)) for entity in entities
        ]
        run_concurrently(
            spark, [partial(landing.unpack, *archive, ordered) for archive in archives]
        )
        return landing

    def exists(self) -> bool:
        return bool(files.glob(self.spark, f"{self.location}/"))

    def unpack(self, entity: Entity, archive: DataFrame, ordered: bool = False) -> None:
        """Write archived lines back to text files, with each task writing its own part file.

        Args:
            ordered: Whether to restore the original line order. This requires a global sort,
                and no load depends on it.
        """
        hashed = archive.withColumn("extract", F.sha2("source_file", 256))
        names = hashed.select(
            "extract", F.col("source_file").alias("unpacked_name")
        ).distinct()

        sentinel = F.lit(_SENTINEL_LINE + self.line_end.encode()).cast("string")
        line = F.col("raw_line")
        escaped = F.when(
            line.startswith(_BYTE_ORDER_MARK), F.concat(sentinel, line)
        ).otherwise(line)
        lines = hashed.orderBy("extract", "line_id") if ordered else hashed
        lines = lines.select("extract", escaped)
        writer = (
            lines.write.mode("append")
            .partitionBy("extract")
            .option("lineSep", self.line_end)
        )
        steps = [
            partial(writer.text, f"{self.location}/{entity.name}"),
            partial(names.write.mode("append").parquet, self._names(entity)),
        ]
        run_concurrently(self.spark, steps)

    def files(self, entity: Entity) -> DataFrame:
        """List each ``source_file``, formatted as in ``lines``, with its extract's ``file_name``."""
        uris = [uri.replace(":///", ":/", 1) for uri in self.lines(entity).inputFiles()]
        basenames = [unquote(uri.rpartition("/")[2]) for uri in uris]
        columns = [pa.array(values, pa.string()) for values in (uris, basenames)]
        listing = self.spark.createDataFrame(
            pa.table(columns, ["source_file", "file_name"])
        )
        if not files.glob(self.spark, self._names(entity)):
            return listing
        reader = self.spark.read.schema("extract string, unpacked_name string")
        listing = listing.withColumn(
            "extract", F.regexp_extract("source_file", _UNPACKED_PATH_PATTERN, 1)
        )
        joined = listing.join(
            reader.parquet(self._names(entity)).distinct(), "extract", "left"
        )
        return joined.selectExpr(
            "source_file", "coalesce(unpacked_name, file_name) as file_name"
        )

    def lines(self, entity: Entity) -> DataFrame:
        """Read each ``raw_line`` with ``source_file``, ``block_start`` and a null ``line_id``."""
        return _to_lines(self._read_all(entity))

    def lines_of(self, uris: Iterable[str]) -> DataFrame:
        """Like ``lines``, but read only the given URIs from ``files``."""
        return _to_lines(self._read(map(unquote, uris)))

    def beginnings(self, entity: Entity) -> DataFrame:
        """Read the first block of each file, with a ``line_id`` that increases within the block."""
        first_blocks = self._read_all(entity).filter("_metadata.file_block_start = 0")
        return _to_lines(first_blocks).withColumn(
            "line_id", F.monotonically_increasing_id()
        )

    def stream(self, entity: Entity) -> DataFrame:
        """Stream the lines of the entity's files as they arrive."""
        reader = self.spark.readStream.options(**self._options, **files.STREAM_OPTIONS)
        return _to_lines(reader.text(self._pattern(entity)))

    def _pattern(self, entity: Entity) -> str:
        extensions = ["", ".csv", *(f".csv.{suffix}" for suffix in _COMPRESSIONS)]
        return (
            f"{self.location}/{{{','.join(entity.name + ext for ext in extensions)}}}"
        )

    def _names(self, entity: Entity) -> str:
        return f"{self.location}/{entity.name}_unpacked_names"

    def _read_all(self, entity: Entity) -> DataFrame:
        return self._read(files.glob(self.spark, self._pattern(entity)))

    def _read(self, paths: Iterable[str]) -> DataFrame:
        return self.spark.read.options(**self._options).text(
            list(map(files.literal, paths))
        )


def parse_extract_and_part() -> tuple[Column, Column]:
    """Parse the extract path and the part file number from ``source_file``."""
    extract = F.regexp_replace("source_file", f"({_UNPACKED_PATH_PATTERN}).*", "$1")
    return extract, F.regexp_extract("source_file", r"/part-(\d+)[^/]*$", 1).try_cast(
        "bigint"
    )


def _to_lines(text_df: DataFrame) -> DataFrame:
    lines = text_df.selectExpr(
        "_metadata.file_path as source_file",
        "_metadata.file_block_start as block_start",
        "cast(null as bigint) as line_id",
        "value as raw_line",
    )
    is_sentinel = F.col("raw_line").cast("binary") == F.lit(_SENTINEL_LINE)
    return lines.filter(
        ~(is_sentinel & F.col("source_file").rlike(_UNPACKED_PATH_PATTERN))
    )
