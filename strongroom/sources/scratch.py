"""Working space in the folder that the cluster shares under ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet. Unlike cached blocks they outlive the executor
that computed them, and their true size is known when the next step is planned.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from strongroom.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="strongroom-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/strongroom/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write the rows to Parquet and read them back, truncating their lineage."""
    return _write_and_read(
        rows, new_scratch_path(rows.sparkSession, "rows"), *partition_by
    )


class ScratchSpace:
    """A temporary folder for an iterative job's intermediate results, deleted on exit.

    Any result the job returns must be written elsewhere first, for example with ``materialize``.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, "scratch")

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        file_system, path = files.locate(self._spark, self._folder)
        file_system.delete(path, True)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Like ``materialize``, but the result is only valid until this context exits."""
        return _write_and_read(rows, f"{self._folder}/{uuid.uuid4().hex}")


def _write_and_read(rows: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(folder, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
