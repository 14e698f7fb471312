"""Manifest-based commit protocol for files written directly by tasks.

Each task writes to a temporary file and renames it on completion, and a retried task writes the
same bytes. Spark then writes one manifest row per file. Readers rely only on the manifest, so they
never see orphaned files from a lost executor or an incomplete job.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from strongroom.sources import files

_MANIFEST = "manifest"


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create the folder and return its fully qualified URI. Raise if it holds committed output."""
    if _list_committed_manifests(spark, folder):
        raise FileExistsError(f"{folder} already holds a finished output.")
    file_system, path = files.locate(spark, folder)
    file_system.mkdirs(path)
    return full_uri(spark, folder)


def full_uri(spark: SparkSession, folder: str) -> str:
    file_system, path = files.locate(spark, folder)
    return file_system.makeQualified(path).toString()


def commit_manifest(manifest: DataFrame, folder: str) -> DataFrame:
    """Write and return the manifest, making the output visible to readers."""
    manifest.write.parquet(f"{folder}/{_MANIFEST}-{uuid.uuid4().hex}")
    return read_manifest(manifest.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    success_markers = _list_committed_manifests(spark, folder)
    if not success_markers:
        raise FileNotFoundError(f"{folder} holds no finished output.")
    return spark.read.parquet(
        files.literal(success_markers[0].removesuffix("/_SUCCESS"))
    )


def repartition_by_file(manifest: DataFrame) -> DataFrame:
    return manifest.repartitionByRange(max(manifest.count(), 1), "file")


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file" or uri.startswith("/"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Open an output stream to a temporary file that is renamed to ``uri`` on success."""
    file_system, path = resolve_filesystem(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}.tmp"
    stream = file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    )
    try:
        with stream:
            yield stream
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)


def _list_committed_manifests(spark: SparkSession, folder: str) -> list[str]:
    return files.glob(spark, f"{files.literal(folder)}/{_MANIFEST}-*/_SUCCESS")
