"""Helpers for running vectorised code on Arrow batches in Spark tasks with bounded memory."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import strongroom
from strongroom.llm.arrays import run_bounds
from strongroom.sources import files
from strongroom.sources.scratch import new_scratch_path

Batches = Iterable[pa.RecordBatch]
Columns = Iterator[Sequence]

_LIBRARY_ARCHIVE = "strongroom-library.zip"


def map_batches(
    df: DataFrame, func: Callable[[Batches], Columns], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields columns as arrays or lists in schema order."""
    _ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            arrays = [
                _to_arrow_array(col, field.type)
                for col, field in zip(columns, arrow_schema)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)
        _release_memory()

    return df.mapInArrow(map_partition, schema)


def map_values(
    spark: SparkSession, func: Callable[..., Iterable[tuple]], types: Mapping[str, str]
) -> Callable[..., Column]:
    """Create an Arrow UDF from ``func``, which maps one array per argument to one struct per row.

    The first UDF argument must be a text column; its byte size determines the batch size. The UDF
    is marked nondeterministic only so that filtering on its result does not evaluate it twice.
    """
    _ship_library(spark)
    schema = StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in types.items())
    )
    arrow_type = pa.struct(to_arrow_schema(schema))

    def to_record_batch(args: pa.Array | tuple[pa.Array, ...]) -> pa.RecordBatch:
        columns = args if isinstance(args, tuple) else [args]
        return pa.record_batch(
            {str(index): column for index, column in enumerate(columns)}
        )

    def evaluate(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in rebatch_by_bytes(map(to_record_batch, batches), "0"):
            yield pa.array(func(*batch.columns), arrow_type, size=len(batch))
        _release_memory()

    return F.arrow_udf(evaluate, schema).asNondeterministic()


def rebatch_by_bytes(
    batches: Batches, column: str, limit: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` exceeds ``limit`` bytes per batch by at most one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        bounds = run_bounds((np.cumsum(sizes) - sizes) // limit)
        for start, end in zip(bounds, bounds[1:]):
            yield batch.slice(start, end - start)


def rebatch_by_rows(batches: Batches, min_rows: int) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of ``min_rows`` to ``2 * min_rows``. The last may be smaller."""
    pending: list[pa.RecordBatch] = []

    def flush() -> pa.RecordBatch:
        combined = pa.concat_batches(pending)
        pending.clear()
        return combined

    for batch in batches:
        for start in range(0, len(batch), min_rows):
            pending.append(batch.slice(start, min_rows))
            if sum(map(len, pending)) >= min_rows:
                yield flush()
    if pending:
        yield flush()


def rebatch_by_keys(batches: Batches, keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by ``keys`` so that no key spans batches. Each key must have few rows."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_key_start = run_bounds(*numbers(combined, *keys))[-2]
        if last_key_start:
            yield combined.slice(0, last_key_start)
        pending = [combined.slice(last_key_start)]
    yield from pending


def numbers(batch: pa.RecordBatch | pa.Table, *columns: str) -> list[np.ndarray]:
    """Return the given non-null numeric columns as NumPy arrays."""
    return [batch[column].to_numpy() for column in columns]


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a non-null binary column."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Split a non-null binary column on ASCII whitespace and dictionary-encode the words.

    Returns:
        Each word's dictionary index, the dictionary, and the texts' offsets into the indices.
    """
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
    words = word_lists.values.view(pa.binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    offsets = word_lists.offsets.to_numpy() - np.searchsorted(
        np.flatnonzero(~is_word), word_lists.offsets
    )
    encoded = words.filter(is_word).dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    return encoded.indices.to_numpy(), distinct_words, offsets


def _to_arrow_array(values: Sequence, dtype: pa.DataType) -> pa.Array:
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )


def _release_memory() -> None:
    """Release unused Arrow pool memory, which the worker would otherwise hold after the task."""
    pa.default_memory_pool().release_unused()


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors even if it is installed only on the driver."""
    sc = spark.sparkContext
    root = Path(strongroom.__file__).parent
    if not root.is_dir() or any(
        name.endswith(_LIBRARY_ARCHIVE) for name in sc.listFiles
    ):
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for source in sorted(root.rglob("*.py")):
            zip_file.writestr(
                source.relative_to(root.parent).as_posix(), source.read_bytes()
            )
    file_system, path = files.locate(
        spark, f"{new_scratch_path(spark, 'library')}/{_LIBRARY_ARCHIVE}"
    )
    with closing(file_system.create(path)) as stream:
        stream.write(archive.getvalue())
    sc.addPyFile(file_system.makeQualified(path).toString())
