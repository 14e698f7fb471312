"""Store a tokenised corpus as flat binary files that can be memory-mapped for training.

Each shard consists of three headerless little-endian files:

* ``<file>.tokens``: the concatenated token ids of its documents, as uint16, or uint32 if the
  vocabulary requires it
* ``<file>.offsets``: each document's start offset plus the final end offset, as uint64
* ``<file>.ids``: the document ids, as int64

The manifest records each shard's offset in the corpus, a prefix sum over the preceding shards.
"""

from __future__ import annotations

from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strongroom.llm import outputs
from strongroom.llm.arrays import run_bounds
from strongroom.llm.frames import passes
from strongroom.llm.tasks import Batches, Columns, rebatch_by_bytes, map_batches
from strongroom.llm.tokens import ID_TYPE, BroadcastTokenizer, to_valid_utf8

_SHARD_SCHEMA = (
    "file string, id_type string, n_documents long, n_null_ids long, n_tokens long"
)

_DOCUMENTS_PER_BATCH = 2**16
_TOKENS_PER_BATCH = 2**20


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shards: int | None = None,
) -> DataFrame:
    """Write each document's token ids followed by ``end_id``, in ascending ``doc_id`` order.

    Null text is treated as empty and produces only ``end_id``. Rows are not deduplicated: null ids
    sort first, and rows with the same id are ordered by a hash of their text. Empty input produces
    an empty manifest.

    Args:
        shards: Number of ``doc_id`` range partitions. By default Spark sizes them like any shuffle.

    Returns:
        The manifest: each shard's ``file``, ``id_type``, ``n_documents``, ``n_null_ids`` and
        ``n_tokens``, plus its corpus offsets ``first_document`` and ``first_token``.
    """
    spark = documents.sparkSession
    folder = outputs.create_output_folder(spark, folder)
    tokenizer = BroadcastTokenizer(spark, tokenizer_path)
    id_type = "<u2" if max(tokenizer.encoder().largest_id, end_id) < 2**16 else "<u4"

    texts = documents.select(
        F.col("doc_id").cast("long"), to_valid_utf8("text").alias("text")
    )
    texts = texts.withColumn("variant", F.xxhash64("text"))
    # The input partition id is the last key, so heavily duplicated rows still spread across shards.
    range_keys = ["doc_id", "variant", F.spark_partition_id()]
    partitioned = texts.repartitionByRange(*([shards] if shards else []), *range_keys)
    write = partial(
        _write_shard, folder=folder, tokenizer=tokenizer, end_id=end_id, id_type=id_type
    )

    with passes(spark) as scratch:
        ordered = partitioned.sortWithinPartitions("doc_id", "variant")
        shard_stats = scratch.keep(map_batches(ordered, write, _SHARD_SCHEMA))
        # All shards share an id type, so this is a single window partition with one row per task.
        window = Window.partitionBy("id_type").orderBy("file")
        preceding_shards = window.rowsBetween(Window.unboundedPreceding, -1)
        offset_columns = {
            "first_document": F.zeroifnull(F.sum("n_documents").over(preceding_shards)),
            "first_token": F.zeroifnull(F.sum("n_tokens").over(preceding_shards)),
        }
        return outputs.commit_manifest(shard_stats.withColumns(offset_columns), folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, corpus offset ``start``, ``n_tokens`` and token ``ids``.

    Token ids are returned as little-endian uint32, regardless of their width in the files.
    """
    shards = outputs.repartition_by_file(outputs.read_manifest(spark, folder))
    read = partial(_read_shards, folder=outputs.full_uri(spark, folder))
    return map_batches(
        shards, read, "doc_id long, start long, n_tokens long, ids binary"
    )


class FlatFile:
    """A file-backed array, memory-mapped if locally mounted and read by byte range otherwise."""

    def __init__(self, uri: str, dtype: str, length: int) -> None:
        file_system, path = outputs.resolve_filesystem(uri)
        is_local = isinstance(file_system, fs.LocalFileSystem)
        self._file = (
            pa.memory_map(path) if is_local else file_system.open_input_file(path)
        )
        self._type = np.dtype(dtype)
        if self._file.size() != length * self._type.itemsize:
            raise ValueError(
                f"{uri} does not hold the {length} values that its manifest lists."
            )

    def read(self, start: int, end: int) -> np.ndarray:
        self._file.seek(start * self._type.itemsize)
        buffer = self._file.read_buffer((end - start) * self._type.itemsize)
        return np.frombuffer(buffer, self._type)


def _write_shard(
    batches: Batches,
    folder: str,
    tokenizer: BroadcastTokenizer,
    end_id: int,
    id_type: str,
) -> Columns:
    batches = rebatch_by_bytes(batches, "text")
    if (first_batch := next(batches, None)) is None:
        return
    name = f"part-{TaskContext.get().partitionId():08d}"
    encoder = tokenizer.encoder()
    n_documents = n_null_ids = n_tokens = 0
    with (
        outputs.new_file(f"{folder}/{name}.tokens") as token_file,
        outputs.new_file(f"{folder}/{name}.offsets") as offset_file,
        outputs.new_file(f"{folder}/{name}.ids") as id_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], batches):
            token_ids, offsets = encoder.encode(batch["text"], end_id)
            token_file.write(token_ids.astype(id_type))
            offset_file.write((n_tokens + offsets[1:]).astype("<u8"))
            id_file.write(batch["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            n_documents += len(batch)
            n_null_ids += batch["doc_id"].null_count
            n_tokens += len(token_ids)
    yield [name], [id_type], [n_documents], [n_null_ids], [n_tokens]


def _read_shards(batches: Batches, folder: str) -> Columns:
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        base_path = f"{folder}/{shard['file']}"
        n_documents = shard["n_documents"]
        token_file = FlatFile(
            f"{base_path}.tokens", shard["id_type"], shard["n_tokens"]
        )
        offset_file = FlatFile(f"{base_path}.offsets", "<u8", n_documents + 1)
        id_file = FlatFile(f"{base_path}.ids", "<i8", n_documents)

        for doc_start in range(0, n_documents, _DOCUMENTS_PER_BATCH):
            doc_end = min(doc_start + _DOCUMENTS_PER_BATCH, n_documents)
            offsets = offset_file.read(doc_start, doc_end + 1).astype(np.int64)
            is_null = np.arange(doc_start, doc_end) < shard["n_null_ids"]
            doc_ids = pa.array(id_file.read(doc_start, doc_end), mask=is_null)
            batch_bounds = run_bounds(offsets[:-1] // _TOKENS_PER_BATCH)
            for start, end in zip(batch_bounds, batch_bounds[1:]):
                bounds = offsets[start : end + 1]
                ids = token_file.read(bounds[0], bounds[-1]).astype(ID_TYPE)
                ids = [
                    part.tobytes() for part in np.split(ids, bounds[1:-1] - bounds[0])
                ]
                yield doc_ids[start:end], shard["first_token"] + bounds[:-1], np.diff(
                    bounds
                ), ids
