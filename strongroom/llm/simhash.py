"""Near-duplicate document detection with SimHash (Charikar, STOC 2002)."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strongroom.llm.components import propagate_component_min
from strongroom.llm.frames import (
    KEY,
    KEY_SCHEMA,
    key_columns,
    pack_row_struct,
    passes,
    to_utf8_bytes,
)
from strongroom.llm.hamming_trie import BITS, find_spanning_edges
from strongroom.llm.tasks import Batches, Columns, rebatch_by_bytes, map_batches
from strongroom.operators.skew import HotKeys, salted_join
from strongroom.sources.scratch import materialize

# Matches the seed of Spark's ``xxhash64``, so that fingerprints can be reproduced in SQL.
_SEED = 42

# Process shingles in batches of this size so that the 16-bit counters cannot overflow.
_SHINGLES_PER_BATCH = 2**15


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    rows_per_task: int = 50_000,
) -> DataFrame:
    """Group documents into connected components of fingerprints within ``max_distance`` bits.

    A fingerprint bit is set if it is set in over half the XXH64 hashes of the text's shingles.
    Words are split on ASCII whitespace and only A to Z are lowercased. A text with too few words
    forms a single shingle, and a null or blank text has fingerprint zero.

    Args:
        rows_per_task: Maximum fingerprints that a task compares at once. Does not affect results.

    Returns:
        One row per input row, including duplicates: ``doc_id``, ``fingerprint`` as a signed integer
        and ``component_id``, the group's smallest id, which is null only if all its ids are null.
    """
    hashed, groups = _cluster_fingerprints(
        documents, shingle_words, max_distance, rows_per_task
    )
    joined = salted_join(hashed.select("doc_id", "fingerprint"), groups, "fingerprint")
    return joined.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    rows_per_task: int = 50_000,
) -> DataFrame:
    """Keep exactly one input row per group found by ``find_near_duplicate_groups``.

    The row with the smallest id is kept, with nulls first. Ties are broken by a hash of the text.
    """
    hashed, groups = _cluster_fingerprints(
        documents, shingle_words, max_distance, rows_per_task
    )
    kept_keys = (
        groups.filter("fingerprint = keeper.fingerprint")
        .select("keeper.*")
        .select(*KEY)
    )
    rows = documents.select(pack_row_struct(documents), *key_columns())
    hot_keys = HotKeys(hashed.select(*KEY))
    kept_rows = salted_join(
        rows, kept_keys, KEY, "left_semi", hot_keys, salt=F.spark_partition_id()
    )
    return kept_rows.dropDuplicates(KEY).select("row.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _cluster_fingerprints(
    documents: DataFrame, shingle_words: int, max_distance: int, rows_per_task: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and each fingerprint's ``component_id`` and ``keeper``."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    texts = documents.select(
        "doc_id", *key_columns(), to_utf8_bytes("text").alias("text")
    )
    hash_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    hashed = materialize(
        map_batches(texts, hash_fn, f"doc_id long, {KEY_SCHEMA}, fingerprint long")
    )

    with passes(documents.sparkSession) as scratch:
        distinct = scratch.keep(
            hashed.groupBy("fingerprint").agg(
                F.min("doc_id").alias("component_id"),
                F.min(F.struct(*KEY, "fingerprint")).alias("keeper"),
            )
        )
        edges = find_spanning_edges(
            distinct.select("fingerprint"), max_distance, rows_per_task, scratch
        )
        nodes = distinct.withColumnRenamed("fingerprint", "node")
        groups = propagate_component_min(nodes, edges, scratch)
        return hashed, materialize(groups.withColumnRenamed("node", "fingerprint"))


def _compute_fingerprints(batches: Batches, shingle_words: int) -> Columns:
    for batch in rebatch_by_bytes(batches, "text"):
        fingerprints = [
            fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        yield *batch.drop_columns("text").columns, fingerprints
