"""Remove repeated byte strings using a distributed sparse suffix array.

Sorting every suffix would shuffle a hundred times the corpus size. Instead, each window of
``min_bytes`` bytes selects one suffix that starts inside it, its *anchor*, based only on the
window's content (a minimiser). Identical windows select identical anchors, so no duplicate is
missed, and adjacent windows usually select the same one, so few suffixes remain.

The anchors are sorted in two passes. Each pass range-partitions them into buckets using sampled
splitters, sorts each bucket with multikey quicksort, and compares the entries at either end of a
bucket across bucket boundaries. The first pass shuffles only each suffix's prefix, its *lead*, and
drops the suffixes whose prefix is unique. The second shuffles all the windows of the rest.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strongroom.llm.arrays import (
    find_anchor_runs,
    gaps_between,
    merge_spans,
    mix64,
    iter_overlapping_chunks,
)
from strongroom.llm.frames import (
    KEY,
    KEY_SCHEMA,
    key_columns,
    pack_row_struct,
    passes,
    to_utf8_bytes,
)
from strongroom.llm.multikey import LETTER_BYTES
from strongroom.llm.suffix_buckets import repeated_spans, shared_leads
from strongroom.llm.tasks import (
    Batches,
    Columns,
    rebatch_by_bytes,
    rebatch_by_rows,
    flatten_binary,
    map_batches,
    map_values,
    numbers,
)
from strongroom.operators.skew import HotKeys, salted_join
from strongroom.sources.scratch import ScratchSpace, materialize

# An anchor represents ``windows`` windows. The first starts at ``start``, ``back`` bytes before it.
_RUN_COLUMNS = ["start", "back", "windows"]
_ANCHOR_SCHEMA = f"{KEY_SCHEMA}, start int, back int, windows int"

# Anchors and spans are aggregated in sections of this size, regardless of document length.
_SECTION_BYTES = 2**16
_SECTION_KEYS = [*KEY, "section"]

_ADDED_COLUMNS = {
    "n_bytes": "long",
    "n_removed": "long",
    "removed_spans": "array<struct<start: int, end: int>>",
    "kept_bytes": "binary",
    "kept_text": "string",
}


@dataclass(frozen=True)
class SuffixSortConfig:
    """Tuning options for the suffix sort. They do not affect results.

    Attributes:
        lead_bytes: Prefix length. Longer prefixes give more anchors but fewer chance matches.
        bucket_rows: Suffixes per bucket. A task needs about 1 KB of memory per suffix.
        max_tasks: Task limit. With more buckets than this, each task processes several.
    """

    lead_bytes: int = 24
    bucket_rows: int = 60_000
    max_tasks: int = 100_000

    def map_buckets(
        self,
        suffixes: DataFrame,
        sort_col: str,
        func: Callable[[pa.RecordBatch], Columns],
        schema: str,
    ) -> DataFrame:
        """Range-partition materialized suffixes by ``sort_col`` and apply ``func`` to each bucket.

        The partition key includes the row's position in the stored table, so identical suffixes
        can spread over as many buckets as needed.
        """
        n_buckets, max_rows = suffixes.count() // self.bucket_rows + 1, sys.maxsize
        n_tasks = min(n_buckets, self.max_tasks)
        bucketed = suffixes.repartitionByRange(
            n_tasks, sort_col, F.monotonically_increasing_id()
        )
        if n_buckets > n_tasks:
            bucketed, max_rows = (
                bucketed.sortWithinPartitions(sort_col),
                self.bucket_rows,
            )

        def process_partition(batches: Batches) -> Columns:
            return chain.from_iterable(map(func, rebatch_by_rows(batches, max_rows)))

        return map_batches(bucketed, process_partition, schema)


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = 100,
    sorting: SuffixSortConfig = SuffixSortConfig(),
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same document.
    Substrings are matched byte by byte against the original input and never span documents. A null
    text is treated as empty and null ids sort first. Different texts with the same id are ordered
    by hash. Rows with the same id and text count as one document and all get the same result.

    Returns:
        Every input row with ``n_bytes``, ``n_removed``, the maximal ``removed_spans``, the
        remaining ``kept_bytes``, and ``kept_text``, those bytes decoded without partial characters.
    """
    results = _compute_dedup_results(
        documents, list(_ADDED_COLUMNS), min_bytes, sorting
    )
    return results.select("row.*", "result.*")


def deduplicate_substrings(
    documents: DataFrame,
    min_bytes: int = 100,
    sorting: SuffixSortConfig = SuffixSortConfig(),
) -> DataFrame:
    """Replace each text with its ``kept_text`` from ``remove_repeated_bytes``, preserving nulls."""
    results = _compute_dedup_results(documents, [], min_bytes, sorting)
    kept_text = F.when(F.col("row.text").isNotNull(), F.col("result.kept_text"))
    return results.select(
        F.col("row").withField("text", kept_text).alias("row")
    ).select("row.*")


def _compute_dedup_results(
    documents: DataFrame,
    replaced_cols: list[str],
    min_bytes: int,
    sorting: SuffixSortConfig,
) -> DataFrame:
    """Return each input ``row`` and its deduplication ``result`` as two struct columns."""
    sizes = {"min_bytes": min_bytes, "lead_bytes": min(sorting.lead_bytes, min_bytes)}
    if sizes["lead_bytes"] < 1:
        raise ValueError("Strings and their leads need at least one byte.")
    spark = documents.sparkSession
    texts = documents.select(*key_columns(), to_utf8_bytes("text").alias("text"))

    with passes(spark) as scratch:
        with ScratchSpace(spark) as first_pass:
            schema = f"{_ANCHOR_SCHEMA}, lead binary"
            anchors = first_pass.keep(
                map_batches(texts, partial(_extract_anchors, **sizes), schema)
            )
            prefixes = sorting.map_buckets(anchors, "lead", shared_leads, schema)
            candidates = _find_candidate_anchors(scratch.keep(prefixes))

        contexts = scratch.keep(_with_contexts(candidates, texts, min_bytes))
        schema = f"{KEY_SCHEMA}, start int, end int, undecided binary"
        matches = sorting.map_buckets(
            contexts, "suffix", partial(repeated_spans, **sizes), schema
        )
        spans = materialize(
            _collect_spans_per_document(_resolve_duplicate_spans(scratch.keep(matches)))
        )

    rows = documents.select(pack_row_struct(documents, replaced_cols), *key_columns())
    result = map_values(spark, _remove_spans, _ADDED_COLUMNS)(
        to_utf8_bytes("row.text"), "starts", "ends"
    )
    return rows.join(spans, KEY, "left").select("row", result.alias("result"))


def _find_candidate_anchors(prefixes: DataFrame) -> DataFrame:
    """Return the anchors whose prefix repeats in their bucket or at another bucket's boundary."""
    boundary_rows = prefixes.filter(F.col("lead").isNotNull())
    counted = boundary_rows.withColumn(
        "copies", F.count("*").over(Window.partitionBy("lead"))
    )
    return prefixes.filter(F.col("lead").isNull()).union(
        counted.filter("copies > 1").drop("copies")
    )


def _resolve_duplicate_spans(matches: DataFrame) -> DataFrame:
    """Return the spans to remove. Each bucket leaves at most one window per string unresolved."""
    position = F.struct(*KEY, "start")
    pending = matches.filter(F.col("undecided").isNotNull())
    with_first = pending.withColumn(
        "first", F.min(position).over(Window.partitionBy("undecided"))
    )
    duplicates = with_first.filter(position > F.col("first")).drop("first")
    return matches.filter(F.col("undecided").isNull()).union(duplicates)


def _with_contexts(anchors: DataFrame, texts: DataFrame, min_bytes: int) -> DataFrame:
    """Attach the bytes covered by each anchor's windows, split into ``before`` and ``suffix``."""

    def slice_section(offset: Column) -> Column:
        return F.substr("text", offset + 1, F.lit(_SECTION_BYTES + 2 * min_bytes))

    def extract_context(run: Column) -> Column:
        start, back, windows = (run[name] for name in _RUN_COLUMNS)
        local_start = start % _SECTION_BYTES + 1
        before = F.substr("text", local_start, back)
        suffix = F.substr("text", local_start + back, windows - 1 + min_bytes - back)
        return F.struct(
            start.alias("start"), before.alias("before"), suffix.alias("suffix")
        )

    slices = F.transform(
        F.sequence(F.lit(0), F.length("text"), F.lit(_SECTION_BYTES)), slice_section
    )
    sections = texts.select(*KEY, F.posexplode(slices).alias("section", "text"))
    anchors = _with_section(anchors)
    runs = anchors.groupBy(*_SECTION_KEYS).agg(
        F.collect_set(F.struct(*_RUN_COLUMNS)).alias("runs")
    )
    hot_keys = HotKeys(anchors.select(*_SECTION_KEYS))
    joined = salted_join(
        sections, runs, _SECTION_KEYS, hot=hot_keys, salt=F.spark_partition_id()
    )
    return joined.select(*KEY, F.inline(F.transform("runs", extract_context)))


def _collect_spans_per_document(spans: DataFrame) -> DataFrame:
    """Collect each document's span ``starts`` and ``ends``, merging within each section first."""

    def is_span_start(start: Column, index: Column) -> Column:
        return (index == 0) | (start > F.get("all_ends", index - 1))

    def is_span_end(end: Column, index: Column) -> Column:
        return (index == F.size("all_ends") - 1) | (
            end < F.get("all_starts", index + 1)
        )

    by_section = _with_section(spans).groupBy(*_SECTION_KEYS)
    collected = by_section.agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    ordered = collected.select(
        *KEY, F.sort_array("spans.start"), F.sort_array("spans.end")
    )
    merged = {
        "starts": F.filter("all_starts", is_span_start),
        "ends": F.filter("all_ends", is_span_end),
    }
    sections = ordered.toDF(*KEY, "all_starts", "all_ends").withColumns(merged)
    agg_exprs = [F.flatten(F.collect_list(name)).alias(name) for name in merged]
    return sections.groupBy(*KEY).agg(*agg_exprs)


def _with_section(df: DataFrame) -> DataFrame:
    return df.withColumn("section", F.expr(f"int(start div {_SECTION_BYTES})"))


def _extract_anchors(batches: Batches, min_bytes: int, lead_bytes: int) -> Columns:
    for batch in rebatch_by_bytes(batches, "text"):
        data, bounds = flatten_binary(batch["text"])
        doc, variant = numbers(batch, *KEY)
        for offset, chunk in iter_overlapping_chunks(data, min_bytes):
            minimisers = _find_minimisers(chunk, min_bytes, lead_bytes)
            rows, starts, counts, anchors = find_anchor_runs(
                minimisers, offset, bounds, min_bytes
            )
            back = offset + anchors.astype(int) - bounds[rows] - starts
            prefixes = sliding_window_view(chunk, lead_bytes)[anchors].view(
                f"V{lead_bytes}"
            )
            yield doc[rows], variant[
                rows
            ], starts, back, counts, prefixes.ravel().tolist()


def _find_minimisers(data: np.ndarray, min_bytes: int, lead_bytes: int) -> np.ndarray:
    """Return the offset of each window's minimum-hash prefix, taking the leftmost on ties."""
    n_prefixes = len(data) - lead_bytes + 1
    packed_bytes = np.ndarray(
        n_prefixes, "<u8", np.pad(data, (0, LETTER_BYTES)), strides=(1,)
    )
    hashes = mix64(packed_bytes << np.uint64(8 * max(LETTER_BYTES - lead_bytes, 0)))
    minima = hashes << np.uint64(32) | np.arange(n_prefixes, dtype=np.uint64)
    n_candidates = min_bytes - lead_bytes + 1
    width = 1
    while width < n_candidates:
        step = min(width, n_candidates - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return minima.astype(np.uint32).view(np.int32)


def _remove_spans(
    texts: pa.Array, starts: pa.ListArray, ends: pa.ListArray
) -> Iterator[tuple]:
    for text, doc_starts, doc_ends in zip(texts, starts, ends):
        text = text.as_py()
        removed = (
            merge_spans(doc_starts.values, doc_ends.values)
            if doc_starts.is_valid
            else []
        )
        parts = [text[start:end] for start, end in gaps_between(removed, len(text))]
        kept_bytes = b"".join(parts)
        kept_text = "".join(p.decode(errors="ignore") for p in parts)
        yield len(text), len(text) - len(kept_bytes), removed, kept_bytes, kept_text
