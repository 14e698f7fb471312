"""Remove repeated word sequences using recompression (Jeż, Journal of the ACM, 2016).

Each level replaces runs of a symbol, and then pairs of a "left" and a "right" symbol, with new
symbols. A symbol's id is a hash of what it replaces and its side is a hash of its id, so all tasks
assign the same ids without sharing a dictionary, and all levels run in one pass over the text.

Identical passages therefore get identical symbols, except near their ends. Every symbol records
the range of words it depends on. If that range lies inside a window, any identical window contains
the same symbol with the same dependencies. Each window selects one such *interior* symbol as its
anchor, based only on its content, and is unique if no other occurrence of that symbol is selected.
Only the words around shared symbols are shuffled, and they are compared as text, so hash
collisions affect performance but not correctness.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from strongroom.llm.arrays import (
    find_anchor_runs,
    gaps_between,
    merge_spans,
    mix64,
    concat_ranges,
    run_bounds,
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
from strongroom.llm.tasks import (
    Batches,
    Columns,
    rebatch_by_bytes,
    map_batches,
    map_values,
    numbers,
    split_words,
)
from strongroom.operators.skew import salted_join
from strongroom.sources.scratch import ScratchSpace, materialize

_ADDED_COLUMNS = {
    "n_words": "long",
    "n_removed": "long",
    "removed_spans": "array<struct<start: int, end: int>>",
    "kept_text": "string",
}

_POSITION_KEYS = [*KEY, "start"]

# A symbol depends on a range several times its own length, so this fraction of a window suffices.
_WINDOW_IN_SYMBOLS = 10


class _Symbols(NamedTuple):
    """Symbols of one recompression level. Each depends on the words in ``[low, high)``."""

    name: np.ndarray
    words: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> _Symbols:
        return _Symbols(*(values[indices] for values in self))


def remove_repeated_words(
    documents: DataFrame, window: int = 35, task_contexts: int = 1000
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once.

    All occurrences are removed, including the first. Words are split on ASCII whitespace and
    matched exactly against the original input. A null text has no words. Every row is a separate
    document regardless of its id, so duplicate rows count as copies of each other.

    Args:
        task_contexts: Skew threshold. A symbol with more distinct contexts than this is
            processed by multiple tasks.

    Returns:
        Every input row with ``n_words``, ``n_removed``, the maximal ``removed_spans`` of word
        positions, and ``kept_text``, the remaining words joined by single spaces.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    spark = documents.sparkSession
    texts = documents.select(*key_columns(), to_utf8_bytes("text").alias("text"))

    with passes(spark) as scratch:
        with ScratchSpace(spark) as first_pass:
            schema = (
                f"{KEY_SCHEMA}, start int, windows int, symbol long, is_first boolean"
            )
            anchors = map_batches(
                texts, partial(_extract_anchors, window=window), schema
            )
            candidates = scratch.keep(
                _find_candidate_runs(first_pass.keep(anchors), first_pass)
            )

        schema = f"{KEY_SCHEMA}, start int, symbol long, text string"
        contexts = map_batches(
            texts.join(candidates, KEY),
            partial(_extract_contexts, window=window),
            schema,
        )
        contexts = scratch.keep(
            _count_passages(contexts.withColumn("copies", F.lit(1)))
        )
        unique_windows = _find_unique_windows(contexts, window, task_contexts)
        unique_starts = unique_windows.groupBy(*KEY).agg(
            F.collect_list("start").alias("cleared")
        )
        doc_windows = materialize(
            candidates.select(*KEY, "runs.start", "runs.windows").join(
                unique_starts, KEY, "left"
            )
        )

    rows = documents.select(
        pack_row_struct(documents, list(_ADDED_COLUMNS)), *key_columns()
    )
    dedup_udf = map_values(spark, partial(_remove_spans, window=window), _ADDED_COLUMNS)
    result = dedup_udf(to_utf8_bytes("row.text"), "start", "windows", "cleared").alias(
        "result"
    )
    return (
        rows.join(doc_windows, KEY, "left")
        .select("row", result)
        .select("row.*", "result.*")
    )


def _find_candidate_runs(anchors: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Collect each document's ``runs`` of windows whose anchor is also selected elsewhere."""
    symbol_counts = anchors.filter("is_first").groupBy("symbol").count()
    shared_symbols = scratch.keep(symbol_counts.filter("count > 1").select("symbol"))
    candidates = salted_join(anchors, shared_symbols, "symbol", "left_semi")
    run = F.struct("start", "windows", "symbol")
    return candidates.groupBy(*KEY).agg(F.collect_set(run).alias("runs"))


def _count_passages(passages: DataFrame) -> DataFrame:
    """Sum ``copies`` by symbol and text. The position is only meaningful when ``copies`` is 1."""
    position = [F.min(name).alias(name) for name in _POSITION_KEYS]
    return passages.groupBy("symbol", "text").agg(
        F.sum("copies").alias("copies"), *position
    )


def _find_unique_windows(
    contexts: DataFrame, window: int, task_contexts: int
) -> DataFrame:
    """Return the windows that occur only once even though their anchor symbol is shared."""

    def slice_window(offset: Column) -> Column:
        return F.array_join(F.slice("words", offset + 1, window), " ")

    def count_windows(df: DataFrame) -> DataFrame:
        passages = F.transform(
            F.sequence(F.lit(0), F.size("words") - window), slice_window
        )
        windows = df.withColumn("words", F.split("text", " ")).select(
            "symbol",
            "copies",
            *_POSITION_KEYS,
            F.posexplode(passages).alias("skip", "text"),
        )
        return _count_passages(
            windows.withColumn("start", F.col("start") + F.col("skip"))
        )

    symbol_stats = contexts.groupBy("symbol").agg(
        (F.count("*") > task_contexts).alias("crowded"), F.min("copies").alias("fewest")
    )
    unresolved = salted_join(
        contexts, symbol_stats.filter("fewest = 1"), "symbol", distinct=True
    )
    # Exploded windows are much larger than their contexts, so shuffle them only for skewed symbols.
    non_skewed = count_windows(unresolved.filter("not crowded").repartition("symbol"))
    return non_skewed.union(count_windows(unresolved.filter("crowded"))).filter(
        "copies = 1"
    )


def _extract_anchors(batches: Batches, window: int) -> Columns:
    """Yield each run of windows with its anchor symbol, flagging the first run per occurrence."""
    for batch in rebatch_by_bytes(batches, "text"):
        word_ids, vocabulary, bounds = split_words(batch["text"])
        hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)
        doc, variant = numbers(batch, *KEY)
        for offset, chunk in iter_overlapping_chunks(word_ids, window):
            levels = _interior_symbols(hashes[chunk], window)
            symbols = _Symbols(*map(np.concatenate, zip(*levels)))
            best_indices = _select_anchor_symbols(
                symbols, len(chunk) - window + 1, window
            )
            rows, starts, counts, anchors = find_anchor_runs(
                best_indices, offset, bounds, window
            )

            is_first = np.zeros(len(anchors), bool)
            is_first[np.unique(anchors, return_index=True)[1]] = True
            selected = symbols.take(anchors)
            prefix_sums = np.cumsum(np.insert(hashes[chunk], 0, 0))
            anchor_hashes = (
                selected.name + prefix_sums[selected.high] - prefix_sums[selected.low]
            )
            yield doc[rows], variant[rows], starts, counts, anchor_hashes.view(
                np.int64
            ), is_first


def _interior_symbols(word_hashes: np.ndarray, window: int) -> Iterator[_Symbols]:
    """Yield, for each level, the new symbols whose dependency range fits inside a window."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = _Symbols(word_hashes, np.ones_like(positions), positions, positions + 1)
    yield symbols
    for level in count(1):
        symbols, runs = _compress_runs(symbols, len(word_hashes))
        symbols, pairs = _compress_pairs(symbols, level)
        for merged in runs, pairs:
            in_bounds = (merged.low >= 0) & (merged.high <= len(word_hashes))
            yield merged.take(
                np.flatnonzero(in_bounds & (merged.high - merged.low <= window))
            )
        if (symbols.high - symbols.low).min() > window:
            return


def _compress_runs(symbols: _Symbols, n_words: int) -> tuple[_Symbols, _Symbols]:
    """Collapse each run into one symbol and return the compressed sequence and the new symbols.

    A run also depends on its neighbours, because they determine where it starts and ends.
    """
    bounds = run_bounds(symbols.name)
    starts = bounds[:-1]
    run_lengths = np.diff(bounds).astype(np.int32)
    ids = symbols.name[starts]
    repeated = np.flatnonzero(run_lengths > 1)
    ids[repeated] = mix64(
        ids[repeated] + mix64(run_lengths[repeated].astype(np.uint64))
    )
    low = np.insert(symbols.low, 0, -1)[starts]
    high = np.append(symbols.high, np.int32(n_words + 1))[bounds[1:]]
    compressed = _Symbols(ids, symbols.words[starts] * run_lengths, low, high)
    return compressed, compressed.take(repeated)


def _compress_pairs(symbols: _Symbols, level: int) -> tuple[_Symbols, _Symbols]:
    """Merge adjacent left-right pairs and return the compressed sequence and the new symbols.

    Paired or not, a left symbol depends on the next symbol and a right symbol on the previous one.
    """
    is_left = mix64(symbols.name + np.uint64(level)) >= np.uint64(2**63)
    pair_starts = np.flatnonzero(is_left[:-1] & ~is_left[1:])
    ids, word_counts, low, high = (values.copy() for values in symbols)
    ids[pair_starts] = mix64(mix64(ids[pair_starts]) + ids[pair_starts + 1])
    word_counts[pair_starts] += word_counts[pair_starts + 1]
    low[1:] += ~is_left[1:] * (symbols.low[:-1] - symbols.low[1:])
    high[:-1] += is_left[:-1] * (symbols.high[1:] - symbols.high[:-1])

    keep_mask = np.ones(len(ids), bool)
    keep_mask[pair_starts + 1] = False
    merged = _Symbols(ids, word_counts, low, high)
    return merged.take(np.flatnonzero(keep_mask)), merged.take(pair_starts)


def _select_anchor_symbols(
    symbols: _Symbols, n_windows: int, window: int
) -> np.ndarray:
    """Return the index in ``symbols`` of each window's highest-scoring interior symbol.

    Longer symbols score higher up to a cap. Ties go to symbols that depend on fewer words, since
    they serve more windows. The maxima are computed with a reverse sparse table: each score is
    written to two power-of-two blocks covering the symbol's range of windows, and each block
    propagates its maximum to its halves.
    """
    slack = window - (symbols.high - symbols.low)
    scores = (
        np.minimum(symbols.words, window // _WINDOW_IN_SYMBOLS + 1) * window + slack
    )
    packed_scores = scores.astype(np.int64) << 32 | np.arange(len(scores))

    block_max = np.zeros((window.bit_length(), n_windows), np.int64)
    start = np.maximum(symbols.high - window, 0)
    end = np.minimum(symbols.low + 1, n_windows)
    levels = np.frexp(end - start)[1] - 1
    for block_start in start, end - (1 << levels):
        np.maximum.at(
            block_max.ravel(), levels * n_windows + block_start, packed_scores
        )
    for level in range(len(block_max) - 1, 0, -1):
        parents = block_max[level]
        children = block_max[level - 1]
        half = 1 << (level - 1)
        np.maximum(children, parents, out=children)
        np.maximum(children[half:], parents[:-half], out=children[half:])
    return block_max[0].astype(np.uint32)


def _extract_contexts(batches: Batches, window: int) -> Columns:
    """Yield the text covered by the windows of each candidate run."""
    for batch in rebatch_by_bytes(batches, "text"):
        passages = []
        for text, runs in zip(batch["text"].to_pylist(), batch["runs"]):
            words = text.split()
            starts, counts, _ = (field.to_numpy() for field in runs.values.flatten())
            spans = zip(starts.tolist(), (starts + counts - 1 + window).tolist())
            # Latin-1 losslessly decodes arbitrary bytes into a string that Spark can split.
            passages += [b" ".join(words[a:b]).decode("latin-1") for a, b in spans]
        runs_per_doc = batch["runs"].value_lengths().to_numpy()
        starts, _, symbols = batch["runs"].flatten().flatten()
        doc, variant = (np.repeat(key, runs_per_doc) for key in numbers(batch, *KEY))
        yield doc, variant, starts, symbols, passages


def _remove_spans(
    texts: pa.Array, *window_cols: pa.ListArray, window: int
) -> Iterator[tuple]:
    for text, *arrays in zip(texts, *window_cols):
        words, removed = text.as_py().split(), []
        if arrays[0].is_valid:
            starts, counts, unique_starts = (
                np.asarray(arr.values or [], int) for arr in arrays
            )
            duplicate_starts = np.setdiff1d(
                concat_ranges(starts, counts), unique_starts
            )
            removed = merge_spans(duplicate_starts, duplicate_starts + window)
        kept = b" ".join(
            b" ".join(words[a:b]) for a, b in gaps_between(removed, len(words))
        )
        yield len(words), sum(b - a for a, b in removed), removed, kept.decode(
            errors="replace"
        )
