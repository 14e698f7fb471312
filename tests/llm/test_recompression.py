from __future__ import annotations

import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strongroom.definitions import sql_definition
from strongroom.llm.queries import substring_dedup
from strongroom.llm.recompression import _extract_anchors, remove_repeated_words
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    assert_clashing_columns_preserved,
    make_edge_case_documents,
    make_text,
    values,
)

RESULT_COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


def brute_force(documents: list[tuple], window: int) -> Counter:
    doc_words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in documents]
    doc_ngrams = [
        list(zip(*(words[offset:] for offset in range(window)))) for words in doc_words
    ]
    ngram_counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    results = Counter()
    for (doc_id, _), words, ngrams in zip(documents, doc_words, doc_ngrams):
        starts = [
            start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        kept_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        results[doc_id, len(words), len(removed), kept_text] += 1
    return results


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(st.text("abc", max_size=60), min_size=3, max_size=3), st.integers(1, 35)
)
def test_identical_windows_get_same_anchor_regardless_of_context(parts, window):
    left, middle, right = parts
    texts = [left + middle + right, right + middle + left, middle]
    encoded_texts = [" ".join(text).encode() for text in texts]
    batch = pa.record_batch(
        {"doc": [0, 1, 2], "variant": [0, 0, 0], "text": encoded_texts}
    )

    symbols_by_window = defaultdict(set)
    num_windows = 0
    for doc, _, starts, counts, symbols, _ in _extract_anchors([batch], window):
        for text, first, count, symbol in zip(
            np.take(texts, doc), starts, counts, symbols
        ):
            num_windows += count
            for start in range(first, first + count):
                symbols_by_window[text[start : start + window]].add(symbol)
    assert num_windows == sum(max(len(text) - window + 1, 0) for text in texts)
    assert all(len(symbols) == 1 for symbols in symbols_by_window.values())


def test_text_without_repeats_has_sparse_unique_anchors():
    batch = pa.record_batch(
        {"doc": [0], "variant": [0], "text": [make_text(0, 20_000).encode()]}
    )
    ((*_, symbols, is_first),) = _extract_anchors([batch], 35)
    assert len(symbols) < 20_000 / 8
    assert len(set(symbols[is_first])) == is_first.sum()


def test_edge_case_documents_match_brute_force(odd_frame):
    rows = remove_repeated_words(odd_frame, task_contexts=3).collect()
    assert values(rows, *RESULT_COLUMNS) == brute_force(make_edge_case_documents(), 35)
    assert all(
        sum(end - start for start, end in row.removed_spans) == row.n_removed
        for row in rows
    )
    assert_clashing_columns_preserved(rows)


def test_random_repeats_from_small_vocabulary_match_brute_force(spark):
    documents = [(seed, make_text(seed, 400, vocabulary=2)) for seed in range(20)]
    rows = remove_repeated_words(
        spark.createDataFrame(documents, DOCUMENT_SCHEMA), 18
    ).collect()
    assert values(rows, *RESULT_COLUMNS) == brute_force(documents, 18)
    assert 0 < sum(row.n_removed for row in rows) < 20 * 400 / 2


def test_empty_input_returns_no_rows_and_zero_window_raises(odd_frame):
    assert remove_repeated_words(odd_frame.limit(0)).isEmpty()
    with pytest.raises(ValueError):
        remove_repeated_words(odd_frame, 0)


def test_query_matches_sql_definition(spark, data_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(sql_definition("substring_dedup")).fetchall()
    assert sorted(substring_dedup(spark, data_dir).collect()) == sorted(expected)
