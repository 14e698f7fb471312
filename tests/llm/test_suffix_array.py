from __future__ import annotations

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from strongroom.llm.multikey import multikey_sort
from strongroom.llm.queries import suffix_array_dedup
from strongroom.llm.suffix_array import (
    SuffixSortConfig,
    remove_repeated_bytes,
    deduplicate_substrings,
)
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    assert_clashing_columns_preserved,
    make_edge_case_documents,
    make_text,
    stored,
    values,
)


def brute_force(documents: list[tuple], min_bytes: int) -> Counter:
    """Compute each row's expected id, byte count, removed byte and span counts, and kept bytes."""

    def corpus_sort_key(document: tuple) -> tuple:
        doc_id, text = document
        return doc_id is not None, doc_id, xxh64_intdigest(text, 42) ^ 2**63

    rows = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=corpus_sort_key):
        removed = np.zeros(len(text), bool)
        for start in range(len(text) - min_bytes + 1):
            if (substring := text[start : start + min_bytes]) in seen:
                removed[start : start + min_bytes] = True
            seen.add(substring)
        num_spans = np.count_nonzero(np.diff(removed.astype(int), prepend=0) == 1)
        kept_bytes = np.frombuffer(text, np.uint8)[~removed].tobytes()
        results[doc_id, text] = doc_id, len(text), removed.sum(), num_spans, kept_bytes
    return Counter(results[row] for row in rows)


def summarize_results(rows: list) -> Counter:
    return Counter(
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            len(row.removed_spans),
            bytes(row.kept_bytes),
        )
        for row in rows
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(*[st.sampled_from([0, 1, 2**63, 2**64 - 1])] * 3), max_size=80)
)
def test_multikey_sort_is_a_stable_sort(keys):
    order, is_first = multikey_sort(np.array(keys, np.uint64).reshape(-1, 3))
    assert order.tolist() == sorted(range(len(keys)), key=keys.__getitem__)
    assert [keys[idx] for idx in order[is_first]] == sorted(set(keys))


def test_edge_case_documents_match_brute_force(odd_frame):
    rows = remove_repeated_bytes(
        odd_frame, sorting=SuffixSortConfig(bucket_rows=3000)
    ).collect()
    assert summarize_results(rows) == brute_force(make_edge_case_documents(), 100)
    assert_clashing_columns_preserved(rows)


@pytest.mark.parametrize("max_tasks", [2, 1000])
def test_duplicates_are_detected_across_bucket_boundaries(spark, max_tasks):
    shared = "a passage in every text"
    documents = [
        (n, make_text(n, 9, vocabulary=3) + shared + make_text(-n, 2))
        for n in range(1, 150)
    ]
    df = spark.createDataFrame(documents, DOCUMENT_SCHEMA)
    sort_config = SuffixSortConfig(lead_bytes=2, bucket_rows=25, max_tasks=max_tasks)
    rows = remove_repeated_bytes(df, 26, sort_config).collect()
    assert summarize_results(rows) == brute_force(documents, 26)


def test_long_run_of_identical_bytes_collapses_to_one_byte(spark):
    df = spark.sql("select 1 as doc_id, concat('a', repeat('x', 200000), 'z') as text")
    assert summarize_results(remove_repeated_bytes(df).collect()) == {
        (1, 200_002, 199_999, 1, b"axz"): 1
    }


def test_partially_removed_utf8_characters_are_dropped(spark):
    # In UTF-8, "я" and "ю" start with the same byte.
    documents = [(1, "abcdefghя"), (2, "X abcdefghю Y"), (3, None)]
    df = spark.createDataFrame(documents, DOCUMENT_SCHEMA).selectExpr(
        "*", "0 as n_bytes"
    )
    deduped_df = deduplicate_substrings(df, min_bytes=8)
    assert sorted(deduped_df.collect()) == [
        (1, "abcdefghя", 0),
        (2, "X  Y", 0),
        (3, None, 0),
    ]


def test_empty_input_returns_no_rows(odd_frame):
    assert remove_repeated_bytes(odd_frame.limit(0)).isEmpty()


def test_query_matches_brute_force(spark, data_dir):
    expected = brute_force(stored(data_dir, "documents", "doc_id", "text"), 100)
    result = suffix_array_dedup(spark, data_dir)
    expected_hashed = Counter(
        (*stats, sha256(kept_bytes).hexdigest()) for *stats, kept_bytes in expected
    )
    assert values(result.collect(), *result.columns) == expected_hashed
