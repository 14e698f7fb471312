from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from strongroom.llm.hamming_trie import find_spanning_edges
from strongroom.llm.queries import simhash_dedup
from strongroom.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from strongroom.sources.scratch import ScratchSpace
from tests.llm.samples import (
    assert_clashing_columns_preserved,
    make_edge_case_documents,
    min_id_per_component,
    stored,
    values,
)


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def pairs_within_hamming_distance(
    fingerprints: list[int], max_distance: int
) -> np.ndarray:
    bits = np.array(fingerprints, np.uint64)
    return np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)


def brute_force(documents: list[tuple]) -> list[tuple]:
    ids = [doc_id for doc_id, _ in documents]
    fingerprints = [reference_fingerprint(text) for _, text in documents]
    return list(
        zip(
            ids,
            fingerprints,
            min_id_per_component(ids, pairs_within_hamming_distance(fingerprints, 3)),
        )
    )


def make_chained_fingerprints(count: int) -> list[int]:
    """Generate chains of fingerprints, deriving each by flipping a few bits of a recent one."""
    rng = np.random.default_rng(0)
    fingerprints = [0, 2**64 - 1, 2**63]
    while len(fingerprints) < count:
        bits_to_flip = rng.choice(64, rng.integers(1, 8), replace=False)
        fingerprints.append(
            fingerprints[-rng.integers(1, 4)]
            ^ sum(1 << int(bit) for bit in bits_to_flip)
        )
    return sorted(set(fingerprints))


@pytest.mark.parametrize("distance, task_rows", [(3, 12), (5, 10_000), (0, 10_000)])
def test_trie_connected_components_match_brute_force(spark, distance, task_rows):
    fingerprints = make_chained_fingerprints(400)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame(zip(signed), "fingerprint long").coalesce(1)
    with ScratchSpace(spark) as scratch:
        edges = find_spanning_edges(
            scratch.keep(df), distance, task_rows, scratch
        ).collect()
    index_pairs = [(signed.index(src), signed.index(dst)) for src, dst in edges]
    expected = min_id_per_component(
        fingerprints, pairs_within_hamming_distance(fingerprints, distance)
    )
    assert min_id_per_component(fingerprints, index_pairs) == expected


def test_edge_case_documents_match_brute_force(odd_frame):
    rows = find_near_duplicate_groups(odd_frame).collect()
    unsigned = [
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in rows
    ]
    assert Counter(unsigned) == Counter(brute_force(make_edge_case_documents()))


def test_keeps_one_row_per_duplicate_group(odd_frame):
    documents = make_edge_case_documents()
    fingerprints = [reference_fingerprint(text) for _, text in documents]
    group_ids = dict(
        zip(
            documents,
            min_id_per_component(
                fingerprints, pairs_within_hamming_distance(fingerprints, 3)
            ),
        )
    )

    deduped_df = drop_near_duplicates(odd_frame)
    rows = deduped_df.collect()
    assert sorted(group_ids[row.doc_id, row.text] for row in rows) == sorted(
        set(group_ids.values())
    )
    assert {documents[6], (None, None)} <= set(values(rows, "doc_id", "text"))
    assert deduped_df.columns == odd_frame.columns
    assert_clashing_columns_preserved(rows)


def test_empty_input_returns_no_rows(odd_frame):
    assert find_near_duplicate_groups(odd_frame.limit(0)).isEmpty()


def test_query_matches_brute_force(spark, data_dir):
    expected = brute_force(stored(data_dir, "documents", "doc_id", "text"))
    expected_hex = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in expected
    ]
    assert sorted(simhash_dedup(spark, data_dir).collect()) == sorted(expected_hex)
