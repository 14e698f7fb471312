from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strongroom.llm.block_max import BlockMaxIndex
from strongroom.llm.queries import toxicity_scores
from strongroom.llm.terms import Vocabulary, distinct_terms
from strongroom.llm.toxicity import fit_toxicity
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    assert_clashing_columns_preserved,
    make_edge_case_documents,
    make_text,
    stored,
    values,
)

LABEL_SCHEMA = "doc_id long, toxic int"

# Made-up placeholders for toxic terms in these tests.
INSULTS = ["grobnak", "snerfle", "quaffwit"]


def to_sparse(row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.flatnonzero(row), row[row > 0]


@pytest.fixture(scope="module")
def model(cluster):
    texts = [
        make_text(n, 40) + (f" {INSULTS[n % 3]}!" if n % 5 == 0 else "")
        for n in range(300)
    ]
    duplicates = [(1000 + n, texts[0]) for n in range(200)]
    unlabelled = [(None, "grobnak"), (2000, "grobnak"), (2001, None)]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (n, 1) for n, _ in duplicates
    ]
    labels += [(5, 0), (7, None), (None, 1), (2001, 0), (9999, 1)]
    documents = cluster.createDataFrame(
        [*enumerate(texts), *duplicates, *unlabelled], DOCUMENT_SCHEMA
    )
    return fit_toxicity(documents, cluster.createDataFrame(labels, LABEL_SCHEMA))


@settings(deadline=None, database=None)
@given(st.text("aBé_1 -", max_size=40), st.text("aBé_1 -", max_size=40))
def test_vocabulary_lookup_matches_term_extraction(vocab_text, text):
    terms = sorted(distinct_terms(f"{vocab_text} {text[:20]}".encode()))
    term_ids, _ = Vocabulary(terms).count(text.encode())
    assert {terms[term_id] for term_id in term_ids} == distinct_terms(
        text.encode()
    ) & set(terms)


def test_index_matches_brute_force_and_prunes_blocks(monkeypatch):
    rng = np.random.default_rng(0)
    # Integer weights produce ties and keep sums exact regardless of summation order.
    matrix = rng.geometric(0.3, (3000, 40)) * (rng.random((3000, 40)) < 0.1) * 1.0
    index = BlockMaxIndex([to_sparse(row) for row in matrix], 40, block_size=8)
    scored_counts = []
    original_score = index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda *args: scored_counts.append(len(args[0])) or original_score(*args),
    )

    for query in matrix[:200]:
        dot_products = matrix @ query
        expected = [
            row
            for row in np.argsort(-dot_products, kind="stable")[:5]
            if dot_products[row]
        ]
        actual, scores = index.nearest(to_sparse(query), 5)
        assert (
            actual.tolist() == expected
            and scores.tolist() == dot_products[expected].tolist()
        )
    blocks_per_term = matrix.reshape(-1, 8, 40).any(axis=1).sum(axis=0)
    assert sum(scored_counts) < 0.25 * ((matrix[:200] > 0) @ blocks_per_term).sum()


def test_selects_only_discriminative_terms_and_computes_idf_over_all_documents(model):
    assert set(model.vocabulary.numbers) == distinct_terms(" ".join(INSULTS).encode())
    assert len(model.doc_ids) == 301 and model.toxic.sum() == 60
    doc_freq, num_docs = 20 + 200 + 2, 300 + 200 + 3
    idf = np.log((1 + num_docs) / (1 + doc_freq)) + 1
    assert model.idf[model.vocabulary.numbers["grobnak"]] == pytest.approx(idf)


def test_detects_toxic_terms_in_any_form_or_position_with_evidence(spark, model):
    texts = ["SNERFLE.", make_text(0, 50_000) + " snerfle", "such snerfling people"]
    for row in model.score(
        spark.createDataFrame(enumerate(texts), DOCUMENT_SCHEMA)
    ).collect():
        assert row.score > 0.9 and len(row.evidence) == 20
        assert all(
            neighbour.toxic and neighbour.doc_id % 15 == 10
            for neighbour in row.evidence
        )


def test_edge_case_documents_are_non_toxic_and_retained(odd_frame, model):
    rows = model.score(odd_frame).collect()
    assert all(0 < row.score < 0.05 and row.evidence == [] for row in rows)
    assert_clashing_columns_preserved(rows)
    non_toxic_rows = model.drop_toxic(odd_frame).collect()
    assert values(non_toxic_rows, "score") == {
        ("mine",): len(make_edge_case_documents())
    }


def test_model_fitted_on_empty_input_flags_no_documents(cluster, odd_frame):
    empty_model = fit_toxicity(
        odd_frame.limit(0), cluster.createDataFrame([], LABEL_SCHEMA).limit(0)
    )
    assert empty_model.drop_toxic(odd_frame).count() == len(make_edge_case_documents())
    assert empty_model.score(odd_frame.limit(0)).isEmpty()


def test_query_is_accurate_and_calibrated_on_held_out_labels(spark, large_dir):
    rows = {row.doc_id: row for row in toxicity_scores(spark, large_dir).collect()}
    assert all(
        row.held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        for i, row in rows.items()
    )
    neighbour_ids = {row.nearest_example for row in rows.values()} - {None}
    assert neighbour_ids and not any(rows[doc_id].held_out for doc_id in neighbour_ids)

    labels = stored(large_dir, "labels", "doc_id", "toxic")
    held_out = [
        (label, rows[i].predicted, rows[i].score)
        for i, label in labels
        if rows[i].held_out
    ]
    toxic, predicted, score = np.array(held_out).T
    assert predicted[toxic == 1].mean() > 0.9 and predicted[toxic == 0].mean() < 0.01
    assert np.mean((score - toxic) ** 2) < 0.015
