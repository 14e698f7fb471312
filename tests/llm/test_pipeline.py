from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from strongroom.sources.scratch import materialize
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    make_text,
    with_conflicting_columns,
)


def run_stages(documents, folder: str) -> list[list]:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        result = materialize(stage(documents.sparkSession, documents, folder))
        assert name == "packing" or result.dtypes == documents.dtypes
        results.append(result.collect())
        documents = result
    return results


def make_corpus(spark, rows: list[tuple]):
    df = spark.createDataFrame(rows, DOCUMENT_SCHEMA).selectExpr(
        "*",
        "'en' as lang",
        "concat('src', doc_id % 3) as source",
        "bigint(length(text)) as n_chars",
    )
    return with_conflicting_columns(
        df, "score", "size", "n_removed", "copies"
    ).coalesce(2)


def test_each_stage_processes_previous_stage_output(spark, encode, tmp_path):
    # "grobnak" is a made-up placeholder for a toxic term.
    labelled = [
        (n, make_text(n, 60) + " grobnak" * (n % 4 == 0)) for n in range(1000, 1120)
    ]
    documents = make_corpus(spark, make_edge_case_documents() + labelled)
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.range(1000, 1100).selectExpr(
        "id as doc_id", "int(id % 4 = 0) as toxic"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    filtered, doc_deduped, substring_deduped, mixed, segments = run_stages(
        documents, str(tmp_path)
    )
    non_toxic = [
        row
        for row in make_edge_case_documents() + labelled
        if "grobnak" not in (row[1] or "")
    ]
    assert Counter(row[:2] for row in filtered) == Counter(non_toxic)

    assert set(doc_deduped) < set(filtered) and len(
        {row.text for row in doc_deduped}
    ) == len(doc_deduped)
    assert {row for row in filtered if (row.doc_id or 0) >= 1000} < set(
        doc_deduped
    ) & set(substring_deduped)

    assert len(substring_deduped) == len(doc_deduped)
    assert (
        sum((row.text or "").count(make_text(1, 80)) for row in substring_deduped) == 1
    )
    assert all(
        row.n_chars == len(row.text)
        for row in substring_deduped
        if row.text is not None
    )

    assert set(mixed) <= set(substring_deduped) and max(Counter(mixed).values()) == 3
    examples = Counter(
        (segment.doc_id, segment.doc_tokens)
        for segment in segments
        if segment.start == 0
    )
    assert examples == Counter((row.doc_id, len(encode(row.text))) for row in mixed)

    pipeline_df = corpus_pipeline.run(spark, str(tmp_path))
    assert pipeline_df.agg(F.sum("length")).first()[0] == sum(
        size for _, size in examples.elements()
    )


def test_every_stage_handles_empty_input(spark, data_dir):
    assert run_stages(make_corpus(spark, []).limit(0), data_dir) == [[]] * 5
