from __future__ import annotations

import re
from collections import defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from strongroom.llm.mixing import MixConfig, mix_sources, resample_documents
from strongroom.llm.queries import source_mix
from tests.llm.samples import (
    assert_clashing_columns_preserved,
    make_edge_case_documents,
    stored,
    values,
)


def reference_target_sizes(sizes: dict, weights: dict) -> dict:
    """Allocate the total size by weight, capping sources at 3 epochs and redistributing the excess."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if scale * uncapped[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def assert_matches_mixture(rows: list[dict], weight_pattern: tuple) -> None:
    by_source = defaultdict(list)
    for row in rows:
        assert row["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", row["text"] or ""))
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_target_sizes(
        sizes, dict(zip(sorted_sources, cycle(weight_pattern)))
    )

    for source, source_rows in by_source.items():
        epochs = targets[source] // max(sizes[source], 1)
        for row in source_rows:
            assert row["source_size"] == sizes[source]
            assert row["target"] == pytest.approx(targets[source])
            assert epochs <= row["copies"] <= min(epochs + 1, 3)
            assert row["taken"] == row["copies"] * row["size"]
        abs_error = abs(sum(row["taken"] for row in source_rows) - targets[source])
        assert abs_error <= max(row["size"] for row in source_rows) / 2


def test_edge_case_documents_and_sources_reach_target_sizes(odd_frame):
    names = F.lit(["Z", "a", "", "é", "￿", "😀", None])
    source = F.when(F.col("doc_id") == 1, "wordless").otherwise(
        names[F.pmod("doc_id", F.lit(7))]
    )
    documents = odd_frame.withColumns({"source": source, "size": F.lit(-1)})
    mixed_df = mix_sources(documents, MixConfig((5, 2, 1)))
    rows = mixed_df.collect()
    assert_matches_mixture([row.asDict() for row in rows], (5, 2, 1))
    assert len(rows) == len(make_edge_case_documents())
    assert_clashing_columns_preserved(rows)


def test_oversized_source_is_downsampled_by_quality(cluster):
    documents = cluster.range(6000).selectExpr(
        "id as doc_id",
        "'word' as text",
        "if(id < 5000, 'hot', if(id < 5990, null, 'off')) as source",
    )
    config = MixConfig({"hot": 1, None: 3}, share=1 / 3)
    quality = F.expr("if(doc_id % 2 = 0, 4, 1)")
    rows = resample_documents(documents, config, quality=quality).collect()
    assert values(rows, "source") == {("hot",): 500, (None,): 1500}
    high_quality_count = sum(
        row.source == "hot" and row.doc_id % 2 == 0 for row in rows
    )
    assert 360 < high_quality_count < 430

    repartitioned_rows = resample_documents(
        documents.repartition(5), config, quality=quality
    ).collect()
    assert values(repartitioned_rows, *documents.columns) == values(
        rows, *documents.columns
    )


def test_duplicate_rows_are_partially_sampled_to_meet_budget(cluster):
    documents = cluster.range(3001, numPartitions=4).selectExpr(
        "if(id < 2000, null, id) as doc_id",
        "'three little words' as text",
        "if(id < 1300, 'a', if(id < 2000, null, 'b')) as source",
        "id % 7 as crawl",
    )
    mixed_df = mix_sources(documents, MixConfig((5, 2, 1)))
    rows = mixed_df.collect()
    assert len(rows) == 3001
    assert_matches_mixture([row.asDict() for row in rows], (5, 2, 1))

    repartitioned_rows = mix_sources(
        documents.repartition(3), MixConfig((5, 2, 1))
    ).collect()
    assert values(repartitioned_rows, *mixed_df.columns) == values(
        rows, *mixed_df.columns
    )


def test_empty_input_returns_no_rows_and_empty_weights_raise(odd_frame):
    assert mix_sources(
        odd_frame.withColumn("source", F.lit("a")).limit(0), MixConfig([1])
    ).isEmpty()
    with pytest.raises(ValueError):
        MixConfig([])


def test_query_reaches_target_sizes_without_python_udfs(spark, data_dir):
    mixed_df = source_mix(spark, data_dir)
    rows_by_id = {row.doc_id: row.asDict() for row in mixed_df.collect()}
    documents = stored(data_dir, "documents", "doc_id", "text", "source")
    assert_matches_mixture(
        [rows_by_id[i] | {"text": t, "source": s} for i, t, s in documents], (5, 2, 1)
    )
    assert not re.search(
        "Python|Arrow|Pandas", mixed_df._jdf.queryExecution().toString()
    )
