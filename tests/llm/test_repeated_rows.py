"""Data skew tests on a table where half the rows are exact duplicates of one row, including its id."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from strongroom.llm.simhash import drop_near_duplicates
from strongroom.llm.suffix_array import remove_repeated_bytes
from strongroom.operators.skew import SALT
from tests.helpers import get_physical_plan, settings, watching_writes
from tests.llm.samples import DOCUMENT_SCHEMA, make_text, values

DUPLICATE_ROW = (1000, make_text(0, 60))
DISTINCT_ROWS = [(doc_id, make_text(doc_id, 60)) for doc_id in range(400)]


@pytest.fixture(scope="module")
def documents(cluster):
    rows = [
        row for distinct_row in DISTINCT_ROWS for row in (distinct_row, DUPLICATE_ROW)
    ]
    return cluster.createDataFrame(rows, DOCUMENT_SCHEMA).repartition(8)


def test_near_duplicates_are_dropped_with_salted_shuffle(documents):
    deduped_df = drop_near_duplicates(documents)
    assert sorted(deduped_df.collect()) == DISTINCT_ROWS
    assert any(
        "Exchange" in line and SALT in line
        for line in get_physical_plan(deduped_df).splitlines()
    )


def test_suffixes_of_duplicate_rows_are_spread_across_partitions(cluster, documents):
    partition_ids = []

    def record_partition_ids(df, path: str) -> None:
        if "suffix" in df.columns:
            suffix_rows = df.select(
                "doc", F.spark_partition_id().alias("task")
            ).collect()
            partition_ids.extend(
                row.task for row in suffix_rows if row.doc == DUPLICATE_ROW[0]
            )

    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(cluster, no_coalesce_conf), watching_writes(record_partition_ids):
        modified_rows = (
            remove_repeated_bytes(documents).filter("n_removed > 0").collect()
        )
    assert values(modified_rows, "doc_id", "kept_text") == {
        (DUPLICATE_ROW[0], ""): len(DISTINCT_ROWS)
    }
    assert max(Counter(partition_ids).values()) <= len(partition_ids) / 2
