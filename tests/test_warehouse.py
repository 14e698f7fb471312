"""Tests for write atomicity and on-disk layout of warehouse tables."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from strongroom.model.tables import TableSpec
from strongroom.plans.layout.segments import read_segments, write_segments
from strongroom.sources import warehouse as storage
from strongroom.sources.scratch import ScratchSpace, materialize, get_shared_folder
from strongroom.streaming.queries import stream_message_vault
from tests.helpers import (
    assert_matches_definition,
    to_multiset,
    crash_while_writing,
    settings,
)
from tests.made_up import make_dataframe

COLUMNS = {"id": "bigint", "at": "timestamp_ntz"}
PLAIN_SPEC = TableSpec("plain", COLUMNS)
KEYED_SPEC = TableSpec("keyed", COLUMNS, key=("id",))
TIERED_SPEC = TableSpec("tiered", COLUMNS, tier_column="at", sort_by=("id",))

JANUARY = datetime(2024, 1, 1)
JULY = datetime(2024, 7, 1)
HISTORY_ROWS = [(0, None)] + [
    (-week, JULY - timedelta(weeks=week)) for week in range(150)
]


def list_data_files(table) -> set[Path]:
    return set(Path(table.folder).rglob("part-*"))


def test_append_is_idempotent_per_batch(spark, warehouse):
    table = warehouse.table(PLAIN_SPEC)
    for batch_id in ("a", "b", "a"):
        table.append(make_dataframe(spark, COLUMNS, [(ord(batch_id), JULY)]), batch_id)
    assert table.batches() == ["a", "b"]
    assert to_multiset(table.read()) == to_multiset([(97, JULY), (98, JULY)])
    assert (
        to_multiset(table.read_before("b"))
        == to_multiset(table.read_batch("a"))
        == to_multiset([(97, JULY)])
    )


def test_uncommitted_batch_is_ignored_and_retry_adds_no_duplicates(spark, warehouse):
    table = warehouse.table(PLAIN_SPEC)
    df = make_dataframe(spark, COLUMNS, HISTORY_ROWS)
    with crash_while_writing(PLAIN_SPEC.name):
        table.append(df, "a")
    assert list_data_files(table) and table.read().isEmpty()

    table.append(df, "a")
    assert to_multiset(table.read()) == to_multiset(HISTORY_ROWS)
    assert len(table.obsolete_folders()) == 1


def test_write_without_success_marker_raises(spark, warehouse, monkeypatch):
    monkeypatch.setattr(DataFrameWriter, "save", Mock())
    with pytest.raises(RuntimeError, match="_SUCCESS"):
        warehouse.table(PLAIN_SPEC).append(
            make_dataframe(spark, COLUMNS, HISTORY_ROWS), "a"
        )


def test_recreate_clears_rows_and_batches_without_deleting_files(spark, warehouse):
    table = warehouse.table(PLAIN_SPEC)
    table.append(make_dataframe(spark, COLUMNS, HISTORY_ROWS), "a")
    files_before = list_data_files(table)
    table.recreate()
    assert table.read().isEmpty() and table.batches() == []
    assert files_before <= list_data_files(table)


def test_append_rejects_mismatched_schema(spark, warehouse):
    with pytest.raises(TypeError):
        warehouse.table(PLAIN_SPEC).append(
            make_dataframe(spark, "id int, at string", [(1, "July")]), "a"
        )


def test_latest_upsert_wins_across_compactions(spark, warehouse, monkeypatch):
    monkeypatch.setattr(storage, "MAX_UPSERT_WRITES", 2)
    table, expected = warehouse.keyed(KEYED_SPEC), {}
    for batch_id, timestamp in enumerate([JULY, JANUARY, JULY, JANUARY, None]):
        changes = {batch_id: timestamp, batch_id + 1: timestamp}
        table.upsert(
            make_dataframe(spark, COLUMNS, list(changes.items())), str(batch_id)
        )
        expected |= changes
    table.upsert(make_dataframe(spark, COLUMNS, [(0, None)]), "0")
    assert to_multiset(table.read()) == to_multiset(expected.items())


@pytest.mark.parametrize("spec", [PLAIN_SPEC, TIERED_SPEC], ids=lambda spec: spec.name)
def test_compacted_appends_are_read_once_from_fewer_folders(
    spark, warehouse, monkeypatch, spec
):
    monkeypatch.setattr(storage, "MIN_MERGED_APPENDS", 2)
    table = warehouse.table(spec)
    rows = HISTORY_ROWS[:5]
    for batch_id, row in enumerate(rows):
        table.append(make_dataframe(spark, COLUMNS, [row]), str(batch_id))
        if batch_id == 1:
            with crash_while_writing(spec.name):
                table.merge_appends()
        table.merge_appends()

    scanned_writes = {
        uri.partition("/write=")[2].partition("/")[0]
        for uri in table.read().inputFiles()
    }
    assert [label.split("-")[1] for label in sorted(scanned_writes)] == [
        "merge",
        "merge",
        "append",
    ]
    assert to_multiset(table.read()) == to_multiset(rows)
    assert to_multiset(table.read_before("3")) == to_multiset(rows[:3])
    assert to_multiset(table.read_batch("1")) == to_multiset(rows[1:2])
    assert table.batches() == list("01234") and len(table.obsolete_folders()) == 1
    if spec.tier_column:
        table.regroup(date(2025, 1, 15))
        assert to_multiset(table.read()) == to_multiset(rows)


def test_interrupted_upsert_preserves_previous_state(spark, warehouse):
    table = warehouse.keyed(KEYED_SPEC)
    table.upsert(make_dataframe(spark, COLUMNS, [(1, JANUARY)]), "a")
    with crash_while_writing(KEYED_SPEC.name):
        table.upsert(make_dataframe(spark, COLUMNS, [(1, JULY)]), "b")
    assert to_multiset(table.read()) == to_multiset([(1, JANUARY)])


def test_compaction_does_not_change_message_stream_output(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(storage, "MIN_MERGED_APPENDS", 2)
    stored_df = stream_message_vault(spark, awkward_dir)
    assert any("-merge-" in uri for uri in stored_df.inputFiles())
    assert_matches_definition(
        stored_df, "stream_message_vault", awkward_dir, ["hash_key"]
    )


def test_date_range_read_prunes_partitions(spark, warehouse):
    table = warehouse.tiered(TIERED_SPEC)
    table.append(make_dataframe(spark, COLUMNS, HISTORY_ROWS), "a")
    required_partitions = {
        "tier_start=2022-01-01",
        "tier_start=2023-01-01",
        "tier_start=2023-02-01",
    }
    for file in list_data_files(table):
        if file.parent.name not in required_partitions:
            # Corrupt the file so that the read fails unless its partition is pruned.
            file.write_bytes(b"not parquet")

    start_date = date(2022, 12, 15)
    end_date = date(2023, 2, 6)
    expected = [
        (key, ts)
        for key, ts in HISTORY_ROWS
        if ts and start_date <= ts.date() <= end_date
    ]
    assert to_multiset(table.read_dates(start_date, end_date)) == to_multiset(expected)


def test_regroup_recovers_from_crash_and_rewrites_only_affected_partitions(
    spark, warehouse
):
    table = warehouse.tiered(TIERED_SPEC)
    as_of = date(2025, 1, 15)
    table.append(make_dataframe(spark, COLUMNS, HISTORY_ROWS), "a")
    files_before = list_data_files(table)
    with crash_while_writing(TIERED_SPEC.name):
        table.regroup(as_of)
    assert to_multiset(table.read()) == to_multiset(HISTORY_ROWS)

    table.regroup(as_of)
    assert to_multiset(table.read()) == to_multiset(HISTORY_ROWS)
    files_after = list_data_files(table)
    rewritten_partitions = {
        file.parent.name.removeprefix("tier_start=")
        for file in files_after - files_before
    }
    assert rewritten_partitions == {"2023-01-01", "2024-05-01", "2024-06-01"}

    table.regroup(as_of)
    assert list_data_files(table) == files_after


def test_obsolete_folders_are_never_read_again(spark, warehouse):
    table = warehouse.tiered(TIERED_SPEC)
    table.append(make_dataframe(spark, COLUMNS, HISTORY_ROWS), "a")
    table.regroup(date(2025, 1, 15))
    table.regroup(date(2026, 1, 15))
    for folder in table.obsolete_folders():
        for file in Path(folder.removeprefix("file:")).glob("part-*"):
            file.unlink()
    assert to_multiset(table.read()) == to_multiset(HISTORY_ROWS)
    assert sum(
        pq.read_metadata(file).num_rows for file in list_data_files(table)
    ) == len(HISTORY_ROWS)


def test_segments_are_balanced_and_sorted_with_hot_key(spark, tmp_path):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, 7, 12 * id) as key", "id")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_segments(df, str(tmp_path / "segments"), "key", 3)
    stored_pdf = read_segments(spark, str(tmp_path / "segments"), df.schema).toPandas()

    assert sorted(stored_pdf["id"]) == list(range(30_000))
    assert stored_pdf.groupby("key")["segment"].nunique().max() == 1
    for _, segment in stored_pdf.sort_values("row_no").groupby("segment"):
        assert list(segment["row_no"]) == list(range(1, len(segment) + 1))
        assert segment["key"].is_monotonic_increasing
        assert segment["key"].nunique() < 1.1 * 20_000 / 3
    assert (
        max(pq.read_metadata(file).num_rows for file in tmp_path.rglob("part-*")) < 6000
    )


def test_scratch_space_uses_shared_folder_and_deletes_only_its_own_files(spark):
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    with ScratchSpace(spark) as scratch:
        scratch_df = scratch.keep(spark.range(3))
        materialized_df = materialize(scratch_df)
    assert all(get_shared_folder(spark) in uri for uri in materialized_df.inputFiles())
    assert not any(
        Path(uri.removeprefix("file:")).exists() for uri in scratch_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
