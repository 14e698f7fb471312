"""Test ingestion of landing files. All lines are synthetic; some are deliberately malformed."""

from __future__ import annotations

import logging
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from strongroom.model.entities import DIALOGS, GROUP_LOG, GROUPS, USERS
from strongroom.plans.ingest.load import LoadResult, ingest, log_preview
from strongroom.plans.ingest.positions import locate_rejects
from strongroom.plans.ingest.repair import UNREPAIRABLE_DIALOGS, repair_dialogs
from strongroom.plans.ingest.resumable import ingest_new_files, count_rows_by_file
from strongroom.sources.extracts import Landing
from strongroom.sources.staging import Staging
from strongroom.sources.warehouse import batch_name
from tests.helpers import to_multiset, crash_while_writing, settings, write_plans
from tests.made_up import make_dataframe, write_files

JUNE = datetime(2024, 6, 1)
JULY = datetime(2024, 7, 1, 8, 30, 0, 250)
EVENT_LINE = "7,100,,add,2024-06-30 12:00:00"


@pytest.fixture
def land(spark, tmp_path):
    return lambda files: Landing(spark, write_files(tmp_path / "landing", files))


def test_every_line_is_staged_or_quarantined_verbatim(land, warehouse):
    bad_lines = ["id,chat_name,registration_dt,country,age", "", ' 3,"a\\,b",,,\r']
    landing = land(
        {"users.csv": [*bad_lines, "2,b,,,", "1,a,,,"], "users/more.csv.gz": ["1,a,,,"]}
    )
    land(
        {name: ["9,stray,,,", "bad"] for name in ("users.csv.bak", "users_rejects.txt")}
    )

    results = ingest(landing, warehouse, [USERS, GROUPS], JULY)

    assert results == [LoadResult("users", 3, 3), LoadResult("groups", 0, 0)]
    reasons = warehouse.table(USERS.rejects_table).read().select("raw_line", "reason")
    assert dict(reasons.collect()) == dict(
        zip(bad_lines, ["id", "field_count", "id"], strict=True)
    )
    files = Path(warehouse.path(USERS.rejected_lines_table.name)).rglob("part-*")
    text = b"".join(file.read_bytes() for file in files).decode()
    assert sorted(text.split("\n")[:-1]) == sorted(bad_lines)


def test_staging_is_sorted_and_partitioned_by_batch_segment_and_tier(land, warehouse):
    days = ("2021-05-05", "2024-02-02", "2024-06-30")
    lines = [f"{-i},{days[i % 3]} 00:00:00,1,,hello," for i in range(300)]
    landing = land({"dialogs.csv": lines})
    for batch_dt in (JUNE, JULY, JULY):
        ingest(landing, warehouse, [DIALOGS], batch_dt, preview_lines=0)

    files = sorted(Path(warehouse.path("stg_dialogs")).rglob("part-*"))
    tier_starts = [file.parent.name.removeprefix("tier_start=") for file in files]
    assert tier_starts == ["2021-01-01", "2024-02-01", "2024-06-30"] * 4
    assert [file.parent.parent.name for file in files[::3]] == [
        "segment=0",
        "segment=1",
    ] * 2
    for file in files:
        ids = pq.ParquetFile(file).read()["message_id"].to_pylist()
        assert ids == sorted(ids)

    for file in files[:6]:
        # Corrupt the first batch so that any attempt to read it fails.
        file.write_bytes(b"not parquet")
    batch_df = Staging.in_warehouse(warehouse).delivery(JULY).dialogs
    assert to_multiset(batch_df.select("message", "batch_dt")) == to_multiset(
        [("hello", JULY)] * 300
    )


def test_preview_logs_first_lines_of_each_file(spark, land, caplog):
    files = {
        "users/long.csv": [f"long {n}" for n in range(5000)],
        "users/short.csv": ["", "short"],
    }
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        with caplog.at_level(logging.INFO, "strongroom"):
            log_preview(land(files).beginnings(USERS))
    logged_lines = [message.partition("/landing/")[2] for message in caplog.messages]
    assert sorted(logged_lines) == sorted(
        f"{name}:{line_no}: {line}"
        for name, lines in files.items()
        for line_no, line in enumerate(lines[:10], 1)
    )


@pytest.mark.parametrize(
    "table",
    [
        "started_files",
        "stg_group_log",
        "group_log_rejects",
        "group_log_rejected_lines",
        "finished_files",
    ],
)
def test_restart_loads_every_file_exactly_once(land, warehouse, table):
    landing = land(
        {"group_log/a.csv": [EVENT_LINE, EVENT_LINE, "bad"], "group_log/empty.csv": []}
    )
    with crash_while_writing(table):
        ingest_new_files(landing, warehouse, [GROUP_LOG])
    land({"group_log/b [1]+%20.csv": [EVENT_LINE, "bad", "bad"]})
    ingest_new_files(landing, warehouse, [GROUP_LOG])

    counts = count_rows_by_file(warehouse, [GROUP_LOG]).drop("entity")
    assert to_multiset(counts) == to_multiset(
        [("a.csv", 2, 1), ("empty.csv", 0, 0), ("b [1]+%20.csv", 1, 2)]
    )
    assert (
        Staging.in_warehouse(warehouse).group_log.select("id").distinct().count() == 3
    )
    assert warehouse.table(GROUP_LOG.rejected_lines_table).read().count() == 3

    paths_before = set(Path(warehouse.folder).rglob("*"))
    ingest_new_files(landing, warehouse, [GROUP_LOG])
    assert set(Path(warehouse.folder).rglob("*")) == paths_before


def test_unpack_preserves_boms_and_long_file_names_without_shuffle(spark, warehouse):
    file_name = "выгрузка_пользователей_за_июнь_" * 3 + ".csv"
    lines = [f"\ufeff{i},a,,," for i in range(40)] + ["1,a,,,", ""]
    rows = [(i, file_name, line) for i, line in enumerate(lines)]
    landing = Landing.temporary(spark)
    with write_plans() as plans:
        schema = "line_id bigint, source_file string, raw_line string"
        landing.unpack(USERS, make_dataframe(spark, schema, rows))
    assert "Exchange" not in plans[f"{landing.location}/users"]

    ingest_new_files(landing, warehouse, [USERS])
    assert to_multiset(count_rows_by_file(warehouse, [USERS])) == to_multiset(
        [("users", file_name, 1, 41)]
    )
    rejected_df = warehouse.table(USERS.rejects_table).read().select("raw_line")
    assert to_multiset(rejected_df) == to_multiset(zip([*lines[:40], ""]))


def test_locates_rejects_in_multi_block_file(spark, land, warehouse, tmp_path):
    lines = [f"плохо {i}" if i % 97 == 0 else f"{i},я,,," for i in range(2000)]
    landing = land({"users.csv": lines})
    content = (tmp_path / "landing/users.csv").read_bytes()
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        ingest(landing, warehouse, [USERS], JULY, preview_lines=0)
        locations = locate_rejects(landing, USERS).collect()

    rejects = warehouse.table(USERS.rejects_table).read().collect()
    assert (
        len(rejects) == len(locations) == 21
        and len({row.block_start for row in rejects}) > 3
    )
    for row in rejects:
        block_lines = content[row.block_start :].split(b"\n")[bool(row.block_start) :]
        assert block_lines[row.line_id - 1].decode() == row.raw_line
    for row in locations:
        assert (row.file_name, lines[row.line_no - 1]) == ("users.csv", row.raw_line)
        assert content[row.byte_offset :].startswith(f"{row.raw_line}\n".encode())


def test_new_log_ids_are_greater_than_existing_ids(land, warehouse):
    landing = land({f"group_log/{i}.csv": [EVENT_LINE] * 50 for i in range(4)})
    for batch_dt in (JUNE, JULY):
        ingest(landing, warehouse, [GROUP_LOG], batch_dt, preview_lines=0)
    staging = Staging.in_warehouse(warehouse)
    old_ids, new_ids = (
        {row.id for row in staging.delivery(dt).group_log.collect()}
        for dt in (JUNE, JULY)
    )
    assert len(old_ids) == len(new_ids) == 200 and max(old_ids) < min(new_ids)


def test_repair_is_idempotent_and_retains_unrepairable_lines(land, warehouse):
    unrepairable = ["x,,1,,a,b,7", "4,,1"]
    lines = ["1,,1,,fine,7", '2,,1,,"say ""a,b""",7', "3,,1,,a\\,b,,c,", *unrepairable]
    ingest(land({"dialogs.csv": lines}), warehouse, [DIALOGS], JUNE)
    for _ in range(2):
        repair_dialogs(warehouse, batch_name(JUNE), JULY)

    staged_df = Staging.in_warehouse(warehouse).dialogs.select("message_id", "message")
    assert to_multiset(staged_df) == to_multiset(
        [(1, "fine"), (2, 'say "a,b"'), (3, "a,b,,c")]
    )
    assert {
        row.raw_line for row in warehouse.table(UNREPAIRABLE_DIALOGS).read().collect()
    } == {*unrepairable}
