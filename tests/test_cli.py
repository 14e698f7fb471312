"""Tests that run CLI commands in sequence, as an operator would. All input data is synthetic."""

from __future__ import annotations

from datetime import date
from itertools import count
from unittest.mock import Mock

import pytest

from strongroom.catalog import all_queries
from strongroom.cli import STREAMS, main
from strongroom.model.entities import DIALOGS
from strongroom.model.vault import H_USERS, L_USER_MESSAGE
from strongroom.plans.vault.load import Vault
from strongroom.streaming import loads
from tests.helpers import to_multiset, crash_while_writing
from tests.made_up import write_files

FIRST_BATCH = {
    "users.csv": ["id,chat_name,registration_dt,country,age", "1,ann,,,", "2,bo,,,"],
    "groups.csv": ["7,1,all,2021-01-01 00:00:00,f"],
    "dialogs.csv": [
        "5,2024-06-20 10:00:00,1,,hello,7",
        "6,2024-06-21 10:00:00,2,,well, hello,7",
    ],
    "group_log.csv": ["7,1,,add,2024-06-20 09:00:00", "7,2,1,add,2024-06-20 09:00:00"],
    "group_log/early.csv": ["7,4,1,add,"],
}
SECOND_BATCH = {
    "users/2.csv": ["3,cy,,,", "4,di,,,"],
    "group_log/2.csv": ["7,3,1,add,"],
}


@pytest.fixture
def result_of(spark, tmp_path):
    run_ids = count()

    def run(*args: str):
        output = str(tmp_path / f"result-{next(run_ids)}")
        assert main([*args, "--output", output]) == 0
        return spark.read.parquet(output)

    return run


def test_batch_pipeline_from_landing_to_reports(warehouse, tmp_path, result_of, capsys):
    landing = write_files(tmp_path / "landing", FIRST_BATCH)
    common_args = ["--warehouse", warehouse.folder]
    load_args = ["load", "--landing", landing, *common_args, "--as-of", "2024-07-01"]

    def get_conversion() -> float:
        return result_of("report", "conversion", *common_args).first().group_conversion

    main(load_args)
    assert get_conversion() == 50.0

    main(["repair", *common_args, "--as-of", "2024-07-01"])
    write_files(tmp_path / "landing", SECOND_BATCH)
    main(load_args)
    main(["regroup", *common_args, "--as-of", "2025-01-15"])
    assert "tier_start=2024-06-20" in capsys.readouterr().out
    assert get_conversion() == 66.7

    main([*load_args, "--relink"])
    assert get_conversion() == 50.0

    messages_sql = (
        "select distinct message from s_dialog_info where message is not null"
    )
    assert to_multiset(result_of("sql", messages_sql, *common_args)) == to_multiset(
        [("hello",), ("well, hello",)]
    )
    assert (
        result_of("query", "group_mart", "--data", warehouse.folder).first().members
        == 4
    )

    assert main(["verify", *common_args]) == 0
    Vault(warehouse).recreate([H_USERS])
    assert main(["verify", *common_args]) == 1

    main(["rebuild", *common_args])
    assert main(["verify", *common_args]) == 0 and get_conversion() == 50.0
    (bad_line,) = result_of("locate", "dialogs", "--landing", landing).collect()
    assert (bad_line.line_no, bad_line.byte_offset) == (2, 33)


def test_streams_consume_new_staging_rows(warehouse, tmp_path, result_of):
    landing = write_files(tmp_path / "landing", FIRST_BATCH)
    common_args = ["--warehouse", warehouse.folder]
    for files in ({}, {"group_log/2.csv": ["7,2,,leave,2024-06-22 09:00:00"]}):
        write_files(tmp_path / "landing", files)
        main(["stream-ingest", "group_log", "--landing", landing, *common_args])
        main(["stream", "membership-state", *common_args])

    states = result_of(
        "sql", "select user_id, is_member from membership_state", *common_args
    )
    assert to_multiset(states) == to_multiset([(1, True), (2, False)])


def test_streaming_pipeline_builds_report_and_processes_rows_exactly_once(
    warehouse, tmp_path, result_of
):
    unknown_sender_files = {"dialogs/more.csv": ["8,2024-06-20 10:00:00,99,,who,"]}
    landing = write_files(tmp_path / "landing", FIRST_BATCH | unknown_sender_files)
    common_args = ["--warehouse", warehouse.folder, "--as-of", "2024-07-01"]
    for entities in (["dialogs", "group_log"], ["users", "groups"]):
        for entity in entities:
            main(["stream-ingest", entity, "--landing", landing, *common_args])
        main(["stream", "conversion", *common_args])
    assert to_multiset(
        result_of("sql", "table live_conversion", *common_args)
    ) == to_multiset([(7, 2, 1, 50.0)])

    main(["stream", "message-vault", *common_args])
    dialogs = warehouse.tiered(DIALOGS.staging_table)
    dialogs.regroup(date(2025, 1, 15))
    with crash_while_writing(dialogs.spec.name):
        dialogs.append(dialogs.read(), "unfinished")
    main(["stream", "message-vault", *common_args])
    assert Vault(warehouse).unresolved(L_USER_MESSAGE).count() == 1


def test_polling_stream_reruns_only_for_new_rows(warehouse, tmp_path, monkeypatch):
    landing = write_files(tmp_path / "landing", FIRST_BATCH)
    common_args = ["--warehouse", warehouse.folder]
    main(["stream-ingest", "group_log", "--landing", landing, *common_args])
    mock_job = Mock()
    mock_time = Mock(sleep=Mock(side_effect=[None, InterruptedError]))
    monkeypatch.setitem(STREAMS, "membership-state", mock_job)
    monkeypatch.setattr(loads, "time", mock_time)
    with pytest.raises(InterruptedError):
        main(["stream", "membership-state", "--every", "2 minutes", *common_args])
    assert mock_job.call_count == 1 and mock_time.sleep.call_args.args == (120,)


@pytest.mark.parametrize(
    "command", [["verify", "--warehouse"], ["preview", "--landing"]]
)
def test_nonexistent_path_exits_with_error(spark, tmp_path, command):
    with pytest.raises(SystemExit, match="There is no"):
        main([*command, str(tmp_path / "nowhere")])


def test_list_shows_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_queries().keys()
