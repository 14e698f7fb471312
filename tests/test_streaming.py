"""Tests that streaming jobs produce the same tables regardless of arrival order or crashes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strongroom.functions.times import now
from strongroom.model.entities import DIALOGS, GROUP_LOG
from strongroom.model.vault import H_DIALOGS, H_GROUPS, H_USERS, L_USER_MESSAGE
from strongroom.plans.vault.load import Vault
from strongroom.plans.vault.rows import VaultView, unresolved_rows
from strongroom.sources.extracts import Landing
from strongroom.sources.staging import Staging, export_path
from strongroom.streaming import aggregates
from strongroom.streaming.loads import MESSAGE_LINKS, start_ingest, start_message_vault
from strongroom.streaming.quick_posts import QUICK_POSTS, start_quick_posts
from tests.helpers import to_multiset, crash_while_writing
from tests.made_up import write_files

JOBS = {
    "stream_membership_state": (
        aggregates.start_membership_state,
        aggregates.MEMBERSHIP_STATE,
    ),
    "stream_daily_group_activity": (
        aggregates.start_daily_group_activity,
        aggregates.DAILY_GROUP_ACTIVITY,
    ),
    "stream_group_conversion": (
        aggregates.start_group_conversion,
        aggregates.LIVE_CONVERSION,
    ),
    "stream_posts_after_add": (start_quick_posts, QUICK_POSTS),
}


@pytest.fixture
def history(spark, awkward_dir):
    return Staging.in_folder(spark, awkward_dir)


@pytest.fixture
def feed(spark, history, warehouse, tmp_path):
    """Run a job on three increments, crashing during the first write and after the second."""
    input_dir = str(tmp_path / "inbox")
    Vault(warehouse).load(history, now(), [H_USERS, H_GROUPS])

    def run(start_job, table_name: str) -> None:
        for increment in range(3):
            for entity in (DIALOGS, GROUP_LOG):
                df = history[entity].filter(F.pmod(F.hash("*"), 3) == increment)
                df.write.mode("append").parquet(export_path(input_dir, entity))
            if increment < 2:
                with crash_while_writing(table_name, finished=increment == 1):
                    start_job(
                        Staging.arriving_in(spark, input_dir), warehouse
                    ).awaitTermination()
            start_job(
                Staging.arriving_in(spark, input_dir), warehouse
            ).awaitTermination()

    return run


def test_message_vault_writes_keys_and_unresolved_rows_exactly_once(
    feed, warehouse, history
):
    feed(start_message_vault, L_USER_MESSAGE.name)
    vault = Vault(warehouse)
    batch_view = VaultView(history)
    for table in (H_DIALOGS, *MESSAGE_LINKS):
        # The hub keeps the first timestamp to arrive, which may not be the earliest event time.
        expected_keys = batch_view[table].drop("message_ts")
        assert to_multiset(vault[table].select(*expected_keys.columns)) == to_multiset(
            expected_keys
        )
    unresolved = unresolved_rows(L_USER_MESSAGE, history, batch_view)
    assert to_multiset(
        vault.unresolved(L_USER_MESSAGE).select(*unresolved.columns)
    ) == to_multiset(unresolved)


def test_streaming_ingest_processes_each_line_exactly_once_after_crash(
    spark, warehouse, tmp_path
):
    # Synthetic CSV lines; the second is intentionally malformed.
    lines = ["7,100,,add,2024-06-30 12:00:00", "bad"]
    landing = Landing(
        spark, write_files(tmp_path / "landing", {"group_log/a.csv": lines})
    )
    with crash_while_writing(GROUP_LOG.rejects_table.name):
        start_ingest(landing, warehouse, GROUP_LOG).awaitTermination()

    write_files(tmp_path / "landing", {"group_log/b.csv": lines})
    query = start_ingest(landing, warehouse, GROUP_LOG, every="100 milliseconds")
    query.processAllAvailable()
    query.stop()

    ids = [row.id for row in Staging.in_warehouse(warehouse).group_log.collect()]
    assert len(ids) == len(set(ids)) == 2
    assert warehouse.table(GROUP_LOG.rejects_table).read().count() == 2


def test_streams_configure_rocksdb_and_shuffle_partitions_in_isolated_session(
    cluster, tmp_path
):
    original_conf = cluster.conf.getAll
    stream_conf = Staging.arriving_in(
        cluster, str(tmp_path), 3
    ).dialogs.sparkSession.conf
    assert "RocksDB" in stream_conf.get("spark.sql.streaming.stateStore.providerClass")
    assert stream_conf.get("spark.sql.shuffle.partitions") == "3"
    assert stream_conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    assert cluster.conf.getAll == original_conf
