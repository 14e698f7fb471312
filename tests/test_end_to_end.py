"""Test that a load restarted after any failure yields the same vault. All data is synthetic."""

from __future__ import annotations

from functools import partial

from pyspark.sql import functions as F

from strongroom.concurrency import run_concurrently
from strongroom.model.entities import ENTITIES
from strongroom.operators.rows import union_all
from strongroom.plans.end_to_end import run_incremental_load
from strongroom.plans.reports.conversion import group_conversion
from strongroom.plans.vault.load import Vault, get_output_specs
from strongroom.sources.extracts import Landing
from strongroom.sources.warehouse import Warehouse
from tests.helpers import to_multiset, crash_while_writing
from tests.made_up import write_files

INPUT_BATCH = {
    "users.csv": ["1,ann,,,", "2,bo,,,"],
    "groups.csv": ["7,1,all,2021-01-01 00:00:00,f"],
    "dialogs.csv": ["5,2024-06-20 10:00:00,1,,hello,7"],
    "group_log.csv": ["7,1,,add,2024-06-20 09:00:00", "7,2,1,add,2024-06-20 09:00:00"],
}
FAILURE_POINTS = [
    "started_files",
    *(entity.staging_table.name for entity in ENTITIES),
    "finished_files",
]


def test_restarted_load_matches_uninterrupted_load(spark, tmp_path):
    landing = Landing(spark, write_files(tmp_path, INPUT_BATCH))
    warehouses = [Warehouse.temporary(spark) for _ in range(len(FAILURE_POINTS) + 1)]
    for warehouse, table in zip(warehouses, FAILURE_POINTS):
        with crash_while_writing(table):
            run_incremental_load(landing, warehouse)

    def load_and_collect(warehouse: Warehouse):
        run_incremental_load(landing, warehouse)
        assert group_conversion(Vault(warehouse)).first().group_conversion == 50.0
        tables = (
            warehouse.table(spec)
            .read()
            .drop("load_dt")
            .withColumn("table", F.lit(spec.name))
            for spec in get_output_specs()
        )
        return to_multiset(union_all(tables))

    *restarted, uninterrupted = run_concurrently(
        spark, [partial(load_and_collect, wh) for wh in warehouses]
    )
    assert restarted == [uninterrupted] * len(FAILURE_POINTS)
