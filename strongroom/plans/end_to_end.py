"""End-to-end pipeline from extract files through staging and the vault to the report."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from strongroom.functions.times import now
from strongroom.plans.ingest.load import ingest
from strongroom.plans.ingest.resumable import ingest_new_files
from strongroom.plans.reports.conversion import group_conversion
from strongroom.plans.vault.load import DEFAULT_LOAD_SRC, Vault
from strongroom.sources.extracts import Landing
from strongroom.sources.staging import Staging
from strongroom.sources.warehouse import Warehouse


def load_and_report(
    landing: Landing, warehouse: Warehouse, load_dt: datetime | None = None
) -> DataFrame:
    """Ingest the landed extracts, load the vault from staging and report from the stored vault.

    To resume an interrupted run, rerun it with the same ``load_dt``.
    """
    load_dt = load_dt or now()
    ingest(landing, warehouse, batch_dt=load_dt, preview_lines=0)
    vault = Vault(warehouse)
    vault.load(Staging.in_warehouse(warehouse), load_dt)
    return group_conversion(vault)


def run_incremental_load(
    landing: Landing, warehouse: Warehouse, load_src: str = DEFAULT_LOAD_SRC
) -> None:
    """Stage new files, then backfill the deliveries that are missing from the vault.

    Both steps derive their pending work from storage, so this is safe to schedule and to rerun.
    """
    ingest_new_files(landing, warehouse)
    Vault(warehouse, load_src).backfill(Staging.in_warehouse(warehouse))
