"""Warehouse-backed vault tables and their load logic."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.concurrency import run_concurrently
from strongroom.functions.times import instant
from strongroom.model.entities import ENTITIES, Entity
from strongroom.model.tables import TableSpec
from strongroom.model.vault import (
    HUBS,
    LINKS,
    SATELLITES,
    VAULT_TABLES,
    LinkEnd,
    Hub,
    Link,
    VaultTable,
)
from strongroom.operators.rows import filter_new_rows, union_all
from strongroom.plans.vault.rows import (
    LoadedHubs,
    VaultTables,
    link_rows,
    build_candidate_rows,
    unresolved_rows,
    find_unstaged_keys,
)
from strongroom.sources.staging import Staging
from strongroom.sources.warehouse import Warehouse, batch_name

DEFAULT_LOAD_SRC = "s3"

# Name prefix for a batch containing all deliveries up to and including the one in the suffix.
_THROUGH_PREFIX = "through-"

log = logging.getLogger(__name__)


class Vault(VaultTables):
    """Vault tables stored in a warehouse. ``load_src`` is recorded on every loaded row."""

    def __init__(self, warehouse: Warehouse, load_src: str = DEFAULT_LOAD_SRC) -> None:
        self.warehouse = warehouse
        self.load_src = load_src

    def __getitem__(self, table: VaultTable) -> DataFrame:
        return self.warehouse.table(table.spec).read()

    def nearby(
        self, table: VaultTable, staging: Staging, entity: Entity, end: LinkEnd
    ) -> DataFrame:
        return staging.near(entity, end.column, self[table], end.hub.business_key)

    def unresolved(self, link: Link) -> DataFrame:
        """Return the staged rows that were quarantined instead of loaded into the link."""
        return self.warehouse.table(link.unresolved_spec).read()

    def recreate(self, tables: Collection[VaultTable] = VAULT_TABLES) -> None:
        """Drop the tables and their side outputs and recreate them empty."""
        steps = [
            self.warehouse.table(spec).recreate for spec in get_output_specs(tables)
        ]
        run_concurrently(self.warehouse.spark, steps)

    def load(
        self,
        staging: Staging,
        load_dt: datetime,
        tables: Collection[VaultTable] = VAULT_TABLES,
    ) -> None:
        """Load staged rows. To resume an interrupted load, rerun it with the same ``load_dt``."""
        self.start_load(staging, load_dt).run(tables)

    def rebuild(self, staging: Staging, load_dt: datetime) -> None:
        """Drop the vault and reload all of staging in one batch. Rerun the rebuild if it fails.

        Keys are unchanged, load history is lost, and rows with a late-arriving parent are linked.
        """
        last_delivery = max(staging.delivery_dates(*ENTITIES), default=datetime.min)
        self.recreate()
        self.start_load(
            staging, load_dt, _THROUGH_PREFIX + batch_name(last_delivery)
        ).run()

    def start_load(
        self, staging: Staging, load_dt: datetime, batch: str | None = None
    ) -> VaultLoad:
        """Create a load to run step by step, identified by ``batch`` if given, else ``load_dt``."""
        return VaultLoad(
            self, staging, load_dt, batch or batch_name(load_dt), LoadedHubs(self)
        )

    def backfill(self, staging: Staging) -> list[datetime]:
        """Load missing deliveries, oldest first, and return the timestamps of all deliveries."""
        load_dates = staging.delivery_dates(*ENTITIES)
        stored_batches = [
            set(self.warehouse.table(spec).batches()) for spec in get_output_specs()
        ]
        completed = set.intersection(*stored_batches)
        rebuilds = {
            batch
            for batch in set.union(*stored_batches)
            if batch.startswith(_THROUGH_PREFIX)
        }
        if not rebuilds <= completed:
            raise RuntimeError(
                "A rebuild of the vault was stopped midway. Rebuild it again."
            )
        rebuilt_through = max(rebuilds, default="").removeprefix(_THROUGH_PREFIX)

        for batch_dt in load_dates:
            if (
                batch_name(batch_dt) > rebuilt_through
                and batch_name(batch_dt) not in completed
            ):
                log.info("Loading the delivery of %s into the vault.", batch_dt)
                self.load(staging.delivery(batch_dt), batch_dt)
        return load_dates


@dataclass(frozen=True)
class VaultLoad:
    """An idempotent load of staged rows into the vault. Steps already committed are skipped."""

    vault: Vault
    staging: Staging
    load_dt: datetime
    batch: str
    parents: LoadedHubs

    def run(self, tables: Collection[VaultTable] = VAULT_TABLES) -> None:
        """Load hubs, then links, then satellites. Tables within a layer load concurrently.

        Parent tables must either be included in ``tables`` or already contain these staged rows.
        """
        for layer in (HUBS, LINKS, SATELLITES):
            selected_tables = [table for table in layer if table in tables]
            steps = [partial(self.add_rows, table) for table in selected_tables]
            steps += [
                partial(self.set_aside, link)
                for link in get_required_links(selected_tables)
            ]
            run_concurrently(self.vault.warehouse.spark, steps)

    def add_rows(self, table: VaultTable) -> None:
        """Append new keys to a hub or link, or a full snapshot to a satellite."""
        if not self._is_done(table.spec):
            self.append(table.spec, self._new_rows(table))

    def set_aside(self, link: Link) -> None:
        """Quarantine rows that would have a null parent key in the link's side output."""
        if not self._is_done(link.unresolved_spec):
            unresolved = unresolved_rows(link, self.staging, self.parents)
            # Each task produces only a few rows, so rebalance to avoid writing many small files.
            self.append(link.unresolved_spec, unresolved.hint("rebalance"))

    def append(self, spec: TableSpec, df: DataFrame) -> None:
        """Append rows in this load's batch, adding ``load_dt`` and ``load_src`` audit columns."""
        audit_columns = {
            "load_dt": instant(self.load_dt),
            "load_src": F.lit(self.vault.load_src),
        }
        self.vault.warehouse.table(spec).append(
            df.withColumns(audit_columns), self.batch
        )

    def _new_rows(self, table: VaultTable) -> DataFrame:
        if isinstance(table, Link):
            return link_rows(
                table, self.staging, self.parents, stored=self._stored_nearby(table)
            )
        candidates = build_candidate_rows(table, self.staging, self.parents)
        if isinstance(table, Hub):
            return filter_new_rows(
                candidates, self._stored_nearby(table), table.business_keys
            )
        if isinstance(table.parent, Hub):
            # A snapshot covers the whole hub: keys missing from this load get null attributes.
            existing = self.vault.warehouse.table(table.parent.spec).read_before(
                self.batch
            )
            return union_all(
                [candidates, find_unstaged_keys(table.parent, existing, self.staging)]
            )
        return candidates

    def _stored_nearby(self, table: Hub | Link) -> DataFrame:
        """Prune the table to rows that could match staged keys, so small loads scan less data."""
        return self.vault.nearby(table, self.staging, table.entity, table.lead)

    def _is_done(self, spec: TableSpec) -> bool:
        return self.batch in self.vault.warehouse.table(spec).batches()


def get_required_links(tables: Collection[VaultTable]) -> list[Link]:
    """Return the links in ``tables`` that quarantine unresolved rows."""
    return [link for link in LINKS if link in tables and link.set_aside]


def get_output_specs(tables: Collection[VaultTable] = VAULT_TABLES) -> list[TableSpec]:
    """Return the specs of all tables written when loading ``tables``, including side outputs."""
    side_outputs = [link.unresolved_spec for link in get_required_links(tables)]
    return [table.spec for table in tables] + side_outputs
