"""Streaming jobs for ingestion and for loading messages into the vault."""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from strongroom.functions.times import now
from strongroom.model.entities import DIALOGS, ENTITIES, Entity
from strongroom.model.vault import (
    H_DIALOGS,
    H_GROUPS,
    H_USERS,
    L_GROUPS_DIALOGS,
    L_USER_MESSAGE,
)
from strongroom.plans.ingest.load import load_lines
from strongroom.plans.vault.load import Vault, get_output_specs
from strongroom.sources.extracts import Landing
from strongroom.sources.staging import Staging
from strongroom.sources.warehouse import Warehouse
from strongroom.streaming.runner import start

MESSAGE_LINKS = (L_USER_MESSAGE, L_GROUPS_DIALOGS)


def start_ingest(
    landing: Landing, warehouse: Warehouse, entity: Entity, every: str | None = None
) -> StreamingQuery:
    """Load the entity's files into its staging and rejects tables as they arrive."""

    def write_batch(lines_df: DataFrame, batch: str) -> None:
        load_lines(warehouse, entity, lines_df, batch, now())

    return start(
        landing.stream(entity), warehouse, f"ingest_{entity.name}", write_batch, every
    )


def follow_staging(
    warehouse: Warehouse,
    start_job: Callable[[Staging, Warehouse], StreamingQuery],
    poll_interval: timedelta | None = None,
    needs_hubs: bool = False,
) -> None:
    """Run a job until it catches up with staging, then keep polling if ``poll_interval`` is set.

    Args:
        needs_hubs: Whether to load the staged users and groups into their hubs first.
    """
    last_patterns = None
    while True:
        patterns = [
            warehouse.table(entity.staging_table).arrivals_pattern()
            for entity in ENTITIES
        ]
        if patterns != last_patterns:
            if needs_hubs:
                Vault(warehouse).load(
                    Staging.in_warehouse(warehouse), now(), [H_USERS, H_GROUPS]
                )
            start_job(Staging.arrived_in(warehouse), warehouse).awaitTermination()
            last_patterns = patterns
        if poll_interval is None:
            return
        time.sleep(poll_interval.total_seconds())


def start_message_vault(
    streams: Staging, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Load incoming messages into their hub and link them to the stored users and groups.

    Keys are deduplicated against the stored tables, which avoids a second copy in streaming state
    and also covers keys from earlier batch loads. Every micro-batch scans these tables, so their
    small appends are compacted periodically.
    """
    tables = [H_DIALOGS, *MESSAGE_LINKS]

    def write_batch(dialogs_df: DataFrame, batch: str) -> None:
        load = Vault(warehouse).start_load(
            Staging.of({DIALOGS: dialogs_df}), now(), batch
        )
        load.run(tables)
        for spec in get_output_specs(tables):
            warehouse.table(spec).merge_appends()

    return start(
        streams.dialogs.drop("message"), warehouse, "message_vault", write_batch, every
    )
