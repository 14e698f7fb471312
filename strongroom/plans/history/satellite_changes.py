"""Change-only satellites.

A snapshot satellite appends a row for every hub record on every load, which for messages quickly
outgrows the source data. These tables append a row only when a record is new or differs from its
latest version.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import functions as F

from strongroom.functions.keys import hub_key, row_hash
from strongroom.model.tables import BIGINT, TableSpec
from strongroom.model.vault import Satellite
from strongroom.operators.rows import max_row_per_key, prefilter_by_keys
from strongroom.plans.vault.load import Vault
from strongroom.plans.vault.rows import build_attribute_rows
from strongroom.sources.staging import Staging
from strongroom.sources.warehouse import Warehouse


def build_changes_spec(satellite: Satellite) -> TableSpec:
    """Build the table spec for the change-only variant of a hub satellite."""
    columns = {**satellite.spec.columns, "hash_diff": BIGINT}
    return replace(satellite.spec, name=f"{satellite.name}_changes", columns=columns)


def append_changes(
    satellite: Satellite, warehouse: Warehouse, delivery: Staging, batch_dt: datetime
) -> None:
    """Append a delivery's new and changed records. Deliveries must be in chronological order.

    Rows with the same key in a delivery are deduplicated by keeping the maximum. Changes are
    detected with the stored ``hash_diff``, so existing text is never read, and only the versions
    of incoming records are shuffled.
    """
    spec = build_changes_spec(satellite)
    attributes = list(satellite.attributes)
    entity = satellite.parent.entity
    key = satellite.parent.business_key
    incoming_df = max_row_per_key(
        build_attribute_rows(satellite, delivery), [key], attributes
    ).withColumns({satellite.hash_key: hub_key(key), "hash_diff": row_hash(attributes)})
    candidates_df = delivery.near(
        entity, entity.id_column, warehouse.table(spec).read(), key
    )
    versions_df = prefilter_by_keys(
        candidates_df, delivery[entity].select(entity.id_column).toDF(key)
    )
    latest_df = versions_df.groupBy(key).agg(
        F.max_by("hash_diff", "load_dt").alias("latest_diff")
    )

    changes_df = incoming_df.join(latest_df, key, "left").filter(
        ~F.equal_null("hash_diff", "latest_diff")
    )
    Vault(warehouse).start_load(delivery, batch_dt).append(spec, changes_df)
