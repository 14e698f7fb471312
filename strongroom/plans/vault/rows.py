"""Build the candidate rows for each vault table from staging.

A hash key depends only on the id, so it is computed where needed instead of being looked up in
its hub. Hubs are joined only to check that a foreign key exists, and message text is never
shuffled.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import cache
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.keys import hub_key, link_key
from strongroom.model.entities import DIALOGS, GROUP_LOG, Entity
from strongroom.model.vault import (
    H_DIALOGS,
    H_GROUPS,
    H_USERS,
    L_ADMINS,
    L_GROUPS_DIALOGS,
    L_USER_GROUP_ACTIVITY,
    L_USER_MESSAGE,
    LINKS,
    LOAD_COLUMNS,
    S_ADMINS,
    S_AUTH_HISTORY,
    LinkEnd,
    Hub,
    Link,
    Satellite,
    VaultTable,
)
from strongroom.operators.rows import filter_new_rows, union_all
from strongroom.operators.sizes import can_broadcast_ids, with_id_join_hint
from strongroom.operators.skew import HotKeys, salted_join
from strongroom.sources.scratch import materialize
from strongroom.sources.staging import Staging


class VaultTables(ABC):
    """Interface for reading vault tables, whether stored or derived."""

    @abstractmethod
    def __getitem__(self, table: VaultTable) -> DataFrame: ...

    def nearby(
        self, table: VaultTable, staging: Staging, entity: Entity, end: LinkEnd
    ) -> DataFrame:
        """Return a superset of the rows that the staged entity references at this link end."""
        return self[table]

    def parent_ids(
        self, link: Link, end: LinkEnd, staging: Staging
    ) -> tuple[DataFrame, bool]:
        """Return either ``(known_ids, True)`` or ``(unknown_ids, False)`` for one end of a link."""
        return get_hub_ids(link, end, staging, self), True

    def linked_ids(self, link: Link, hub: Hub) -> DataFrame:
        """Return the distinct hub ids that a link references."""
        return self[link].select(hub.business_key).distinct()

    def hot_ids(self, link: Link, hub: Hub) -> HotKeys:
        """Return the hub ids that are hot keys in a link."""
        return HotKeys(self[link].select(hub.business_key))


class VaultView(VaultTables):
    """An unmaterialized vault, derived on demand as if all of staging were loaded at once."""

    def __init__(self, staging: Staging) -> None:
        self._staging = staging
        self._tables: dict[VaultTable, DataFrame] = {}

    def __getitem__(self, table: VaultTable) -> DataFrame:
        if table not in self._tables:
            columns = [name for name in table.spec.columns if name not in LOAD_COLUMNS]
            self._tables[table] = build_candidate_rows(
                table, self._staging, self
            ).select(*columns)
        return self._tables[table]

    def linked_ids(self, link: Link, hub: Hub) -> DataFrame:
        """Return the linked ids, without deriving the link if its other end cannot be missing."""
        end = link.end_at(hub)
        if link.foreign_ends != [end]:
            return super().linked_ids(link, hub)
        staged_ids = (
            self._staging[link.entity]
            .select(end.column)
            .distinct()
            .toDF(hub.business_key)
        )
        return staged_ids.join(self[hub].select(hub.business_key), hub.business_key)

    def hot_ids(self, link: Link, hub: Hub) -> HotKeys:
        return self._staging.hot_keys(link.entity, link.end_at(hub).column)


class LoadedHubs(VaultTables):
    """Wraps a vault whose hubs are loaded and caches the staged ids missing from each large hub.

    There are usually few such ids, so links, side outputs and satellites can then detect missing
    parents without reading the hub or shuffling their own rows.
    """

    def __init__(self, vault: VaultTables) -> None:
        self._vault = vault
        self._locks = {
            (link, end): Lock() for link in LINKS for end in link.foreign_ends
        }
        self._parent_ids = cache(self._look_up)

    def __getitem__(self, table: VaultTable) -> DataFrame:
        return self._vault[table]

    def nearby(
        self, table: VaultTable, staging: Staging, entity: Entity, end: LinkEnd
    ) -> DataFrame:
        return self._vault.nearby(table, staging, entity, end)

    def parent_ids(
        self, link: Link, end: LinkEnd, staging: Staging
    ) -> tuple[DataFrame, bool]:
        with self._locks[link, end]:
            return self._parent_ids(link, end, staging)

    def _look_up(
        self, link: Link, end: LinkEnd, staging: Staging
    ) -> tuple[DataFrame, bool]:
        hub_ids = get_hub_ids(link, end, staging, self)
        if can_broadcast_ids(hub_ids):
            return hub_ids, True
        staged_ids = staging[link.entity].select(end.column).dropna().distinct()
        return materialize(filter_new_rows(staged_ids, hub_ids, [end.column])), False


def as_activity_staging(vault: VaultTables) -> Staging:
    """Expose the vault's users, groups, events and messages to jobs that read from staging.

    A message's timestamp, senders and groups are separate rows, and attributes are omitted.
    """
    message_dfs = [
        vault[H_DIALOGS].select("message_id", "message_ts"),
        vault[L_USER_MESSAGE].selectExpr("message_id", "user_id as message_from"),
        vault[L_GROUPS_DIALOGS].selectExpr("message_id", "group_id as message_group"),
    ]
    hub_dfs = {
        hub.entity: vault[hub].withColumnRenamed(hub.business_key, "id")
        for hub in (H_USERS, H_GROUPS)
    }
    events = vault[S_AUTH_HISTORY].withColumnRenamed("event_dt", "datetime")
    return Staging.of(hub_dfs | {DIALOGS: union_all(message_dfs), GROUP_LOG: events})


def build_candidate_rows(
    table: VaultTable, staging: Staging, vault: VaultTables
) -> DataFrame:
    """Build a table's candidate rows from staging. Its parent tables must already be loaded."""
    if isinstance(table, Hub):
        return build_hub_rows(table, staging)
    if isinstance(table, Link):
        return link_rows(table, staging, vault)
    if table is S_ADMINS:
        return build_admin_rows(vault)
    if table is S_AUTH_HISTORY:
        return build_auth_history_rows(staging, vault)
    return build_attribute_rows(table, staging)


def build_hub_rows(hub: Hub, staging: Staging) -> DataFrame:
    """Return one row per id, with its earliest staged timestamp."""
    entity = hub.entity
    ids = staging[entity].groupBy(entity.id_column).agg(F.min(entity.time_column))
    renamed = ids.toDF(hub.business_key, entity.time_column)
    return renamed.select(hub_key(hub.business_key).alias(hub.hash_key), "*")


def link_rows(
    link: Link, staging: Staging, vault: VaultTables, stored: DataFrame | None = None
) -> DataFrame:
    """Return one row per distinct pair of ids found in the hubs, excluding ``stored`` pairs."""
    columns = link.staged_columns
    pairs = staging[link.entity].select(*columns).dropna().distinct()
    if stored is not None:
        # Filter first to reuse the partitioning above and join only new pairs to the hubs.
        pairs = filter_new_rows(
            pairs, stored.select(*link.business_keys).toDF(*columns), columns
        )
    valid_pairs = filter_known_parents(pairs, link, staging, vault).select(*columns)
    return with_link_keys(valid_pairs.toDF(*link.business_keys), link)


def with_link_keys(df: DataFrame, link: Link) -> DataFrame:
    """Add the link and hub hash keys to a DataFrame that contains the link's business keys."""
    hub_keys = {hub.hash_key: hub_key(hub.business_key) for hub in link.parents}
    return df.withColumns({link.hash_key: link_key(*hub_keys.values()), **hub_keys})


def build_attribute_rows(satellite: Satellite, staging: Staging) -> DataFrame:
    """Return one row per staged row of the hub's entity, including duplicates and conflicts."""
    hub = satellite.parent
    staged = staging[hub.entity].withColumnRenamed(
        hub.entity.id_column, hub.business_key
    )
    hash_key = hub_key(hub.business_key).alias(satellite.hash_key)
    return staged.select(hash_key, hub.business_key, *satellite.attributes)


def find_unstaged_keys(hub: Hub, stored: DataFrame, staging: Staging) -> DataFrame:
    """Return the keys of the stored hub rows that are absent from staging."""
    staged_ids = with_id_join_hint(
        build_hub_rows(hub, staging).select(hub.business_key)
    )
    unstaged_ids = stored.select(hub.business_key).join(
        staged_ids, hub.business_key, "left_anti"
    )
    return unstaged_ids.withColumn(hub.hash_key, hub_key(hub.business_key))


def build_admin_rows(vault: VaultTables) -> DataFrame:
    """Return one row per current or former admin link, effective from the group's registration."""
    groups = vault[H_GROUPS].selectExpr("group_id", "registration_dt as admin_from")
    hot_keys = vault.hot_ids(L_ADMINS, H_GROUPS)
    admins = salted_join(
        vault[L_ADMINS], groups, "group_id", "left", hot_keys, right_is_ids=True
    )
    return admins.selectExpr(
        "hk_l_admin_id as hk_admin_id",
        *L_ADMINS.business_keys,
        "true as is_admin",
        "admin_from",
    )


def build_auth_history_rows(staging: Staging, vault: VaultTables) -> DataFrame:
    """Return one row per distinct event of a known user in a known group, ignoring the log id."""
    link = L_USER_GROUP_ACTIVITY
    events = staging.group_log.selectExpr(
        "user_id", "group_id", "user_id_from", "event", "datetime as event_dt"
    )
    return with_link_keys(
        filter_known_parents(events.distinct(), link, staging, vault), link
    )


def unresolved_rows(link: Link, staging: Staging, vault: VaultTables) -> DataFrame:
    """Return the staged rows that cannot be linked because a parent is null or not in its hub."""
    flagged = flag_parents(
        staging[link.entity].select(*link.set_aside), link, staging, vault
    )
    any_missing = " or ".join(
        f"not {known_flag_name(end)}" for end in link.foreign_ends
    )
    return flagged.filter(any_missing).select(*link.set_aside)


def filter_known_parents(
    df: DataFrame, link: Link, staging: Staging, vault: VaultTables
) -> DataFrame:
    """Keep the rows whose parents all exist in the hubs.

    ``df`` must contain distinct rows derived from the link's entity.
    """
    for end in link.foreign_ends:
        hot_keys = staging.hot_keys(link.entity, end.column)
        ids, are_known = vault.parent_ids(link, end, staging)
        non_null = df.filter(F.isnotnull(end.column))
        how = "left_semi" if are_known else "left_anti"
        df = salted_join(
            non_null, ids, end.column, how, hot_keys, distinct=True, right_is_ids=True
        )
    return df


def flag_parents(
    df: DataFrame, link: Link, staging: Staging, vault: VaultTables
) -> DataFrame:
    """Add a ``<column>_known`` flag for each foreign key to rows of the link's entity."""
    for end in link.foreign_ends:
        flag = known_flag_name(end)
        ids, are_known = vault.parent_ids(link, end, staging)
        flagged_ids = ids.withColumn(flag, F.lit(are_known))
        hot_keys = staging.hot_keys(link.entity, end.column)
        df = salted_join(
            df, flagged_ids, end.column, "left", hot_keys, right_is_ids=True
        )
        df = df.withColumn(
            flag, F.isnotnull(end.column) & F.coalesce(flag, F.lit(not are_known))
        )
    return df


def known_flag_name(end: LinkEnd) -> str:
    return f"{end.column}_known"


def get_hub_ids(
    link: Link, end: LinkEnd, staging: Staging, vault: VaultTables
) -> DataFrame:
    """Return the hub ids that a link end's staged column may reference, aliased to that column."""
    hub_rows = vault.nearby(end.hub, staging, link.entity, end)
    return hub_rows.select(end.hub.business_key).toDF(end.column)
