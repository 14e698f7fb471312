"""The Data Vault model: three hubs, four links and seven satellites.

Links and satellites store business keys alongside their hash keys. Queries can then identify or
filter rows without joining to a hub, and a link hash collision cannot conflate two pairs.

Tables are segmented by hash key, so satellite rows share their parent's segment. Within a load,
files are sorted by the ID that loads and reports filter on, so scans can skip most of the data.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from strongroom.model.entities import DIALOGS, GROUP_LOG, GROUPS, USERS, Entity
from strongroom.model.tables import BIGINT, BOOLEAN, STRING, TIMESTAMP, TableSpec

LOAD_COLUMNS = {"load_dt": TIMESTAMP, "load_src": STRING}


def _vault_spec(
    name: str, columns: Mapping[str, str], segment_by: str | None = None, *sort_by: str
) -> TableSpec:
    return TableSpec(
        name,
        {**columns, **LOAD_COLUMNS},
        segment_by=segment_by,
        tier_column="load_dt",
        stamped=True,
        sort_by=("load_dt", *sort_by) if sort_by else (),
    )


@dataclass(frozen=True, eq=False)
class Hub:
    """A hub table: one row per business key of an entity, with the record's creation time."""

    name: str
    entity: Entity
    hash_key: str
    business_key: str

    @property
    def parents(self) -> tuple[()]:
        return ()

    @property
    def business_keys(self) -> list[str]:
        return [self.business_key]

    @property
    def lead(self) -> LinkEnd:
        """The business key that the table is sorted by, and its source column in staging."""
        return LinkEnd(self.entity.id_column, self)

    @property
    def spec(self) -> TableSpec:
        keys = {self.hash_key: BIGINT, self.business_key: BIGINT}
        columns = keys | {self.entity.time_column: TIMESTAMP}
        return _vault_spec(self.name, columns, self.hash_key, self.business_key)


@dataclass(frozen=True)
class LinkEnd:
    """One end of a link: a staging column and the hub it references."""

    column: str
    hub: Hub


@dataclass(frozen=True, eq=False)
class Link:
    """A link table: one row per pair of hub rows related by a staged row of ``entity``.

    Attributes:
        ends: The two ends, in the order their keys are hashed.
        set_aside: Staging columns saved to the unresolved table when a row's parent is missing.
            If empty, the link is optional and such rows are skipped.
        segment_by: The key to segment the table by. Defaults to the link's hash key.
    """

    name: str
    entity: Entity
    hash_key: str
    ends: tuple[LinkEnd, LinkEnd]
    set_aside: tuple[str, ...] = ()
    segment_by: str | None = None

    @property
    def parents(self) -> tuple[Hub, ...]:
        return tuple(end.hub for end in self.ends)

    @property
    def business_keys(self) -> list[str]:
        return [hub.business_key for hub in self.parents]

    @property
    def staged_columns(self) -> list[str]:
        return [end.column for end in self.ends]

    @property
    def foreign_ends(self) -> list[LinkEnd]:
        """The foreign key ends, which may be unresolved. A row's own ID resolves once hubs load."""
        return [end for end in self.ends if end.hub.entity is not self.entity]

    @property
    def lead(self) -> LinkEnd:
        """The end that the table is sorted by: the staged row's own ID, otherwise the last end."""
        return next(
            (end for end in self.ends if end not in self.foreign_ends), self.ends[-1]
        )

    @property
    def spec(self) -> TableSpec:
        keys = (
            self.hash_key,
            *(hub.hash_key for hub in self.parents),
            *self.business_keys,
        )
        segment_by = self.segment_by or self.hash_key
        sort_by = self.lead.hub.business_key
        return _vault_spec(self.name, dict.fromkeys(keys, BIGINT), segment_by, sort_by)

    @property
    def unresolved_spec(self) -> TableSpec:
        columns = {name: self.entity.record_columns[name] for name in self.set_aside}
        return _vault_spec(f"{self.name}_unresolved", columns)

    def end_at(self, hub: Hub) -> LinkEnd:
        return self.ends[self.parents.index(hub)]

    def reference_to(self, parent: Hub | Link) -> str:
        """Return the name of the column that holds the parent's hash key."""
        return parent.hash_key


@dataclass(frozen=True, eq=False)
class Satellite:
    """Attributes of a hub or link, appended on every load. ``hash_key`` references the parent."""

    name: str
    parent: Hub | Link
    hash_key: str
    attributes: Mapping[str, str]

    @property
    def parents(self) -> tuple[Hub | Link]:
        return (self.parent,)

    @property
    def spec(self) -> TableSpec:
        keys = dict.fromkeys((self.hash_key, *self.parent.business_keys), BIGINT)
        sort_by = self.parent.lead.hub.business_key
        return _vault_spec(
            self.name, {**keys, **self.attributes}, self.hash_key, sort_by
        )

    def reference_to(self, parent: Hub | Link) -> str:
        """Return the name of the column that holds the parent's hash key."""
        return self.hash_key


VaultTable = Hub | Link | Satellite


def _hub_satellite(name: str, hub: Hub, *attributes: str) -> Satellite:
    types = {
        attribute: hub.entity.record_columns[attribute] for attribute in attributes
    }
    return Satellite(name, hub, hub.hash_key, types)


# Vault table definitions: names, keys and attributes.
H_USERS = Hub("h_users", USERS, "hk_user_id", "user_id")
H_GROUPS = Hub("h_groups", GROUPS, "hk_group_id", "group_id")
H_DIALOGS = Hub("h_dialogs", DIALOGS, "hk_message_id", "message_id")

L_USER_MESSAGE = Link(
    "l_user_message",
    DIALOGS,
    "hk_l_user_message",
    (LinkEnd("message_id", H_DIALOGS), LinkEnd("message_from", H_USERS)),
    set_aside=(
        "message_id",
        "message_ts",
        "message_from",
        "message_to",
        "message_group",
    ),
    segment_by=H_USERS.hash_key,
)
L_GROUPS_DIALOGS = Link(
    "l_groups_dialogs",
    DIALOGS,
    "hk_l_groups_dialogs",
    (LinkEnd("message_group", H_GROUPS), LinkEnd("message_id", H_DIALOGS)),
)
L_ADMINS = Link(
    "l_admins",
    GROUPS,
    "hk_l_admin_id",
    (LinkEnd("id", H_GROUPS), LinkEnd("admin_id", H_USERS)),
    set_aside=tuple(GROUPS.record_columns),
)
L_USER_GROUP_ACTIVITY = Link(
    "l_user_group_activity",
    GROUP_LOG,
    "hk_l_user_group_activity",
    (LinkEnd("user_id", H_USERS), LinkEnd("group_id", H_GROUPS)),
    set_aside=tuple(GROUP_LOG.record_columns),
)

S_USER_SOCDEM = _hub_satellite("s_user_socdem", H_USERS, "country", "age")
S_USER_CHATINFO = _hub_satellite("s_user_chatinfo", H_USERS, "chat_name")
S_GROUP_NAME = _hub_satellite("s_group_name", H_GROUPS, "group_name")
S_GROUP_PRIVATE_STATUS = _hub_satellite(
    "s_group_private_status", H_GROUPS, "is_private"
)
S_DIALOG_INFO = _hub_satellite(
    "s_dialog_info", H_DIALOGS, "message", "message_from", "message_to"
)
S_ADMINS = Satellite(
    "s_admins", L_ADMINS, "hk_admin_id", {"is_admin": BOOLEAN, "admin_from": TIMESTAMP}
)
S_AUTH_HISTORY = Satellite(
    "s_auth_history",
    L_USER_GROUP_ACTIVITY,
    "hk_l_user_group_activity",
    {"user_id_from": BIGINT, "event": STRING, "event_dt": TIMESTAMP},
)

HUBS = (H_USERS, H_GROUPS, H_DIALOGS)
LINKS = (L_USER_MESSAGE, L_GROUPS_DIALOGS, L_ADMINS, L_USER_GROUP_ACTIVITY)
SATELLITES = (
    S_USER_SOCDEM,
    S_USER_CHATINFO,
    S_GROUP_NAME,
    S_GROUP_PRIVATE_STATUS,
    S_DIALOG_INFO,
    S_ADMINS,
    S_AUTH_HISTORY,
)

VAULT_TABLES = (*HUBS, *LINKS, *SATELLITES)
MEMBERSHIP_TABLES = (L_USER_GROUP_ACTIVITY, S_AUTH_HISTORY)
CORE_TABLES = tuple(table for table in VAULT_TABLES if table not in MEMBERSHIP_TABLES)


def with_ancestors(tables: Iterable[VaultTable]) -> list[VaultTable]:
    """Return the tables and every hub and link they depend on, in load order."""
    required = set(tables)
    for table in reversed(VAULT_TABLES):
        if table in required:
            required.update(table.parents)
    return [table for table in VAULT_TABLES if table in required]
