"""The four things that the messenger exports: users, groups, dialogs and the group log."""

from __future__ import annotations

from dataclasses import dataclass

from strongroom.model.tables import BIGINT, BOOLEAN, INT, STRING, TIMESTAMP, TableSpec

# The group log's events that change membership. They compare exactly: "ADD" is another event.
ADD = "add"
CREATE = "create"
LEAVE = "leave"

# Any integer is loaded as an age; reports and models take greater ones for unknown.
MAX_PLAUSIBLE_AGE = 119

# Where a loaded row came from. Only archived lines bring a line id with them.
LINEAGE_COLUMNS = {"source_file": STRING, "line_id": BIGINT}


@dataclass(frozen=True)
class Field:
    """One field of an extract line. Text beyond ``max_bytes`` of UTF-8 is cut off."""

    name: str
    type: str
    required: bool = False
    max_bytes: int | None = None


@dataclass(frozen=True)
class Entity:
    """One kind of extract, and the tables that loading it fills.

    Attributes:
        fields: The fields of a line, in file order.
        id_column: The column that identifies a record; generated at load if no field holds it.
        time_column: When the record came into being.
        tiered: Whether the staging table is partitioned by the date tier of that time.
        then_by: What orders staged rows with the same id.
    """

    name: str
    fields: tuple[Field, ...]
    id_column: str
    time_column: str
    tiered: bool = True
    then_by: tuple[str, ...] = ()

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def generates_ids(self) -> bool:
        return self.id_column not in self.field_names

    @property
    def record_columns(self) -> dict[str, str]:
        """The id and the fields."""
        return {self.id_column: BIGINT} | {
            field.name: field.type for field in self.fields
        }

    @property
    def staged_columns(self) -> dict[str, str]:
        """A record and the stamp of the delivery that brought it."""
        return self.record_columns | {"batch_dt": TIMESTAMP}

    @property
    def staging_table(self) -> TableSpec:
        """Partitioned by delivery first, so that loading one does not read the others."""
        return TableSpec(
            f"stg_{self.name}",
            self.staged_columns | LINEAGE_COLUMNS,
            partition_by=("batch_dt",),
            segment_by=self.id_column,
            tier_column=self.time_column if self.tiered else None,
            sort_by=(self.id_column, *self.then_by),
        )

    @property
    def rejects_table(self) -> TableSpec:
        """Each refused line with its origin and the reason.

        For a landed file, ``line_id`` counts from 1 in the block at byte ``block_start``. A block's
        first line is the file's first, or else the first to begin after that byte.
        """
        line = {
            "block_start": BIGINT,
            "raw_line": STRING,
            "field_count": INT,
            "reason": STRING,
        }
        return TableSpec(f"{self.name}_rejects", LINEAGE_COLUMNS | line)

    @property
    def rejected_lines_table(self) -> TableSpec:
        """The refused lines as plain text, ready to be mended and delivered again."""
        return TableSpec(
            f"{self.name}_rejected_lines", {"raw_line": STRING}, format="text"
        )


# The layout of the extract files: field order, types and text limits in bytes.
USERS = Entity(
    "users",
    (
        Field("id", BIGINT, required=True),
        Field("chat_name", STRING, max_bytes=200),
        Field("registration_dt", TIMESTAMP),
        Field("country", STRING, max_bytes=200),
        Field("age", BIGINT),
    ),
    id_column="id",
    time_column="registration_dt",
    tiered=False,
)
GROUPS = Entity(
    "groups",
    (
        Field("id", BIGINT, required=True),
        Field("admin_id", BIGINT),
        Field("group_name", STRING, max_bytes=100),
        Field("registration_dt", TIMESTAMP),
        Field("is_private", BOOLEAN),
    ),
    id_column="id",
    time_column="registration_dt",
    then_by=("admin_id",),
)
DIALOGS = Entity(
    "dialogs",
    (
        Field("message_id", BIGINT, required=True),
        Field("message_ts", TIMESTAMP),
        Field("message_from", BIGINT),
        Field("message_to", BIGINT),
        Field("message", STRING, max_bytes=1000),
        Field("message_group", BIGINT),
    ),
    id_column="message_id",
    time_column="message_ts",
)
GROUP_LOG = Entity(
    "group_log",
    (
        Field("group_id", BIGINT),
        Field("user_id", BIGINT),
        Field("user_id_from", BIGINT),
        Field("event", STRING, max_bytes=100),
        Field("datetime", TIMESTAMP),
    ),
    id_column="id",
    time_column="datetime",
)

ENTITIES = (USERS, GROUPS, DIALOGS, GROUP_LOG)
