"""Synthetic test tables. All names, messages and malformed lines are fictitious."""

from __future__ import annotations

import gzip
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from strongroom.model.entities import ENTITIES, Entity
from strongroom.model.tables import schema_ddl
from strongroom.sources.staging import Staging

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_ARCHIVE_COLUMNS = {"line_id": "bigint", "file_name": "string", "raw_line": "string"}

LOAD_TIMESTAMPS = [
    datetime(2023, 4, 1),
    datetime(2024, 1, 1),
    datetime(2024, 1, 1, 0, 0, 0, 1),
    datetime(2024, 7, 1),
]
HOT_USER, HOT_GROUP = 100, 7

_TEXTS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "é",
    "я",
    "～",
    "😀",
    "a,b",
    "a\\",
    '"q"',
    "\x01d",
]
_EVENTS = ["add"] * 6 + ["leave"] * 3 + ["create", "ADD", "add ", "ban"]

# Tier, range and training period boundaries, DST transitions and implausible timestamps.
_TIMESTAMPS = [
    datetime(1, 1, 9),
    datetime(1970, 1, 1),
    datetime(2022, 12, 15),
    datetime(2023, 1, 1),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 11, 4, 12),
    datetime(2023, 12, 1),
    datetime(2024, 1, 1),
    datetime(2024, 3, 9, 2, 30),
    datetime(2024, 5, 1),
    datetime(2024, 5, 10),
    datetime(2024, 6, 1),
    datetime(2030, 1, 1),
]
_HOURS = [0, 0, 1, 23, 24, 25, 168, 720]

_FILE_NAMES = ["a.csv", "B.csv", "b 1+%é*[x].csv", "_late/c.csv"]
_BAD_VALUES = [
    "",
    " 1",
    "+5",
    "1.0",
    "١",
    "NULL",
    "9223372036854775808",
    "2023-02-29 00:00:00",
    "2023-01-01 24:00:00",
    "2023-01-01T00:00:00",
    "0000-01-01 00:00:00",
    "2023-01-01 00:00:00.1234567",
    "YES",
    "x,y",
    '"x, ""y"""',
    "x\\",
    "x\r",
    "я" * 600,
    "a" + "😀" * 300,
    "�" * 400,
]


def make_arrow_table(columns: Mapping[str, str], rows: Sequence[tuple]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def make_dataframe(
    spark: SparkSession, columns: Mapping[str, str] | str, rows: Sequence
) -> DataFrame:
    """Create a DataFrame; ``columns`` is a name-to-type mapping or ``"name type, name type"``."""
    if isinstance(columns, str):
        columns = dict(column.split() for column in columns.split(","))
    return spark.createDataFrame(make_arrow_table(columns, rows), schema_ddl(columns))


def staging(spark: SparkSession, **rows: Sequence[tuple]) -> Staging:
    """Build a Staging from rows keyed by entity name. Omitted entities get empty tables."""
    return Staging(
        lambda entity: make_dataframe(
            spark, entity.staged_columns, rows.get(entity.name, [])
        )
    )


def write_files(folder: Path, lines_by_name: Mapping[str, Sequence[str]]) -> str:
    for name, lines in lines_by_name.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        content = "".join(f"{line}\n" for line in lines).encode()
        (folder / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    return str(folder)


def write_tables(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all eight tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for entity in ENTITIES:
        for name, columns in (
            (entity.staging_table.name, entity.staged_columns),
            (f"{entity.name}_csv", _ARCHIVE_COLUMNS),
        ):
            pq.write_table(
                make_arrow_table(columns, tables.get(name, [])),
                folder / f"{name}.parquet",
            )
    return str(folder)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate tables with few distinct IDs and timestamps to force ties and conflicts.

    About a third of the rows use hot keys.
    """
    rng = random.Random(seed)
    user_ids = [HOT_USER, -3, 0, 2**63 - 1, *range(1, 50)]
    group_ids = [HOT_GROUP, -(2**63), *range(10, 28)]

    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    def random_ts():
        offset = timedelta(
            hours=rng.choice(_HOURS), microseconds=rng.choice([0, 0, 0, 1, -1])
        )
        return maybe_null(rng.choice(_TIMESTAMPS) + offset)

    def random_user():
        return maybe_null(
            HOT_USER if rng.random() < 0.35 else rng.choice([*user_ids, 998, 999])
        )

    def random_group():
        return maybe_null(
            HOT_GROUP if rng.random() < 0.35 else rng.choice([*group_ids, 998])
        )

    def random_text():
        return maybe_null(rng.choice(_TEXTS))

    def random_message_id():
        return 5 if rng.random() < 0.08 else rng.randrange(500)

    ages = [-1, 0, 19, 20, 119, 120, 2**62]
    records = {
        "users": [
            (
                rng.choice(user_ids),
                random_text(),
                random_ts(),
                random_text(),
                maybe_null(rng.choice(ages)),
            )
            for _ in range(130)
        ]
        + [(HOT_USER, "bot", random_ts(), None, None)] * 60,
        "groups": [
            (
                rng.choice(group_ids),
                random_user(),
                random_text(),
                random_ts(),
                maybe_null(rng.random() < 0.5),
            )
            for _ in range(45)
        ]
        + [(HOT_GROUP, HOT_USER, "all", _TIMESTAMPS[0], False)] * 20,
        "dialogs": [
            (
                random_message_id(),
                random_ts(),
                random_user(),
                random_user(),
                random_text(),
                rng.choice([None, random_group(), random_group()]),
            )
            for _ in range(600)
        ],
        "group_log": [
            (
                random_group(),
                random_user(),
                random_user(),
                maybe_null(rng.choice(_EVENTS)),
                random_ts(),
            )
            for _ in range(700)
        ],
    }
    # Ensure some users never send a message.
    records["dialogs"] = [
        row for row in records["dialogs"] if row[2] not in range(30, 50)
    ]

    tables = {}
    for entity in ENTITIES:
        rows = records[entity.name]
        rows += rng.choices(rows, k=len(rows) // 5)
        tables[f"{entity.name}_csv"] = _make_archive_rows(entity, rows, rng)
        if entity.generates_ids:
            rows = [(3 * index - 50, *row) for index, row in enumerate(rows)]
        tables[entity.staging_table.name] = [
            (*row, rng.choice(LOAD_TIMESTAMPS)) for row in rows
        ]
    return tables


def _make_archive_rows(
    entity: Entity, records: Sequence[tuple], rng: random.Random
) -> list[tuple]:
    lines = [",".join(entity.field_names), "", ",,,,", ",,,,,", "\\"]
    for record in records:
        fields = [
            (
                ""
                if value is None
                else str(value).replace("\\", "\\\\").replace(",", "\\,")
            )
            for value in record
        ]
        if rng.random() < 0.4:
            fields[rng.randrange(len(fields))] = rng.choice(_BAD_VALUES)
        lines.append(",".join(fields))
    rows = [
        (7 * index, rng.choice(_FILE_NAMES), line) for index, line in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))
