r"""Parsing for the delimited line format of the extracts.

Fields are comma-separated. Escapes are resolved left to right: ``\,`` is a comma and ``\\`` is a
backslash; other backslashes and all quotes are literal. Whitespace is preserved and empty fields
are null. Spark's CSV reader only handles escapes inside quotes and does not report why it rejected
a line, so the parser is implemented with column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strongroom.functions.text import truncate_to_bytes
from strongroom.model.entities import Field
from strongroom.model.tables import BIGINT, BOOLEAN, STRING, TIMESTAMP

DELIMITER = ","

# Accepted literal formats. Spark's casts alone would also accept " 12" or "2024-1-1".
_TRUE_VALUES = ("t", "true", "y", "yes", "1")
_FALSE_VALUES = ("f", "false", "n", "no", "0")
_PATTERNS = {
    BIGINT: r"\A[+-]?\d+\z",
    TIMESTAMP: r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\z",
}

# Escape sequences are replaced with comma-free placeholders before a line is split. The marker
# itself is escaped first, so input text cannot collide with a placeholder.
_MARKER = "\x01"
_ESCAPES = (
    # (raw sequence, placeholder, unescaped value)
    (_MARKER, _MARKER + "m", _MARKER),
    ("\\\\", _MARKER + "b", "\\"),
    ("\\" + DELIMITER, _MARKER + "d", DELIMITER),
)


def split_fields(line: Column) -> Column:
    """Split a line into fields, leaving escapes as placeholders for ``field_text`` to decode."""
    for escaped, placeholder, _ in _ESCAPES:
        line = F.replace(line, F.lit(escaped), F.lit(placeholder))
    return F.split(line, DELIMITER)


def field_text(raw: Column) -> Column:
    """Unescape one element of ``split_fields``, returning null if it is empty."""
    text = raw
    for _, placeholder, unescaped in reversed(_ESCAPES):
        text = F.replace(text, F.lit(placeholder), F.lit(unescaped))
    return F.when(raw != "", text)


def parse_field(raw: Column, field: Field) -> Column:
    """Parse one element of ``split_fields`` as the field's type; null if empty or malformed."""
    if field.type == STRING:
        return field_text(raw)
    if field.type == BOOLEAN:
        lowered = F.lower(raw)
        return F.when(lowered.isin(*_TRUE_VALUES), True).when(
            lowered.isin(*_FALSE_VALUES), False
        )
    return F.when(raw.rlike(_PATTERNS[field.type]), raw.try_cast(field.type))


def is_invalid_field(raw: Column, value: Column, field: Field) -> Column:
    """Return whether a field is malformed, or required but empty."""
    return value.isNull() if field.required else value.isNull() & (raw != "")


def truncate_to_column_limit(value: Column, field: Field) -> Column:
    """Truncate a value to its staging column's byte limit, if there is one."""
    return (
        value if field.max_bytes is None else truncate_to_bytes(value, field.max_bytes)
    )
