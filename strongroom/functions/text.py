"""String helpers for UTF-8 byte truncation and CSV unquoting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The range of UTF-8 continuation bytes. A code point has at most three of them.
_CONTINUATION_BYTES = (b"\x80", b"\xbf")
_MAX_CONTINUATION = 3


def truncate_to_bytes(text: Column, max_bytes: int) -> Column:
    """Return the longest prefix of ``text`` within ``max_bytes`` without splitting a code point."""
    encoded = text.cast("binary")

    def get_prefix(size: int) -> Column:
        return F.substring(encoded, 1, size).cast("string")

    min_bytes = max(max_bytes - _MAX_CONTINUATION, 0)
    truncated = F.when(F.octet_length(text) <= max_bytes, text)
    for size in range(max_bytes, min_bytes, -1):
        next_byte = F.substring(encoded, size + 1, 1)
        truncated = truncated.when(
            ~next_byte.between(*_CONTINUATION_BYTES), get_prefix(size)
        )
    return truncated.otherwise(get_prefix(min_bytes))


def strip_quotes(text: Column) -> Column:
    """Remove CSV quoting from text enclosed in double quotes; return other text unchanged."""
    is_quoted = text.startswith('"') & text.endswith('"') & (F.length(text) >= 2)
    inner = F.substring(text, 2, F.length(text) - 2)
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(text)
