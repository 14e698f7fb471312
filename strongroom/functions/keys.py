"""Hash keys for hubs and links, and row hashes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def hub_key(business_key: str) -> Column:
    """Return the hash key for a business key.

    XXH64 is bijective on a single 64-bit value, so distinct ids never collide at any scale.
    Casting to bigint makes the hash independent of the integer width used in staging.
    """
    return F.xxhash64(F.col(business_key).cast("bigint"))


def link_key(first_hub_key: Column | str, second_hub_key: Column | str) -> Column:
    """Return the hash key for an ordered pair of hub keys.

    Pairs that differ in only one key never collide. Others can once a link has billions of rows,
    so jobs compare the hub key pairs directly and the hash key audit checks for collisions.
    """
    return F.xxhash64(first_hub_key, second_hub_key)


def segment_id(key_col: str, num_segments: int) -> Column:
    """Return the segment (hash bucket) for an id or hash key, consistent across tables."""
    return F.pmod(hub_key(key_col), F.lit(num_segments)).cast("int")


def set_hash_terms(member_col: str) -> list[Column]:
    """Return two 64-bit hashes whose sums over distinct members fingerprint a set of any size."""
    return [F.xxhash64(F.lit(seed), member_col).cast("decimal(28)") for seed in (1, 2)]


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the columns, adding null flags because Spark's hash skips nulls."""
    return F.xxhash64(*columns, *(F.isnull(name) for name in columns))
