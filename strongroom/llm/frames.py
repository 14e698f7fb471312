"""Helpers for normalizing operator input and managing scratch space for multi-pass jobs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.sources.scratch import ScratchSpace

# Composite key: the document id (nulls first) and a text hash to distinguish rows sharing an id.
KEY = ["doc", "variant"]
KEY_SCHEMA = "doc long, variant long"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def null_to_min_long(id_col: str) -> Column:
    return F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63)))


def to_utf8_bytes(text: str | Column) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def key_columns() -> list[Column]:
    """Return the column expressions for a document's ``KEY``."""
    return [
        null_to_min_long("doc_id").alias("doc"),
        F.xxhash64(to_utf8_bytes("text")).alias("variant"),
    ]


def pack_row_struct(df: DataFrame, exclude_cols: Sequence[str] = ()) -> Column:
    """Pack the input columns into a ``row`` struct to avoid collisions with temporary columns."""
    columns = df.drop(*exclude_cols).columns
    return F.struct(
        *("`{}`".format(name.replace("`", "``")) for name in columns)
    ).alias("row")


@contextmanager
def passes(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Yield a scratch space where each pass's shuffle files are deleted once its output is written.

    Spark otherwise retains them until garbage collection, so the disks would have to hold the
    shuffle files of all passes at once. The setting is session-wide, so when operators overlap,
    only the one that enabled it restores the previous value.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with ScratchSpace(spark) as scratch:
            yield scratch
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
