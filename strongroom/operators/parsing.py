"""From extract lines to typed rows, with a reason for every line that is refused."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.functions.line_format import (
    parse_field,
    truncate_to_column_limit,
    is_invalid_field,
    split_fields,
)
from strongroom.model.entities import Entity

WRONG_FIELD_COUNT = "field_count"


def split_lines(lines: DataFrame) -> DataFrame:
    """Add the array ``fields`` to rows that have a ``raw_line``."""
    # A generator's result is computed once per row. A plain column would be inlined into every
    # filter that mentions it, and the line split again for each field.
    return lines.withColumn(
        "fields", F.explode(F.array(split_fields(F.col("raw_line"))))
    )


def validate_fields(split: DataFrame, entity: Entity) -> DataFrame:
    """Replace ``fields`` with typed columns, ``field_count`` and ``reason``; text stays whole.

    ``reason`` is null for a good line. Otherwise it is ``field_count`` or the name of the first
    faulty field.
    """
    values, reason = _build_validation_columns(entity)
    typed = split.select("*", F.inline(F.array(values)))
    return typed.withColumns({"field_count": F.size("fields"), "reason": reason}).drop(
        "fields"
    )


def parse_lines(lines: DataFrame, entity: Entity) -> DataFrame:
    """Split and validate ``raw_line``, keeping all other columns."""
    return validate_fields(split_lines(lines), entity)


def get_valid_rows(parsed: DataFrame, entity: Entity) -> DataFrame:
    """The good lines, their text cut to the limits of the staging columns."""
    return parsed.filter(F.isnull("reason")).withColumns(fitted_columns(entity))


def get_rejected_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.isnotnull("reason"))


@cache
def fitted_columns(entity: Entity) -> dict[str, Column]:
    """What staging stores of each parsed field."""
    return {
        field.name: truncate_to_column_limit(F.col(field.name), field)
        for field in entity.fields
    }


@cache
def _build_validation_columns(entity: Entity) -> tuple[Column, Column]:
    """Built once, since that takes a stream's small increments longer than running them."""
    raw = {
        field: F.get("fields", position) for position, field in enumerate(entity.fields)
    }
    values = F.struct(
        *(parse_field(raw[field], field).alias(field.name) for field in raw)
    )

    reason = F.when(F.size("fields") != len(entity.fields), WRONG_FIELD_COUNT)
    for field in entity.fields:
        reason = reason.when(
            is_invalid_field(raw[field], F.col(field.name), field), field.name
        )
    return values, reason
