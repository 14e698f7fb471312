"""Inspect extract lines without loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.model.entities import Entity
from strongroom.operators.parsing import fitted_columns, parse_lines
from strongroom.operators.rows import top_per_key

PREVIEW_LINES = 10


def get_first_lines(lines_df: DataFrame, num_lines: int = PREVIEW_LINES) -> DataFrame:
    """Return the first lines of each file by ``line_id``, unparsed and numbered from 1."""
    preview_df = top_per_key(
        lines_df, ["source_file"], ["line_id"], num_lines, "line_no"
    )
    return preview_df.selectExpr("source_file as file_name", "line_no", "raw_line")


def find_truncated_values(archived_df: DataFrame, entity: Entity) -> DataFrame:
    """Find values in valid lines that exceed their byte limit, and the text left after loading."""
    limited_fields = [field for field in entity.fields if field.max_bytes]
    # A line within the smallest limit cannot hold an oversized value, so most lines skip parsing.
    min_byte_limit = min(field.max_bytes for field in limited_fields)
    long_lines_df = archived_df.filter(F.octet_length("raw_line") > min_byte_limit)
    valid_df = parse_lines(long_lines_df, entity).filter(F.isnull("reason"))

    field_structs = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.octet_length(field.name).alias("original_bytes"),
            fitted_columns(entity)[field.name].alias("kept_text"),
        )
        for field in limited_fields
    ]
    return (
        valid_df.select("line_id", F.inline(F.array(*field_structs)))
        .withColumn("kept_bytes", F.octet_length("kept_text"))
        .filter("kept_bytes < original_bytes")
        .select("line_id", "column_name", "original_bytes", "kept_bytes", "kept_text")
    )
