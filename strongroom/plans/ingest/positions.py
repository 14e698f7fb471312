"""Compute the line number and byte offset of each rejected line within its extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strongroom.model.entities import Entity
from strongroom.model.tables import BIGINT, STRING, TableSpec
from strongroom.operators.parsing import parse_lines, get_rejected_rows
from strongroom.sources.extracts import Landing, parse_extract_and_part
from strongroom.sources.scratch import materialize

_BLOCK_KEY = ["source_file", "block_start"]


def build_located_rejects_spec(entity: Entity) -> TableSpec:
    position_columns = {"file_name": STRING, "line_no": BIGINT, "byte_offset": BIGINT}
    return TableSpec(
        f"{entity.name}_located",
        position_columns | {"raw_line": STRING, "reason": STRING},
    )


def locate_rejects(landing: Landing, entity: Entity) -> DataFrame:
    """Return rejects with ``file_name``, 1-based ``line_no``, ``byte_offset`` and ``reason``.

    Offsets refer to the decompressed text, excluding a byte-order mark at the start of a delivered
    file. Running totals are computed per block, so no file is sorted as a whole. This still
    shuffles the length of every line, which is why a load records only the block by default.
    """
    lines_df = parse_lines(landing.lines(entity), entity).select(
        *_BLOCK_KEY,
        F.monotonically_increasing_id().alias("number"),
        (F.octet_length("raw_line") + len(landing.line_end)).alias("size"),
        F.when(F.isnotnull("reason"), F.col("raw_line")).alias("raw_line"),
        "reason",
    )
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("number")
    running_totals = {
        "lines": F.row_number().over(block_window),
        "bytes": F.sum("size").over(block_window),
    }
    totals_df = lines_df.withColumns(
        running_totals | {"is_last": F.isnull(F.lead("number").over(block_window))}
    )
    totals_df = materialize(totals_df.filter("is_last or reason is not null"))

    extract, part = parse_extract_and_part()
    extract_window = Window.partitionBy(extract).orderBy(part, *_BLOCK_KEY)
    block_offsets = [
        (F.sum(name).over(extract_window) - F.col(name)).alias(f"{name}_before")
        for name in running_totals
    ]
    blocks_df = totals_df.filter("is_last").select(*_BLOCK_KEY, *block_offsets)
    file_blocks_df = blocks_df.join(landing.files(entity), "source_file")
    return (
        get_rejected_rows(totals_df)
        .join(file_blocks_df, _BLOCK_KEY)
        .selectExpr(
            "file_name",
            "lines_before + lines as line_no",
            "bytes_before + bytes - size as byte_offset",
            "raw_line",
            "reason",
        )
    )
