"""Tables hash-partitioned into segments and sorted within each segment.

A key lookup reads one segment and skips most of its row groups, and two tables with the same
segmentation can be merged segment by segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from strongroom.functions.keys import segment_id
from strongroom.operators.skew import deterministic_salt
from strongroom.sources.scratch import materialize
from strongroom.sources.warehouse import SEGMENT


def write_segments(df: DataFrame, folder: str, key: str, num_segments: int) -> None:
    """Write the rows to a new directory, partitioned by segment and sorted by key.

    The sort uses range partitioning, so a segment may span several files, ordered by part number.
    This keeps tasks balanced when there are few segments or a key is heavily skewed.
    """
    if num_segments < 2:
        raise ValueError(
            f"A segmented table needs at least 2 segments, not {num_segments}."
        )
    # Salting the sort key lets a hot key's rows span several range partitions.
    salted_df = df.withColumns(
        {SEGMENT: segment_id(key, num_segments), "_tie": deterministic_salt(df)}
    )
    salted_df.orderBy(SEGMENT, key, "_tie").drop("_tie").write.partitionBy(
        SEGMENT
    ).parquet(folder)


def read_segments(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the rows with their ``segment`` and ``row_no``, the 1-based position in the segment.

    The position is derived from the row's index in its file plus the row counts of the segment's
    preceding files, so only the file list needs sorting, not the rows.
    """
    segmented_schema = StructType(list(schema)).add(SEGMENT, IntegerType())
    segmented_df = spark.read.schema(segmented_schema).parquet(folder)
    indexed_df = segmented_df.selectExpr(
        "*", "_metadata.file_name as _file", "_metadata.row_index as _index"
    )

    part_number = F.regexp_extract("_file", r"^part-(\d+)", 1).cast("int")
    file_window = Window.partitionBy(SEGMENT).orderBy(part_number, "_file")
    row_offset = F.sum("count").over(file_window) - F.col("count")
    offsets_df = (
        indexed_df.groupBy(SEGMENT, "_file")
        .count()
        .withColumn("_rows_before", row_offset)
    )

    row_no = F.expr("_rows_before + _index + 1").alias("row_no")
    # Materialize the offsets so Spark knows their size and can broadcast them to avoid a shuffle.
    return indexed_df.join(materialize(offsets_df), [SEGMENT, "_file"]).select(
        *segmented_df.columns, row_no
    )
