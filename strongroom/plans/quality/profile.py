"""Data profiling for staging tables, per column and per delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strongroom.functions.keys import row_hash
from strongroom.functions.times import timestamp_array
from strongroom.model.entities import Entity
from strongroom.model.tables import STRING
from strongroom.sources.staging import Staging


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute per-column row, null and exact distinct counts, top frequency and max string bytes.

    Each column is a separate grouping set, so all columns are profiled in a single scan.
    """
    columns = df.columns
    column_name = F.coalesce(*(F.when(F.grouping(name) == 0, name) for name in columns))
    value_counts = df.groupingSets([[name] for name in columns], *columns).agg(
        column_name.alias("column_name"), F.count("*").alias("_rows")
    )

    # Columns outside the grouping set are null, so any non-null value is from the profiled column.
    has_value = F.expr(" or ".join(f"`{name}` is not null" for name in columns))
    byte_lengths = [
        F.octet_length(name) for name, dtype in df.dtypes if dtype == STRING
    ]
    profiles = value_counts.groupBy("column_name").agg(
        F.sum("_rows").alias("row_count"),
        F.sum(F.when(~has_value, F.col("_rows"))).alias("null_count"),
        F.count_if(has_value).alias("distinct_count"),
        F.max(F.when(has_value, F.col("_rows"))).alias("top_count"),
        F.max(F.coalesce(*byte_lengths, F.lit(None).cast("int"))).alias("max_bytes"),
    )
    all_columns = df.sparkSession.tvf.explode(F.lit(columns)).toDF("column_name")
    count_columns = ["row_count", "null_count", "distinct_count", "top_count"]
    return all_columns.join(profiles, "column_name", "left").fillna(0, count_columns)


def profile_deliveries(staging: Staging, entity: Entity) -> DataFrame:
    """Count the rows and the new, resent, conflicting and late-arriving keys in each delivery.

    A key conflicts if the delivery contains differing rows for it. A new key is late if it is dated
    before the previous delivery, which should therefore have included it.
    """
    key = entity.id_column
    # Compare rows by hash to avoid shuffling their text.
    content_hash = row_hash(entity.field_names)
    key_stats = (
        staging[entity]
        .groupBy(key, "batch_dt")
        .agg(
            F.count("*").alias("rows"),
            (F.min(content_hash) != F.max(content_hash)).alias("conflicts"),
            F.min(entity.time_column).alias("earliest"),
        )
    )

    is_new = F.col("batch_dt") == F.min("batch_dt").over(Window.partitionBy(key))
    batch_dates = timestamp_array(staging.delivery_dates(entity))
    previous_batch_dt = F.get(
        batch_dates, (F.array_position(batch_dates, F.col("batch_dt")) - 2).cast("int")
    )
    return (
        key_stats.withColumn("is_new", is_new)
        .groupBy("batch_dt")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count_if("is_new").alias("new_keys"),
            F.count_if(~F.col("is_new")).alias("resent_keys"),
            F.count_if("conflicts").alias("conflicting_keys"),
            F.count_if(F.col("is_new") & (F.col("earliest") < previous_batch_dt)).alias(
                "late_keys"
            ),
        )
    )
