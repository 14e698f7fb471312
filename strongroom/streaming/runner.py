"""Helpers for running streaming queries that write to warehouse tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from strongroom.sources.warehouse import KeyedTable, Warehouse


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, str], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or changed rows and name to ``write_batch``.

    The batch name is stable when Spark replays a micro-batch after a restart. With a trigger
    interval in ``every``, e.g. ``"1 minute"``, the query keeps running; otherwise it stops once
    it has caught up.
    """
    spark_context = warehouse.spark.sparkContext

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart at 0 with a new checkpoint, but the new query ID keeps names unique.
        write_batch(
            batch_df,
            f"{spark_context.getLocalProperty('sql.streaming.queryId')}-{batch_id}",
        )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", warehouse.path(f"_checkpoints/{name}"))
        .trigger(**trigger)
        .start()
    )


def upsert_changes(table: KeyedTable, changed: DataFrame, batch: str) -> None:
    """Upsert the output of a stateful micro-batch.

    Spark commits state while computing the rows, so a replayed micro-batch must be evaluated
    even if the table already contains it.
    """
    if batch in table.batches():
        changed.write.format("noop").mode("append").save()
    else:
        table.upsert(changed, batch)
