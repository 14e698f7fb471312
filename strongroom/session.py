"""Spark session setup for the CLI, streaming jobs and tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings that cannot be changed after the session has started.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Above 2000 partitions Spark averages shuffle block sizes, which would hide a skewed date tier.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A vault load runs the same few hundred codegen stages for every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that the cluster configuration or the caller can override.
DEFAULT_SETTINGS = {
    # Split a skewed join even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
STREAM_SETTINGS = {
    # Keys are never evicted from streaming state, so it must not be limited by the heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partition settings are left to the cluster."""
    spark = SparkSession.getActiveSession()
    if spark is None or settings:
        startup_conf = {**STARTUP_SETTINGS, **(settings or {})}
        spark = (
            SparkSession.builder.appName("strongroom")
            .config(map=startup_conf)
            .getOrCreate()
        )
    return _with_defaults(spark, DEFAULT_SETTINGS)


def build_stream_session(
    spark: SparkSession, state_partitions: int | None = None
) -> SparkSession:
    """Clone a session for streaming queries, so that their settings do not affect other jobs.

    Args:
        state_partitions: Number of state store partitions for a new stream. It cannot be changed
            once the stream has started.
    """
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    if state_partitions:
        session.conf.set("spark.sql.shuffle.partitions", state_partitions)
    return _with_defaults(session, STREAM_SETTINGS)


def _with_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> SparkSession:
    for key, value in defaults.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark
