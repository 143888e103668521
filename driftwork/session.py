"""SparkSession configuration for driftwork jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Streaming jobs rely on these settings and apply them unless the session already sets them.
STREAM_SETTINGS = {
    # The default, INT96, has no column statistics for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Processed request IDs outgrow the default on-heap state store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SETTINGS = {
    **STREAM_SETTINGS,
    # Results do not depend on the time zone, but UTC displays timestamps as they are stored.
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when all partitions on one side are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Payloads and curves are compute-heavy for their size, so coalesce less aggressively.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A single job can exceed the default of 100 generated classes, and streams reuse theirs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `spark-submit` sets the master, resources and shared directory."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
