"""Run streaming queries that write micro-batches to stored tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwork.session import STREAM_SETTINGS, defaults
from driftwork.sources.folders import scratch_scope
from driftwork.sources.stored import Layout, StoredTable, store_path
from driftwork.sources.tables import stream_table


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query. The default processes all available input and stops.

    `files_per_batch` caps the number of files per micro-batch. Set `every` to a processing-time
    interval, such as '1 minute', to keep the query running.
    """

    files_per_batch: int | None = None
    every: str | None = None


AVAILABLE_NOW = TriggerConfig()


class StreamJob:
    """Manages the sources, stored tables and checkpoint of one streaming job."""

    def __init__(
        self,
        spark: SparkSession,
        tables: str,
        store: str | None,
        name: str,
        pace: TriggerConfig,
    ):
        self._spark = spark
        self._tables = tables
        self._folder = store_path(spark, store, name)
        self._pace = pace

    def source(self, name: str, schema: str | None = None) -> DataFrame:
        """Read an input table as a streaming DataFrame."""
        return stream_table(
            self._spark, self._tables, name, self._pace.files_per_batch, schema
        )

    def table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str] = (),
        layout: Layout = Layout(),
    ) -> StoredTable:
        """Return the named stored table in this job's directory."""
        return StoredTable(self._spark, f"{self._folder}/{name}", schema, keys, layout)

    def run(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call `process_batch` with each batch's new or updated rows and its ID, and await termination.

        For stateful queries, `process_batch` must first `materialize` its input. Spark commits state
        only when the rows are read, and a replayed batch may skip all of its writes.
        """

        def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                process_batch(batch_df, batch_id)

        interval = self._pace.every
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self._folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(process_in_scratch_scope)
        )
        with defaults(self._spark, STREAM_SETTINGS):
            query = writer.start()
            try:
                query.awaitTermination()
            finally:
                query.stop()


def merge_totals(
    existing_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the non-key columns of `incoming_df` to the existing totals for each key."""
    sum_exprs = (
        F.sum(name).alias(name) for name in incoming_df.columns if name not in keys
    )
    return (
        existing_df.select(*incoming_df.columns)
        .union(incoming_df)
        .groupBy(*keys)
        .agg(*sum_exprs)
    )
