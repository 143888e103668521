"""Versioned result tables with atomic commits on plain Parquet.

Each write goes to a new version directory and becomes visible only once it contains an empty commit
marker. Partial writes are therefore invisible, and concurrent readers are unaffected. This module
never deletes versions; `Versions.retirable` lists those an external retention job can remove.
"""

import math
import operator
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from driftwork.operators.relational import join_hot_keys
from driftwork.sources.folders import Folder, materialize, scratch_folder, scratch_scope

COMMIT_MARKER = "_COMMITTED"

# Tiered compaction merges every 16 batches into one directory, then every 16 of those, and so on.
# Reads open few directories, and write amplification stays low.
MERGE_EVERY = 16

# Maximum rows per Parquet page, which sets the granularity of page skipping.
PAGE_ROWS = 2_000


@dataclass(frozen=True)
class Layout:
    """A table's bucketing and sort order, used to reduce the data scanned by lookups.

    Rows are hash-partitioned into `buckets` by `bucket_by`, and each file is sorted by `sort_by`.
    If batches touch many keys but few timestamps, sort by time first. The bucketing of an existing
    table cannot be changed.
    """

    bucket_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    buckets: int = 16

    def bucket(self) -> Column:
        """Return an expression for each row's bucket ID."""
        return pmod(xxhash64(*self.bucket_by), lit(self.buckets))

    def write(self, df: DataFrame, path: str, *, in_ranges: bool = False) -> None:
        """Write `df` in this layout. `in_ranges` avoids file overlap but adds a sampling pass."""
        partition_cols = ["_bucket"] if self.bucket_by else []
        if partition_cols:
            df = df.withColumn("_bucket", self.bucket())
        if sort_cols := [*partition_cols, *self.sort_by]:
            if in_ranges:
                df = df.repartitionByRange(*sort_cols)
            elif partition_cols:
                df = df.hint("rebalance", *partition_cols)
            df = df.sortWithinPartitions(*sort_cols)
        writer = df.write.option("parquet.page.row.count.limit", PAGE_ROWS)
        writer.partitionBy(partition_cols).parquet(path)


class Version(NamedTuple):
    """A committed write covering `span` consecutive version numbers, ending at `number`."""

    number: int
    span: int
    path: str


class Versions:
    """Manages the committed versions under a path."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def newest_first(
        self, before: float = math.inf, live: bool = False
    ) -> Iterator[Version]:
        """Yield committed versions below `before`, newest first; `live` skips superseded ones."""
        for name in reversed(self._folder.names()):
            if name[0].isdigit():
                number, span = map(int, name.split("-")[:2])
                if number < before and self._folder.has(f"{name}/{COMMIT_MARKER}"):
                    yield Version(number, span, f"{self._folder.path}/{name}")
                    before = number - span + 1 if live else before

    def next_number(self) -> int:
        """Return the latest committed version number plus one, or 0 if there is none."""
        return next((version.number + 1 for version in self.newest_first()), 0)

    def commit(
        self, write_fn: Callable[[str], None], number: int, span: int = 1
    ) -> str:
        """Call `write_fn` with a new version path, commit it and return the path.

        An existing commit with the same number and span is reused, so batch replays are idempotent.
        """
        for version in self.newest_first(before=number + 1):
            if version.number < number:
                break
            if version.span == span:
                return version.path
        return self.commit_new(write_fn, number, span)

    def commit_new(
        self, write_fn: Callable[[str], None], number: int, span: int = 1
    ) -> str:
        """Like `commit`, but write even if the version has already been committed."""
        name = f"{number:010d}-{span:010d}-{uuid.uuid4().hex[:12]}"
        write_fn(f"{self._folder.path}/{name}")
        self._folder.create(f"{name}/{COMMIT_MARKER}")
        return f"{self._folder.path}/{name}"

    def supersede(self, write_fn: Callable[[str], None]) -> str:
        """Commit a version that replaces all earlier versions."""
        number = self.next_number()
        return self.commit_new(write_fn, number, span=number + 1)

    def retirable(self, keep_last: int = 2) -> list[str]:
        """List superseded and abandoned directories not needed by the latest `keep_last` snapshots.

        Two snapshots let a stream replay its last batch. Retain more if readers may use older ones.
        """
        snapshots = sorted({version.number for version in self.newest_first()})[
            -keep_last:
        ]
        retained = {
            v.path for n in snapshots for v in self.newest_first(n + 1, live=True)
        }
        dirs = (name for name in self._folder.names() if name[0].isdigit())
        older = (
            name
            for name in dirs
            if snapshots and int(name.split("-")[0]) < snapshots[0]
        )
        return [
            path
            for name in older
            if (path := f"{self._folder.path}/{name}") not in retained
        ]


class StoredTable:
    """A single-writer table versioned by batch ID.

    Without `keys`, batches are appended. With `keys`, they are upserted, and a row with `_removed`
    set to true is a tombstone that deletes its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        layout: Layout = Layout(),
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self.layout = layout
        self.versions = Versions(spark, path)
        self._file_schema = schema + (
            ", _version bigint, _removed boolean" if keys else ""
        )

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch `before`."""
        return self._current(list(self.versions.newest_first(before, live=True)))

    def lookup(self, df: DataFrame, on: Sequence[str], before: int) -> DataFrame:
        """Return rows matching `df` on the non-null keys `on`, as of just before batch `before`.

        Only the buckets containing those keys are read. Each bucket's key ranges are pushed down
        to the scan to skip files and pages.
        """
        live_versions = list(self.versions.newest_first(before, live=True))
        if not live_versions:
            return self._current([])
        key_cols = (col(name).cast(self.schema[name].dataType) for name in on)
        keys_df = materialize(df.select(*key_cols).distinct())
        can_prune = self.layout.bucket_by and set(self.layout.bucket_by) <= set(on)
        bucket = self.layout.bucket() if can_prune else lit(None).cast("long")
        bounds = (array(F.min(name), F.max(name)).alias(name) for name in on)
        # Arrow preserves time zones; collect() would return ambiguous local timestamps.
        ranges = (
            keys_df.groupBy(bucket.alias("_bucket")).agg(*bounds).toArrow().to_pylist()
        )
        stored = self._current(
            live_versions, {r["_bucket"] for r in ranges} if can_prune else None
        )
        predicates = (
            reduce(operator.and_, (col(c).between(*r[c]) for c in on)) for r in ranges
        )
        stored = stored.filter(reduce(operator.or_, predicates, lit(False)))
        return join_hot_keys(stored, keys_df, on, "left_semi")

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch idempotently and return its committed rows."""
        if batch_id + 1 < self.versions.next_number():
            raise ValueError(
                f"batch {batch_id} is older than the table; was its checkpoint reset?"
            )
        columns = [col(field.name).cast(field.dataType) for field in self.schema]
        if self.keys:
            removed = col("_removed") if "_removed" in df.columns else lit(False)
            columns += [
                lit(batch_id).cast("long").alias("_version"),
                removed.alias("_removed"),
            ]
        path = self.versions.commit(
            partial(self.layout.write, df.select(*columns)), batch_id
        )
        self._merge_up_to(batch_id)
        return self._current([Version(batch_id, 1, path)])

    def _merge_up_to(self, batch_id: int) -> None:
        """For each tier, compact smaller versions once their combined span reaches its size."""
        for tier_size in (MERGE_EVERY**level for level in count(1)):
            live_versions = list(
                self.versions.newest_first(before=batch_id + 1, live=True)
            )
            candidates = [
                version for version in live_versions if version.span < tier_size
            ]
            span = (
                batch_id - candidates[-1].number + candidates[-1].span
                if candidates
                else 0
            )
            if span < tier_size:
                return
            df = self._newest(candidates)
            if self.keys and candidates == live_versions:
                df = df.filter(~col("_removed"))
            self.versions.commit(
                partial(self.layout.write, df, in_ranges=True), batch_id, span
            )

    def _newest(
        self, versions: Sequence[Version], buckets: Collection | None = None
    ) -> DataFrame:
        paths = [version.path for version in versions]
        if buckets is not None and len(buckets) < self.layout.buckets:
            bucket_dirs = {f"_bucket={bucket}" for bucket in buckets}
            entries = (
                (path, name)
                for path in paths
                for name in Folder(self.spark, path).names()
            )
            paths = [f"{path}/{name}" for path, name in entries if name in bucket_dirs]
        df = self.spark.read.schema(self._file_schema).parquet(
            *paths, recursiveFileLookup=True
        )
        if not paths:
            # An explicitly empty relation lets the optimizer eliminate joins against it.
            return df.limit(0)
        if len(versions) == 1 or not self.keys:
            return df
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("_version"))
        )
        return df.withColumn("_age", row_number).filter(col("_age") == 1).drop("_age")

    def _current(
        self, versions: Sequence[Version], buckets: Collection | None = None
    ) -> DataFrame:
        df = self._newest(versions, buckets)
        return (df.filter(~col("_removed")) if self.keys else df).select(
            *self.schema.names
        )


class RunTable:
    """A table partitioned by `run_id`, where each write overwrites only the runs it contains.

    Different runs may be refreshed concurrently. The optional `published` directory mirrors the
    current runs as a plain Parquet table for readers without this library. Each run is mirrored as
    a single file, replaced in one rename, so runs must be of moderate size.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, published: str | None = None
    ):
        self.spark = spark
        self.schema = schema
        self.published = published
        self.versions = Versions(spark, path)

    def replace_runs(self, df: DataFrame) -> None:
        """Atomically overwrite all runs in `df`, then publish each to the mirror, if configured."""
        writer = df.withColumn("run", col("run_id")).write.partitionBy("run")
        path = self.versions.commit_new(writer.parquet, self.versions.next_number())
        if self.published:
            self._publish(path)

    def _runs_in(self, path: str) -> dict[int, str]:
        names = (
            name for name in Folder(self.spark, path).names() if name.startswith("run=")
        )
        return {int(name.removeprefix("run=")): f"{path}/{name}" for name in names}

    def _publish(self, path: str) -> None:
        mirror = Folder(self.spark, self.published)
        with scratch_scope():
            staging_dir = f"{mirror.new_temporary_child('_draft')}/runs"
            df = self.spark.read.schema(f"{self.schema}, run bigint").parquet(path)
            writer = df.repartition("run").write.option("maxRecordsPerFile", 0)
            writer.partitionBy("run").parquet(staging_dir)
            for run_id, run_dir in self._runs_in(staging_dir).items():
                (filename,) = Folder(self.spark, run_dir).names()
                mirror.put_in_place(f"{run_dir}/{filename}", f"run-{run_id}.parquet")

    def read(self, run_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the latest committed version of the given runs, or of all runs by default."""
        latest: dict[int, str] = {}
        for version in self.versions.newest_first():
            latest = self._runs_in(version.path) | latest
            if run_ids is not None and latest.keys() >= set(run_ids):
                break
        paths = [
            path
            for run_id, path in latest.items()
            if run_ids is None or run_id in run_ids
        ]
        return self.spark.read.schema(self.schema).parquet(*paths)


def store_path(spark: SparkSession, store: str | None, name: str) -> str:
    """Return the path for `name` under `store`, falling back to a new scratch directory."""
    return f"{store or scratch_folder(spark)}/{name}"


def publish(df: DataFrame, store: str | None, name: str) -> DataFrame:
    """Overwrite the stored table `name` with `df` and read it back."""
    spark = df.sparkSession
    path = Versions(spark, store_path(spark, store, name)).supersede(df.write.parquet)
    return spark.read.schema(df.schema).parquet(path)


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether a table or model has been committed under `path`."""
    return Versions(spark, path).next_number() > 0


def published_path(spark: SparkSession, path: str) -> str:
    """Return the latest committed version directory of a published table or saved model."""
    for version in Versions(spark, path).newest_first():
        return version.path
    raise FileNotFoundError(f"nothing has been published under {path}")
