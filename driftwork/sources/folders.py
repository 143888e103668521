"""Hadoop file system helpers and scratch directories on shared storage."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


class Folder:
    """A thin wrapper around the Hadoop FileSystem API that uses the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._new_path = self._hadoop.Path
        self._root = self._new_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )

    def has(self, name: str) -> bool:
        """Return whether `name` exists in this directory."""
        return self._files.exists(self._new_path(self._root, name))

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._files.isFile(self._root)

    def content(self) -> bytes:
        """Read the file at this path as bytes."""
        with closing(self._files.open(self._root)) as stream:
            return bytes(stream.readAllBytes())

    def create(self, name: str, content: bytes = b"") -> None:
        """Create a file, failing if it already exists."""
        with closing(
            self._files.create(self._new_path(self._root, name), False)
        ) as stream:
            stream.write(content)

    def put_in_place(self, source_path: str, name: str) -> None:
        """Create or replace `name` with the file at `source_path` in a single rename."""
        source = self._new_path(source_path)
        target = self._new_path(self._root, name)
        # Local checksums are sidecar files, which cannot be renamed atomically with the data.
        is_local = self._files.getUri().getScheme() == "file"
        if is_local and self._files.getRawFileSystem().rename(source, target):
            return
        rename_enum = getattr(self._hadoop, "Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context_args = self._files.getUri(), self._files.getConf()
        self._hadoop.FileContext.getFileContext(*context_args).rename(
            source, target, options
        )

    def new_temporary_child(self, prefix: str = "driftwork") -> str:
        """Create a subdirectory that is deleted when the `scratch_scope` or application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        temp_dir = self._new_path(self._root, name)
        self._files.mkdirs(temp_dir)
        if scope := _scope.get():
            scope.callback(self._files.delete, temp_dir, True)
        else:
            self._files.deleteOnExit(temp_dir)
        return f"{self.path}/{name}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in this context on exit. Use in long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def scratch_folder(spark: SparkSession) -> str:
    """A new folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave that setting out.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.gettempdir()
    return Folder(spark, shared_dir).new_temporary_child()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it survives executor loss.

    This also gives Spark accurate size statistics, so joins broadcast it only if it is small.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
