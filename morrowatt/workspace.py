"""Manage intermediate results on shared cluster storage.

A DataFrame that is read more than once is materialized under ``spark.checkpoint.dir``. This truncates its lineage,
survives executor loss, and gives the optimizer its actual size when choosing a join strategy.
"""

import random
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import partial
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from morrowatt.session import setting

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Parquet v2 uses delta encoding for timestamps when dictionary encoding is ineffective.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

# Maximum number of files sampled for a size estimate, since each lookup is a file system call.
SIZED_FILES = 32


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def has_matches(self) -> bool:
        """Return whether the path, interpreted as a glob, matches anything."""
        return bool(self._files.globStatus(self._location))

    def depth(self) -> int:
        """Return the number of path components from the file system root."""
        return self._files.makeQualified(self._location).depth()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def mark(self, name: str) -> None:
        """Create an empty marker file with the given name in the directory."""
        self._files.createNewFile((self / name)._location)


class ScratchFolder(Folder):
    """A new, uniquely named directory under ``parent``. These are the only directories the library deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/morrowatt-{uuid.uuid4().hex}")
        self._files.mkdirs(self._location)

    def unmark(self, name: str) -> None:
        self._files.delete((self / name)._location, False)

    def remove(self) -> None:
        self._files.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self._files.deleteOnExit(self._location)


_scratch_folders: dict[str, ScratchFolder] = {}
_scratch_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_root(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory. Only local mode falls back to a temporary one if it is unset."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="morrowatt-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession) -> str:
    """Create a shared scratch directory that is deleted on application exit or by :func:`release_scratch`."""
    folder = ScratchFolder(spark, shared_root(spark))
    folder.remove_on_exit()
    _scratch_folders[folder.path] = folder
    return folder.path


def release_scratch() -> None:
    """Delete the scratch directories created by this process. Long-lived sessions should call this between jobs.

    DataFrames returned by earlier jobs may read from these directories, so save those results first.
    """
    while _scratch_folders:
        _scratch_folders.popitem()[1].remove()


def materialize(df: DataFrame, compact: bool = False) -> DataFrame:
    """Eagerly write ``df`` to a scratch Parquet table and return a DataFrame that reads it.

    A ``compact`` table is much smaller on disk, so the optimizer underestimates it: join it only to its own aggregates.
    """
    folder = scratch_path(df.sparkSession)
    # Without dictionary encoding, writes are faster and the on-disk size approximates the in-memory size.
    options = (
        COMPACT_PARQUET_OPTIONS if compact else {"parquet.enable.dictionary": False}
    )
    df.write.options(**options).parquet(f"{folder}/rows")
    table = df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")
    _scratch_tables[table] = folder
    return table


def is_materialized(df: DataFrame) -> bool:
    return df in _scratch_tables


def input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the input files of ``df`` (0 if there are none) without running a Spark job."""
    files = sorted(df.inputFiles())
    spark = df.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path
    uri = spark._jvm.java.net.URI
    sampled_paths = [
        path(uri(file))
        for file in random.Random(0).sample(files, min(len(files), SIZED_FILES))
    ]
    hadoop_conf = spark._jsc.hadoopConfiguration()
    sizes = [
        file.getFileSystem(hadoop_conf).getFileStatus(file).getLen()
        for file in sampled_paths
    ]
    return sum(sizes) * len(files) // max(len(sizes), 1)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, delete shuffle files as each action finishes instead of waiting for garbage collection."""
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


@contextmanager
def narrow_batches(spark: SparkSession) -> Iterator[None]:
    """Within this context, limit Arrow batches sent to Python by row count only, so rows must be narrow.

    To enforce a byte limit, Spark measures the batch after every row, which costs more than copying a few numbers.
    """
    with (
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "10000"),
        setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(2**31 - 1)),
    ):
        yield


def release(*tables: DataFrame) -> None:
    """Delete tables returned by :func:`materialize`, which must not be read again. Other DataFrames are ignored."""
    for table in tables:
        if folder := _scratch_folders.pop(_scratch_tables.pop(table, None), None):
            folder.remove()


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` on independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` on the executors for the duration of the context. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], at_once: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently, so that one action's last tasks overlap the next one's first."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
