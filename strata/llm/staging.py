"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from strata.session import scratch_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # of the tables that ``staged`` wrote
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)  # folders that the ``settled`` at work will delete


def _hadoop(spark: SparkSession, path: str):
    """The file system and the path object of a folder."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder on shared storage that Hadoop removes when the session's JVM ends."""
    path = scratch_path(spark, label)
    files, hadoop_path = _hadoop(spark, path)
    files.deleteOnExit(hadoop_path)
    return path


@contextmanager
def shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query in the block as soon as it ends, not when the driver next collects garbage."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame once and go on from the files.

    Later stages then neither recompute it nor depend on the executors that
    produced it, and what was shuffled to produce it is deleted.
    """
    path = scratch_folder(df.sparkSession, label)
    with shuffles_deleted(df.sparkSession):
        df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    if (written := _written.get()) is not None:
        written.append(path)
    return table


def settled(build: Callable[[], DataFrame], label: str) -> DataFrame:
    """Write the table that ``build`` returns, and delete all that ``build`` staged on the way to it."""
    outer, written = _written.get(), []
    mark = _written.set(written)
    try:
        table = staged(build(), label)
    finally:
        _written.reset(mark)
    path = written.pop()
    for used in written:
        files, hadoop_path = _hadoop(table.sparkSession, used)
        files.delete(hadoop_path, True)
    if outer is not None:
        outer.append(path)
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``staged`` returned, once nothing that reads them is left to run."""
    for table in tables:
        files, hadoop_path = _hadoop(table.sparkSession, _folders.pop(table))
        files.delete(hadoop_path, True)
