"""Helpers for Parquet output and shared temporary storage on any Hadoop-compatible file system."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

Materialize = Callable[[DataFrame], DataFrame]


def create_temp_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder under `spark.checkpoint.dir` that is deleted on application exit."""
    folder = f"{_get_shared_root(spark)}/pagetide-{label}-{uuid.uuid4().hex}"
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a temporary folder and read it back, so it is computed only once.

    Unlike caching, this survives executor loss, truncates the lineage and gives the planner size
    statistics.
    """
    return save(rows, f"{create_temp_folder(rows.sparkSession, 'step')}/rows")


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materialize]:
    """Yield a `materialize` function that cleans up on block exit, for long-running jobs."""
    folder = create_temp_folder(spark, "scratch")
    try:
        yield lambda rows: save(rows, f"{folder}/{uuid.uuid4().hex}")
    finally:
        file_system, path = _get_filesystem_and_path(spark, folder)
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


def save(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    rows.write.parquet(path, partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def save_all(folder: str, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Save independent tables concurrently, each to `folder/<name>`."""
    writes = [partial(save, df, f"{folder}/{name}") for name, df in tables.items()]
    spark = next(iter(tables.values())).sparkSession
    return dict(zip(tables, run_concurrently(spark, *writes), strict=True))


def replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the Parquet partitions present in `rows` (dynamic partition overwrite)."""
    writer = rows.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def is_folder(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder exists."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    return file_system.isDirectory(path)


def require_folder(spark: SparkSession, folder: str) -> None:
    """Raise `FileNotFoundError` if the output folder is missing, which usually indicates a typo."""
    if not folder or not is_folder(spark, folder):
        raise FileNotFoundError(f"output folder {folder!r} does not exist")


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create the folder and its parents if they do not exist, and return its path."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(path)
    return folder


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within one file system."""
    file_system, path = _get_filesystem_and_path(spark, source)
    if not file_system.rename(path, _get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    file_system, path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def escape_glob(location: str) -> str:
    """Escape glob metacharacters in a path, since Spark readers treat every path as a pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def uri(spark: SparkSession, location: str) -> str:
    """Convert a fully qualified path to the URI format Spark uses in `_metadata.file_path`."""
    return _get_filesystem_and_path(spark, location)[1].toUri().toString()


def _get_filesystem_and_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="pagetide-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")
