"""Shared storage for intermediate results, so that a job survives the loss of any executor."""

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_temp_folders: ContextVar["OwnFolders | None"] = ContextVar(
    "temporary tables", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory configured in ``spark.checkpoint.dir`` or on the SparkContext.

    Only local sessions may leave it unset; they fall back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="gistmill-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique, fully qualified URI for a scratch directory in shared storage."""
    return new_unique_path(spark, f"{get_shared_folder(spark)}/{label}")


def new_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a fully qualified URI consisting of ``prefix`` and a random suffix."""
    fs, path = _resolve_hadoop_path(spark, f"{prefix}-{uuid.uuid4().hex}")
    return fs.makeQualified(path).toString()


class OwnFolders:
    """Allocates unique directory paths and restricts deletion to the paths it allocated."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: set[str] = set()

    def new(self, prefix: str) -> str:
        self._made.add(directory := new_unique_path(self._spark, prefix))
        return directory

    def remove(self, directories: Iterable[str] | None = None) -> None:
        """Delete the directories allocated by this instance, limited to ``directories`` if given."""
        for directory in self._made.intersection(
            self._made if directories is None else directories
        ):
            fs, path = _resolve_hadoop_path(self._spark, directory)
            fs.delete(path, True)
            self._made.remove(directory)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but write to Parquet so that Spark has accurate size statistics.

    A checkpoint inherits its plan's size estimate, which an iterative self-join squares on every iteration.
    """
    spark = df.sparkSession
    table_dir = (_temp_folders.get() or OwnFolders(spark)).new(
        f"{get_shared_folder(spark)}/table"
    )
    df.write.parquet(table_dir)
    return spark.read.schema(df.schema).parquet(verbatim(table_dir))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables ``materialize_as_parquet`` wrote in the block. Write out results before exiting."""
    token = _temp_folders.set(temp_dirs := OwnFolders(spark))
    try:
        yield
    finally:
        _temp_folders.reset(token)
        temp_dirs.remove()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI as listed by ``DataFrame.inputFiles``."""
    fs, path = _resolve_hadoop_path(spark, unquote(uri))
    return fs.getFileStatus(path).getLen()


def get_folder_size(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under ``directory``."""
    fs, path = _resolve_hadoop_path(spark, directory)
    return fs.getContentSummary(path).getLength()


def get_glob_prefix_depth(spark: SparkSession, pattern: str) -> int:
    """Return the number of path components before the first wildcard, counted from the root."""
    fs, path = _resolve_hadoop_path(
        spark, re.sub(r"[^/]*(?<!\\)[*?\[{].*", "", pattern) or "."
    )
    return fs.makeQualified(path).depth()


def publish(spark: SparkSession, file_path: str, target_dir: str) -> None:
    """Atomically move a fully written file into ``target_dir``."""
    (fs, source), (_, target) = _resolve_hadoop_path(
        spark, file_path
    ), _resolve_hadoop_path(spark, f"{target_dir}/{file_path.rpartition('/')[2]}")
    if not (fs.mkdirs(target.getParent()) and fs.rename(source, target)):
        raise OSError(f"Cannot move {file_path} to {target_dir}.")


def glob(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the fully qualified URIs of the files and subdirectories in ``directory`` that match ``pattern``."""
    fs, path = _resolve_hadoop_path(spark, f"{verbatim(directory)}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def verbatim(location: str) -> str:
    """Escape glob metacharacters in ``location``, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", location)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
