"""Shared storage utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_staging_dirs: ContextVar[list[str] | None] = ContextVar("stages", default=None)


def get_java_class(spark: SparkSession, name: str):
    """Look up a class in the driver JVM with a single Py4J call instead of one per package."""
    return getattr(spark._jvm, name)


def _open(spark: SparkSession, path: str):
    hadoop_path = get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def require_root(root: str | None) -> str:
    """Return ``root``, raising if it is missing or blank so that output never goes to an implicit location."""
    if not root or not str(root).strip():
        raise ValueError("a root folder is required")
    return str(root)


def join_path(root: str | None, *parts: str) -> str:
    """Join path components onto ``root``."""
    return posixpath.join(require_root(root), *parts)


def escape_glob(path: str) -> str:
    """Escape Hadoop glob characters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def statuses(spark: SparkSession, folder: str, pattern: str):
    """Return the Hadoop ``FileStatus`` of each path under ``folder`` matching a glob pattern, sorted by name."""
    fs, hadoop_path = _open(spark, join_path(escape_glob(folder), pattern))
    return fs.globStatus(hadoop_path) or ()


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match a glob pattern, sorted by name.

    The JVM returns all paths as one string, so the number of Py4J calls stays constant.
    """
    if not (file_statuses := statuses(spark, folder, pattern)):
        return []
    paths = get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_statuses
    )
    return (
        get_java_class(spark, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\n")
        .splitlines()
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _open(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = _open(spark, path)
    return fs.isDirectory(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes."""
    fs, hadoop_path = _open(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def create_directory(spark: SparkSession, path: str) -> None:
    """Create a directory if the path does not already exist."""
    fs, hadoop_path = _open(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def copy(spark: SparkSession, source: str, target: str) -> str:
    """Copy a file, possibly across file systems, and return the target URI. ``target`` must not exist."""
    fs, hadoop_path = _open(spark, target)
    file_util = get_java_class(spark, "org.apache.hadoop.fs.FileUtil")
    file_util.copy(
        *_open(spark, source),
        fs,
        hadoop_path,
        False,
        False,
        spark._jsc.hadoopConfiguration(),
    )
    return fs.makeQualified(hadoop_path).toUri().toString()


def write_note(spark: SparkSession, path: str, note: str = "") -> None:
    """Write a short string to a file, overwriting any existing content."""
    fs, hadoop_path = _open(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(note.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file, or "" if it does not exist."""
    fs, hadoop_path = _open(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate results that the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidings-"))
    return sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return join_path(shared_folder(spark), f"{purpose}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back, so that it is computed only once.

    This truncates the lineage in a way that survives executor loss, and gives the optimiser accurate
    size statistics for the result.
    """
    return _write_and_reload(rows, new_staging_path(rows.sparkSession, "stage"))


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    if (created_dirs := _staging_dirs.get()) is not None:
        created_dirs.append(path)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _remove_staging_dir(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _open(spark, path)
    fs.delete(hadoop_path, True)


class IterationCheckpointer:
    """Checkpoints the state of each loop iteration, then deletes the previous checkpoint."""

    def __init__(self) -> None:
        self._path: str | None = None

    def advance(self, state_df: DataFrame) -> DataFrame:
        """Checkpoint and return the next state. The previous state must not be read afterwards."""
        spark = state_df.sparkSession
        previous_path = self._path
        self._path = new_staging_path(spark, "stage")
        checkpointed_df = _write_and_reload(state_df, self._path)
        if previous_path:
            _remove_staging_dir(spark, previous_path)
        return checkpointed_df


@contextmanager
def temporary_staging_dirs(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the staging directories that :func:`materialize` created within the block."""
    created_dirs: list[str] = []
    token = _staging_dirs.set(created_dirs)
    try:
        yield
    finally:
        _staging_dirs.reset(token)
        for path in created_dirs:
            _remove_staging_dir(spark, path)
