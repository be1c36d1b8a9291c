"""Distribute data files to executors from any Hadoop-compatible file system."""

import posixpath
import re

from pyspark.sql import SparkSession

from tidings.sources import storage

_ARCHIVE_SUFFIXES = (".zip", ".tar", ".tar.gz", ".tgz")


def distribute_file(spark: SparkSession, path: str) -> str:
    """Distribute a file to every executor and return the name to pass to ``SparkFiles.get``.

    Archives are extracted into a directory. The file is first staged under a unique name in the shared
    directory, so files with the same name do not collide and executors that join later get the same
    content even if the original has changed. The staged copy must outlive the session.
    """
    if not storage.exists(spark, path) or storage.is_directory(spark, path):
        raise FileNotFoundError(
            f"{path} is not a file; to ship a folder, pack it into an archive"
        )
    sanitized_name = re.sub(r"[^A-Za-z0-9.]", "_", posixpath.basename(path))
    staged_uri = storage.copy(
        spark, path, f"{storage.new_staging_path(spark, 'shipped')}-{sanitized_name}"
    )
    if path.endswith(_ARCHIVE_SUFFIXES):
        spark.sparkContext.addArchive(staged_uri)
    else:
        spark.sparkContext.addFile(staged_uri)
    return posixpath.basename(staged_uri)
