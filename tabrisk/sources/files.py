"""File system helpers for any Hadoop-compatible file system that Spark is configured for."""

from __future__ import annotations

import re
import uuid

from pyspark import RDD, SparkContext
from pyspark.sql import SparkSession


def _locate(spark: SparkSession | SparkContext, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, including its file system scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str, description: str) -> None:
    """Raise a descriptive ``FileNotFoundError`` if ``path`` does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"The {description} does not exist: {path}")


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.isFile(hadoop_path)


def require_visible(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` is a hidden file, which Spark would treat as metadata and silently read as empty."""
    if is_file(spark, path) and path.rpartition("/")[2].startswith((".", "_")):
        raise FileNotFoundError(
            f"Spark cannot read a file whose name starts with a dot or an underscore: {path}"
        )


def list_hidden_paths(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list the folders and non-empty files that Spark skips because of a leading dot or underscore."""
    fs = _locate(spark, folder)[0]
    pattern = re.sub(r"[][*?{}\\]", r"\\\g<0>", qualify_path(spark, folder))
    hidden_paths = []
    while fs.globStatus(_locate(spark, f"{pattern}/*")[1]):
        statuses = fs.globStatus(_locate(spark, f"{pattern}/[._]*")[1])
        hidden_paths += [
            status.getPath().toString()
            for status in statuses
            if status.isDirectory() or status.getLen()
        ]
        pattern += "/[^._]*"
    return hidden_paths


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder does not exist."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    fs, source_path = _locate(spark, source)
    target_path = _locate(spark, target)[1]
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new file, failing if the file already exists."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


class ScratchFolder:
    """A temporary folder, created under a unique random name so that it is safe to delete."""

    def __init__(self, spark: SparkSession, prefix: str):
        self.path = qualify_path(spark, f"{prefix}-{uuid.uuid4().hex[:12]}")
        self._system, self._location = _locate(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Schedule the folder for deletion when the application exits."""
        self._system.deleteOnExit(self._location)


def remove_checkpoint(rdd: RDD) -> None:
    """Remove the checkpoint that this run wrote for ``rdd``."""
    if checkpoint_path := rdd.getCheckpointFile():
        fs, hadoop_path = _locate(rdd.context, checkpoint_path)
        fs.delete(hadoop_path, True)
