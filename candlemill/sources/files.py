"""File utilities for any file system that Spark can read: local, HDFS or an object store."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from candlemill.frames import get_checkpoint_dir

METADATA_THREADS = 8


class FileStatus(NamedTuple):
    """File or directory metadata, with the modification time in milliseconds."""

    name: str
    is_folder: bool
    modified: int


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``root``. Paths are URI strings."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(root).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return whether an existing path is a directory."""
        return self._fs.getFileStatus(self._path(path)).isDirectory()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        return list(self._listing(directory))

    def data_entries(self, directory: str) -> list[FileStatus]:
        """List a directory, excluding the marker and hidden files that readers skip."""
        return [
            FileStatus(name, status.isDirectory(), status.getModificationTime())
            for name, status in self._listing(directory).items()
            if not name.startswith(("_", "."))
        ]

    def modified(self, path: str) -> int:
        """Return a file's modification time in milliseconds."""
        return self._fs.getFileStatus(self._path(path)).getModificationTime()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def touch(self, path: str) -> None:
        """Create an empty file if it does not exist."""
        self._fs.createNewFile(self._path(path))

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file or directory. The destination must not exist."""
        if self.exists(new_path) or not self._fs.rename(
            self._path(path), self._path(new_path)
        ):
            raise FileExistsError(new_path)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str, draft: str) -> None:
        """Create a file atomically by writing to the staging path ``draft`` and renaming it."""
        stream = self._fs.create(self._path(draft), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(draft, path)

    def publish_folder(self, path: str, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` on a hidden staging directory, then rename it to ``path``."""
        parent, name = posixpath.split(path)
        staging_dir = f"{parent}/.{name}.{uuid.uuid4().hex}.open"
        write_fn(staging_dir)
        self.rename(staging_dir, path)

    def make_temporary_folder(self, path: str) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists(path):
            raise FileExistsError(path)
        self._fs.mkdirs(self._path(path))
        self._fs.deleteOnExit(self._path(path))

    def remove_own_folder(self, path: str) -> None:
        """Recursively delete a directory that the caller created in this run."""
        self._fs.delete(self._path(path), True)

    def _listing(self, directory: str) -> dict[str, Any]:
        entries = (
            self._fs.listStatus(self._path(directory)) if self.exists(directory) else []
        )
        by_name = {entry.getPath().getName(): entry for entry in entries}
        return {name: by_name[name] for name in sorted(by_name)}


def parallel_map(func: Callable[[Any], Any], items: list) -> list:
    """Apply ``func`` to each item, using a thread pool for longer lists to hide I/O latency."""
    if len(items) <= METADATA_THREADS:
        return [func(item) for item in items]
    with ThreadPoolExecutor(METADATA_THREADS) as pool:
        return list(pool.map(func, items))


def create_temp_dir(spark: SparkSession) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    path = f"{get_checkpoint_dir(spark)}/scratch-{uuid.uuid4().hex}"
    HadoopFileSystem(spark, path).make_temporary_folder(path)
    return path


def materialize_to_temp_dir(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a temporary directory as Parquet and read it back.

    Unlike a checkpoint, the result supports column pruning and has accurate size statistics. A
    checkpoint keeps its plan's size estimate, which a join in a loop would square each iteration.
    """
    path = f"{create_temp_dir(df.sparkSession)}/rows.parquet"
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
