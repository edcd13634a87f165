"""File and folder utilities for any Hadoop-compatible file system Spark is configured to use."""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, which PySpark does not wrap."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return sorted folder names directly under ``path``, or ``[]`` if it does not exist."""
    return _list_children(spark, path, are_folders=True)


def files(spark: SparkSession, path: str) -> list[str]:
    """Return sorted file names directly under ``path``, or ``[]`` if it does not exist."""
    return _list_children(spark, path, are_folders=False)


def _list_children(spark: SparkSession, path: str, are_folders: bool) -> list[str]:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(hadoop_path)
    return sorted(
        status.getPath().getName()
        for status in statuses
        if status.isDirectory() == are_folders
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return when a file or a folder's listing was last modified, in epoch milliseconds."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write or replace a small text file, atomically if the file system has atomic renames."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    is_local = fs.getScheme() == "file"
    if is_local:
        # Avoid writing a checksum sidecar file, which would require a second rename.
        fs = fs.getRawFileSystem()
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode())
    if is_local:
        if not fs.rename(temp_path, hadoop_path):
            raise OSError(f"Could not write {path}")
    else:
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        context.rename(temp_path, hadoop_path, options)


def is_flat_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder with no subfolders."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path) and not list_subfolders(spark, path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, as required by the catalog."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


class OwnedFolder:
    """A newly created folder with a unique name.

    The library can only delete these folders, so no argument, setting or data value can cause
    it to remove files that it did not write.
    """

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex[:16]}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    @staticmethod
    def could_have_made(name: str) -> bool:
        """Return whether ``name`` matches this class's folder naming pattern."""
        return re.fullmatch(r".+-[0-9a-f]{16}", name) is not None

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.cancelDeleteOnExit(self._location)
        self._file_system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Delete the folder when the Spark application ends."""
        self._file_system.deleteOnExit(self._location)
