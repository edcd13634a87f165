"""Read large numbers of small files, one row per file.

Spark's ``binaryFile`` source keeps every file's status on the driver and assigns each file an
open cost of 4 MB, so each task gets only a few files. Mounted directories are therefore listed and
read on the executors, with the paths held in a DataFrame between the two steps.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse import folders, scratch
from tallyhouse.operators.rows import union_by_name
from tallyhouse.session import get_shuffle_partitions

# Pickle this module's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILES_PER_TASK = 20_000
_ROWS_PER_BATCH = 10_000
_BYTES_PER_BATCH = 4 * 1024**2
_FILE_SCHEME = "file:"
_GLOB_CHARS_PATTERN = r"[*?\[\]{}\\]"


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the ``path`` and ``content`` of each file currently under ``path``.

    Hidden and empty files are skipped, as in Spark's built-in readers. Single files, glob patterns
    and non-local Hadoop filesystems fall back to ``binaryFile``, with its partitions coalesced.
    """
    root = folders.qualify_path(spark, path)
    cores = spark.sparkContext.defaultParallelism
    max_tasks = max(cores, get_shuffle_partitions(spark))
    is_mounted = root.startswith(_FILE_SCHEME) and not re.search(
        _GLOB_CHARS_PATTERN, root
    )
    if not (is_mounted and os.path.isdir(root.removeprefix(_FILE_SCHEME))):
        files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        return files.select("path", "content").coalesce(max_tasks)
    paths = _list_files_recursive(spark, root, max_tasks)
    repartitioned = paths.repartition(
        cores * (paths.count() // (cores * FILES_PER_TASK) + 1), "path"
    )
    return repartitioned.mapInArrow(_read_files, "path string, content binary")


def _list_files_recursive(spark: SparkSession, root: str, max_tasks: int) -> DataFrame:
    """List every file's ``path``, using up to ``max_tasks`` tasks per directory level."""
    parents = spark.range(1, numPartitions=1).select(lit(root).alias("path"))
    levels = []
    while True:
        listing = parents.mapInArrow(_list_folders, "path string, is_folder boolean")
        entries = scratch.materialize(listing)
        levels.append(entries.filter(~col("is_folder")).select("path"))
        parents = entries.filter("is_folder").select("path")
        if not (folder_count := parents.count()):
            return union_by_name(*levels)
        parents = parents.repartition(min(folder_count, max_tasks))


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = (
        entry for folder in _iter_paths(batches) for entry in _iter_dir_entries(folder)
    )
    while chunk := list(islice(entries, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*chunk))), names=["path", "is_folder"])


def _iter_dir_entries(folder: str) -> Iterator[tuple[str, bool]]:
    with os.scandir(folder.removeprefix(_FILE_SCHEME)) as entries:
        for entry in entries:
            if not _is_hidden(entry.name) and (entry.is_file() or entry.is_dir()):
                yield _FILE_SCHEME + entry.path, entry.is_dir()


def _is_hidden(name: str) -> bool:
    is_marker = name.startswith("_") and "=" not in name
    return is_marker or name.startswith(".") or name.endswith("._COPYING_")


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    paths, contents, batch_bytes = [], [], 0
    for path in _iter_paths(batches):
        with open(path.removeprefix(_FILE_SCHEME), "rb", buffering=0) as file:
            content = file.read()
        if content:
            paths.append(path)
            contents.append(content)
            batch_bytes += len(content)
        if batch_bytes >= _BYTES_PER_BATCH or len(paths) >= _ROWS_PER_BATCH:
            yield pa.record_batch({"path": paths, "content": contents})
            paths, contents, batch_bytes = [], [], 0
    if paths:
        yield pa.record_batch({"path": paths, "content": contents})


def _iter_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    for batch in batches:
        yield from batch["path"].to_pylist()
