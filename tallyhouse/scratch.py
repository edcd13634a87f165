"""Intermediate results in the shared folder that ``spark.checkpoint.dir`` names.

Files there outlive any executor, so a job that loses one rereads them instead of starting over.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.folders import OwnedFolder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
# Writes as fast as the default codec, with files a third smaller for data containing session ids.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be set except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a directory, removed when the enclosing ``cleanup`` block or the application exits."""
    folder = OwnedFolder(spark, get_scratch_root(spark), f"tallyhouse-{label}")
    folder.remove_on_exit()
    if stack := _cleanup_stack.get():
        stack.callback(folder.remove)
    return folder.path


@contextmanager
def cleanup() -> Iterator[None]:
    """Remove scratch directories created in a block or decorated function when it exits."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


@contextmanager
def lasting() -> Iterator[None]:
    """Retain scratch directories created in this block until the application exits."""
    token = _cleanup_stack.set(None)
    try:
        yield
    finally:
        _cleanup_stack.reset(token)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup as soon as each write in the block completes.

    Shuffle files otherwise remain until garbage collection, so a multi-step job would need disk
    space for all of its shuffles instead of only the largest.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Compute ``df`` once and truncate its lineage.

    The data is written as Parquet rather than checkpointed, so later scans can prune columns and
    the optimizer knows the actual size when it chooses a join strategy. For the result to outlive
    a ``cleanup`` block, pass a ``path`` obtained from ``create_scratch_dir`` before that block.
    """
    spark = df.sparkSession
    path = path or create_scratch_dir(spark, "rows")
    df.write.options(**_COMPRESSION_OPTIONS).parquet(path, mode="append")
    return spark.read.schema(df.schema).parquet(path)
