"""Start a Spark session with the settings that the jobs are tuned for.

This is a convenience: the library works in any session.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_HASH_JOIN_THRESHOLD_CONF = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"

DEFAULT_SETTINGS = {
    # Adaptive query execution (AQE) splits skewed join partitions and oversized output partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Session ids are slow to sort. Use a shuffled hash join when AQE finds that all partitions fit.
    _HASH_JOIN_THRESHOLD_CONF: "64m",
    # Capturing each column's call site slows query planning for every batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    settings: Mapping[str, str] | None = None, use_metastore: bool = False
) -> SparkSession:
    """Get or create a Spark session, with ``settings`` overriding the defaults.

    Warehouse tables persist across sessions only with ``use_metastore``, which uses the cluster's
    Hive metastore, or an embedded one in the working directory if none is configured.
    """
    return (
        SparkSession.builder.appName("tallyhouse")
        .config(
            "spark.sql.catalogImplementation", "hive" if use_metastore else "in-memory"
        )
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalesces them."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def joining_by_hash(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the default shuffled hash join threshold, unless one is already set."""
    if spark.conf.get(_HASH_JOIN_THRESHOLD_CONF, None) is not None:
        yield
        return
    spark.conf.set(
        _HASH_JOIN_THRESHOLD_CONF, DEFAULT_SETTINGS[_HASH_JOIN_THRESHOLD_CONF]
    )
    try:
        yield
    finally:
        spark.conf.unset(_HASH_JOIN_THRESHOLD_CONF)
