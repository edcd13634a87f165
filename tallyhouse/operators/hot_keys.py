"""Detect hot keys: skewed key values with too many rows for a single task."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct

from tallyhouse import scratch
from tallyhouse.operators.rows import measure_json_bytes
from tallyhouse.session import get_shuffle_partitions

# Session config: keys with roughly this many rows or more are salted across multiple tasks.
HOT_KEY_THRESHOLD_CONF = "spark.tallyhouse.hotKeyRows"
DEFAULT_HOT_KEY_THRESHOLD = 50_000
# Expected number of sampled rows for a key that is right at the threshold.
SAMPLES_PER_HOT_KEY = 20
# Cap on salts per shuffle partition; more would not distribute a key any more evenly.
_SALTS_PER_PARTITION = 32


@dataclass(frozen=True)
class HotKeys:
    """A set of hot keys of any size, falsy if empty. Only affects how work is distributed."""

    table: DataFrame | None = None
    """One row per ``hot_key``, wrapped by ``null_safe_key``, with its number of ``salts``."""
    size: int = 0
    """Measured size of the table in bytes."""

    def __bool__(self) -> bool:
        return self.table is not None

    def __or__(self, other: HotKeys) -> HotKeys:
        if not (self and other):
            return self or other
        merged = (
            self.table.union(other.table)
            .groupBy("hot_key")
            .agg(F.max("salts").alias("salts"))
        )
        return HotKeys(merged, self.size + other.size)

    def without_null(self) -> HotKeys:
        """Return the hot keys excluding null, which never matches in a join."""
        return self and HotKeys(
            self.table.filter(col("hot_key.value").isNotNull()), self.size
        )


NO_HOT_KEYS = HotKeys()


def null_safe_key(key: str) -> Column:
    """Wrap the key in a struct so that nulls compare equal."""
    return struct(col(key).alias("value"))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the minimum row count at which a key is considered hot in this session."""
    return int(spark.conf.get(HOT_KEY_THRESHOLD_CONF, str(DEFAULT_HOT_KEY_THRESHOLD)))


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Find hot values of ``key`` by sampling, assigning one salt per sampled row up to a cap.

    Sampling scans only the key column and by default shuffles about one row in 2,500. A missed
    key can hurt performance but never changes a result.
    """
    spark = df.sparkSession
    threshold = get_hot_key_threshold(spark)
    min_samples = min(SAMPLES_PER_HOT_KEY, threshold)
    max_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(spark)
    sample_counts = (
        df.select(key).sample(min_samples / threshold, seed=0).groupBy(key).count()
    )
    hot_keys = sample_counts.filter(col("count") >= min_samples).select(
        null_safe_key(key).alias("hot_key"),
        least("count", lit(max_salts)).alias("salts"),
    )
    if hot_keys.isEmpty():
        return NO_HOT_KEYS
    materialized = scratch.materialize(hot_keys)
    return HotKeys(materialized, measure_json_bytes(materialized))
