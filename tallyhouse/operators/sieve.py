"""A Bloom filter that identifies most of a join's unmatched rows before the shuffle.

Each join key on one side sets a bit in a fixed-size bitmap, which is broadcast. A row whose bit is
not set has no match. False positives are possible, so an exact check must follow. The false
positive rate grows with the number of keys: 7% at five million keys, 36% at thirty million.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum number of 64-bit words (one per row) to broadcast, regardless of the number of keys.
SIEVE_WORDS = 2**20


def build_bloom_filter(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Build a Bloom filter over the keys of ``df``. Null is treated as a regular value."""
    word_index, bit_mask = _bit_position(*keys)
    return df.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))


def with_bloom_match(
    df: DataFrame, bloom_filter: DataFrame, *keys: Column | str
) -> DataFrame:
    """Flag possible matches in ``passes``. Key types must match those used to build the filter."""
    word_index, bit_mask = _bit_position(*keys)
    might_match = coalesce(col("_bits").bitwiseAND(bit_mask) != 0, lit(False))
    joined = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    return joined.withColumn("passes", might_match).drop("_word", "_bits")


def apply_bloom_filter(df: DataFrame, build_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of ``df`` whose keys occur in ``build_df``, plus any false positives."""
    if df.select(*keys).dtypes != build_df.select(*keys).dtypes:
        # Equal values of different types may hash differently.
        return df
    word_index, bit_mask = _bit_position(*keys)
    might_match = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bit_mask) != 0
    )
    return df.join(broadcast(build_bloom_filter(build_df, *keys)), might_match, "semi")


def _bit_position(*keys: Column | str) -> tuple[Column, Column]:
    key_hash = xxhash64(*keys)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    return pmod(shiftright(key_hash, 6), lit(SIEVE_WORDS)), bit_mask
