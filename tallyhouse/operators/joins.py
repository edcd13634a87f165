"""Equi-joins that stay parallel when the join key is heavily skewed.

* ``join_salted`` is for materialized logs. It detects hot keys and salts them explicitly, since
  Spark measures skew in compressed bytes and so misses a key whose rows are duplicates.
* ``join_skewed`` is for intermediate results, which are expensive to recompute and are mostly
  distinct. It only ensures that the skew handling of adaptive query execution (AQE) applies.
* ``join_lookup`` is for a right side that is usually small but has no bound on its size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from tallyhouse.operators.hot_keys import (
    NO_HOT_KEYS,
    HotKeys,
    null_safe_key,
    find_hot_keys,
)
from tallyhouse.operators.rows import measure_json_bytes, all_not_null
from tallyhouse.operators.sieve import apply_bloom_filter

MAX_BROADCAST_BYTES = 16 * 1024**2


def join_salted(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    hot_left: HotKeys | None = None,
    hot_right: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Join like ``left.join(right, key, how)``, salting hot keys to spread them across tasks.

    A hot key's rows are distributed over several salts, and the matching rows on the other side
    are replicated once per salt. ``join_skewed`` handles any remaining skew. Without hot keys this
    is a plain join, which can reuse the partitioning of its inputs.

    ``hot_left`` and ``hot_right`` come from ``find_hot_keys``. By default the left side is sampled
    eagerly, and the right side is assumed to have only a few rows per key. Only inner and left
    joins support ``hot_right``; for a left join, all of its keys must exist in ``right``.
    """
    if hot_right and how not in ("inner", "left"):
        raise ValueError(
            f"Reduce the right side of a {how} join to its distinct keys instead"
        )
    if how in ("inner", "semi"):
        # Null keys are dropped before the shuffle, so they never count as hot.
        left = left.filter(all_not_null(key))
    hot_left = find_hot_keys(left, key) if hot_left is None else hot_left
    if not hot_left and not hot_right:
        return left.join(right, key, how)

    salt_cols = ["_left_salt", "_right_salt"]
    left, right = _salt_join_inputs(left, right, key, hot_left, salt_cols[0])
    right = right.withColumn("_matched", lit(True)).drop("_salts")
    right, left = _salt_join_inputs(
        right, left, key, hot_right.without_null(), salt_cols[1]
    )
    joined = join_skewed(left, right, [key, *salt_cols], how)
    if hot_right and how == "left":
        # Drop unmatched replicas: these keys do have matches, even if one of their salts has none.
        joined = joined.filter(all_not_null("_matched") | ~all_not_null("_salts"))
    return joined.select(
        key, *joined.drop(key, "_matched", "_salts", *salt_cols).columns
    )


def join_skewed(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join like ``left.join(right, on, how)``, planned so that AQE can split skewed partitions.

    AQE splits an oversized join partition only if both inputs come directly from a shuffle and
    nothing downstream relies on the join's partitioning. An adjacent aggregation or join on the
    same key silently disables that. This join therefore adds an extra join key, a tag shared by
    every row. No adjacent operator is partitioned by it, so the join gets its own shuffles. A side
    that Spark measures as small is still broadcast.

    ``how`` is 'inner', 'left', 'semi' or 'anti'. Except in an inner join, only the left side can
    be split, so pre-aggregate the right side. ``condition`` is an additional join predicate.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"Unsupported join type: {how}")
    keys = [on] if isinstance(on, str) else list(on)
    aliases = {key: f"_right_{key}" for key in keys}
    predicates = [col(key) == col(right_key) for key, right_key in aliases.items()]
    # Joins with the same left side get the same tag, so they reuse one shuffle of that side.
    tag = str(left.semanticHash())
    predicates.append(_tag_key(keys[0], tag) == _tag_key(aliases[keys[0]], tag))
    if condition is not None:
        predicates.append(condition)
    return left.join(right.withColumnsRenamed(aliases), predicates, how).drop(
        *aliases.values()
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join to a materialized ``lookup``, broadcasting it if small enough and salting otherwise."""
    if can_broadcast(lookup):
        return df.join(broadcast(lookup), key, how)
    return join_salted(df, lookup, key, how, hot_keys)


def can_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame's measured size is within the broadcast limit."""
    return measure_json_bytes(df) <= MAX_BROADCAST_BYTES


def semi_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``left`` whose ``key`` occurs in ``right``. Either side may be skewed.

    Both inputs should be materialized. If ``right`` is small, ``left`` is scanned once and not
    shuffled. Otherwise a Bloom filter drops most unmatched rows before the shuffle.
    """
    keys = right.select(key).filter(all_not_null(key))
    # Check a cheap lower bound first: the count comes from file footers, and every key value
    # takes at least one character in JSON.
    if keys.count() * len(f'{{"{key}":0}}') <= MAX_BROADCAST_BYTES and can_broadcast(
        keys
    ):
        return left.join(broadcast(keys.distinct()), key, "semi")
    if left.isEmpty():
        return left.select(key, *left.drop(key).columns)
    hot_keys = find_hot_keys(left.filter(all_not_null(key)), key)
    # Duplicates do not affect a semi join, so deduplicate only when they could cause skew.
    right_keys = keys.distinct() if hot_keys or find_hot_keys(keys, key) else keys
    return join_salted(
        apply_bloom_filter(left, keys, key), right_keys, key, "semi", hot_keys
    )


def _salt_join_inputs(
    df: DataFrame, other: DataFrame, key: str, hot_keys: HotKeys, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each row of ``df`` and replicate ``other`` across each key's salts.

    Rows of ``other`` with a hot key also keep that key's salt count in ``_salts``.
    """
    if not hot_keys:
        return df.withColumn(salt_col, lit(0)), other.withColumn(salt_col, lit(0))
    count = coalesce("_salts", lit(1))
    # Adding the input partition id spreads duplicate rows across salts. It does not depend on row
    # order within the partition, so a retried task assigns the same salts.
    seed = F.hash(*df.columns).cast("bigint") + spark_partition_id()
    all_salts = explode(sequence(lit(0), count - 1))
    return (
        _with_salt_counts(df, key, hot_keys)
        .withColumn(salt_col, pmod(seed, count))
        .drop("_salts"),
        _with_salt_counts(other, key, hot_keys).withColumn(salt_col, all_salts),
    )


def _with_salt_counts(df: DataFrame, key: str, hot_keys: HotKeys) -> DataFrame:
    """Add ``_salts``, the salt count for each row's key, or null if the key is not hot."""
    salt_counts = hot_keys.table.toDF("_hot_key", "_salts")
    if hot_keys.size <= MAX_BROADCAST_BYTES:
        salt_counts = broadcast(salt_counts)
    keyed = df.withColumn("_hot_key", null_safe_key(key))
    return join_skewed(keyed, salt_counts, "_hot_key", "left").drop("_hot_key")


def _tag_key(key: str, tag: str) -> Column:
    """Return the tag as an expression of the key, since the optimizer would drop a literal."""
    return when(col(key).isNotNull(), tag).otherwise("")
