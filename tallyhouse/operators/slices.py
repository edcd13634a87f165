"""Split the large groups of a table into slices of consecutive rows.

This is order-preserving salting: a window can run on each slice in parallel, and the slice index
gives the order in which to merge the results. Slice boundaries affect only load balancing, so
they are estimated from a random sample, as in range partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    from_json,
    get,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from tallyhouse import scratch
from tallyhouse.operators.hot_keys import SAMPLES_PER_HOT_KEY, get_hot_key_threshold

SLICE_COLUMN = "_slice"
# Approximate limit on the number of boundaries. Slice size scales with the input to respect it.
MAX_BOUNDARIES = 16_384

# Boundaries are serialized as JSON so that one plan literal holds any number of them, of any type.
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


class SlicedRows(NamedTuple):
    """Rows with a ``SLICE_COLUMN`` that is non-decreasing in each group's sort order."""

    rows: DataFrame
    is_cut: Column | None
    """A predicate for the groups split into multiple slices, or None if there are none."""


def slice_large_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> SlicedRows:
    """Materialize ``df`` in scratch space and assign slice indexes in each group of ``keys``."""
    df = scratch.materialize(df)
    # The file row index breaks ties, so a boundary can fall between identical rows.
    sort_columns = [*map(col, keys), *order_by, col("_metadata.row_index")]
    sort_key = struct(*(column.alias(f"c{n}") for n, column in enumerate(sort_columns)))
    group_hash = xxhash64(lit(0), *keys)

    boundaries = _sample_boundaries(df, group_hash, sort_key)
    if not boundaries:
        return SlicedRows(df.withColumn(SLICE_COLUMN, lit(0)), None)
    is_split = group_hash.isin(list({boundary.group_hash for boundary in boundaries}))
    slice_index = when(is_split, _slice_index(df, sort_key, boundaries)).otherwise(0)
    return SlicedRows(df.withColumn(SLICE_COLUMN, slice_index), is_split)


def _sample_boundaries(
    df: DataFrame, group_hash: Column, sort_key: Column
) -> list[Row]:
    """Estimate evenly spaced slice boundaries within the large groups.

    The sample has at most about ``MAX_BOUNDARIES * SAMPLES_PER_HOT_KEY`` rows, regardless of input
    size. Small groups get too few samples to be split.
    """
    row_count = df.count()
    slice_size = max(
        get_hot_key_threshold(df.sparkSession), row_count // MAX_BOUNDARIES
    )
    if row_count <= slice_size:
        return []
    samples_per_slice = min(SAMPLES_PER_HOT_KEY, slice_size)
    sample_rank = row_number().over(
        Window.partitionBy("group_hash").orderBy("position")
    )
    return (
        df.select(group_hash.alias("group_hash"), sort_key.alias("position"))
        .sample(samples_per_slice / slice_size, seed=0)
        .withColumn("is_cut", sample_rank % samples_per_slice == 0)
        .filter("is_cut")
        .select(
            "group_hash", to_json("position", _LOSSLESS_JSON_OPTIONS).alias("position")
        )
        .collect()
    )


def _slice_index(df: DataFrame, sort_key: Column, boundaries: list[Row]) -> Column:
    """Count the boundaries at or before ``sort_key`` by binary search over an array literal."""
    array_type = df.select(array(sort_key)).schema[0].dataType
    json_array = "[" + ",".join(boundary.position for boundary in boundaries) + "]"
    sorted_boundaries = sort_array(
        from_json(lit(json_array), array_type, _LOSSLESS_JSON_OPTIONS)
    )
    strides = [2**power for power in reversed(range(len(boundaries).bit_length()))]

    def advance(index: Column, stride: Column) -> Column:
        can_advance = get(sorted_boundaries, index + stride - 1) <= sort_key
        return when(can_advance, index + stride).otherwise(index)

    return aggregate(lit(strides), lit(0), advance)
