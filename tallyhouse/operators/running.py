"""Skew-tolerant window functions: running totals and previous or next values per group.

``Window.partitionBy(key)`` sorts all of a key's rows in one task, so a bot account with a third
of the traffic would dominate the job's runtime. ``with_window_measures`` gives the same results
in three stages:

1. large groups are split into slices of consecutive rows (see ``slices``);
2. the window is evaluated within each slice, in parallel;
3. a small table of per-slice aggregates propagates values across slice boundaries.

For example, to number each user's sessions and find the previous session's channel::

    with_window_measures(
        sessions,
        ["userid"],
        ["ts"],
        {"number": running_sum(F.lit(1)), "came_from": previous(F.col("channel"))},
    )
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    last,
    max_by,
    min_by,
    struct,
    when,
)

from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.operators.slices import SLICE_COLUMN, slice_large_groups


class WindowFrames:
    """Window frames relative to the current row, for one partitioning and sort order."""

    def __init__(self, keys: Sequence[str], order_by: Sequence[Column]) -> None:
        self.position = struct(*order_by)
        ascending = Window.partitionBy(*keys).orderBy(*order_by)
        self.before = ascending.rowsBetween(Window.unboundedPreceding, -1)
        self.up_to_here = ascending.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        self.whole = ascending.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        # Spark recomputes unbounded-following frames for every row, so reverse the sort instead.
        descending = Window.partitionBy(*keys).orderBy(*map(desc, order_by))
        self.after = descending.rowsBetween(Window.unboundedPreceding, -1)
        self.from_here = descending.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation that can be evaluated per slice and then merged."""

    inside: Callable[[WindowFrames], Column]
    """The partial result, computed over the row's own slice."""
    summary: Callable[[WindowFrames], Column]
    """The aggregate that summarizes a slice."""
    outside: Callable[[Column, WindowFrames], Column]
    """A slice's carry-over value, computed from the group's slice summaries."""
    combine: Callable[[Column, Column], Column]
    """Merges ``inside`` and ``outside``. Must return ``inside`` if ``outside`` is null."""


def running_sum(value: Column) -> WindowMeasure:
    """Sum from the group's first row through the current row, treating null as 0."""
    return WindowMeasure(
        inside=lambda frames: zero_if_null(F.sum(value).over(frames.up_to_here)),
        summary=lambda frames: F.sum(value),
        outside=lambda summary, frames: F.sum(summary).over(frames.before),
        combine=lambda partial, carry: partial + zero_if_null(carry),
    )


def remaining_sum(value: Column) -> WindowMeasure:
    """Sum from the current row through the group's last row, treating null as 0."""
    return WindowMeasure(
        inside=lambda frames: zero_if_null(F.sum(value).over(frames.from_here)),
        summary=lambda frames: F.sum(value),
        outside=lambda summary, frames: F.sum(summary).over(frames.after),
        combine=lambda partial, carry: partial + zero_if_null(carry),
    )


def group_sum(value: Column) -> WindowMeasure:
    """Sum over the whole group, treating null as 0."""
    return WindowMeasure(
        inside=lambda frames: zero_if_null(F.sum(value).over(frames.whole)),
        summary=lambda frames: F.sum(value),
        outside=lambda summary, frames: F.sum(summary).over(frames.whole),
        combine=lambda partial, carry: coalesce(carry, partial),
    )


def previous(value: Column) -> WindowMeasure:
    """Find the nearest non-null value before the current row."""
    return WindowMeasure(
        inside=lambda frames: last(value, ignorenulls=True).over(frames.before),
        summary=lambda frames: max_by(value, when(value.isNotNull(), frames.position)),
        outside=lambda summary, frames: last(summary, ignorenulls=True).over(
            frames.before
        ),
        combine=coalesce,
    )


def next_non_null(value: Column) -> WindowMeasure:
    """Find the nearest non-null value after the current row."""
    return WindowMeasure(
        inside=lambda frames: last(value, ignorenulls=True).over(frames.after),
        summary=lambda frames: min_by(value, when(value.isNotNull(), frames.position)),
        outside=lambda summary, frames: last(summary, ignorenulls=True).over(
            frames.after
        ),
        combine=coalesce,
    )


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *steps: Mapping[str, WindowMeasure],
) -> DataFrame:
    """Add the named measures to ``df``, partitioned by ``keys`` and sorted by ``order_by``.

    The sort is ascending with nulls first, and ties may come in any order. Null is a valid key;
    with no keys, the whole table is one group. Measures may reference columns from earlier steps,
    and all steps share one shuffle. The input is materialized eagerly.
    """
    order_by = [
        col(column) if isinstance(column, str) else column for column in order_by
    ]
    df, is_split = slice_large_groups(df, keys, order_by)
    frames = WindowFrames([*keys, SLICE_COLUMN], order_by)
    for step in steps:
        windowed = df.withColumns(
            {name: measure.inside(frames) for name, measure in step.items()}
        )
        if is_split is not None:
            windowed = _combine_slice_results(
                windowed, df.filter(is_split), keys, frames, step
            )
        df = windowed
    return df.drop(SLICE_COLUMN)


def with_prior_sums(
    df: DataFrame, key: str, time_column: str, **values: Column
) -> DataFrame:
    """Add the sum of each value over the key's rows with a strictly earlier ``time_column``.

    Rows with the same timestamp are excluded from each other's sums to prevent target leakage.
    The sums are computed on the first row of each timestamp and forward-filled to the rest.
    ``time_column`` must not contain nulls.
    """
    running_sums = {f"_{name}": running_sum(value) for name, value in values.items()}
    prior_sums = [
        (col(f"_{name}") - zero_if_null(value)).alias(name)
        for name, value in values.items()
    ]
    is_new_timestamp = ~col("_previous_time").eqNullSafe(col(time_column))
    first_row_sums = when(is_new_timestamp, struct(*prior_sums))
    windowed = with_window_measures(
        df,
        [key],
        [time_column],
        {"_previous_time": previous(col(time_column)), **running_sums},
        {"_handed_on": previous(first_row_sums)},
    )
    filled_sums = coalesce(first_row_sums, "_handed_on")
    return windowed.withColumn("_sums", filled_sums).select(*df.columns, "_sums.*")


def _combine_slice_results(
    windowed: DataFrame,
    split_rows: DataFrame,
    keys: Sequence[str],
    frames: WindowFrames,
    step: Mapping[str, WindowMeasure],
) -> DataFrame:
    """Merge each slice's partial results with the carry-over from the rest of its group."""
    group_frames = WindowFrames(keys, [col(SLICE_COLUMN)])
    slice_id = struct(*keys, SLICE_COLUMN)
    carry_columns = [
        measure.outside(col(name), group_frames).alias(name)
        for name, measure in step.items()
    ]
    carry_by_slice = (
        split_rows.groupBy(*keys, SLICE_COLUMN)
        .agg(*(measure.summary(frames).alias(name) for name, measure in step.items()))
        .select(slice_id.alias("_slice_id"), struct(*carry_columns).alias("_outside"))
    )
    merged_columns = {
        name: measure.combine(col(name), col("_outside")[name])
        for name, measure in step.items()
    }
    # There are at most two slices per boundary, so slices.MAX_BOUNDARIES limits the broadcast size.
    return (
        windowed.join(broadcast(carry_by_slice), slice_id == col("_slice_id"), "left")
        .withColumns(merged_columns)
        .drop("_slice_id", "_outside")
    )
