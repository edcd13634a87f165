"""Deduplicate a versioned table to one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key, plus any per-key ``aggregates``.

    Ordering columns are compared left to right, with null lowest and NaN highest. This uses an
    aggregation rather than a ranking window, so each task shuffles at most one row per key.
    """
    values = struct(*(column for column in df.columns if column not in keys))
    latest = df.groupBy(*keys).agg(
        max_by(values, struct(*order_by)).alias("_winner"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    # With no grouping keys, an empty input still produces one row with a null struct, so drop it.
    latest = latest.filter(col("_winner").isNotNull())
    return latest.select("*", "_winner.*").select(*df.columns, *aggregates)
