"""Merge a batch of rows into a table, touching as few existing rows as possible."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from tallyhouse.operators.hot_keys import NO_HOT_KEYS
from tallyhouse.operators.joins import can_broadcast, join_lookup
from tallyhouse.operators.latest import get_latest_per_key
from tallyhouse.operators.rows import null_safe_isin, all_not_null
from tallyhouse.warehouse.columns import conform_to_schema
from tallyhouse.warehouse.tables import Table


def collect_partition_values(df: DataFrame, column: str) -> list[str | None]:
    """Collect the distinct partition values in ``df``. The column must have low cardinality.

    Values are returned as strings because PySpark cannot create date literals before the year 1000.
    """
    values = df.select(column).distinct().select(col(column).cast("string"))
    return [row[0] for row in values.collect()]


def merge_by_key(
    target: Table,
    updates: DataFrame,
    keys: str | Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
    partition_by: str | None = None,
    keeps_lone_rows: bool = False,
) -> list[str | None]:
    """Upsert ``updates`` into ``target``, merging each key's old and new rows with ``combine``.

    Both inputs must be materialized and have one row per key, with null treated as a key value.
    Parquet files are immutable, so unmatched rows are copied, without a shuffle if ``updates`` is
    small. Set ``partition_by`` to the target's partition column, which must be determined by the
    keys, to rewrite only the affected partitions. Their values are returned.

    Set ``keeps_lone_rows`` if ``combine`` leaves single-row keys unchanged. Large ``updates`` are
    then combined with all rows in those partitions, which skips the join that finds matching rows.
    """
    existing = target.read(bookkeeping=True)
    affected_partitions = []
    if partition_by:
        affected_partitions = collect_partition_values(updates, partition_by)
        existing = existing.filter(null_safe_isin(partition_by, affected_partitions))
    join_key = struct(keys if isinstance(keys, str) else list(keys)).alias("_key")
    update_keys = updates.select(join_key, lit(True).alias("_in_batch"))
    if keeps_lone_rows and not can_broadcast(update_keys):
        to_merge, unmatched = existing, None
    else:
        flagged = join_lookup(
            existing.select("*", join_key), update_keys, "_key", "left", NO_HOT_KEYS
        )
        to_merge = flagged.filter(all_not_null("_in_batch")).select(existing.columns)
        unmatched = flagged.filter(~all_not_null("_in_batch")).select(existing.columns)
    merged = combine(to_merge.unionByName(updates))
    if partition_by:
        target.replace_partitions(merged, affected_partitions, unmatched)
    else:
        target.replace(merged, unmatched)
    return affected_partitions


def upsert_latest(
    target: Table,
    updates: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    partition_by: str | None = None,
) -> None:
    """Upsert ``updates``, keeping the existing or new row with the greatest ``order_by`` per key.

    The operation is idempotent. Set ``partition_by`` to the target's partition column, which must
    be determined by the keys, to rewrite only the affected partitions.
    """
    existing = target.read(bookkeeping=True)
    updates = conform_to_schema(updates, existing.schema)
    if partition_by:
        affected_partitions = collect_partition_values(updates, partition_by)
        combined = existing.filter(
            null_safe_isin(partition_by, affected_partitions)
        ).unionByName(updates)
        target.replace_partitions(
            get_latest_per_key(combined, keys, order_by), affected_partitions
        )
    else:
        target.replace(
            get_latest_per_key(existing.unionByName(updates), keys, order_by)
        )


def replace_where(target: Table, df: DataFrame, condition: Column) -> None:
    """Replace the rows matching ``condition`` with ``df``. Intended for small summary tables."""
    retained = target.read().filter(~coalesce(condition, lit(False)))
    target.replace(retained.unionByName(df))
