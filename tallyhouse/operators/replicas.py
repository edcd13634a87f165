"""Reconcile a replica with its source table and merge in the changes.

The source has one row per key; a faulty replica may have any number. The tables are unioned and
grouped by key, so there is a single shuffle and hot keys are aggregated on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_if,
    lit,
    struct,
    when,
)

from tallyhouse.operators.rows import row_hash, union_by_name

LAST_CHANGE = "last_change"


def diff_replica(source: DataFrame, replica: DataFrame, key: str) -> DataFrame:
    """Return the keys that are 'missing', 'extra', 'changed' or 'duplicated' in the replica.

    ``copy_rows`` counts the key's rows in the replica, and ``changed_columns`` lists the columns
    in which any of them differs from the source. Comparisons are null-safe.
    """
    # Wrap each value in a struct so that min and max do not ignore nulls.
    changed_columns = (
        when(F.min(struct(column)) != F.max(struct(column)), column)
        for column in source.columns
        if column != key
    )
    compared = (
        _union_with_source_flag(source, replica)
        .groupBy(key)
        .agg(
            bool_or("_in_source").alias("in_source"),
            count_if(~col("_in_source")).alias("copy_rows"),
            concat_ws(",", *changed_columns).alias("varying"),
        )
    )
    status = (
        when(col("copy_rows") == 0, "missing")
        .when(~col("in_source"), "extra")
        .when(col("varying") != "", "changed")
        .when(col("copy_rows") > 1, "duplicated")
    )
    return compared.select(
        key,
        status.alias("status"),
        "copy_rows",
        when(status == "changed", col("varying")).alias("changed_columns"),
    ).filter(col("status").isNotNull())


def compare_replica_checksums(
    source: DataFrame, replica: DataFrame, period: Column
) -> DataFrame:
    """Return the ``source_rows`` and ``copy_rows`` counts and an ``in_sync`` flag per ``period``.

    This is a cheap check to run after every replication. It compares sums of 64-bit row hashes, so
    it scans both tables but shuffles only one row per period and task. Run ``diff_replica`` on the
    periods that are out of sync.
    """
    sign = when(col("_in_source"), 1).otherwise(-1)
    checksums_match = F.sum(sign * row_hash(source.columns).cast("decimal(20, 0)")) == 0
    return (
        _union_with_source_flag(source, replica)
        .groupBy(period)
        .agg(
            count_if("_in_source").alias("source_rows"),
            count_if(~col("_in_source")).alias("copy_rows"),
            (checksums_match & (F.sum(sign) == 0)).alias("in_sync"),
        )
    )


def merge_replica(source: DataFrame, replica: DataFrame, key: str) -> DataFrame:
    """Merge the source's values into the replica, returning one row per key in either table.

    ``last_change`` is 'inserted', 'updated', 'kept' or 'deleted'. A key deleted from the source
    remains as a tombstone with null values. Rows that are already up to date keep their previous
    ``last_change``, so the merge is idempotent.
    """
    previous_change = col(LAST_CHANGE) if LAST_CHANGE in replica.columns else lit(None)
    replica = replica.withColumn(LAST_CHANGE, coalesce(previous_change, lit("kept")))
    values = struct(*(column for column in source.columns if column != key))
    is_live_replica_row = col(LAST_CHANGE) != "deleted"
    compared = (
        _union_with_source_flag(source, replica)
        .groupBy(key)
        .agg(
            F.max(when(col("_in_source"), values)).alias("new"),
            F.max(when(is_live_replica_row, values)).alias("old"),
            count_if(is_live_replica_row).alias("copy_rows"),
            F.max(LAST_CHANGE).alias(LAST_CHANGE),
        )
    )
    last_change = (
        when(col("new").isNull(), "deleted")
        .when(col("copy_rows") == 0, "inserted")
        .when((col("copy_rows") == 1) & (col("new") == col("old")), col(LAST_CHANGE))
        .otherwise("updated")
    )
    return compared.select(key, "new.*", last_change.alias(LAST_CHANGE))


def _union_with_source_flag(source: DataFrame, replica: DataFrame) -> DataFrame:
    return union_by_name(
        source.withColumn("_in_source", lit(True)),
        replica.withColumn("_in_source", lit(False)),
    )
