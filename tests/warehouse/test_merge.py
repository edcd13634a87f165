from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.warehouse.merge import merge_by_key, replace_where, upsert_latest
from tests.support.compare import assert_rows_equal
from tests.support.tables import create_df

SCHEMA = "area string, key int, version int"
TARGET_ROWS = [("north", 1, 5), ("north", 2, 5), ("south", 3, 5), (None, 4, 5)]


@pytest.mark.parametrize("partition_by", [None, "area"])
def test_upsert_keeps_latest_row_and_is_idempotent(spark, warehouse, partition_by):
    target = warehouse.table("target").create(
        create_df(spark, SCHEMA, TARGET_ROWS), partition_by
    )
    batch_df = create_df(
        spark, SCHEMA, [("north", 1, 4), ("north", 2, 6), (None, 4, 6), ("west", 5, 1)]
    )
    expected = [
        ("north", 1, 5),
        ("north", 2, 6),
        ("south", 3, 5),
        (None, 4, 6),
        ("west", 5, 1),
    ]
    for _ in range(2):
        upsert_latest(target, batch_df, ["key"], ["version"], partition_by)
        assert_rows_equal(target.read(), expected)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_upsert_handles_boundary_date_partitions(spark, configure, warehouse, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    days = [date.min, date(1582, 10, 10), date.max]
    schema = "day date, version int"
    target = warehouse.table("target").create(
        create_df(spark, schema, [(d, 1) for d in days]), "day"
    )
    updated_rows = [(day, 2) for day in days]
    upsert_latest(
        target, create_df(spark, schema, updated_rows), ["day"], ["version"], "day"
    )
    assert_rows_equal(target.read(), updated_rows)


def test_merge_by_key_affects_only_keys_in_batch(spark, warehouse):
    def sum_versions(df):
        totals_df = df.groupBy("key").agg(F.sum("version").alias("version"))
        return totals_df.withColumn("area", lit("merged"))

    target = warehouse.table("target").create(create_df(spark, SCHEMA, TARGET_ROWS))
    merge_by_key(
        target,
        create_df(spark, SCHEMA, [("x", 1, 1), ("x", 9, 1)]),
        "key",
        sum_versions,
    )
    assert_rows_equal(
        target.read(), [("merged", 1, 6), ("merged", 9, 1), *TARGET_ROWS[1:]]
    )


def test_replace_where_keeps_rows_when_condition_is_null(spark, warehouse):
    target = warehouse.table("target").create(create_df(spark, SCHEMA, TARGET_ROWS))
    replace_where(
        target, create_df(spark, SCHEMA, [("north", 7, 7)]), col("area") == "north"
    )
    assert_rows_equal(target.read(), [("north", 7, 7), *TARGET_ROWS[2:]])
