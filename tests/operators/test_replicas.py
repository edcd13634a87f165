import pytest
from pyspark.sql.functions import col

from tallyhouse.operators.replicas import (
    merge_replica,
    compare_replica_checksums,
    diff_replica,
)
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.tables import create_df

SCHEMA = "id bigint, a string, b string"
SOURCE = [(1, "x", None), (2, "x", None), (3, "x", "y"), (4, None, None), (6, "x", "y")]
COPY = [
    (1, "x", None),
    (2, None, "x"),
    (3, "x", "y"),
    (3, "x", "y"),
    (5, "x", "y"),
    (6, "x", "y "),
]


@pytest.fixture
def tables(spark):
    return create_df(spark, SCHEMA, SOURCE), create_df(spark, SCHEMA, COPY)


def test_diff_classifies_each_mismatch(tables):
    expected = [
        (2, "changed", 1, "a,b"),
        (3, "duplicated", 2, None),
        (4, "missing", 0, None),
        (5, "extra", 1, None),
        (6, "changed", 1, "b"),
    ]
    assert_rows_equal(diff_replica(*tables, "id"), expected)


def test_checksums_detect_all_mismatches_including_swapped_column_values(tables):
    comparison_df = compare_replica_checksums(*tables, col("id"))
    assert_rows_equal(comparison_df.filter("in_sync"), [(1, 1, 1, True)])


def test_merge_labels_change_types_and_is_idempotent(spark, tables):
    source, replica = tables
    expected = [
        (1, "x", None, "kept"),
        (2, "x", None, "updated"),
        (3, "x", "y", "updated"),
        (4, None, None, "inserted"),
        (5, None, None, "deleted"),
        (6, "x", "y", "updated"),
    ]
    merged = merge_replica(source, replica, "id")
    assert_rows_equal(merged, expected)
    assert_rows_equal(merge_replica(source, merged, "id"), expected)


def test_merge_reinserts_tombstoned_row(spark):
    tombstone_df = create_df(
        spark, f"{SCHEMA}, last_change string", [(1, None, None, "deleted")]
    )
    merged = merge_replica(
        create_df(spark, SCHEMA, [(1, None, None)]), tombstone_df, "id"
    )
    assert collect_rows(merged) == [(1, None, None, "inserted")]
