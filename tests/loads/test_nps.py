from datetime import date, datetime

import pytest

from tallyhouse.loads.nps import backfill_summary, merge_copy, refresh_summary
from tallyhouse.sources.tables import ANSWERS
from tallyhouse.warehouse import EmptyResultError
from tests.support.compare import assert_rows_equal
from tests.support.tables import create_df

SUMMARY = [("2024-01-01", 0.5), ("2024-01-02", 0.5), ("2024-01-03", 0.5), (None, 0.0)]


def answers(spark, *days):
    rows = [
        (day, datetime(2024, 1, day, 23, 59, 59, 999_999), 10, None, None)
        for day in days
    ]
    return create_df(spark, ANSWERS, rows)


@pytest.fixture
def summary(spark, warehouse):
    return warehouse.table("summary").create(
        create_df(spark, "date string, nps_score double", SUMMARY)
    )


@pytest.fixture
def copy(spark, warehouse):
    return warehouse.table("copy").create(answers(spark, 1, 2))


def test_empty_source_empties_replica_and_preserves_summary(
    spark, tmp_path, copy, summary
):
    with pytest.raises(EmptyResultError):
        refresh_summary(answers(spark), str(tmp_path), copy, summary)
    assert copy.read().isEmpty()
    assert_rows_equal(summary.read(), SUMMARY)


def test_backfill_overwrites_only_its_date_range_and_is_idempotent(spark, summary):
    for _ in range(2):
        backfill_summary(
            answers(spark, 1, 3, 4), summary, date(2024, 1, 2), date(2024, 1, 3)
        )
        assert_rows_equal(
            summary.read(), [("2024-01-01", 0.5), ("2024-01-03", 1.0), (None, 0.0)]
        )


def test_backfill_rejects_reversed_date_range(spark, summary):
    with pytest.raises(ValueError):
        backfill_summary(answers(spark, 1), summary, date(2024, 1, 3), date(2024, 1, 2))


def test_merging_same_source_again_preserves_change_types(spark, copy):
    for _ in range(2):
        merge_copy(answers(spark, 2, 3), copy)
        changes_df = copy.read().select("id", "last_change")
        assert_rows_equal(changes_df, [(1, "deleted"), (2, "kept"), (3, "inserted")])


def test_merged_replica_can_be_overwritten_and_merged_again(
    spark, tmp_path, copy, summary
):
    merge_copy(answers(spark, 2, 3), copy)
    refresh_summary(answers(spark, 3, 4), str(tmp_path), copy, summary)
    assert_rows_equal(summary.read(), [("2024-01-03", 1.0), ("2024-01-04", 1.0)])
    merge_copy(answers(spark, 4, 5), copy)
    changes_df = copy.read().select("id", "last_change")
    assert_rows_equal(changes_df, [(3, "deleted"), (4, "kept"), (5, "inserted")])
