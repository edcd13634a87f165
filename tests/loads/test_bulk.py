"""Tests for bulk loading and replication. The malformed record is synthetic test data."""

import pytest
from py4j.protocol import Py4JJavaError

from tallyhouse.loads.bulk import BadRecordError, bulk_load, replicate
from tallyhouse.sources.csv_exports import write_export
from tallyhouse.sources.tables import ANSWER_RECORDS
from tests.support.compare import assert_rows_equal
from tests.support.tables import create_df

SCHEMA = "id bigint, note string"
EXISTING_ROWS = [(0, "stored")]
RECORDS = [(7, 1, '1,"a,b"'), (7, 2, ""), (7, 3, "two,b"), (7, 4, "3,"), (7, 5, "3,")]
QUARANTINED = [(7, 3, "two,b", "id")]


@pytest.fixture
def target(spark, warehouse):
    return warehouse.table("notes").create(create_df(spark, SCHEMA, EXISTING_ROWS))


def test_bulk_load_overwrites_target_and_quarantines_bad_records(spark, target):
    for _ in range(2):
        bulk_load(create_df(spark, ANSWER_RECORDS, RECORDS), target)
        assert_rows_equal(target.read(), [(1, "a,b"), (3, None), (3, None)])
        assert_rows_equal(target.companion("quarantine").read(), QUARANTINED)


def test_strict_load_fails_on_single_bad_record(spark, target):
    with pytest.raises(BadRecordError, match="Record 3 of file 7"):
        bulk_load(create_df(spark, ANSWER_RECORDS, RECORDS), target, strict=True)
    assert_rows_equal(target.read(), EXISTING_ROWS)
    assert_rows_equal(target.companion("quarantine").read(), QUARANTINED)


def test_replicate_logs_stale_export_and_cleans_up_its_own(
    spark, tmp_path, target, caplog
):
    stale_export = write_export(
        create_df(spark, SCHEMA, [(9, "left by a stopped run")]), str(tmp_path)
    )
    paths_before = list(tmp_path.iterdir())
    source_rows = [(1, ""), (2, None), (3, "\\N")]
    replicate(create_df(spark, SCHEMA, source_rows), str(tmp_path), target)
    assert_rows_equal(target.read(), source_rows)
    assert list(tmp_path.iterdir()) == paths_before and stale_export.path in caplog.text


def test_replicate_leaves_target_unchanged_on_schema_mismatch(spark, tmp_path, target):
    reordered_df = create_df(spark, "note string, id bigint", [("text", 1)])
    with pytest.raises(Py4JJavaError):
        replicate(reordered_df, str(tmp_path), target)
    assert_rows_equal(target.read(), EXISTING_ROWS)
    assert not any(tmp_path.iterdir())
