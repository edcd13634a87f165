"""Tests for loading name list deliveries. The names and malformed lines are synthetic test data."""

import pytest
from pyspark.errors import SparkRuntimeException

from tallyhouse.loads.deliveries import (
    RejectedDeliveryError,
    append_files,
    full_refresh,
    refresh_from_deliveries,
)
from tallyhouse.sources.tables import NAMES
from tallyhouse.sources.text_lines import read_lines, scan_lines
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.tables import create_df, write_files
from tests.support.work import measured_work

EXISTING_ROWS = [("Old", "F"), (None, None)]
VALID_FILE = 'name,gender\nAda,F\n\nO\'Neil,M\nSam,\n "Q" ,\\N\nAda,F\n'
SMALL_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "1000",
    "spark.sql.files.openCostInBytes": "0",
}
VALID_ROWS = [
    ("Ada", "F"),
    ("O'Neil", "M"),
    ("Sam", ""),
    (' "Q" ', "\\N"),
    ("Ada", "F"),
]


@pytest.fixture
def target(spark, warehouse):
    return warehouse.table("names").create(create_df(spark, NAMES, EXISTING_ROWS))


def test_full_refresh_loads_values_verbatim_and_is_idempotent(spark, tmp_path, target):
    files = {"a.csv": VALID_FILE, "blank_header.csv": "\nKim,F"}
    scan = scan_lines(spark, write_files(tmp_path, files))
    for _ in range(2):
        full_refresh(scan, target)
        assert_rows_equal(target.read(), [*VALID_ROWS, ("Kim", "F")])


@pytest.mark.parametrize("line", ["no comma", "a,b,c", '"a,b",c', " "])
def test_rejects_entire_delivery_on_single_malformed_line(
    spark, tmp_path, target, line
):
    files = {"a.csv": VALID_FILE, "b.csv": f"name,gender\nKim,F\n{line}\n"}
    with pytest.raises(RejectedDeliveryError, match=r"line 3 of file .*/b\.csv"):
        full_refresh(scan_lines(spark, write_files(tmp_path, files)), target)
    assert_rows_equal(target.read(), EXISTING_ROWS)


def test_header_only_delivery_empties_target(spark, tmp_path, target):
    full_refresh(
        scan_lines(spark, write_files(tmp_path, {"a.csv": "name,gender\n"})), target
    )
    assert target.read().isEmpty()


def test_refresh_loads_latest_valid_delivery_from_backlog(spark, tmp_path, target):
    files = {
        "delivered_on=2024-01-01/a.csv": "name,gender\nFirst,F",
        "delivered_on=2024-01-08/a.csv": VALID_FILE,
        "delivered_on=2024-01-15/a.csv": "name,gender\nbroken",
    }
    scan = scan_lines(spark, write_files(tmp_path, files))
    (rejection,) = refresh_from_deliveries(scan, target)
    assert "2024-01-15" in str(rejection)
    assert_rows_equal(target.read(), VALID_ROWS)


def test_file_outside_delivery_partition_raises(spark, tmp_path, target):
    scan = scan_lines(spark, write_files(tmp_path, {"stray.csv": VALID_FILE}))
    with pytest.raises(SparkRuntimeException, match="stray.csv"):
        refresh_from_deliveries(scan, target)


@pytest.mark.parametrize("header", ["name,gender", "a header of one field"])
def test_reports_malformed_line_number_across_splits(
    spark, configure, tmp_path, target, header
):
    configure(SMALL_SPLITS)
    input_dir = write_files(
        tmp_path, {"a.csv": "\n".join([header, *["Ada,F"] * 900, "bad", "bad"])}
    )
    with pytest.raises(RejectedDeliveryError, match=r"line 902 of .*\(2 such lines"):
        full_refresh(scan_lines(spark, input_dir), target)


def test_skips_only_first_line_as_header_and_scans_older_deliveries_once(
    spark, configure, tmp_path, target
):
    configure(SMALL_SPLITS)
    files = {
        "delivered_on=2024-01-01/a.csv": "a,b\n" * 3_000,
        "delivered_on=2024-01-08/a.csv": "name,gender\nAda,F\n" * 200,
    }
    with measured_work(spark) as metrics:
        refresh_from_deliveries(scan_lines(spark, write_files(tmp_path, files)), target)
    assert_rows_equal(target.read(), [("name", "gender")] * 199 + [("Ada", "F")] * 200)
    assert (
        metrics.rows_read == pytest.approx(3_000 + 3 * 400, abs=10)
        and metrics.rows_shuffled < 100
    )


def test_append_loads_valid_files_in_full_and_reports_rejected_files(
    spark, tmp_path, target
):
    files = {"good.csv": "\ufeff" + VALID_FILE, "bad.csv": "Kim,F\nbroken\n"}
    rejected_df = append_files(read_lines(spark, write_files(tmp_path, files)), target)
    assert_rows_equal(target.read(), [*EXISTING_ROWS, ("name", "gender"), *VALID_ROWS])
    assert collect_rows(rejected_df) == [(f"file:{tmp_path}/bad.csv", 1, 2)]
