import csv
import json
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql.types import StructType

from tallyhouse import scratch
from tallyhouse.operators.csv_records import parse_records
from tallyhouse.sources.csv_exports import (
    list_current_files,
    export_csv,
    list_stale_exports,
    read_csv,
    write_export,
)
from tallyhouse.sources.csv_files import read_records
from tallyhouse.sources.tables import ANSWERS
from tests.support.awkward import FEEDBACK
from tests.support.compare import assert_rows_equal
from tests.support.tables import with_failing_rows, create_df

BIGINTS = st.integers(-(2**63), 2**63 - 1)
TEXTS = st.text() | st.text(',"\\\r\n\t\0 #N\ufeff ')
ANSWER_ROWS = st.lists(
    st.tuples(
        BIGINTS,
        st.none() | st.datetimes(),
        st.none() | st.integers(-(2**31), 2**31 - 1),
        st.none() | BIGINTS,
        st.none() | TEXTS,
    ),
    min_size=60,
    max_size=100,
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@example(
    rows=[
        (1, datetime(2023, 3, 12, 0, 30, 0, 1), None, None, text) for text in FEEDBACK
    ]
)
@given(rows=ANSWER_ROWS)
def test_export_round_trips_through_both_readers(spark, rows):
    export_path = export_csv(
        create_df(spark, ANSWERS, rows), scratch.create_scratch_dir(spark, "exports")
    )
    assert_rows_equal(read_csv(spark, export_path, ANSWERS.schema), rows)
    parsed_df = parse_records(
        read_records(spark, export_path), StructType.fromDDL(ANSWERS.schema)
    )
    assert_rows_equal(parsed_df.select(ANSWERS.columns), rows)


def test_export_is_readable_by_standard_csv_reader(spark, tmp_path):
    rows = list(enumerate(FEEDBACK))
    export_path = export_csv(
        create_df(spark, "id int, feedback string", rows), str(tmp_path)
    )
    actual = []
    for file in Path(export_path).glob("*.csv"):
        with file.open(newline="", encoding="utf-8") as csv_file:
            actual += csv.reader(csv_file, strict=True)
    assert sorted(actual) == sorted([str(row_id), text or ""] for row_id, text in rows)


def test_current_export_excludes_files_from_previous_export(spark, tmp_path):
    export_csv(spark.range(100), str(tmp_path))
    export_csv(spark.range(2), str(tmp_path))
    assert_rows_equal(
        read_csv(spark, list_current_files(spark, str(tmp_path)), "id bigint"),
        [(0,), (1,)],
    )


def test_failed_or_interrupted_export_does_not_supersede_previous_export(
    spark, tmp_path
):
    committed_path = export_csv(spark.range(2), str(tmp_path))
    with pytest.raises(SparkRuntimeException):
        export_csv(with_failing_rows(spark.range(5)), str(tmp_path))
    assert set(tmp_path.iterdir()) == {Path(committed_path), tmp_path / "manifest.json"}
    (tmp_path / "export-00000007-stopped").mkdir()
    assert_rows_equal(
        read_csv(spark, list_current_files(spark, str(tmp_path)), "id bigint"),
        [(0,), (1,)],
    )


def test_external_reader_gets_each_row_once_and_stale_exports_are_reported(
    spark, tmp_path
):
    superseded_path = export_csv(spark.range(100), str(tmp_path))
    export_csv(spark.range(3), str(tmp_path))
    abandoned_path = write_export(spark.range(50), str(tmp_path)).path
    entries = json.loads((tmp_path / "manifest.json").read_text())["entries"]
    contents = (
        Path(entry["url"].removeprefix("file:")).read_text() for entry in entries
    )
    assert sorted("".join(contents).split()) == ["0", "1", "2"]
    assert list_stale_exports(spark, str(tmp_path)) == {
        superseded_path: "superseded",
        abandoned_path: "abandoned",
    }


def test_manifest_is_replaced_on_non_local_file_system(spark, configure, tmp_path):
    configure({"fs.viewfs.mounttable.exports.link./out": tmp_path.as_uri()})
    for row_count in (5, 1):
        export_csv(spark.range(row_count), "viewfs://exports/out")
    assert_rows_equal(
        read_csv(spark, list_current_files(spark, "viewfs://exports/out"), "id bigint"),
        [(0,)],
    )


def test_unrecognized_manifest_is_not_overwritten(spark, tmp_path):
    (tmp_path / "manifest.json").write_text("{}")
    with pytest.raises(FileExistsError):
        export_csv(spark.range(1), str(tmp_path))
    assert [file.read_text() for file in tmp_path.iterdir()] == ["{}"]


def test_list_current_files_raises_before_first_export(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        list_current_files(spark, str(tmp_path))


# These malformed records are synthetic.
@pytest.mark.parametrize("record", ["1", "1,a,b", "x,a", '1,"a"b"'])
def test_read_fails_on_malformed_record(spark, tmp_path, record):
    (tmp_path / "part.csv").write_text(f"0,fine\n{record}\n")
    with pytest.raises(Py4JJavaError):
        read_csv(spark, str(tmp_path), "id bigint, text string").collect()
