from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tallyhouse.sources.saved_responses import read_response_files, read_saved_responses
from tallyhouse.sources.tables import RESPONSES
from tests.support.compare import assert_rows_equal
from tests.support.tables import add_input_file, write_files


def test_malformed_bodies_are_read_unchanged(spark, tmp_path):
    # These malformed bodies are synthetic.
    bodies = [None, "", '{"daily":\n[', "<html>é</html>"]
    rows = [
        (n, 5, datetime(2023, 3, 12, 0, 30, 0, n), body)
        for n, body in enumerate(bodies)
    ]
    add_input_file(tmp_path / "2023" / "03", RESPONSES, rows)
    assert_rows_equal(read_saved_responses(spark, str(tmp_path)), rows)


def test_reads_one_multiline_response_per_file(spark, tmp_path):
    body = '{\n  "daily": [1.50]\n}'
    metadata = '"fetch_id": 1,\n"location_id": 5,\n"fetched_at": "2024-03-01T01:00:00"'
    (tmp_path / "call.json").write_text(f'{{{metadata},\n"body": {body}}}')
    result_df = read_saved_responses(spark, str(tmp_path), one_per_file=True)
    assert_rows_equal(result_df, [(1, 5, datetime(2024, 3, 1, 1), body)])


def test_read_fails_on_malformed_json_line(spark, tmp_path):
    (tmp_path / "calls.json").write_text('{"fetch_id": 1, "loca')
    with pytest.raises(Py4JJavaError):
        read_saved_responses(spark, str(tmp_path)).collect()


def test_raw_response_metadata_comes_from_path_or_parameters(spark, tmp_path):
    body = ' {"daily":\r\n[]} é\n'
    dst_gap_ts = datetime(2023, 3, 12, 0, 30, 0, 120_000)
    name = "location_id=-5/fetched_at=2023-03-12T00-30-00.12,fetch_id=7.json"
    input_dir = write_files(tmp_path, {name: body})
    assert_rows_equal(
        read_response_files(spark, input_dir), [(7, -5, dst_gap_ts, body)]
    )
    overridden_df = read_response_files(spark, input_dir, 9, datetime(2024, 3, 1), 8)
    assert_rows_equal(overridden_df, [(8, 9, datetime(2024, 3, 1), body)])


@pytest.mark.parametrize(
    "name",
    [
        "fetched_at=2024-03-01T01-00-00.json",
        "location_id=5x/fetched_at=2024-03-01T01-00-00.json",
        "location_id=5/fetched_at=2024-02-30T01-00-00.json",
    ],
)
def test_read_fails_on_raw_response_without_valid_location_or_timestamp(
    spark, tmp_path, name
):
    with pytest.raises(PySparkException):
        read_response_files(spark, write_files(tmp_path, {name: "{}"})).collect()


@pytest.mark.parametrize("pattern", ["", "/location_id=*"])
def test_many_small_files_are_read_into_few_partitions(
    spark, configure, tmp_path, pattern
):
    configure({"spark.sql.files.maxPartitionBytes": "4m"})
    path_template = "location_id={}/fetched_at=2024-03-01T00-00-00,fetch_id={}.json"
    input_dir = write_files(
        tmp_path, {path_template.format(n % 3, n): str(n) for n in range(600)}
    )
    responses_df = read_response_files(spark, input_dir + pattern)
    assert responses_df.rdd.getNumPartitions() <= max(
        8, spark.sparkContext.defaultParallelism
    )
    assert_rows_equal(
        responses_df, [(n, n % 3, datetime(2024, 3, 1), str(n)) for n in range(600)]
    )
