"""Tests for reading records from standard CSV files. The malformed records are synthetic."""

import random
import re

from pyspark.sql.functions import substring_index, url_decode

from tallyhouse.loads.bulk import bulk_load
from tallyhouse.operators.hot_keys import HOT_KEY_THRESHOLD_CONF
from tallyhouse.sources.csv_files import read_records
from tests.support.compare import assert_rows_equal
from tests.support.work import measured_work

FIELD_PATTERN = r'(?:(?:"[^"]*")+|[^",\n]*)'
RECORD_PATTERN = re.compile(
    rf"(?!\Z)({FIELD_PATTERN}(?:,{FIELD_PATTERN})*\r?|[^\n]*)(?:\n|\Z)"
)
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "997",
    "spark.sql.files.openCostInBytes": "0",
    HOT_KEY_THRESHOLD_CONF: "500",
}


def test_crlf_ends_record_only_outside_quotes(spark, warehouse, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'1,ok\r\n2,\r\n3,"a,b"\r\n4,"two\r\nlines"\r\n5,"\r"\n6,last'
    )
    target = warehouse.table("notes").declare("id int, note string")
    bulk_load(read_records(spark, str(tmp_path)), target, strict=True)
    assert_rows_equal(
        target.read(), enumerate(["ok", None, "a,b", "two\r\nlines", "\r", "last"], 1)
    )


def test_unclosed_quote_affects_only_its_own_line(spark, tmp_path):
    records = [
        '1,"unclosed',
        "2,plain",
        '3,"two\nlines"',
        '4,"unclosed to the end',
        "5,plain",
    ]
    (tmp_path / "a.csv").write_text("\n".join(records))
    assert_rows_equal(
        read_records(spark, str(tmp_path)).drop("file_id"), enumerate(records, 1)
    )


def test_records_across_splits_match_sequential_read(spark, configure, tmp_path):
    configure(
        SMALL_SPLITS_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    rng = random.Random(1)
    contents = {
        "jumbled.csv": "".join(
            rng.choices(['"', ",", "a", "\n", "\r\n", '"\n'], k=12_000)
        ),
        "one long record.csv": '1,"' + 'line ""quoted""\n' * 1_000 + '",x\n2,y\n',
    }
    for file_name, text in contents.items():
        (tmp_path / file_name).write_bytes(text.encode())
    expected = [
        (file_name, record_no, record.removesuffix("\r"))
        for file_name, text in contents.items()
        for record_no, record in enumerate(RECORD_PATTERN.findall(text), 1)
    ]
    file_name = url_decode(substring_index("file_id", "/", -1))
    with measured_work(spark) as metrics:
        assert_rows_equal(
            read_records(spark, str(tmp_path)).withColumn("file_id", file_name),
            expected,
        )
    assert 0 < max(metrics.window_rows) < contents["jumbled.csv"].count("\n")
