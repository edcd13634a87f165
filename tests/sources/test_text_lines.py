import pytest
from pyspark.sql.functions import substring_index

from tallyhouse.sources.text_lines import read_lines
from tests.support.compare import assert_rows_equal


def test_line_numbers_are_preserved_across_file_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    files = {
        "large.csv": [f"line {n}" if n % 7 else "" for n in range(1_000)],
        "small.csv": ["", "  ", "last"],
    }
    for file_name, lines in files.items():
        (tmp_path / file_name).write_text("\n".join(lines) + "\n")
    file_name = substring_index("file_id", "/", -1)
    expected = [
        (file, *line) for file, lines in files.items() for line in enumerate(lines, 1)
    ]
    assert_rows_equal(
        read_lines(spark, str(tmp_path)).select(file_name, "line_no", "line"), expected
    )


@pytest.mark.parametrize(
    ("ending", "lines"), [(None, ["a", "b", "c"]), ("\n", ["a\r", "b\rc"])]
)
def test_line_endings(spark, tmp_path, ending, lines):
    (tmp_path / "file.csv").write_bytes(b"a\r\nb\rc")
    assert_rows_equal(
        read_lines(spark, str(tmp_path), ending).drop("file_id"), enumerate(lines, 1)
    )
