import pytest
from pyspark.errors import AnalysisException

from tallyhouse.sources.whole_files import read_whole_files
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.tables import write_files


def test_paths_and_contents_match_binary_file_source(spark, tmp_path):
    visible = [
        "top",
        "a/b/c/deep.json",
        "a b/100%20.json",
        "_key=1/file",
        "not really.gz",
    ]
    hidden = [
        "_SUCCESS",
        ".draft",
        "_temporary/file",
        ".trash/file",
        "a/file._COPYING_",
    ]
    contents = {name: f" {name}\r\né\n" for name in visible + hidden}
    input_dir = write_files(
        tmp_path, contents | {"empty": "", "large": "x" * 5_000_000}
    )
    expected_df = spark.read.load(input_dir, "binaryFile", recursiveFileLookup=True)
    files_df = read_whole_files(spark, input_dir)
    assert_rows_equal(files_df, collect_rows(expected_df.select("path", "content")))
    assert files_df.count() == len(visible) + 1
    assert not set(files_df.inputFiles()) & set(expected_df.inputFiles())


def test_accepts_empty_directory_or_single_file_but_rejects_missing_path(
    spark, tmp_path
):
    assert_rows_equal(read_whole_files(spark, str(tmp_path)), [])
    write_files(tmp_path, {"one": "1", "two": "2"})
    assert_rows_equal(
        read_whole_files(spark, f"{tmp_path}/one").select("content"), [(b"1",)]
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_whole_files(spark, f"{tmp_path}/missing")
