"""Read text files with line numbers.

Spark's CSV reader drops whitespace-only lines and treats the first non-blank line as the header,
so incoming files are validated as text instead. Large files are read in parallel splits. Each
split's lines get consecutive ids as they are read, and the line counts of the preceding splits
convert those ids to line numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    count_if,
    explode,
    min_by,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from tallyhouse import scratch
from tallyhouse.operators.joins import join_skewed


def scan_lines(
    spark: SparkSession, path: str | list[str], line_ending: str | None = None
) -> DataFrame:
    """Return ``(file_id, split, line)`` for each line of each file under ``path``, in order.

    ``file_id`` is the file's path, and ``split`` is the starting byte offset of the line's split.
    Lines end in LF, CR or CRLF unless ``line_ending`` is set. Functions in this module that take
    ``scan_df`` expect this output, optionally filtered to a subset of whole files.
    """
    return spark.read.text(path, lineSep=line_ending, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("line"),
    )


def read_lines(
    spark: SparkSession, path: str | list[str], line_ending: str | None = None
) -> DataFrame:
    """Read the files under ``path`` and add line numbers with ``number_lines``."""
    return number_lines(scan_lines(spark, path, line_ending))


def number_lines(scan_df: DataFrame) -> DataFrame:
    """Return ``(file_id, line_no, line)``, numbered from 1. Copies the lines to scratch space."""
    lines = scratch.materialize(
        scan_df.withColumn("line_id", monotonically_increasing_id())
    )
    split_offsets = scratch.materialize(_aggregate_splits(lines))
    return join_skewed(lines, split_offsets, ["file_id", "split"]).select(
        "file_id", (col("line_id") + col("offset")).alias("line_no"), "line"
    )


def inspect_files(scan_df: DataFrame, is_invalid: Column) -> DataFrame:
    """Validate files that start with a header, in a single pass without materializing lines.

    Returns, per ``file_id``, a hash of its ``header``, the count of ``bad_lines`` after it, and
    the line number of the ``first_bad_line``, which is 1 if the header also matches ``is_invalid``.
    """
    split_stats = _aggregate_splits(
        scan_df.withColumns(
            {"line_id": monotonically_increasing_id(), "is_bad": is_invalid}
        ),
        min_by(xxhash64("line"), "line_id").alias("first_line"),
        count_if("is_bad").alias("bad_lines"),
        F.min(when(col("is_bad"), col("line_id"))).alias("first_bad_id"),
    )
    first_bad_line = F.min(col("first_bad_id") + col("offset"))
    return split_stats.groupBy("file_id").agg(
        min_by("first_line", "split").alias("header"),
        (F.sum("bad_lines") - first_bad_line.eqNullSafe(1).cast("int")).alias(
            "bad_lines"
        ),
        first_bad_line.alias("first_bad_line"),
    )


def drop_headers(scan_df: DataFrame, file_stats: DataFrame) -> DataFrame:
    """Return each non-header ``line`` of the files in a materialized ``inspect_files`` result."""
    lines = join_skewed(scan_df, file_stats.select("file_id", "header"), "file_id")
    matches_header = (col("split") == 0) & (xxhash64("line") == col("header"))
    # Later lines identical to the header are data, so drop only one occurrence.
    header_counts = lines.filter(matches_header).groupBy("file_id", "line").count()
    header_duplicates = explode(array_repeat("line", col("count").cast("int") - 1))
    return (
        lines.filter(~matches_header)
        .select("line")
        .union(header_counts.select(header_duplicates))
    )


def _aggregate_splits(lines: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute each split's ``aggregates`` and the ``offset`` from its line ids to line numbers."""
    cumulative_window = Window.partitionBy("file_id").orderBy("split")
    return (
        lines.groupBy("file_id", "split")
        .agg(count("*").alias("lines"), F.max("line_id").alias("last_id"), *aggregates)
        .withColumn("offset", F.sum("lines").over(cumulative_window) - col("last_id"))
    )
