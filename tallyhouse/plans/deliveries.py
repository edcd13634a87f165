"""Validation and change tracking for recurring full snapshots delivered as plain CSV files.

``lines`` has columns ``(delivered_on, file_id, line_no, line)``. Files with the same date form one
delivery. Line 1 of each file is the header, empty lines are skipped, and every comma is a
delimiter. A delivery is accepted only if all its data lines have the expected number of fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    get,
    lead,
    length,
    lit,
    max_by,
    replace,
    row_number,
    when,
)

from tallyhouse.functions.text import split_on_commas
from tallyhouse.operators.joins import join_skewed
from tallyhouse.operators.rows import union_by_name


def is_data_line() -> Column:
    """Check whether the line is neither a header nor empty."""
    return (col("line_no") != 1) & (col("line") != "")


def has_field_count(count: int) -> Column:
    """Check whether the line has exactly ``count`` fields."""
    return length("line") - length(replace("line", lit(","))) == count - 1


def is_malformed_line(field_count: int) -> Column:
    """Check whether a data line has the wrong field count, which invalidates its delivery."""
    return is_data_line() & ~has_field_count(field_count)


def parse_line_fields(columns: Sequence[str]) -> list[Column]:
    """Split the line into the named columns. Empty fields become empty strings, not nulls."""
    return [
        get(split_on_commas("line"), index).alias(name)
        for index, name in enumerate(columns)
    ]


def validate_files(lines: DataFrame, field_count: int) -> DataFrame:
    """Count each file's empty, valid and malformed lines and flag if its delivery is accepted."""
    is_malformed = is_malformed_line(field_count)
    file_stats = lines.groupBy("delivered_on", "file_id").agg(
        count_if((col("line_no") != 1) & (col("line") == "")).alias("empty_lines"),
        count_if(is_data_line() & has_field_count(field_count)).alias("good_lines"),
        count_if(is_malformed).alias("bad_lines"),
        F.min(when(is_malformed, col("line_no"))).alias("first_bad_line"),
    )
    delivery_status = file_stats.groupBy("delivered_on").agg(
        (F.sum("bad_lines") == 0).alias("delivery_ok")
    )
    return join_skewed(file_stats, delivery_status, "delivered_on")


def get_pending_changes(lines: DataFrame, target: DataFrame) -> DataFrame:
    """Diff the latest accepted delivery against the ``target`` table.

    Returns each distinct row whose count would change on load, with ``rows_before`` and
    ``rows_after``. The result is empty if there is no accepted delivery.
    """
    latest_date = (
        _get_accepted_deliveries(lines, len(target.columns))
        .agg(F.max("delivered_on"))
        .first()[0]
    )
    latest_lines = lines.filter(is_data_line() & (col("delivered_on") == latest_date))
    return (
        union_by_name(
            target.withColumn("_stored", lit(True)).filter(
                lit(latest_date is not None)
            ),
            latest_lines.select(
                *parse_line_fields(target.columns), lit(False).alias("_stored")
            ),
        )
        .groupBy(*target.columns)
        .agg(
            count_if("_stored").alias("rows_before"),
            count_if(~col("_stored")).alias("rows_after"),
        )
        .filter(col("rows_before") != col("rows_after"))
    )


def build_row_history(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build the validity intervals of each distinct row across all accepted deliveries.

    Each run of consecutive snapshots containing the row gives one interval, from ``valid_from``
    until ``valid_to``, which is null if the row is still present.
    """
    date_window = Window.orderBy("delivered_on")
    snapshots = _get_accepted_deliveries(lines, len(columns)).select(
        "delivered_on",
        row_number().over(date_window).alias("edition"),
        lead("delivered_on").over(date_window).alias("replaced_on"),
    )
    # Gaps and islands: snapshot number minus row number is constant within a consecutive run.
    island_id = col("edition") - row_number().over(
        Window.partitionBy("line").orderBy("edition")
    )
    return (
        lines.filter(is_data_line())
        # Safe to broadcast: there is only one row per delivery date.
        .join(broadcast(snapshots), "delivered_on")
        .select("line", *snapshots.columns)
        .distinct()
        .withColumn("run", island_id)
        .groupBy("line", "run")
        .agg(
            F.min("delivered_on").alias("valid_from"),
            max_by("replaced_on", "edition").alias("valid_to"),
        )
        .select(*parse_line_fields(columns), "valid_from", "valid_to")
    )


def _get_accepted_deliveries(lines: DataFrame, field_count: int) -> DataFrame:
    malformed_count = count_if(is_malformed_line(field_count)).alias("bad_lines")
    return (
        lines.groupBy("delivered_on").agg(malformed_count).filter(col("bad_lines") == 0)
    )
