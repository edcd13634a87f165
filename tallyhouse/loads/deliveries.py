"""Load deliveries of plain CSV files into a table by full refresh or append.

``scan`` and the numbered ``lines`` come from ``sources.text_lines``. The target defines the file
schema: each line must have one field per target column, and fields are mapped by position.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    raise_error,
    regexp_extract,
    struct,
    when,
)

from tallyhouse import scratch
from tallyhouse.functions.text import without_byte_order_mark
from tallyhouse.operators.joins import join_lookup
from tallyhouse.plans.deliveries import has_field_count, parse_line_fields
from tallyhouse.sources.text_lines import inspect_files, number_lines, drop_headers
from tallyhouse.warehouse import Table

log = logging.getLogger(__name__)


class RejectedDeliveryError(ValueError):
    """A delivery has a line with the wrong number of fields."""


@scratch.cleanup()
def full_refresh(scan: DataFrame, target: Table) -> None:
    """Overwrite the target with one delivery's data rows; if malformed, raise before writing."""
    columns = target.read().columns
    files = scratch.materialize(inspect_files(scan, _is_malformed_line(columns)))
    stats = files.agg(*_error_aggregates()).first()
    if stats.bad_lines:
        raise _build_rejection_error("The delivery", stats, scan, columns)
    target.replace(_parse_data_rows(scan, files, columns))


@scratch.cleanup()
def refresh_from_deliveries(
    scan: DataFrame, target: Table
) -> list[RejectedDeliveryError]:
    """Process a backlog of deliveries in ``delivered_on=YYYY-MM-DD`` directories, oldest first.

    Each delivery is a full snapshot, so only the latest valid one is written. A rejected delivery
    does not block the others; its error is logged and returned.
    """
    columns = target.read().columns
    day = regexp_extract("file_id", ".*/delivered_on=([0-9-]{10})/", 1).try_cast("date")
    path_error = raise_error(
        format_string("%s is in no delivered_on=DATE folder", "file_id")
    )
    files = scratch.materialize(
        inspect_files(scan, _is_malformed_line(columns)).withColumn(
            "day", coalesce(day, path_error)
        )
    )
    errors, latest_valid_day = [], None
    # Safe to collect: there is only one row per delivery date.
    for stats in sorted(files.groupBy("day").agg(*_error_aggregates()).collect()):
        if stats.bad_lines:
            errors.append(
                _build_rejection_error(
                    f"The delivery of {stats.day}", stats, scan, columns
                )
            )
            log.error("%s", errors[-1])
        else:
            latest_valid_day = stats.day
    if latest_valid_day:
        delivery = scan.filter(
            col("file_id").contains(f"/delivered_on={latest_valid_day}/")
        )
        target.replace(
            _parse_data_rows(
                delivery, files.filter(col("day") == str(latest_valid_day)), columns
            )
        )
    return errors


def append_files(lines: DataFrame, target: Table) -> DataFrame:
    """Append each file in full, or reject it if any line has the wrong number of fields.

    The first line is treated as data. Returns the files rejected by this run, which are also
    written to the ``TARGET_refused`` table.
    """
    columns = target.read().columns
    line = when(col("line_no") == 1, without_byte_order_mark("line")).otherwise(
        col("line")
    )
    data = lines.withColumn("line", line).filter(col("line") != "")
    malformed_files = (
        data.filter(~has_field_count(len(columns)))
        .groupBy("file_id")
        .agg(count("*").alias("bad_lines"), F.min("line_no").alias("first_bad_line"))
    )
    rejected_table = target.companion("refused").rebuild(malformed_files)
    rejected = rejected_table.read()
    if rejected_count := rejected.count():
        log.error(
            "Refused %d files; they are listed in %s",
            rejected_count,
            rejected_table.full_name,
        )
        data = join_lookup(data, rejected, "file_id", "anti")
    target.append(data.select(*parse_line_fields(columns)))
    return rejected


def _is_malformed_line(columns: list[str]) -> Column:
    return (col("line") != "") & ~has_field_count(len(columns))


def _error_aggregates() -> list[Column]:
    error_location = when(col("bad_lines") > 0, struct("file_id", "first_bad_line"))
    return [
        F.sum("bad_lines").alias("bad_lines"),
        F.min(error_location).alias("first_bad"),
    ]


def _parse_data_rows(
    scan: DataFrame, files: DataFrame, columns: list[str]
) -> DataFrame:
    return (
        drop_headers(scan, files)
        .filter(col("line") != "")
        .select(*parse_line_fields(columns))
    )


def _build_rejection_error(
    delivery_label: str, stats: Row, scan: DataFrame, columns: list[str]
) -> RejectedDeliveryError:
    file_id, line_no = stats.first_bad
    if line_no == 1:
        # Headers are not validated, so number this file's lines to find the first bad data line.
        lines = number_lines(scan.filter(col("file_id") == file_id))
        malformed_lines = lines.filter(
            _is_malformed_line(columns) & (col("line_no") > 1)
        )
        (line_no,) = malformed_lines.agg(F.min("line_no")).first()
    return RejectedDeliveryError(
        f"{delivery_label} was refused: line {line_no} of file {file_id} has the wrong number of "
        f"fields ({stats.bad_lines} such lines in all)"
    )
