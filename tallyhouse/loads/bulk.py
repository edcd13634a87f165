"""Bulk load headerless standard CSV and replicate tables through staged CSV files.

``records`` has columns ``(file_id, record_no, csv_text)``, with one complete CSV record per row.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from tallyhouse import scratch
from tallyhouse.operators.csv_records import parse_records
from tallyhouse.operators.replicas import LAST_CHANGE
from tallyhouse.sources.csv_exports import list_stale_exports, read_csv, write_export
from tallyhouse.warehouse import Table

log = logging.getLogger(__name__)


class BadRecordError(ValueError):
    """Raised in strict mode when a record does not match the target schema."""


def get_rejected_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Return the records that do not match ``schema``, with the rejection ``reason``."""
    parsed = parse_records(records, schema)
    return parsed.filter(col("reason").isNotNull()).select(*records.columns, "reason")


def split_valid_and_rejected(
    records: DataFrame, schema: StructType
) -> tuple[DataFrame, DataFrame]:
    """Parse the records once and return the typed valid rows and the rejected records."""
    is_rejected = col("reason").isNotNull()
    rejected_text = when(is_rejected, col("csv_text"))
    parsed = scratch.materialize(
        parse_records(records, schema).withColumn("csv_text", rejected_text)
    )
    return (
        parsed.filter(~is_rejected).drop("csv_text", "reason"),
        parsed.filter(is_rejected).select(*records.columns, "reason"),
    )


@scratch.cleanup()
def bulk_load(records: DataFrame, target: Table, strict: bool = False) -> None:
    """Overwrite the target with the valid records, cast to its schema by position.

    This load's rejected records overwrite the ``TARGET_quarantine`` table. With ``strict``, any
    rejected record then fails the load, leaving the target unchanged.
    """
    schema = target.read().schema
    valid, rejected = split_valid_and_rejected(records, schema)
    target.companion("quarantine").rebuild(rejected)
    if strict and (row := rejected.orderBy("file_id", "record_no").first()):
        raise BadRecordError(
            f"Record {row.record_no} of file {row.file_id}: bad {row.reason}"
        )
    target.replace(valid.select(*schema.names))


def replicate(source: DataFrame, stage_root: str, target: Table) -> None:
    """Overwrite the target with an exact copy of ``source``, staged as CSV under ``stage_root``.

    The export is deleted when the load ends, so the next load starts clean. A stale export from a
    killed run is never read, and is logged for a retention job. Change labels left in the target
    by a previous merge by id are set to null.
    """
    for folder in list_stale_exports(target.spark, stage_root):
        log.warning("%s was left by an earlier run and can be deleted", folder)
    export = write_export(source, stage_root)
    try:
        merge_columns = {LAST_CHANGE} - set(source.columns)
        schema = target.declare(source.schema).read().drop(*merge_columns).schema
        target.replace(read_csv(target.spark, export.path, schema))
    finally:
        export.remove()
