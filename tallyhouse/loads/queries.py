"""Trial runs of the loads against a directory of input tables.

Each query runs the real load against a temporary warehouse and returns the stored result. The
input directory is never modified.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index
from pyspark.sql.types import StructType

from tallyhouse import folders, scratch
from tallyhouse.functions.dates import day_label
from tallyhouse.loads import bulk, deliveries, marts, nps
from tallyhouse.loads.forecasts import validate_and_quarantine
from tallyhouse.loads.trial import build_temp_mart, copy_to_temp_table, make_temp_table
from tallyhouse.operators.forecast_responses import TEMPERATURE_COLUMNS
from tallyhouse.operators.replicas import compare_replica_checksums, diff_replica
from tallyhouse.plans import forecasts, sketches
from tallyhouse.plans.sessions import read_hot_sessions
from tallyhouse.sources import csv_exports
from tallyhouse.sources.csv_files import read_records
from tallyhouse.sources.tables import (
    ANSWER_RECORDS,
    ANSWERS,
    ANSWERS_COPY,
    FORECASTS,
    NAME_LINES,
    NAMES,
    RESPONSES,
    SESSION_LOG,
    SESSIONS,
    SESSION_TIMES,
    read_tables,
)
from tallyhouse.warehouse import Warehouse
from tallyhouse.warehouse.columns import with_defaults


def channel_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store users, paying users, conversion rate and revenue per month and channel."""
    warehouse = Warehouse.temporary(spark)
    for source in SESSION_LOG:
        name = f"{warehouse.database}.{source.name}"
        schema = source.read(spark, data_dir).schema
        path = folders.qualify_path(spark, source.path(data_dir))
        spark.catalog.createTable(name, path, "parquet", schema)
    target = warehouse.table("channel_monthly_summary")
    hot_keys = read_hot_sessions(spark, data_dir, SESSIONS, SESSION_TIMES)
    marts.create_channel_summary(warehouse.database, target, hot_keys)
    return target.read()


def session_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the joined session, time and payment rows, partitioned by month."""
    return build_temp_mart(spark, data_dir, "session_facts")


def clean_session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one row per session, flagging sessions with conflicting source records."""
    return build_temp_mart(spark, data_dir, "clean_sessions")


def user_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one row per user with activity, main channel, revenue and latest score."""
    return build_temp_mart(spark, data_dir, "user_profiles")


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily user sketches and estimate distinct users at four grains from the sketches."""
    return sketches.estimate_active_users(
        build_temp_mart(spark, data_dir, "user_sketches")
    )


def csv_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the well-formed delivered files to the names table."""
    target = copy_to_temp_table(spark, data_dir, NAMES)
    deliveries.append_files(NAME_LINES.read(spark, data_dir), target)
    return target.read()


def bulk_load_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the answers replica with the valid archived records."""
    target = copy_to_temp_table(spark, data_dir, ANSWERS_COPY)
    bulk.bulk_load(ANSWER_RECORDS.read(spark, data_dir), target)
    return target.read()


def bulk_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archived records that a bulk load would reject, with the reason."""
    records = ANSWER_RECORDS.read(spark, data_dir)
    return bulk.get_rejected_records(records, StructType.fromDDL(ANSWERS.schema)).drop(
        "csv_text"
    )


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the answers as standard CSV and return the raw text of each exported record."""
    export_dir = scratch.create_scratch_dir(spark, "exports")
    csv_exports.export_csv(ANSWERS.read(spark, data_dir), export_dir)
    records = read_records(spark, csv_exports.list_current_files(spark, export_dir))
    answer_id = substring_index("csv_text", ",", 1).cast("bigint")
    return records.select(answer_id.alias("id"), "csv_text")


def replicate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the replica with the source answers through staged CSV files."""
    target = copy_to_temp_table(spark, data_dir, ANSWERS_COPY)
    bulk.replicate(
        ANSWERS.read(spark, data_dir),
        scratch.create_scratch_dir(spark, "stage"),
        target,
    )
    return target.read()


def nps_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the answers through staged CSV, then validate and publish the daily NPS."""
    replica = copy_to_temp_table(spark, data_dir, ANSWERS_COPY)
    summary = replica.warehouse.table("nps_summary")
    stage_root = scratch.create_scratch_dir(spark, "stage")
    nps.refresh_summary(ANSWERS.read(spark, data_dir), stage_root, replica, summary)
    return summary.read()


def nps_replica_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily checksums to check whether the replica matches the source answers."""
    day = day_label("created_at").alias("date")
    return compare_replica_checksums(
        *read_tables(spark, data_dir, ANSWERS, ANSWERS_COPY), day
    )


def nps_replica_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the answers that are missing, extra, changed or duplicated in the replica."""
    return diff_replica(*read_tables(spark, data_dir, ANSWERS, ANSWERS_COPY), "id")


def nps_replica_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the answers into the replica by id."""
    replica = copy_to_temp_table(spark, data_dir, ANSWERS_COPY)
    nps.merge_copy(ANSWERS.read(spark, data_dir), replica)
    return replica.read()


def forecast_payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each saved response and quarantine the invalid ones."""
    quarantine = make_temp_table(spark, "response_quarantine")
    inspected = validate_and_quarantine(RESPONSES.read(spark, data_dir), quarantine)
    return inspected.select("fetch_id", "location_id", "status", "entries").distinct()


def forecast_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every revision of each date's forecast with its validity period."""
    return build_temp_mart(spark, data_dir, "forecast_revisions")


def clone_table_with_defaults(
    spark: SparkSession, data_dir: str, load_time: datetime = datetime(2024, 3, 20)
) -> DataFrame:
    """Clone the forecast table and append the fetched rows, using the ``created_date`` default."""
    default_expr = f"TIMESTAMP_NTZ '{load_time}'"
    schema = with_defaults(
        StructType.fromDDL(FORECASTS.schema), created_date=default_expr
    )
    source = make_temp_table(spark, FORECASTS.name).attach(
        FORECASTS.path(data_dir), schema
    )
    fetched = forecasts.flatten(RESPONSES.read(spark, data_dir))
    clone = source.clone(f"{source.name}_clone")
    return clone.append(
        fetched.select(*forecasts.FORECAST_KEY, *TEMPERATURE_COLUMNS)
    ).read()
