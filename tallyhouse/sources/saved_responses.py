"""Read saved weather API responses: ``fetch_id``, ``location_id``, ``fetched_at`` and ``body``.

Responses are stored as JSON Lines with those four keys, or as raw bodies in files whose paths
encode the other three. Timestamps are in UTC. A missing location or timestamp fails the job;
malformed bodies are handled by the downstream loads.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    nullif,
    raise_error,
    regexp_extract,
    to_timestamp_ntz,
    when,
    xxhash64,
)

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.operators.rows import all_not_null
from tallyhouse.sources.tables import RESPONSES
from tallyhouse.sources.whole_files import read_whole_files

JSON_OPTIONS = {
    "mode": "FAILFAST",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}
# Timestamp format used in paths. Not every file system allows colons.
_PATH_TIME_FORMAT = "yyyy-MM-dd'T'HH-mm-ss[.SSSSSS]"
_PATH_TIME_PATTERN = r"[0-9-]{10}T[0-9-]{8}(?:\.[0-9]{1,6})?"


def read_saved_responses(
    spark: SparkSession, path: str, one_per_file: bool = False
) -> DataFrame:
    """Read all responses under ``path`` as JSON Lines, or as multiline JSON if ``one_per_file``."""
    reader = spark.read.schema(RESPONSES.schema).options(**JSON_OPTIONS)
    return require_fetch_metadata(
        reader.json(path, multiLine=one_per_file, recursiveFileLookup=True)
    )


def read_response_files(
    spark: SparkSession,
    path: str,
    location_id: int | None = None,
    fetched_at: datetime | None = None,
    fetch_id: int | None = None,
) -> DataFrame:
    """Read each file under ``path`` as one raw response body, preserving its text.

    Metadata not passed as an argument is parsed from the file path, for example
    ``location_id=5/fetched_at=2024-03-01T01-00-00,fetch_id=7.json``. A missing fetch id
    defaults to a hash of the location, timestamp and body.
    """

    def extract_from_path(key: str, pattern: str = "-?[0-9]+") -> Column:
        return regexp_extract("path", rf".*\b{key}=({pattern})(?![\w-]|\.[0-9])", 1)

    def resolve_id(key: str, override: int | None) -> Column:
        return coalesce(
            lit(override).cast("bigint"), extract_from_path(key).try_cast("bigint")
        )

    timestamp_str = nullif(extract_from_path("fetched_at", _PATH_TIME_PATTERN), lit(""))
    path_timestamp = to_timestamp_ntz(timestamp_str, lit(_PATH_TIME_FORMAT))
    responses = read_whole_files(spark, path).withColumns(
        {
            "location_id": resolve_id("location_id", location_id),
            "fetched_at": (
                timestamp_literal(fetched_at) if fetched_at else path_timestamp
            ),
            "body": col("content").cast("string"),
        }
    )
    fetch_id_expr = coalesce(
        resolve_id("fetch_id", fetch_id), xxhash64("location_id", "fetched_at", "body")
    )
    return require_fetch_metadata(
        responses.withColumn("fetch_id", fetch_id_expr), "path"
    ).select(RESPONSES.columns)


def require_fetch_metadata(
    responses: DataFrame, path_column: str = "_metadata.file_path"
) -> DataFrame:
    """Add a check that fails the job on a null ``fetch_id``, ``location_id`` or ``fetched_at``.

    Spark reads any JSON object without those keys as a row of nulls, and a full refresh from
    only such rows would empty the target table.
    """
    error_message = format_string(
        "%s lacks a call's fetch_id, location_id or fetched_at", path_column
    )
    is_complete = all_not_null("fetch_id", "location_id", "fetched_at")
    return responses.filter(
        when(is_complete, True).otherwise(raise_error(error_message))
    )
