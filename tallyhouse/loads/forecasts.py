"""Load saved weather responses into a seven-day outlook or upsert them into forecast history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tallyhouse import scratch
from tallyhouse.functions.dates import month_start
from tallyhouse.operators.forecast_responses import (
    VALID_STATUS,
    TEMPERATURE_COLUMNS,
    inspect_responses,
    filter_valid_responses,
)
from tallyhouse.operators.hot_keys import NO_HOT_KEYS
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.latest import get_latest_per_key
from tallyhouse.plans.forecasts import (
    FORECAST_KEY,
    FETCH_RANK_COLUMNS,
    get_forecast_versions,
    get_latest_outlook,
    version_rank,
)
from tallyhouse.sources.tables import RESPONSES
from tallyhouse.warehouse import BOOKKEEPING, Table
from tallyhouse.warehouse.merge import upsert_latest

_FETCHED = f"{BOOKKEEPING}fetched"
_MONTH = f"{BOOKKEEPING}month"


class InvalidResponseError(ValueError):
    """Raised in strict mode when a response fails validation."""


def validate_and_quarantine(
    responses: DataFrame, quarantine: Table, strict: bool = False
) -> DataFrame:
    """Validate the responses once and return them all, appending invalid ones to ``quarantine``.

    Fetches that are already quarantined are not appended again. With ``strict``, an invalid
    response raises an error after it has been quarantined.
    """
    is_invalid = col("status") != VALID_STATUS
    inspected = scratch.materialize(
        inspect_responses(responses).withColumn("body", when(is_invalid, col("body")))
    )
    invalid = inspected.filter(is_invalid).drop("daily", "entries")
    deduplicated = invalid.dropDuplicates(["fetch_id"])
    if quarantine.exists():
        quarantine.append(deduplicated.join(quarantine.read(), "fetch_id", "anti"))
    else:
        quarantine.create(deduplicated)
    if strict:
        _require_valid_responses(inspected)
    return inspected


@scratch.cleanup()
def full_refresh(
    responses: DataFrame, target: Table, zone: str = "UTC", strict: bool = False
) -> None:
    """Overwrite the target with the seven-day outlook from each location's latest valid response.

    Invalid responses are written to the ``TARGET_quarantine`` table.
    """
    valid = filter_valid_responses(
        validate_and_quarantine(responses, target.companion("quarantine"), strict)
    )
    _replace_outlook(valid, target, zone)


@scratch.cleanup()
def ingest(
    responses: DataFrame,
    archive: Table,
    outlook: Table,
    zone: str = "UTC",
    strict: bool = False,
) -> None:
    """Append new fetches, valid or not, to ``archive`` and refresh the outlook from the archive.

    The responses are fully materialized before any table is modified. With ``strict``, an invalid
    incoming response is archived and then fails the load, leaving the outlook unchanged.
    """
    inspected = scratch.materialize(
        inspect_responses(responses).drop("daily", "entries")
    )
    archived_ids = archive.declare(inspected.schema).read().select("fetch_id")
    archive.append(
        inspected.dropDuplicates(["fetch_id"]).join(archived_ids, "fetch_id", "anti")
    )
    if strict:
        _require_valid_responses(inspected)
    # Re-parse only the current response body for each location.
    current = classify_responses(archive.read()).filter(col("outcome") == "current")
    _replace_outlook(inspect_responses(current), outlook, zone)


def classify_responses(archived: DataFrame) -> DataFrame:
    """Label each archived response with an ``outcome``: 'unsound', 'superseded' or 'current'.

    A location's current response is its latest valid one, with ties broken by the highest id.
    """
    is_valid = col("status") == VALID_STATUS
    fetches = archived.filter(is_valid).select("location_id", *FETCH_RANK_COLUMNS)
    latest = get_latest_per_key(fetches, ["location_id"], FETCH_RANK_COLUMNS)
    current = scratch.materialize(
        latest.select("fetch_id", lit("current").alias("outcome"))
    )
    outcome = coalesce("outcome", when(is_valid, "superseded").otherwise("unsound"))
    return join_lookup(archived, current, "fetch_id", "left", NO_HOT_KEYS).select(
        *RESPONSES.columns, outcome.alias("outcome")
    )


@scratch.cleanup()
def incremental(
    responses: DataFrame, target: Table, zone: str = "UTC", strict: bool = False
) -> None:
    """Upsert the responses into the target, keeping the latest version per location and date.

    Versions are ordered by fetch time rather than load time, so the load is idempotent and
    independent of arrival order. Invalid responses are written to the ``TARGET_quarantine`` table.

    The first merge rewrites the whole table: it deduplicates existing rows and adds two hidden
    metadata columns. One breaks timestamp ties in favor of fetched rows over pre-existing ones.
    The other partitions the table by month, so later merges rewrite only the affected partitions.
    """
    valid = filter_valid_responses(
        validate_and_quarantine(responses, target.companion("quarantine"), strict)
    )
    versions = get_forecast_versions(valid, zone)
    rank = version_rank(_FETCHED)
    incoming = _add_metadata_columns(versions, fetched=True)
    existing = target.declare(versions.schema).read(bookkeeping=True)
    if _MONTH in existing.columns:
        upsert_latest(target, incoming, FORECAST_KEY, rank, partition_by=_MONTH)
    else:
        combined = _add_metadata_columns(existing, fetched=False).unionByName(incoming)
        target.rebuild(
            get_latest_per_key(combined, FORECAST_KEY, rank), partition_by=_MONTH
        )


def has_incremental_load(target: Table) -> bool:
    """Return whether the table has had at least one ``incremental`` load."""
    return target.exists() and _MONTH in target.read(bookkeeping=True).columns


def _require_valid_responses(inspected: DataFrame) -> None:
    invalid = inspected.filter(col("status") != VALID_STATUS).select(
        "fetch_id", "status"
    )
    if row := invalid.orderBy("fetch_id").first():
        raise InvalidResponseError(f"Fetch {row.fetch_id} is unsound: {row.status}")


def _replace_outlook(valid_responses: DataFrame, target: Table, zone: str) -> None:
    outlook = get_latest_outlook(valid_responses, zone).select(
        *FORECAST_KEY, *TEMPERATURE_COLUMNS
    )
    if target.exists():
        target.replace(outlook)
    else:
        target.create(outlook)


def _add_metadata_columns(versions: DataFrame, fetched: bool) -> DataFrame:
    return versions.withColumns(
        {_FETCHED: lit(fetched), _MONTH: month_start("forecast_date")}
    )
