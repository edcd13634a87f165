"""Process weather responses as they arrive.

There is no watermark: a response may update any date however late it arrives, and the target
table is the only state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse import scratch
from tallyhouse.loads.forecasts import (
    incremental,
    has_incremental_load,
    validate_and_quarantine,
)
from tallyhouse.operators.forecast_responses import filter_valid_responses
from tallyhouse.operators.latest import get_latest_per_key
from tallyhouse.plans.forecasts import FETCH_RANK_COLUMNS, get_latest_outlook
from tallyhouse.sources.tables import RESPONSES
from tallyhouse.streaming.batches import process_available_batches
from tallyhouse.warehouse import Batch, Table
from tallyhouse.warehouse.merge import merge_by_key

OUTLOOK_SCHEMA = (
    "location_id bigint, entry_no int, fetch_id bigint, forecast_date date, "
    "day_temp double, min_temp double, max_temp double, fetched_at timestamp_ntz"
)


def merge_forecasts(responses: DataFrame, target: Table, checkpoint: str) -> None:
    """Merge each batch into the forecast history, exactly as the daily incremental load does."""
    process_available_batches(
        responses, checkpoint, lambda batch_df, batch: incremental(batch_df, target)
    )
    if not has_incremental_load(target):
        # Deduplicate the existing rows even if no input has arrived yet.
        incremental(RESPONSES.empty(target.spark), target)


def refresh_outlook(responses: DataFrame, target: Table, checkpoint: str) -> None:
    """Keep only the seven rows of the latest valid response for each location.

    All seven entries come from the same fetch, so they are always replaced together.
    """
    keys = ["location_id", "entry_no"]

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        valid = filter_valid_responses(
            validate_and_quarantine(batch_df, target.companion("quarantine"))
        )
        updates = scratch.materialize(
            get_latest_outlook(valid).select(target.read().columns)
        )
        merge_by_key(
            target,
            updates,
            keys,
            lambda df: get_latest_per_key(df, keys, FETCH_RANK_COLUMNS),
        )

    target.declare(OUTLOOK_SCHEMA)
    process_available_batches(responses, checkpoint, process_batch)
