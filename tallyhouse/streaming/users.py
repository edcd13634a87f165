"""Incrementally update per-user results as sessions arrive.

State is kept in tables rather than in Spark's state store. A stateful stream runs without
adaptive execution and its deduplication has no map-side step, so a hot key would stall a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse import scratch
from tallyhouse.plans.activity import count_users_by_month, get_monthly_membership
from tallyhouse.plans.journeys import (
    aggregate_journey_endpoints,
    get_endpoint_candidates,
)
from tallyhouse.streaming.batches import process_available_batches
from tallyhouse.streaming.lookups import BUCKET_COLUMN, StaticTable, with_bucket
from tallyhouse.streaming.months import update_monthly_aggregates
from tallyhouse.warehouse import Batch, Table
from tallyhouse.warehouse.merge import merge_by_key

JOURNEY_SCHEMA = (
    "userid bigint, first_channel string, first_ts timestamp_ntz, "
    "last_channel string, last_ts timestamp_ntz, first_sessionid string, last_sessionid string"
)


def keep_monthly_active_users(
    sessions: DataFrame, times: DataFrame, target: Table, checkpoint: str
) -> None:
    """Maintain exact monthly active user counts from the ``times`` stream and ``sessions`` table.

    The distinct active users for each month are stored in ``TARGET_members``.
    """
    members = target.companion("members").declare("month date, userid bigint", "month")
    target.declare("year_month string, active_users bigint")
    user_lookup = StaticTable(sessions.select("sessionid", "userid"))

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        active_users = scratch.materialize(
            get_monthly_membership(user_lookup.matching(batch_df), batch_df)
        )
        update_monthly_aggregates(
            active_users,
            members,
            ["userid"],
            lambda df: df.distinct(),
            target,
            count_users_by_month,
        )

    process_available_batches(times, checkpoint, process_batch)


def keep_first_last_channel(
    sessions: DataFrame, times: DataFrame, target: Table, checkpoint: str
) -> None:
    """Maintain each user's first and last channel from the ``sessions`` stream and ``times`` table.

    The first and last session IDs are also stored, to break ties with rows that arrive later.
    """
    target.declare(f"{JOURNEY_SCHEMA}, {BUCKET_COLUMN} int", BUCKET_COLUMN)
    time_lookup = StaticTable(times)

    def aggregate_endpoints(journeys: DataFrame) -> DataFrame:
        return with_bucket(aggregate_journey_endpoints(journeys), "userid")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        updates = scratch.materialize(
            aggregate_endpoints(
                get_endpoint_candidates(batch_df, time_lookup.matching(batch_df))
            )
        )
        merge_by_key(target, updates, "userid", aggregate_endpoints, BUCKET_COLUMN)

    process_available_batches(sessions, checkpoint, process_batch)
