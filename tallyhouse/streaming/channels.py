"""Maintain the channel summary as session, timestamp and payment rows arrive in any order.

A stream-stream join would hold every row in the state store and fan out on duplicates. Instead,
rows are stored in a log table, and each batch applies a delta to the summary: its sessions'
contribution with the new rows minus their contribution without them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from tallyhouse import scratch
from tallyhouse.operators.joins import semi_join
from tallyhouse.operators.rows import null_safe_isin, all_not_null, union_by_name
from tallyhouse.operators.sieve import apply_bloom_filter
from tallyhouse.plans.channels import summarize_user_totals, user_totals
from tallyhouse.plans.sessions import hot_sessions, monthly_sessions
from tallyhouse.session import joining_by_hash
from tallyhouse.sources.tables import SESSION_LOG
from tallyhouse.streaming.batches import process_available_batches
from tallyhouse.streaming.lookups import BUCKET_COLUMN, with_bucket
from tallyhouse.streaming.months import update_monthly_aggregates
from tallyhouse.warehouse import Batch, Table
from tallyhouse.warehouse.merge import collect_partition_values

SUMMARY_SCHEMA = (
    "year_month string, channel string, unique_users bigint, paid_users bigint, "
    "conversion_rate double, gross_revenue bigint, net_revenue bigint"
)
_TOTALS_SCHEMA = (
    "month date, channel string, userid bigint, "
    "paid boolean, gross_revenue bigint, net_revenue bigint"
)


def keep_channel_summary(
    sessions: DataFrame,
    times: DataFrame,
    payments: DataFrame,
    target: Table,
    checkpoint: str,
) -> None:
    """Maintain the channel summary over all rows received from the three streams.

    Rows are stored in ``TARGET_log`` to be joined with later arrivals. Each batch scans only the
    buckets that contain its sessions, once. Per-user totals are stored in ``TARGET_users``.
    """
    streams = zip(SESSION_LOG, (sessions, times, payments), strict=True)
    events = union_by_name(
        *(df.withColumn("origin", lit(table.name)) for table, df in streams)
    )
    log_schema = f"{events.schema.toDDL()}, batch string, {BUCKET_COLUMN} int"
    log = target.companion("log").declare(log_schema, BUCKET_COLUMN)
    totals = target.companion("users").declare(_TOTALS_SCHEMA, "month")
    target.declare(SUMMARY_SCHEMA)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        # The tag distinguishes this batch's rows from earlier ones, even when it is replayed.
        batch_tag = lit(f"{batch.writer}/{batch.label}")
        log.once(batch).append(
            with_bucket(batch_df, "sessionid").withColumn("batch", batch_tag)
        )
        log_df = log.read(bookkeeping=True)
        incoming = log_df.filter(col("batch") == batch_tag)
        in_buckets = null_safe_isin(
            BUCKET_COLUMN, collect_partition_values(incoming, BUCKET_COLUMN)
        )
        existing = log_df.filter(in_buckets & (col("batch") != batch_tag))
        deltas = scratch.materialize(
            _compute_user_deltas(existing, incoming.filter(in_buckets))
        )
        keys = ["channel", "userid"]
        update_monthly_aggregates(
            deltas, totals.once(batch), keys, user_totals, target, summarize_user_totals
        )

    with joining_by_hash(target.spark):
        process_available_batches(
            events.filter(all_not_null("sessionid")), checkpoint, process_batch
        )


def _compute_user_deltas(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute the change in per-user totals caused by the ``incoming`` log rows.

    Each affected session is aggregated twice: in its current state, and in its previous state with
    amounts negated. This retracts the earlier revenue, and counting a user again has no effect.
    A session with no previous amount needs no retraction.
    """
    affected = scratch.materialize(semi_join(existing, incoming, "sessionid"))
    current = union_by_name(affected, incoming).withColumn(
        "sessionid", concat("sessionid", lit("+"))
    )
    retractions = apply_bloom_filter(
        affected, affected.filter(all_not_null("amount")), "sessionid"
    ).withColumns(
        {"sessionid": concat("sessionid", lit("-")), "amount": -col("amount")}
    )
    combined = union_by_name(current, retractions)
    source_dfs = (
        combined.filter(col("origin") == table.name).select(table.columns)
        for table in SESSION_LOG
    )
    hot_keys = hot_sessions(affected, incoming) and hot_sessions(combined)
    return user_totals(
        monthly_sessions(*source_dfs, hot_keys).filter(all_not_null("month", "channel"))
    )
