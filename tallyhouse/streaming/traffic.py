"""Emit each hour's traffic once, when its window closes, and store late rows separately.

A Spark watermark would drop late rows, so this module closes the windows itself. The
``(hour_start, channel, session_rows)`` counts are split across three tables:

* ``TARGET``: closed windows, appended once and never updated;
* ``TARGET_late``: rows that arrived after their window closed, with ``sessionid`` and ``ts``;
* ``TARGET_open``: open windows. The latest one tracks the stream's event-time progress.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_add, when

from tallyhouse import scratch
from tallyhouse.functions.dates import hour_start
from tallyhouse.functions.numbers import total
from tallyhouse.operators.joins import join_salted
from tallyhouse.operators.rows import all_not_null, union_by_name
from tallyhouse.streaming.batches import process_available_batches
from tallyhouse.streaming.lookups import StaticTable
from tallyhouse.warehouse import Batch, Table

_HOUR_SCHEMA = "hour_start timestamp_ntz, channel string, session_rows bigint"


def keep_hourly_traffic(
    sessions: DataFrame,
    times: DataFrame,
    target: Table,
    checkpoint: str,
    wait_hours: int = 24,
) -> None:
    """Join the ``times`` stream to the ``sessions`` table and count rows by hour and channel.

    An hourly window closes once the maximum event time is at least ``wait_hours`` past its end.
    """
    target.declare(_HOUR_SCHEMA)
    late_table = target.companion("late").declare(
        f"{_HOUR_SCHEMA}, sessionid string, ts timestamp_ntz"
    )
    open_table = target.companion("open").declare(_HOUR_SCHEMA)
    channel_lookup = StaticTable(sessions.select("sessionid", "channel"))

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        # Open windows are committed last, so until then they reflect the state before this batch.
        if open_table.has_applied(batch):
            return
        open_windows = open_table.read()
        is_late = _is_window_closed(open_windows, wait_hours)
        incoming = scratch.materialize(
            _with_channels(batch_df, channel_lookup.matching(batch_df), is_late)
        )
        late_table.once(batch).append(incoming.filter(is_late))

        # A timestamp with no matching session is not counted, but still advances event time.
        max_hour = batch_df.agg(hour_start(F.max("ts")).alias("hour_start")).filter(
            all_not_null("hour_start")
        )
        windows = scratch.materialize(
            _aggregate_by_hour(
                union_by_name(open_windows, incoming.filter(~is_late), max_hour)
            )
        )
        is_closed = _is_window_closed(windows, wait_hours)
        target.once(batch).append(windows.filter(is_closed & (col("session_rows") > 0)))
        open_table.once(batch).replace(windows.filter(~is_closed))

    process_available_batches(
        times.filter(all_not_null("ts")), checkpoint, process_batch
    )


def hourly_traffic(target: Table) -> DataFrame:
    """Return total ``session_rows`` and ``late_rows`` per channel for all hours, open or closed."""
    late = target.companion("late").read().withColumn("late_rows", col("session_rows"))
    combined = union_by_name(target.read(), target.companion("open").read(), late)
    return _aggregate_by_hour(
        combined.filter(col("session_rows") > 0), total("late_rows").alias("late_rows")
    )


def _with_channels(times: DataFrame, sessions: DataFrame, is_late: Column) -> DataFrame:
    """Join to ``sessions`` and add ``hour_start``. Only late rows keep ``sessionid`` and ``ts``."""
    event_counts = times.groupBy("sessionid", "ts").agg(
        count("*").alias("session_rows")
    )
    return (
        join_salted(sessions, event_counts, "sessionid")
        .withColumn("hour_start", hour_start("ts"))
        .withColumns(
            {column: when(is_late, col(column)) for column in ("sessionid", "ts")}
        )
    )


def _is_window_closed(windows: DataFrame, wait_hours: int) -> Column:
    """Build a predicate for rows whose window has closed, given the latest hour in ``windows``."""
    # Collect the timestamp as a string to avoid time zone conversion in the Python round trip.
    max_hour = windows.agg(F.max("hour_start").cast("string")).first()[0]
    if max_hour is None:
        return lit(False)
    closes_at = timestamp_add("HOUR", lit(wait_hours + 1), col("hour_start"))
    return closes_at <= lit(max_hour).cast("timestamp_ntz")


def _aggregate_by_hour(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    session_rows = total("session_rows").alias("session_rows")
    return df.groupBy("hour_start", "channel").agg(session_rows, *extra_aggs)
