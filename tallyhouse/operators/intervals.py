"""Gap-based sessionization of time intervals."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, when

from tallyhouse.functions.dates import epoch_micros


def time_bucket(time_col: str, gap: timedelta) -> Column:
    """Return the start of the timestamp's ``gap``-wide bucket, in epoch microseconds.

    Timestamps in one bucket always belong to the same session. Pre-aggregating events to one
    interval per bucket is therefore lossless, and limits even a hot key to one row per bucket.
    """
    micros = epoch_micros(col(time_col))
    return micros - pmod(micros, gap // timedelta(microseconds=1))


def sessionize_intervals(intervals: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Group each key's intervals into sessions, splitting on inactivity longer than ``gap``.

    Intervals run from ``started_at`` to ``ended_at``. Adds ``chain_no``, the one-based session
    number per key, and ``chain_start``, the session's start time. All rows of a key go to a single
    task, so pre-aggregate raw events with ``time_bucket`` first.
    """
    window = Window.partitionBy(key).orderBy("started_at")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = coalesce(col("started_at") - prev_max_end > lit(gap), lit(True))
    return (
        intervals.withColumn("_opened_at", when(is_new_session, col("started_at")))
        .withColumn("chain_no", count("_opened_at").over(window))
        .withColumn("chain_start", F.max("_opened_at").over(window))
        .drop("_opened_at")
    )
