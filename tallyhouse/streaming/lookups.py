"""Prune large stored tables to the rows a batch needs before any shuffle."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from tallyhouse import scratch
from tallyhouse.operators.hot_keys import HotKeys
from tallyhouse.operators.joins import can_broadcast, join_salted
from tallyhouse.operators.sieve import apply_bloom_filter
from tallyhouse.plans.sessions import hot_sessions
from tallyhouse.warehouse import BOOKKEEPING

# Tables with no time column to partition by are partitioned by this hash bucket of their key.
BUCKET_COLUMN = f"{BOOKKEEPING}bucket"
NUM_BUCKETS = 16


def with_bucket(rows: DataFrame, key: str) -> DataFrame:
    """Add ``BUCKET_COLUMN`` with the hash bucket of each row's key."""
    return rows.withColumn(
        BUCKET_COLUMN, pmod(xxhash64(key), lit(NUM_BUCKETS)).cast("int")
    )


class StaticTable:
    """The static side of a stream-static join on ``sessionid``, unchanged while the stream runs."""

    def __init__(self, rows: DataFrame) -> None:
        self._rows = rows

    def matching(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows for the batch's sessions in one scan, shuffling only for large batches."""
        session_ids = scratch.materialize(batch_df.select("sessionid").distinct())
        if can_broadcast(session_ids):
            return scratch.materialize(
                self._rows.join(broadcast(session_ids), "sessionid", "semi")
            )
        candidates = apply_bloom_filter(self._rows, session_ids, "sessionid")
        return scratch.materialize(
            join_salted(candidates, session_ids, "sessionid", "semi", self._hot)
        )

    def join_side(self, batch_df: DataFrame) -> tuple[DataFrame, HotKeys]:
        """Return the rows for a single inner join with the batch, and that join's hot keys.

        For a large batch, the rows may include Bloom filter false positives. The join drops those,
        which avoids shuffling rows once for the lookup and again for the join.
        """
        if can_broadcast(batch_df):
            matched = self.matching(batch_df)
            return matched, hot_sessions(matched, batch_df)
        return apply_bloom_filter(
            self._rows, batch_df, "sessionid"
        ), self._hot | hot_sessions(batch_df)

    @cached_property
    @scratch.lasting()
    def _hot(self) -> HotKeys:
        return hot_sessions(self._rows)
