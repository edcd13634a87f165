"""Maintain the warehouse replica of the answers table and the daily NPS summary."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, to_date, when

from tallyhouse.functions.numbers import total
from tallyhouse.loads.bulk import replicate
from tallyhouse.operators.replicas import merge_replica
from tallyhouse.operators.rows import union_by_name
from tallyhouse.plans.nps import daily_nps
from tallyhouse.sources.jdbc import JdbcTable
from tallyhouse.sources.tables import ANSWERS
from tallyhouse.warehouse import Table
from tallyhouse.warehouse.merge import replace_where


def read_answers(spark: SparkSession, source: JdbcTable | str | None) -> DataFrame:
    """Read the full operational answers table over JDBC or from a Parquet path."""
    if not source:
        raise ValueError("No source of answers was given")
    if isinstance(source, JdbcTable):
        return source.read(spark)
    return spark.read.schema(ANSWERS.schema).parquet(source)


def refresh_summary(
    answers: DataFrame, stage_root: str, replica: Table, summary: Table
) -> None:
    """Replicate the answers through staged CSV, then publish the daily NPS from the replica.

    The two steps commit separately. An empty source empties the replica and then fails the
    publish, leaving the previous summary in place.
    """
    replicate(answers, stage_root, replica)
    publish_summary(replica, summary)


def publish_summary(replica: Table, summary: Table) -> None:
    """Publish the daily NPS computed from the replica, unless the result is empty."""
    summary.publish(daily_nps(replica.read()))


def backfill_summary(
    answers: DataFrame, summary: Table, start_date: date, end_date: date
) -> None:
    """Recompute only the summary rows from ``start_date`` to ``end_date``, inclusive."""
    if start_date > end_date:
        raise ValueError(f"The range from {start_date} to {end_date} holds no day")
    recomputed = daily_nps(
        answers.filter(to_date("created_at").between(start_date, end_date))
    )
    replace_where(
        summary, recomputed, col("date").between(str(start_date), str(end_date))
    )


def merge_copy(answers: DataFrame, replica: Table) -> None:
    """Sync the replica with the answers by id, recording each row's ``last_change``."""
    replica.rebuild(merge_replica(answers, replica.read(), "id"))


def compute_control_totals(*replicas: Table) -> DataFrame:
    """Compute control totals for reconciling table contents after a load or a rename.

    Returns one row per table: its name as ``table_role``, whether it is ``present`` and, if so,
    its ``row_count``, ``distinct_ids`` and ``score_sum``.
    """

    def compute_table_totals(replica: Table) -> DataFrame:
        is_present = replica.exists()
        answers = replica.read() if is_present else ANSWERS.empty(replica.spark)
        metrics = {
            "row_count": count("*"),
            "distinct_ids": count_distinct("id"),
            "score_sum": total("score"),
        }
        return answers.agg(
            lit(replica.name).alias("table_role"),
            lit(is_present).alias("present"),
            *(
                when(lit(is_present), metric).alias(name)
                for name, metric in metrics.items()
            ),
        )

    return union_by_name(*map(compute_table_totals, replicas))
