"""Load and score answers as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.loads.bulk import split_valid_and_rejected
from tallyhouse.plans.nps import daily_scores
from tallyhouse.sources.tables import ANSWERS
from tallyhouse.streaming.batches import process_available_batches
from tallyhouse.warehouse import Batch, Table

# Answers are pre-aggregated by day before the shuffle, so a few state stores suffice at any volume.
_STATE_PARTITIONS = 4


def keep_daily_nps(answers: DataFrame, target: Table, checkpoint: str) -> None:
    """Keep the daily NPS up to date, however late the answers arrive.

    Spark's state store holds three counters per day, so no watermark is needed to bound it.
    """
    scores = daily_scores(answers)
    target.declare(scores.schema)

    def process_batch(all_scores: DataFrame, batch: Batch) -> None:
        target.replace(all_scores)

    process_available_batches(
        scores,
        checkpoint,
        process_batch,
        output_mode="complete",
        state_partitions=_STATE_PARTITIONS,
    )


def load_records(
    records: DataFrame, target: Table, checkpoint: str, columns: str = ANSWERS.schema
) -> None:
    """Append each CSV record exactly once: parsed to the target, or to ``TARGET_quarantine``.

    The target schema is ``file_id`` and ``record_no``, followed by ``columns``.
    """
    schema = StructType.fromDDL(columns)
    lineage_schema = records.drop("csv_text").schema
    target.declare(StructType([*lineage_schema, *schema]))

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        valid, rejected = split_valid_and_rejected(batch_df, schema)
        target.companion("quarantine").declare(rejected.schema).once(batch).append(
            rejected
        )
        target.once(batch).append(valid)

    process_available_batches(records, checkpoint, process_batch)
