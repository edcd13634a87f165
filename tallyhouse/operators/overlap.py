"""Exact intersection sizes between labelled sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_set,
    explode,
    pmod,
    sort_array,
    xxhash64,
)

from tallyhouse.operators.joins import join_skewed
from tallyhouse.operators.rows import all_not_null

LABELS_PER_BLOCK = 128


def count_shared_members(
    df: DataFrame,
    member_col: str,
    label_col: str,
    labels_per_block: int = LABELS_PER_BLOCK,
) -> DataFrame:
    """Count the shared members of each pair of overlapping labels.

    Returns ``(label_a, label_b, members)`` with ``label_a <= label_b``. A label paired with itself
    gives the size of its set. To avoid exploding label pairs per member, members with the same
    combination of labels are counted first, and each combination is exploded once. Labels are
    hashed into blocks so that no row has to hold all of one member's labels.
    """
    df = df.filter(all_not_null(member_col, label_col))
    n_blocks = (
        df.agg(approx_count_distinct(label_col)).first()[0] // labels_per_block + 1
    )
    blocks = (
        df.groupBy(member_col, pmod(xxhash64(label_col), n_blocks))
        .agg(sort_array(collect_set(label_col)).alias("labels_a"))
        .select(member_col, "labels_a")
    )
    if n_blocks == 1:
        pairs = blocks.withColumn("labels_b", col("labels_a"))
    else:
        pairs = join_skewed(
            blocks, blocks.withColumnRenamed("labels_a", "labels_b"), member_col
        )
    return (
        pairs.groupBy("labels_a", "labels_b")
        .count()
        .withColumn("label_a", explode("labels_a"))
        .withColumn("label_b", explode("labels_b"))
        .filter(col("label_a") <= col("label_b"))
        .groupBy("label_a", "label_b")
        .agg(F.sum("count").alias("members"))
    )
