"""Split a large candidate group into smaller groups with prefix filtering, keeping all similar pairs.

Variants of one template collide in many LSH bands even when no pair meets the similarity threshold,
and comparing all pairs would be quadratic. With shingles sorted by ascending frequency, the first
shingle two similar sets share must be in a short prefix of both, since all other shared ones follow.
See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, row_number, size, xxhash64

from tallyhouse import scratch
from tallyhouse.llm.arrays import split_batches_by_size
from tallyhouse.llm.minhash import MinHash
from tallyhouse.llm.shingles import build_shingle_sets
from tallyhouse.operators.joins import join_skewed

_BATCH_BYTES = 1024**2


def regroup_by_prefix(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``text``, ``weight`` and ``component`` rows once per new group, keyed by ``pivot``.

    Similar texts from different components share a group. Texts that cannot have such a match are
    dropped. Each distinct row is assigned an ``id``.
    """
    texts = scratch.materialize(
        members.select("text", "weight", "component")
        .distinct()
        .withColumn("id", xxhash64("text", "component"))
    )
    prefix_shingles = scratch.materialize(_extract_prefix_shingles(texts, minhash))
    cross_component = (
        prefix_shingles.groupBy("shingle")
        .agg(
            F.min("id").alias("pivot"),
            (F.min("component") < F.max("component")).alias("mixed"),
        )
        .filter("mixed")
    )
    assignments = (
        join_skewed(prefix_shingles, cross_component, "shingle")
        .select("id", "pivot")
        .distinct()
    )
    return texts.join(assignments, "id")


def _extract_prefix_shingles(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the shingles of each text that could be the first one shared with a similar text."""

    def compute_shingles(batches):
        for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
            sets = build_shingle_sets(batch["text"], minhash.shingle_words)
            shingle_lists = pa.ListArray.from_arrays(
                sets.bounds, sets.hashes.view(np.int64)
            )
            yield batch.select(["id", "component"]).append_column(
                "shingles", shingle_lists
            )

    shingles = (
        texts.mapInArrow(
            compute_shingles, "id bigint, component bigint, shingles array<bigint>"
        )
        .withColumn("size", size("shingles"))
        .select("id", "component", "size", explode("shingles").alias("shingle"))
    )
    frequency_window = Window.partitionBy("id").orderBy("count", "shingle")
    # Lower the threshold slightly so rounding cannot drop a pair that is exactly on it.
    threshold = minhash.threshold * (1 - 1e-9)
    prefix_shingles = scratch.materialize(
        join_skewed(shingles, shingles.groupBy("shingle").count(), "shingle")
        .withColumn("left", col("size") - row_number().over(frequency_window) + 1)
        .filter((col("count") > 1) & (col("left") >= threshold * col("size")))
    )
    min_sizes = prefix_shingles.groupBy("shingle").agg(F.min("size").alias("smallest"))
    min_overlap = threshold / (1 + threshold) * (col("size") + col("smallest"))
    return join_skewed(prefix_shingles, min_sizes, "shingle").filter(
        col("left") >= min_overlap
    )
