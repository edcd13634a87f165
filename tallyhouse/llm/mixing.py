"""Mix sources by target weight into shuffled shards, using only built-in Spark functions.

Each source's documents are concatenated in a seeded random order, once per epoch, and that stream
is split into equal-sized blocks up to the source's target. A splitting tree assigns each shard an
exact quota of blocks per source. The shard draws them from a permutation of the source's blocks
and shuffles their documents. There is no global sort, and large sources are processed by many
tasks. Only the list of sources has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tallyhouse import scratch
from tallyhouse.functions.numbers import total
from tallyhouse.llm.expressions import text_or_empty, word_count
from tallyhouse.llm.splitting import split_quotas
from tallyhouse.operators.joins import join_lookup
from tallyhouse.session import get_shuffle_partitions

# A prime larger than any block count, so modular multiplication by it permutes block indices.
_PRIME = 2**61 - 1


def repeating_weights(*weights: float) -> Column:
    """Assign ``weights`` cyclically to the sources in code point order, nulls last."""
    return array(*map(lit, weights))[col("source_no") % len(weights)]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up each source's weight by name, falling back to ``default``."""
    weight_map = map_from_arrays(
        lit(list(weights)), lit(list(map(float, weights.values())))
    )
    return coalesce(try_element_at(weight_map, "source"), lit(default))


@dataclass(frozen=True)
class MixPlan:
    """A mixing plan. Documents are keyed by ``doc_id`` and ``lot``, a seeded hash of the row."""

    docs: DataFrame
    seed: int
    sources: DataFrame
    """One row per ``source``, with its ``source_size`` and ``target`` in words."""
    sized: DataFrame
    """Each document's word count (``size``) and number of identical input ``rows``."""
    copies: DataFrame
    """One row per sampled document and ``epoch``, with its assigned ``shard``."""

    def documents(self) -> DataFrame:
        """Return the input rows, repeated once per time they are sampled, with their ``shard``.

        Each shard's rows are colocated in one partition, in shuffled order. An existing ``shard``
        column is replaced.
        """
        row = struct(*(self.docs[name] for name in self.docs.drop("shard").columns))
        keyed_df = self.docs.select("doc_id", _shuffle_key(self.seed), row.alias("row"))
        join_cond = (keyed_df.lot == self.copies.lot) & keyed_df.doc_id.eqNullSafe(
            self.copies.doc_id
        )
        return (
            keyed_df.join(self.copies.hint("shuffle_hash"), join_cond)
            .select("row", "shard", xxhash64(self.copies.lot, "epoch").alias("turn"))
            .repartition("shard")
            .sortWithinPartitions("shard", "turn")
            .select("row.*", "shard")
        )

    def account(self) -> DataFrame:
        """Return sampling statistics for each input row.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``shards``.
        ``taken`` is the number of words the row contributes to the mix, including repeats.
        """
        shards_df = self.copies.groupBy(
            col("doc_id").alias("id"), col("lot").alias("drawn")
        ).agg(sort_array(collect_list("shard")).alias("shards"))
        join_cond = (col("lot") == col("drawn")) & col("doc_id").eqNullSafe(col("id"))
        return (
            join_lookup(self.sized, self.sources, "source_key")
            .join(shards_df.hint("shuffle_hash"), join_cond, "left")
            .withColumn("shards", coalesce("shards", array()))
            .withColumn("taken", col("size") * size("shards"))
            .withColumn("row", explode(sequence(lit(1), "rows")))
            .select("doc_id", "size", "source_size", "target", "taken", "shards")
        )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    volume: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 2_048,
    shard_blocks: int = 512,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``volume`` times the word count of ``docs``, allocated to sources by weight.

    ``weight`` may reference ``source``, ``source_size`` and ``source_no`` (zero-based rank by
    name). Targets are capped at ``max_epochs`` times the source size, and the excess is
    redistributed to the other sources. Documents are never split, so each source meets its target
    to within half a document. Repeat counts within a source differ by at most one.

    The result is independent of row order and partitioning. Null text counts as zero words, a null
    source is treated as its own source, and ids may be null. Rows with the same id, source and
    text are sampled together. Other columns are ignored, and empty input produces an empty mix.
    """
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct(col("source").cast("string").alias("source")).alias(
        "source_key"
    )
    doc_sizes_df = scratch.materialize(
        docs.select(
            "doc_id",
            _shuffle_key(seed),
            source_key,
            word_count(text_or_empty()).alias("size"),
        )
        .groupBy("doc_id", "lot", "source_key", "size")
        .agg(count("*").alias("rows"))
    ).withColumn("words", col("size") * col("rows"))
    sources_df = scratch.materialize(
        _compute_source_targets(doc_sizes_df, weight, volume, max_epochs).withColumn(
            "blocks", ceil(col("target") / block_words)
        )
    )
    (n_blocks,) = sources_df.agg(total(col("blocks"))).first()
    quotas_df = split_quotas(sources_df, max(-(-n_blocks // shard_blocks), 1), seed)
    draw_indices = sequence("first", col("first") + col("blocks") - 1)
    assignments_df = quotas_df.select(
        "shard", "source_no", explode(draw_indices).alias("draw")
    )

    word_offset = col("epoch") * col("source_size") + col("middle")
    sampled_df = (
        _add_word_offsets(join_lookup(doc_sizes_df, sources_df, "source_key"))
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .filter(word_offset < col("target"))
        .withColumn(
            "draw", _permute_block_index(floor(word_offset / block_words), seed)
        )
        .join(assignments_df.hint("shuffle_hash"), ["source_no", "draw"])
        .select("doc_id", "lot", "epoch", "shard")
    )
    return MixPlan(
        docs, seed, sources_df, doc_sizes_df, scratch.materialize(sampled_df)
    )


def _shuffle_key(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "source", isnull("source"), "text").alias(
        "lot"
    )


def _compute_source_targets(
    doc_sizes_df: DataFrame, weight: Column, volume: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count by weighted water-filling, up to its cap.

    Sources saturate in order of cap / weight. Assuming the first k are saturated gives a candidate
    level (words per unit of weight) for the rest, and the highest candidate is the solution.
    """
    by_name = Window.orderBy(asc_nulls_last("source"))
    cap = col("source_size") * float(max_epochs)
    by_saturation = Window.orderBy(
        try_divide(cap, "weight").asc_nulls_last(), "source_no"
    )
    saturated_words = (
        F.sum(cap).over(by_saturation.rowsBetween(Window.unboundedPreceding, 0)) - cap
    )
    running_weight = F.sum("weight").over(
        by_saturation.rowsBetween(Window.unboundedPreceding, 0)
    )
    all_sources = Window.partitionBy()
    remaining_weight = (
        F.sum("weight").over(all_sources) - running_weight + col("weight")
    )
    level = try_divide(
        volume * F.sum("source_size").over(all_sources) - saturated_words,
        remaining_weight,
    )
    uncapped_target = coalesce(
        F.max("level").over(all_sources) * col("weight"), lit(0.0)
    )
    return (
        doc_sizes_df.groupBy("source_key")
        .agg(F.sum("words").alias("source_size"))
        .withColumn("source", col("source_key.source"))
        .withColumn("source_no", row_number().over(by_name) - 1)
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn("level", when(col("weight") > 0, level))
        .withColumn("target", least(cap, uncapped_target))
        .drop("level")
    )


def _add_word_offsets(doc_sizes_df: DataFrame) -> DataFrame:
    """Add ``middle``, the word offset of each document's midpoint in its source, in ``lot`` order.

    ``lot`` is uniformly distributed, so its leading bits split each source into evenly sized
    slices. Cumulative sums run within the slices in parallel, and then over the slice totals.
    """
    slice_bits = get_shuffle_partitions(doc_sizes_df.sparkSession).bit_length() + 1
    sliced_df = doc_sizes_df.withColumn("slice", shiftright("lot", 64 - slice_bits))
    source_window = Window.partitionBy("source_no").orderBy("slice")
    slice_offsets_df = (
        sliced_df.groupBy("source_no", "slice")
        .agg(F.sum("words").alias("words"))
        .withColumn("start", F.sum("words").over(source_window) - col("words"))
        .drop("words")
    )
    slice_window = Window.partitionBy("source_no", "slice").orderBy("lot", "doc_id")
    end = col("start") + F.sum("words").over(
        slice_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return sliced_df.join(
        slice_offsets_df.hint("shuffle_hash"), ["source_no", "slice"]
    ).withColumn("middle", end - col("words") / 2)


def _permute_block_index(block_idx: Column, seed: int) -> Column:
    """Map a block index through a seeded affine permutation of its source's ``blocks``."""
    n_blocks = col("blocks")
    shifted = block_idx + pmod(xxhash64(lit(seed), "source_no"), n_blocks)
    return pmod(shifted.cast("decimal(18, 0)") * (_PRIME % n_blocks), n_blocks).cast(
        "bigint"
    )
