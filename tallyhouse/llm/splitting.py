"""Randomly distribute exact block quotas across shards, using only built-in Spark functions.

The shard range is bisected recursively. At each node, one multivariate hypergeometric sample
determines how many blocks of each source go to the lower half. The shard contents then have the
same distribution as after a full random shuffle of the blocks, although only counts are moved. See
Sanders et al., "Efficient Parallel Random Sampling" (2018).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    call_function,
    ceil,
    col,
    collect_list,
    element_at,
    flatten,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from tallyhouse.llm.expressions import let, prefix_scan

# Beyond this many standard deviations from the mean, probabilities are below double precision.
_TAIL_DEVIATIONS = 10
_LEVELS_PER_STAGE = 6


def split_quotas(quotas: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Distribute the ``blocks`` of each ``source_no`` so shard sizes differ by at most one block.

    Returns ``shard``, ``source_no``, ``first`` and ``blocks``: the shard gets ``blocks`` of the
    source's draws, starting at index ``first``. A source's ranges are disjoint and cover its quota.
    """
    allocation = struct("source_no", lit(0).cast("bigint").alias("first"), "blocks")
    nodes = quotas.filter(col("blocks") > 0).agg(
        lit(0).alias("low"),
        lit(n_shards).alias("high"),
        sort_array(collect_list(allocation)).alias("shares"),
    )
    children = _split_node(col("low"), col("high"), col("shares"), seed)
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = nodes.select(inline(children))
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition("low")
    return nodes.select(col("low").alias("shard"), inline("shares"))


def hypergeometric(
    n_good: Column, n_bad: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample the number of good items in ``n_draws`` draws without replacement.

    Each outcome's log probability is derived from the previous one. Taking the outcome with the
    highest log probability plus Gumbel noise gives an exact sample (the Gumbel-max trick).
    """
    mean = n_draws.cast("double") * n_good / greatest(n_good + n_bad, lit(1))
    radius = _TAIL_DEVIATIONS * (sqrt(mean) + 2)
    min_outcome = greatest(lit(0), n_draws - n_bad, floor(mean - radius))
    max_outcome = least(n_good, n_draws, ceil(mean + radius))

    def build_state(log_prob: Column, best: Column) -> Column:
        return struct(log_prob.alias("log_chance"), best.alias("best"))

    def build_candidate(score: Column, outcome: Column) -> Column:
        return struct(score.alias("value"), outcome.alias("outcome"))

    def update_state(acc: Column, outcome: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, outcome), 12) + 0.5) / 2**52
        candidate = build_candidate(acc.log_chance - log(-log(uniform)), outcome)
        next_outcome = outcome + 1
        ratio = (
            (n_good - outcome)
            / next_outcome
            * (n_draws - outcome)
            / (n_bad - n_draws + next_outcome)
        )
        return build_state(acc.log_chance + log(ratio), greatest(acc.best, candidate))

    initial_state = build_state(
        lit(0.0), build_candidate(lit(float("-inf")), min_outcome)
    )
    return aggregate(
        sequence(min_outcome, max_outcome), initial_state, update_state
    ).best.outcome


def multivariate_hypergeometric(
    prefix_sums: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample per-category counts for ``n_draws`` draws, given cumulative category sizes from 0.

    Categories are also bisected level by level. The result is zero-padded to a power-of-two length.
    """
    n_categories = size(prefix_sums) - 1

    def split_level(counts: Column, level: Column) -> Column:
        def get_prefix_sum(index: Column) -> Column:
            return prefix_sums[
                least(index * F.pow(lit(2), level).cast("int"), n_categories)
            ]

        def split_count(count: Column, i: Column) -> Column:
            lower = get_prefix_sum(2 * i + 1) - get_prefix_sum(2 * i)
            upper = get_prefix_sum(2 * i + 2) - get_prefix_sum(2 * i + 1)
            params = array(lower, upper, xxhash64(seed, level, i))
            sample = let(
                params, lambda args: hypergeometric(args[0], args[1], count, args[2])
            )
            return let(
                sample, lambda lower_count: array(lower_count, count - lower_count)
            )

        return flatten(transform(counts, split_count))

    top_level = length(F.bin(greatest(n_categories - 1, lit(0)))) - 1
    return aggregate(sequence(top_level, lit(0)), array(n_draws), split_level)


def _split_node(low: Column, high: Column, allocations: Column, seed: int) -> Column:
    """Split a node into its non-empty children. A single-shard node becomes its own upper child."""
    middle = low + shiftright(high - low, 1)

    def sample_lower_counts(prefix_sums: Column) -> Column:
        scaled_total = element_at(prefix_sums, -1) * (middle - low)
        n_draws = call_function("div", scaled_total, high - low)
        return multivariate_hypergeometric(
            prefix_sums, n_draws, xxhash64(lit(seed), low, high)
        )

    def slice_allocation(
        allocation: Column, offset: Column | int, blocks: Column
    ) -> Column:
        first = (allocation.first + offset).alias("first")
        return struct(
            allocation.source_no.alias("source_no"), first, blocks.alias("blocks")
        )

    def build_node(start: Column, end: Column, node_allocations: Column) -> Column:
        non_empty = F.filter(node_allocations, lambda allocation: allocation.blocks > 0)
        return struct(start.alias("low"), end.alias("high"), non_empty.alias("shares"))

    def build_children(lower_counts: Column) -> Column:
        lower = transform(
            allocations,
            lambda allocation, i: slice_allocation(allocation, 0, lower_counts[i]),
        )
        upper = transform(
            allocations,
            lambda allocation, i: slice_allocation(
                allocation, lower_counts[i], allocation.blocks - lower_counts[i]
            ),
        )
        children = array(
            build_node(low, middle, lower), build_node(middle, high, upper)
        )
        return F.filter(children, lambda child: size(child.shares) > 0)

    prefix_sums = array_prepend(
        prefix_scan(allocations["blocks"]), lit(0).cast("bigint")
    )
    return let(let(prefix_sums, sample_lower_counts), build_children)
