import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, count_distinct, lit

from tallyhouse.llm import queries
from tallyhouse.llm.mixing import mix_sources, named_weights, repeating_weights
from tallyhouse.llm.splitting import multivariate_hypergeometric, split_quotas
from tallyhouse.llm.tables import DOCUMENTS
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD,
    collect_by_doc_id,
    documents,
    make_random_text,
    collect_records,
)
from tests.support.compare import assert_rows_equal, collect_rows


def compute_expected_targets(sizes):
    """Compute targets for weights 5, 2, 1, redistributing the excess until none exceeds its cap."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}, {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weights[source] for source in sources if source not in capped
        )
        targets = {
            source: remaining * weights[source] / uncapped_weight
            for source in sources
            if source not in capped
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in targets
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def assert_meets_targets(docs, allocations):
    rows_by_source = defaultdict(list)
    for doc in collect_records(docs):
        assert allocations[doc["doc_id"]]["size"] == len(
            WORD.findall(doc["text"] or "")
        )
        rows_by_source[doc["source"]].append(allocations[doc["doc_id"]])
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        rows = rows_by_source[source]
        assert (
            abs(sum(r["taken"] for r in rows) - target)
            <= max(r["size"] for r in rows) / 2
        )
        for row in rows:
            assert (row["source_size"], row["target"]) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row["taken"] in (0, row["size"], 2 * row["size"])


def make_skewed_rows():
    sources = ["hot", "a", "Z", "hot", "é", "Ａ", "😀", None, "hot", ""]
    rows = [(n, make_random_text(n, 5 + n % 40), sources[n % 10]) for n in range(600)]
    edge_cases = [(700 + n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
    return (
        rows
        + edge_cases
        + [(800, None, "silent"), (801, make_random_text(1, 20_000), "book")]
    )


def test_draws_follow_multivariate_hypergeometric_distribution(spark):
    cumulative_counts = lit([0, 5, 5, 8, 12]).cast("array<bigint>")
    draw = multivariate_hypergeometric(
        cumulative_counts, lit(6).cast("bigint"), col("id")
    )
    observed = Counter(
        tuple(counts) for (counts,) in collect_rows(spark.range(10_000).select(draw))
    )
    for counts, frequency in observed.items():
        prob = math.prod(map(math.comb, (5, 0, 3, 4), counts)) / math.comb(12, 6)
        assert sum(counts) == 6 and abs(frequency - 10_000 * prob) < 4 * math.sqrt(
            10_000 * prob
        )


def test_large_draws_have_expected_mean_and_stddev(spark):
    cumulative_counts = lit([0, 30_000, 100_000]).cast("array<bigint>")
    draw = multivariate_hypergeometric(
        cumulative_counts, lit(50_000).cast("bigint"), col("id")
    )[0]
    samples = np.array(collect_rows(spark.range(300).select(draw)))
    assert samples.mean() == pytest.approx(15_000, abs=15)
    assert samples.std() == pytest.approx(72, abs=10)


@pytest.mark.parametrize("n_shards", [1, 7, 100])
def test_split_quotas_balances_shards_and_assigns_each_block_once(spark, n_shards):
    quotas = {0: 400, 1: 0, 2: 1, 3: 57, 4: 245}
    quotas_df = spark.createDataFrame(
        list(quotas.items()), "source_no int, blocks bigint"
    )
    blocks_by_source = defaultdict(list)
    shard_sizes = Counter()
    for shard, source, first_block, n_blocks in collect_rows(
        split_quotas(quotas_df, n_shards)
    ):
        blocks_by_source[source] += range(first_block, first_block + n_blocks)
        shard_sizes[shard] += n_blocks
    assert all(
        sorted(blocks_by_source[source]) == list(range(quota))
        for source, quota in quotas.items()
    )
    assert (
        len(shard_sizes) == n_shards
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def test_mix_meets_targets_and_is_independent_of_row_order(spark, configure):
    def build_mix(docs):
        return mix_sources(
            docs, repeating_weights(5, 2, 1), 1.5, block_words=50, shard_blocks=100
        )

    docs = documents(spark, make_skewed_rows())
    mix = build_mix(docs)
    allocations = collect_by_doc_id(mix.account())
    assert_meets_targets(docs, allocations)
    shard_assignments = [
        (doc_id, shard)
        for doc_id, row in allocations.items()
        for shard in row["shards"]
    ]
    assert_rows_equal(mix.documents().select("doc_id", "shard"), shard_assignments)
    sources_per_shard = mix.documents().groupBy("shard").agg(count_distinct("source"))
    assert [count > 5 for _, count in collect_rows(sources_per_shard)] == [True] * 11
    configure({"spark.sql.shuffle.partitions": "3"})
    assert (
        collect_by_doc_id(
            build_mix(documents(spark, make_skewed_rows()[::-1])).account()
        )
        == allocations
    )


def test_named_weights_with_duplicate_rows_and_null_ids(spark):
    rows = [(1, "a b", "wanted")] * 2 + [(None, "c", "wanted"), (2, "d e f g h", None)]
    mix = mix_sources(documents(spark, rows), named_weights({"wanted": 1}))
    assert_rows_equal(
        mix.documents().select("doc_id", "lot"),
        [(1, "clash")] * 4 + [(None, "clash")] * 2,
    )
    assert_rows_equal(
        mix.account().select("doc_id", "taken"), [(1, 4), (1, 4), (None, 2), (2, 0)]
    )


def test_handles_empty_input(spark):
    mix = mix_sources(documents(spark, []), repeating_weights(1))
    assert mix.account().isEmpty() and mix.documents().isEmpty()


def test_source_mix_meets_targets_on_sample_data(spark, sample_dir):
    allocations = collect_by_doc_id(queries.source_mix(spark, sample_dir))
    assert_meets_targets(DOCUMENTS.read(spark, sample_dir), allocations)
