import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.minhash import MinHash
from tallyhouse.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tallyhouse.llm.shingles import build_shingle_sets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    replace_random_words,
    make_random_text,
    shingles,
    read_texts,
)
from tests.support.compare import assert_rows_equal
from tests.support.settings import LARGE_SCALE_CONF
from tests.support.work import measured_work

TEXTS = st.none() | st.text("aAbÉé\0\x1c \n\t", max_size=40)


def brute_force_clusters(texts, shingle_size):
    sets = {doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()}
    return [
        (doc_id, len(sets[doc_id]), root, doc_id == root)
        for doc_id, root in find_connected_components(sets).items()
    ]


@settings(deadline=None)
@given(st.lists(TEXTS, min_size=1), st.integers(1, 4))
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts, shingle_size):
    hashed = build_shingle_sets(pa.array(texts, pa.string()), shingle_size)
    expected = [shingles(text, shingle_size) for text in texts]
    actual = [set(hashes) for hashes in np.split(hashed.hashes, hashed.bounds[1:-1])]
    assert np.diff(hashed.bounds).tolist() == list(map(len, expected))
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_minhash_collision_statistics_match_lsh_tuning_assumptions():
    minhash = MinHash(shingle_words=1)
    pairs = [
        (range(50 * n, 50 * n + 45), range(50 * n + 5, 50 * n + 50)) for n in range(500)
    ]
    texts = [" ".join(map(str, numbers)) for pair in pairs for numbers in pair]
    signatures = minhash.signatures(build_shingle_sets(pa.array(texts), 1))
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    bands = minhash.bands(signatures)
    assert (
        match_rates.mean() == pytest.approx(0.8, abs=0.005)
        and match_rates.std() < 0.023
    )
    assert (bands[::2] == bands[1::2]).mean() == pytest.approx(
        0.8**minhash.band_rows, abs=0.01
    )
    assert minhash.chance_to_miss(minhash.band_rows) <= minhash.miss_rate
    assert minhash.chance_to_miss(minhash.band_rows + 1) > minhash.miss_rate


def test_threshold_is_exact_and_clustering_is_transitive(spark):
    words = [f"w{n}" for n in range(200)]
    texts = {n: " ".join(words[5 * (9 - n) :][:46]) for n in range(10)}
    texts |= {20: " ".join(words[100:145]), 21: " ".join(words[105:150]).upper()}
    texts |= {30: "One", 31: "\tone ", 32: "É", 33: "é", 34: "one one"}
    texts |= dict(enumerate(EDGE_CASE_TEXTS * 2, 40))
    expected = brute_force_clusters(texts, 2)
    assert [root for _, _, root, _ in expected[:14]] == [0] * 10 + [20, 21, 30, 30]
    result = find_near_duplicates(
        documents(spark, texts.items()), MinHash(shingle_words=2)
    )
    assert_rows_equal(result, expected)


@pytest.mark.parametrize("tile_texts", [512, 24, 4])
def test_large_and_near_threshold_clusters_match_brute_force(
    spark, configure, tile_texts
):
    configure(LARGE_SCALE_CONF)
    base_text = make_random_text(1, 150)
    long_text = make_random_text(2, 30_000)
    variants = [replace_random_words(base_text, n, 3) for n in range(60)]
    near_duplicates = [
        replace_random_words(text, n + 0.5, 2) for n, text in enumerate(variants[:30])
    ]
    copies = [replace_random_words(make_random_text(3, 100), 1, 4)] + [
        make_random_text(3, 100)
    ] * 100
    texts = dict(
        enumerate(
            [
                *copies,
                *variants,
                *near_duplicates,
                long_text,
                replace_random_words(long_text, 1, 300),
            ],
            -50,
        )
    )
    result = find_near_duplicates(
        documents(spark, texts.items()), tile_texts=tile_texts
    )
    assert_rows_equal(result, brute_force_clusters(texts, 5))


def test_avoids_all_pairs_comparison_of_dissimilar_template_variants(spark):
    def make_variant(n, suffix):
        words = make_random_text(1, 60).split()
        return " ".join(
            [*words[:20], f"a{n}", *words[20:40], f"b{n}", *words[40:], suffix]
        )

    texts = [make_variant(n, "x") for n in range(2_000)] + [
        make_variant(n, "y") for n in range(50)
    ]
    with measured_work(spark) as metrics:
        result = find_near_duplicates(
            documents(spark, list(enumerate(texts))), tile_texts=4
        )
    assert_rows_equal(
        result.select("doc_id", "component_id"), [(n, n % 2_000) for n in range(2_050)]
    )
    assert metrics.rows_shuffled < 300 * len(texts)


def test_handles_duplicate_rows_and_null_ids(spark):
    text = make_random_text(1, 30)
    docs = documents(
        spark, [(1, text), (1, text), (2, text), (2, text), (None, text), (3, None)]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(deduplicated_df.select("doc_id"), [(1,), (1,), (None,), (3,)])


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_minhash_dedup_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = brute_force_clusters(read_texts(spark, sample_dir), 2)
    assert_rows_equal(queries.minhash_dedup(spark, sample_dir), expected)
