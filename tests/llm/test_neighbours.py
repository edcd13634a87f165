import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import queries
from tallyhouse.llm.neighbours import VectorIndex, find_nearest_neighbours
from tallyhouse.llm.tables import EMBEDDINGS
from tests.support.compare import assert_rows_equal, collect_rows


def make_vector_table(spark, rows):
    ids = pa.array([vec_id for vec_id, _ in rows], pa.int64())
    vectors = pa.array([vector for _, vector in rows], pa.list_(pa.float64()))
    df = spark.createDataFrame(pa.table({"vec_id": ids, "embedding": vectors}))
    return df.withColumns({name: lit("clash") for name in ("leaf", "shard", "score")})


def brute_force_neighbours(rows, query_ids, k):
    ids = np.array([vec_id for vec_id, _ in rows])
    matrix = np.array([vector for _, vector in rows])
    neighbours = []
    for query_id in query_ids:
        scores = (matrix * matrix[ids == query_id]).sum(axis=1)
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        neighbours += [
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k, 1)
        ]
    return neighbours


def recall(actual, expected):
    pairs = {(query_id, neighbour_id) for query_id, _, neighbour_id, _ in actual}
    return np.mean(
        [(query_id, neighbour_id) in pairs for query_id, _, neighbour_id, _ in expected]
    )


def test_exhaustive_search_matches_brute_force_with_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(900, 9)) * rng.lognormal(size=(900, 1))
    matrix[::3] = 3 * matrix[1]
    rows = list(enumerate(matrix.tolist()))
    vectors_df = make_vector_table(spark, rows)
    index = VectorIndex.build(
        vectors_df, branching=4, leaf_rows=16, sample_values=4_000
    )
    assert index.sizes.sum() == 900
    result_df = index.search(
        vectors_df.filter("vec_id % 20 = 0"), 7, leaf_visits=10**6, shard_rows=50
    )
    assert_rows_equal(result_df, brute_force_neighbours(rows, range(0, 900, 20), 7))


def test_clustered_vectors_reach_target_recall_with_few_leaf_visits(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(60, 16)).repeat(100, axis=0) + rng.normal(
        0, 0.2, (6_000, 16)
    )
    rows = list(enumerate(matrix.tolist()))
    vectors_df = make_vector_table(spark, rows)
    query_df = vectors_df.filter("vec_id % 10 = 0")
    index = VectorIndex.build(vectors_df, leaf_rows=32)
    low, high = (
        index.calibrate(query_df, 10, target_recall, sample_queries=100)
        for target_recall in (0.5, 0.95)
    )
    assert low.leaf_visits < high.leaf_visits < np.count_nonzero(index.sizes) / 8
    actual = collect_rows(index.search(query_df, 10, high.leaf_visits))
    assert recall(actual, brute_force_neighbours(rows, range(0, 6_000, 10), 10)) > 0.92


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [(1, [1.0, 2.0]), (2, [-3.0]), (3, [1.0, 2.0, 5.0]), (None, [9.0, 9.0])]
    vectors_df = make_vector_table(spark, rows + list(enumerate(invalid_vectors, 10)))
    expected = [(1, 1, 3, 5.0), (1, 2, 2, -3.0), (2, 1, 1, -3.0), (2, 2, 3, -3.0)]
    assert_rows_equal(
        find_nearest_neighbours(vectors_df, vectors_df.filter("vec_id != 3"), k=20),
        expected,
    )


def test_duplicate_rows_are_separate_candidates(spark):
    vectors_df = make_vector_table(spark, [(1, [1.0]), (2, [2.0]), (2, [2.0])])
    result_df = find_nearest_neighbours(vectors_df, vectors_df.filter("vec_id = 1"))
    assert_rows_equal(result_df, [(1, 1, 2, 2.0), (1, 2, 2, 2.0)])


@pytest.mark.parametrize("indexed, asking", [(0, 0), (0, 1), (1, 0), (1, 1)])
def test_returns_no_rows_without_queries_or_candidates(spark, indexed, asking):
    dfs = (
        make_vector_table(spark, [(1, [1.0, 2.0])] * count)
        for count in (indexed, asking)
    )
    assert find_nearest_neighbours(*dfs).isEmpty()


def test_tree_neighbours_on_sample_embeddings(spark, sample_dir):
    rows = collect_rows(EMBEDDINGS.read(spark, sample_dir))
    expected = brute_force_neighbours(
        rows, [vec_id for vec_id, _ in rows if vec_id % 20 == 0], 20
    )
    actual = collect_rows(queries.tree_neighbours(spark, sample_dir))
    vectors = dict(rows)
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
    for query_id, _, neighbour_id, score in actual:
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[neighbour_id]), rel=1e-12
        )
