"""Approximate maximum inner product search.

A k-means tree is fitted on a bounded sample and every vector is assigned to a leaf. Leaves are
packed into shards of bounded size, and an oversized leaf is split across several. Each query
traverses the tree best-bin-first and is routed to the shards of the leaves that it visits. The
number of leaves to visit is calibrated against an exact search.

Input columns are ``vec_id`` and ``embedding``. Rows with a null id are skipped, as are vectors that
are null, empty, zero or contain a null or non-finite component. Vectors of different lengths are
zero-padded. Rows that share an id are separate candidates and queries, whose neighbours are ranked
together. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    desc,
    exists,
    forall,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from tallyhouse import scratch
from tallyhouse.llm.arrays import concat_ranges, find_run_offsets
from tallyhouse.llm.kmeans_tree import KMeansTree
from tallyhouse.operators.rows import union_by_name

_QUERY_BLOCK = 256
_SEARCH_RESULT_SCHEMA = "query_id bigint, vec_id bigint, leaf int, score double"


class Calibration(NamedTuple):
    """The number of leaves to visit and the resulting recall, measured against an exact search."""

    leaf_visits: int
    recall: float


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.95
) -> DataFrame:
    """Index ``vectors`` and find each query's ``k`` nearest neighbours at the target ``recall``."""
    index = VectorIndex.build(vectors)
    return index.search(queries, k, index.calibrate(queries, k, recall).leaf_visits)


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree, the materialized vectors with their ``leaf``, and vector counts per node."""

    tree: KMeansTree
    rows: DataFrame
    sizes: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        branching: int = 16,
        leaf_rows: int = 128,
        sample_values: int = 2_000_000,
    ) -> VectorIndex:
        """Fit a tree on a sample of ``sample_values`` vector components and index every vector.

        The target leaf size is ``leaf_rows`` vectors, if the sample can support that many leaves.
        """
        valid_vectors = _filter_valid_vectors(vectors)
        count, dim = valid_vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
        sample = np.zeros((1, 1))
        if count:
            sampled_rows = _sample(
                valid_vectors, count, max(sample_values // dim, branching)
            )
            sample = _to_matrix(sampled_rows["embedding"], dim)
        tree = KMeansTree.fit(
            sample, branching, max(leaf_rows * len(sample) // max(count, 1), 8)
        )

        def assign_leaves(batches):
            for batch in batches:
                leaves = tree.leaves_of(
                    _to_matrix(batch["embedding"], tree.centres.shape[1])
                )
                yield batch.append_column("leaf", pa.array(leaves))

        schema = "vec_id bigint, embedding array<double>, leaf int"
        rows = scratch.materialize(valid_vectors.mapInArrow(assign_leaves, schema))
        sizes = np.zeros(len(tree.centres), np.int64)
        for leaf, size in rows.groupBy("leaf").count().collect():
            sizes[leaf] = size
        return cls(tree, rows, sizes)

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        recall: float,
        sample_queries: int = _QUERY_BLOCK,
    ) -> Calibration:
        """Increase leaf visits until a query sample reaches ``recall`` with a safety margin."""
        valid_queries = _filter_valid_vectors(queries)
        dim = self.tree.centres.shape[1]
        query_sample = _sample(valid_queries, valid_queries.count(), sample_queries)

        def search_batches(batches):
            for batch in batches:
                blocks = np.array_split(np.arange(len(batch)), len(batch) // 1_024 + 1)
                yield _search_top_k(
                    query_sample,
                    batch,
                    [(np.arange(len(query_sample)), b) for b in blocks],
                    k,
                    dim,
                )

        ground_truth = _select_top_k(
            self.rows.mapInArrow(search_batches, _SEARCH_RESULT_SCHEMA), k
        ).toArrow()
        if not len(ground_truth):
            return Calibration(1, 1.0)
        # For each sampled query, count the leaf visits needed to find each of its true neighbours.
        required_visits = []
        query_ids = ground_truth["query_id"].to_numpy()
        leaves = ground_truth["leaf"].to_numpy()
        for query_id, vector in zip(
            query_sample["vec_id"].to_numpy(),
            _to_matrix(query_sample["embedding"], dim),
        ):
            leaf_ranks = {
                leaf: rank for rank, leaf in enumerate(self.tree.best_bins(vector), 1)
            }
            required_visits.append(
                np.array(
                    [leaf_ranks[leaf] for leaf in leaves[query_ids == query_id]] or [0]
                )
            )
        leaf_visits = 1
        while True:
            recalls = np.array(
                [(required <= leaf_visits).mean() for required in required_visits]
            )
            if recalls.mean() - 2 * recalls.std() / math.sqrt(
                len(required_visits)
            ) >= min(recall, 1):
                return Calibration(leaf_visits, float(recalls.mean()))
            leaf_visits += leaf_visits // 10 + 1

    def search(
        self, queries: DataFrame, k: int, leaf_visits: int, shard_rows: int = 8_192
    ) -> DataFrame:
        """Return the top ``k`` matches as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        The score is the inner product in double precision, and ties go to the smaller id. A query
        never matches its own id. It visits additional leaves until it has ``k`` candidates, so it
        returns fewer rows only if the index is exhausted.
        """
        tree = self.tree
        sizes = self.sizes
        dim = self.tree.centres.shape[1]
        first_shard, n_shards = _pack_leaves(sizes, shard_rows)

        def route_batches(batches):
            for block in _iter_query_blocks(batches):
                vectors = _to_matrix(block["embedding"], dim)
                probe_leaves = [
                    _select_probe_leaves(tree, sizes, vector, leaf_visits, k)
                    for vector in vectors
                ]
                yield _route_queries_to_shards(
                    block, probe_leaves, first_shard, n_shards
                )

        routed_queries = _filter_valid_vectors(queries).mapInArrow(
            route_batches,
            "vec_id bigint, embedding array<double>, shard bigint, leaves array<int>",
        )
        # The layout has one row per tree node, so its size is bounded by the sample size.
        shard_layout = self.rows.sparkSession.createDataFrame(
            pa.table(
                {"leaf": np.arange(len(sizes)), "first": first_shard, "count": n_shards}
            )
        )
        shard = col("first") + pmod(xxhash64("vec_id"), col("count"))
        sharded_vectors = self.rows.join(broadcast(shard_layout), "leaf").select(
            "vec_id", "embedding", "leaf", shard.alias("shard")
        )
        matches = (
            union_by_name(sharded_vectors, routed_queries)
            .repartition("shard")
            .sortWithinPartitions("shard", asc_nulls_last("leaf"))
            .mapInArrow(
                lambda batches: _search_shards(batches, k, dim), _SEARCH_RESULT_SCHEMA
            )
        )
        return _select_top_k(matches, k).select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
    )
    return typed_vectors.filter(
        col("vec_id").isNotNull()
        & forall("embedding", lambda value: F.abs(value) < math.inf)
        & exists("embedding", lambda value: value != 0)
    )


def _sample(vectors: DataFrame, n_rows: int, sample_size: int) -> pa.Table:
    """Return a deterministic sample of up to ``sample_size`` of the ``n_rows`` input rows."""
    sample_key = pmod(xxhash64("vec_id", "embedding"), lit(2**52)) / 2**52
    return (
        vectors.filter(sample_key * n_rows < sample_size + 100)
        .orderBy(sample_key)
        .limit(sample_size)
        .toArrow()
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to ``dim`` columns.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(dim, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dim]


def _iter_query_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _QUERY_BLOCK):
            yield batch[start : start + _QUERY_BLOCK]


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return matches.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _pack_leaves(sizes: np.ndarray, shard_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each leaf's first shard and shard count. Shards hold up to about 3x ``shard_rows``."""
    return (np.cumsum(sizes) - sizes) // shard_rows, np.maximum(sizes // shard_rows, 1)


def _select_probe_leaves(
    tree: KMeansTree, sizes: np.ndarray, query: np.ndarray, min_leaves: int, k: int
) -> list:
    leaves, n_candidates = [], 0
    for leaf in tree.best_bins(query):
        leaves.append(leaf)
        n_candidates += sizes[leaf]
        if len(leaves) >= min_leaves and n_candidates > k:
            break
    return leaves


def _route_queries_to_shards(
    queries: pa.RecordBatch,
    probe_leaves: list[list],
    first_shard: np.ndarray,
    n_shards: np.ndarray,
) -> pa.RecordBatch:
    """Return one row per query and ``shard``, with the ``leaves`` to probe in that shard."""
    leaves = np.concatenate(probe_leaves).astype(np.int32)
    query_rows = np.repeat(np.arange(len(queries)), list(map(len, probe_leaves)))
    shards = concat_ranges(first_shard[leaves], n_shards[leaves])
    query_rows = np.repeat(query_rows, n_shards[leaves])
    leaves = np.repeat(leaves, n_shards[leaves])
    order = np.lexsort((shards, query_rows))
    offsets = find_run_offsets(query_rows[order], shards[order])
    first_indices = order[offsets[:-1]]
    return (
        queries.take(query_rows[first_indices])
        .append_column("shard", pa.array(shards[first_indices]))
        .append_column("leaves", pa.ListArray.from_arrays(offsets, leaves[order]))
    )


def _search_shards(
    batches: Iterable[pa.RecordBatch], k: int, dim: int
) -> Iterator[pa.RecordBatch]:
    """Buffer each shard's vectors, which arrive first, then search them for each query block."""
    current_shard, vector_batches = None, []
    for batch in batches:
        shards = batch["shard"].to_numpy()
        is_query = np.asarray(batch["leaf"].is_null())
        for start, end in pairwise(find_run_offsets(shards, is_query)):
            if shards[start] != current_shard:
                current_shard, vector_batches = shards[start], []
            if not is_query[start]:
                vector_batches.append(batch[start:end])
            elif vector_batches:
                candidates = _drop_excess_duplicates(
                    pa.concat_batches(vector_batches), k, dim
                )
                for queries in _iter_query_blocks([batch[start:end]]):
                    yield _search_top_k(
                        queries,
                        candidates,
                        _group_rows_by_leaf(queries, candidates),
                        k,
                        dim,
                    )


def _drop_excess_duplicates(
    candidates: pa.RecordBatch, k: int, dim: int
) -> pa.RecordBatch:
    """Keep the ``k + 1`` smallest ids per distinct vector, as no others can reach the top ``k``."""
    _, vector_codes = np.unique(
        _to_matrix(candidates["embedding"], dim), axis=0, return_inverse=True
    )
    ids = candidates["vec_id"].to_numpy()
    order = np.lexsort((ids, vector_codes))
    id_offsets = find_run_offsets(vector_codes[order], ids[order])
    rank = concat_ranges(
        0, np.diff(find_run_offsets(vector_codes[order[id_offsets[:-1]]]))
    )
    return candidates.take(np.sort(order[np.repeat(rank <= k, np.diff(id_offsets))]))


def _group_rows_by_leaf(
    queries: pa.RecordBatch, candidates: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query row indices and candidate row indices for each leaf in a shard."""
    probe_leaves = queries["leaves"].flatten().to_numpy()
    query_rows = np.repeat(
        np.arange(len(queries)), pc.list_value_length(queries["leaves"])
    )
    leaves = candidates["leaf"].to_numpy()
    for start, end in pairwise(find_run_offsets(leaves)):
        yield query_rows[probe_leaves == leaves[start]], np.arange(start, end)


def _search_top_k(
    queries: pa.Table | pa.RecordBatch,
    candidates: pa.RecordBatch,
    block_pairs: Iterable[tuple[np.ndarray, np.ndarray]],
    k: int,
    dim: int,
) -> pa.RecordBatch:
    """Return each query's top ``k`` among the candidates paired with it in ``block_pairs``."""
    query_matrix = _to_matrix(queries["embedding"], dim)
    candidate_matrix = _to_matrix(candidates["embedding"], dim)
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    # Rounding in a matrix product varies by position, so use it only to shortlist for rescoring.
    tolerance = (
        1e-12
        * np.linalg.norm(query_matrix, axis=1)
        * np.linalg.norm(candidate_matrix, axis=1).max()
    )
    top_scores = np.full((len(query_matrix), k), -np.inf)
    shortlist = []
    for rows, columns in block_pairs:
        scores = query_matrix[rows] @ candidate_matrix[columns].T
        scores[query_ids[rows, None] == candidate_ids[columns]] = -np.inf
        top_scores[rows] = np.partition(np.hstack([top_scores[rows], scores]), -k)[
            :, -k:
        ]
        row, column = np.nonzero(
            scores >= (top_scores[rows, 0] - tolerance[rows])[:, None]
        )
        shortlist.append((rows[row], columns[column], scores[row, column]))
    row, column, approx_scores = map(np.concatenate, zip(*shortlist))
    keep_mask = (approx_scores >= (top_scores[:, 0] - tolerance)[row]) & (
        query_ids[row] != candidate_ids[column]
    )
    row, column = row[keep_mask], column[keep_mask]

    final_scores = sum(
        query_matrix[row, axis] * candidate_matrix[column, axis] for axis in range(dim)
    )
    order = np.lexsort((candidate_ids[column], -final_scores, row))
    top_indices = order[concat_ranges(0, np.diff(find_run_offsets(row[order]))) < k]
    return pa.record_batch(
        {
            "query_id": query_ids[row[top_indices]],
            "vec_id": candidate_ids[column[top_indices]],
            "leaf": candidates["leaf"].take(column[top_indices]),
            "score": final_scores[top_indices],
        }
    )
