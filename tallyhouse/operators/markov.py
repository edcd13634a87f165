"""Solve an absorbing Markov chain estimated from transition counts.

For the transition matrix ``Q``, the fundamental matrix ``N = (I - Q)^-1`` holds the expected
visits to each state from each starting state. ``N`` is dense even when ``Q`` is sparse, and only
its diagonal is needed, so it is never materialized. Each task takes a shard of the states and
solves for their columns one at a time, iterating over the sparse transitions. The same method is
used for any number of states. Runtime scales with states times distinct transitions, and memory
per task with distinct transitions.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, sqrt, xxhash64

from tallyhouse.operators.joins import join_skewed
from tallyhouse.operators.rows import union_by_name
from tallyhouse.session import get_shuffle_partitions

# Pickle the solver by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_STATES_PER_TASK = 128
# The solver restarts once its stored search directions hold this many values.
_MAX_BASIS_VALUES = 8_000_000
_TOLERANCE = 1e-13


def solve_markov_chain(
    transitions: DataFrame,
    states: DataFrame,
    min_states_per_task: int = MIN_STATES_PER_TASK,
) -> DataFrame:
    """Add ``visits`` and ``goal_chance`` to the materialized table ``(state, departures, goals)``.

    Of a state's departures, ``goals`` reached the goal, those in ``transitions`` (``source``,
    ``target`` and ``count``) continued to a state, and the rest ended the walk. The counts must
    come from finite walks. ``goal_chance`` is the probability that a walk from the state reaches
    the goal, and ``visits`` is its expected number of visits to that starting state.
    """
    n_partitions = get_shuffle_partitions(states.sparkSession)
    n_shards = min(states.count() // min_states_per_task + 1, n_partitions)
    solved = (
        _build_scaled_system(transitions, states)
        .withColumn("share", explode(sequence(lit(0), lit(n_shards - 1))))
        .repartitionById(n_shards, "share")
        .groupBy("share")
        .applyInArrow(
            lambda entries: _solve_shard(entries, n_shards),
            "row bigint, visits double, goal_chance double",
        )
    )
    return (
        states.join(solved, xxhash64("state") == col("row"))
        .withColumn("goal_chance", col("goal_chance") / sqrt("departures"))
        .drop("row")
    )


def _build_scaled_system(transitions: DataFrame, states: DataFrame) -> DataFrame:
    """Build the sparse entries of ``D (I - Q) D^-1``, where ``D = diag(sqrt(departures))``.

    Scaling preserves the diagonal of the inverse. Since no state has more arrivals than
    departures, it also makes the matrix positive definite, so the solver cannot stagnate.
    """
    scale = sqrt("departures")
    for endpoint in ("source", "target"):
        scales = states.select(
            col("state").alias(endpoint), scale.alias(f"{endpoint}_root")
        )
        transitions = join_skewed(transitions, scales, endpoint)
    weight = col("count") / (col("source_root") * col("target_root"))
    neg_q = transitions.select(
        xxhash64("source"), xxhash64("target"), -weight, lit(0.0)
    )
    eye = states.select(
        xxhash64("state"), xxhash64("state"), lit(1.0), col("goals") / scale
    )
    return union_by_name(
        *(part.toDF("row", "column", "value", "goal") for part in (neg_q, eye))
    )


def _solve_shard(entries: pa.Table, n_shards: int) -> pa.Table:
    entries = entries.sort_by(
        [(name, "ascending") for name in ("row", "column", "value")]
    )
    ids, row_starts = np.unique(entries["row"].to_numpy(), return_index=True)
    columns = np.searchsorted(ids, entries["column"])
    values = entries["value"].to_numpy()

    def matvec(vector: np.ndarray) -> np.ndarray:
        return np.add.reduceat(vector[columns] * values, row_starts)

    shard = np.arange(entries["share"][0].as_py(), len(ids), n_shards)
    visits = np.array(
        [_solve_gcr(matvec, np.eye(1, len(ids), state)[0])[state] for state in shard]
    )
    scaled_probs = _solve_gcr(
        matvec, np.add.reduceat(entries["goal"].to_numpy(), row_starts)
    )
    return pa.table(
        {"row": ids[shard], "visits": visits, "goal_chance": scaled_probs[shard]}
    )


def _solve_gcr(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` with the restarted generalized conjugate residual (GCR) method.

    Summing the Neumann series would converge too slowly on very long walks, taking more
    iterations than a bot has sessions.
    """
    max_basis_size = min(len(rhs), _MAX_BASIS_VALUES // len(rhs) + 1)
    directions, images = np.empty((2, max_basis_size, len(rhs)))
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    basis_size = 0
    while np.linalg.norm(residual) > _TOLERANCE * np.linalg.norm(solution):
        direction = residual.copy()
        image = matvec(residual)
        # Run Gram-Schmidt twice; the second pass reorthogonalizes to correct rounding error.
        for _ in range(2):
            coefficients = images[:basis_size] @ image
            direction -= coefficients @ directions[:basis_size]
            image -= coefficients @ images[:basis_size]
        norm = np.linalg.norm(image)
        directions[basis_size], images[basis_size] = direction / norm, image / norm
        step_size = residual @ images[basis_size]
        solution += step_size * directions[basis_size]
        residual -= step_size * images[basis_size]
        basis_size += 1
        if basis_size == max_basis_size:
            residual, basis_size = rhs - matvec(solution), 0
    return solution
