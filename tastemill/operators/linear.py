"""Solver for sparse linear systems ``x = c + M x`` whose matrix and vectors are DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.joins import repeated_lookup, union_all
from tastemill.operators.links import TiledLinkMatrix
from tastemill.session import SHARD_ENTRIES
from tastemill.sources.scratch import IterationScratch, materialize

# Matrix-vector multiplications per GMRES restart cycle.
STEPS_PER_CYCLE = 10
MAX_CYCLES = 200


def compute_gram_matrix(df: DataFrame, terms: Sequence[str]) -> np.ndarray:
    """Compute the Gram matrix of the SQL expressions ``terms``: their pairwise products, summed over all rows."""
    upper_indices = np.triu_indices(len(terms))
    values = df.selectExpr(*(f"{term} AS term_{i}" for i, term in enumerate(terms)))
    sums_sql = ", ".join(
        f"sum(term_{row} * term_{col})" for row, col in zip(*upper_indices)
    )
    gram = np.zeros((len(terms), len(terms)))
    gram[upper_indices] = gram.T[upper_indices] = [
        value or 0.0
        for value in values.selectExpr(f"array({sums_sql})").collect()[0][0]
    ]
    return gram


def weighted_sum_sql(weights: Sequence[float], terms: Sequence[str]) -> str:
    """Build the SQL expression for a linear combination of the expressions ``terms``."""
    return " + ".join(
        f"{weight:.17e} * ({term})" for weight, term in zip(weights, terms, strict=True)
    )


def solve(
    constants: DataFrame, links: DataFrame, key: Sequence[str], tolerance: float = 1e-9
) -> DataFrame:
    """Solve for each node's ``value``: its ``constant`` plus the weighted sum over its incoming links.

    A link adds ``weight`` times the value of its source node (the ``key`` columns) to its target node
    (the same columns prefixed with ``to_``). Every node needs one row in ``constants``, and repeated multiplication
    by the link matrix must shrink any vector.

    Each cycle multiplies the residual by the matrix several times, then takes the linear combination of
    these Krylov vectors that minimizes the residual (restarted GMRES). Only the Gram matrix is collected.
    If GMRES stalls, the solver falls back to the plain sum of the vectors (Neumann series), which always converges.
    """
    spark = constants.sparkSession
    state = constants.selectExpr(*key, "0D AS value", "double(constant) AS step_0")
    step_cols = [f"step_{i}" for i in range(STEPS_PER_CYCLE + 1)]
    step_diffs = [f"{step} - {next_step}" for step, next_step in pairwise(step_cols)]
    threshold = None
    stalled = False
    scratch = IterationScratch(spark)
    with _open_step_runner(state, links, key) as run_steps:
        for _ in range(MAX_CYCLES):
            with scratch.next():
                state = run_steps(state, step_cols)
            gram = compute_gram_matrix(state, [step_cols[0], *step_diffs])
            threshold = tolerance**2 * gram[0, 0] if threshold is None else threshold
            coeffs = np.linalg.lstsq(gram[1:, 1:], gram[1:, 0], rcond=1e-14)[0]
            stalled = stalled or _squared_residual(gram, coeffs) > 0.9 * gram[0, 0]
            coeffs = np.ones(STEPS_PER_CYCLE) if stalled else coeffs
            state = state.selectExpr(
                *key,
                f"value + {weighted_sum_sql(coeffs, step_cols[:-1])} AS value",
                f"step_0 - ({weighted_sum_sql(coeffs, step_diffs)}) AS step_0",
            )
            if (
                _squared_residual(gram, coeffs) <= threshold
                and compute_gram_matrix(state, ["step_0"])[0, 0] <= threshold
            ):
                return state.drop("step_0")
    raise ArithmeticError(f"no convergence within {MAX_CYCLES * STEPS_PER_CYCLE} steps")


@contextmanager
def _open_step_runner(
    nodes: DataFrame, links: DataFrame, key: Sequence[str]
) -> Iterator[Callable[[DataFrame, Sequence[str]], DataFrame]]:
    """Yield a function that runs one cycle's steps, using joins if the links fit in one shard and tiles otherwise."""
    if (n_links := links.count()) > SHARD_ENTRIES.of(links.sparkSession):
        yield TiledLinkMatrix(nodes, links, key, n_links).with_steps
    else:
        with repeated_lookup(materialize(links, "links"), key) as join_links:
            yield lambda state, step_cols: _add_krylov_vectors(
                state, join_links, key, step_cols
            )


def _squared_residual(gram: np.ndarray, coeffs: np.ndarray) -> float:
    residual_coeffs = np.concatenate(([1.0], -coeffs))
    return residual_coeffs @ gram @ residual_coeffs


def _add_krylov_vectors(
    state: DataFrame,
    join_links: Callable[[DataFrame], DataFrame],
    key: Sequence[str],
    step_cols: Sequence[str],
) -> DataFrame:
    """Add ``step_cols[1:]`` to ``state``, each the matrix times the previous one. Only one value is joined per link."""
    vectors = [state.selectExpr(*key, f"{step_cols[0]} AS amount")]
    for _ in step_cols[1:]:
        by_target = join_links(vectors[-1]).groupBy(
            *(F.col(f"to_{name}").alias(name) for name in key)
        )
        vectors.append(
            materialize(by_target.agg(F.expr("sum(weight * amount) AS amount")), "step")
        )
    renamed_vectors = (
        vector.withColumnRenamed("amount", step)
        for vector, step in zip(vectors[1:], step_cols[1:])
    )
    agg_exprs = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in ("value", *step_cols)
    )
    return materialize(
        union_all([state, *renamed_vectors]).groupBy(*key).agg(*agg_exprs), "cycle"
    )
