"""Tests that large linear systems are solved without joining the edge table on every iteration."""

from __future__ import annotations

from unittest import mock

import numpy as np
import pytest

from tastemill import session
from tastemill.operators import linear
from tests.comparing import assert_same_rows
from tests.settings import configured


@pytest.mark.parametrize("n_nodes, n_links", [(2, 30), (60, 25), (60, 400)])
def test_tiled_solver_handles_duplicate_edges_and_isolated_nodes(
    spark, n_nodes, n_links
):
    rng = np.random.default_rng(n_links)
    (sources, targets), constants = rng.integers(
        n_nodes, size=(2, n_links)
    ), rng.normal(size=n_nodes)
    weights = rng.uniform(-0.3, 0.3, n_links) / np.bincount(targets)[targets]
    coefficients = np.eye(n_nodes)
    np.subtract.at(coefficients, (targets, sources), weights)
    keys = [(node % 2 == 0, 2**40 * (node // 2) - 5) for node in range(n_nodes)]
    nodes = spark.createDataFrame(
        [(*key, float(constant)) for key, constant in zip(keys, constants)],
        "kind BOOLEAN, id BIGINT, constant DOUBLE",
    )
    edges = spark.createDataFrame(
        [
            (*keys[source], *keys[target], float(weight))
            for source, target, weight in zip(sources, targets, weights)
        ],
        "kind BOOLEAN, id BIGINT, to_kind BOOLEAN, to_id BIGINT, weight DOUBLE",
    )
    with configured(spark, {session.SHARD_ENTRIES.key: 20}), mock.patch.object(
        linear, "repeated_lookup", None
    ):
        solution = linear.solve(nodes, edges, ["kind", "id"])
    expected = [
        (*key, value)
        for key, value in zip(keys, np.linalg.solve(coefficients, constants))
    ]
    assert_same_rows(solution, expected, tolerance=1e-8)
