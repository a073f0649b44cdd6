"""Tests that the tile kernels match dense matrix arithmetic on random matrices with many ties and zeros."""

from __future__ import annotations

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.kernels import matches, picks, product, votes
from tastemill.kernels.product import Tile
from tests.comparing import assert_same_rows, collect_rows

property_test_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
rng_strategy = st.integers(0, 2**32).map(np.random.default_rng)
# Vary LOOKUP_COST so that top-N pruning applies to all, some or none of the lists.
lookup_cost_patches = st.sampled_from([0, 0.01, 0.5]).map(
    lambda cost: mock.patch.multiple(picks, DEEPENING=2, LOOKUP_COST=cost)
)


@pytest.fixture(scope="module", autouse=True)
def tiny_slabs():
    with mock.patch.multiple(product, SLAB_PRODUCTS=40, SLAB_CELLS=60):
        yield


def make_sparse_matrix(
    rng: np.random.Generator,
    n_rows: int,
    n_cols: int,
    values=(-0.25, -0.125, 0.0, 0.125, 0.25),
) -> np.ndarray:
    """Generate a random matrix in which NaN marks missing entries."""
    return np.where(
        rng.random((n_rows, n_cols)) < rng.random((n_rows, 1)),
        rng.choice(values, (n_rows, n_cols)),
        np.nan,
    )


def entries(matrix: np.ndarray, value_col: str = "weight") -> dict[str, np.ndarray]:
    ids, keys = np.nonzero(~np.isnan(matrix))
    return {
        "id": ids,
        "key": keys,
        value_col: matrix[ids, keys],
        "size": np.bincount(ids)[ids],
    }


def concat_parts(*parts: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[-1]}


def make_tile(left: dict, right: dict, row_metadata: dict | None = None) -> Tile:
    packed = {"scope": [0], "shard": [0], "n_shards": [1]}
    for prefix, side in (("left", left), ("right", right)):
        packed |= {
            f"{prefix}_{name}": pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in side.items()
        }
    records = {
        f"roster_{name}": values
        for name, values in (row_metadata or {"id": np.arange(0)}).items()
    }
    return Tile(
        pa.concat_tables(
            [pa.table(packed), pa.table(records)], promote_options="default"
        )
    )


def output(batches) -> list[tuple]:
    return [row for columns in batches for row in collect_rows(pa.table(columns))]


def listed(batches) -> list[tuple]:
    return [
        (row, rank, *entry)
        for row, cols, scores, *_ in output(batches)
        for rank, entry in enumerate(zip(cols, scores))
    ]


def brute_force_top_cells(
    scores: np.ndarray, candidate_mask: np.ndarray, limits
) -> list[tuple]:
    cells = []
    for row, limit in enumerate(np.broadcast_to(limits, len(scores))):
        cols = sorted(
            np.flatnonzero(candidate_mask[row]).tolist(),
            key=lambda col: -round(scores[row, col], 9),
        )
        cells += [
            (row, rank, col, scores[row, col]) for rank, col in enumerate(cols[:limit])
        ]
    return cells


def compute_similarities(matrix: np.ndarray) -> dict[str, np.ndarray]:
    observed = (~np.isnan(matrix)).astype(int)
    n_common = observed @ observed.T
    sizes = observed.sum(axis=1)
    jaccard = n_common / np.maximum(sizes[:, None] + sizes - n_common, 1)
    return {
        "n_common": n_common,
        "cosine": np.nan_to_num(matrix) @ np.nan_to_num(matrix).T,
        "jaccard": jaccard,
    }


def make_neighborhood(rng: np.random.Generator):
    """Generate random user weights, deviations and means, plus each cell's expected weight sum and prediction."""
    n_users, n_items = rng.integers(1, rng.choice([6, 14, 40], 2))
    sims = make_sparse_matrix(rng, n_users, n_users, (-0.5, 0.25, 0.5))
    devs = make_sparse_matrix(rng, n_users, n_items, (-1.0, -0.5, 0.0, 0.5, 1.0))
    np.fill_diagonal(sims, np.nan)
    means = rng.choice([1.0, 1.5, 3.0, 4.5, 5.0], n_users)
    weight_sum = np.abs(np.nan_to_num(sims)) @ ~np.isnan(devs)
    dev = (
        np.nan_to_num(sims)
        @ np.nan_to_num(devs)
        / np.where(weight_sum > 0, weight_sum, 1)
    )
    diagonal = {
        "id": np.arange(n_users),
        "key": np.arange(n_users),
        "weight": np.full(n_users, np.nan),
    }
    predictions = means[:, None] + dev * np.where(
        dev > 0, 5 - means[:, None], means[:, None] - 1
    )
    return concat_parts(entries(sims), diagonal), devs, means, weight_sum, predictions


@property_test_settings
@given(
    rng_strategy,
    st.integers(1, 6),
    st.sampled_from(["cosine", "jaccard"]),
    st.booleans(),
    st.integers(1, 3),
)
def test_nearest_matches_brute_force(rng, k, measure, positive_only, min_common):
    matrix = make_sparse_matrix(rng, *rng.integers(1, 14, 2))
    dense = compute_similarities(matrix)
    sims = dense[measure]
    candidate_mask = (
        (sims > 0 if positive_only else sims != 0)
        & (dense["n_common"] >= min_common)
        & ~np.eye(len(sims), dtype=bool)
    )
    actual = matches.nearest(
        make_tile(entries(matrix), entries(matrix)),
        k,
        measure,
        positive_only,
        min_common,
    )
    assert_same_rows(listed(actual), brute_force_top_cells(sims, candidate_mask, k))


@property_test_settings
@given(rng_strategy, st.sampled_from([1.0, 50.0, 1e9]))
def test_top_cells_match_brute_force_for_any_score_scale_and_sign(rng, scale):
    scores = rng.integers(-4, 5, rng.integers(1, 14, 2)) * scale
    rows, cols = (entries(np.ones((size, 1))) for size in scores.shape)
    actual = []
    for slab in make_tile(rows, cols).slabs():
        row, col, lengths = slab.best(
            slab.row,
            slab.col,
            product.rank_key(scores[slab.row_ids[slab.row], slab.col]),
            3,
        )
        actual.append(
            slab.lists(lengths, cols=col, scores=scores[slab.row_ids[row], col])
        )
    assert_same_rows(
        listed(actual), brute_force_top_cells(scores, np.ones_like(scores), 3)
    )


@property_test_settings
@given(rng_strategy)
def test_overlaps_computes_only_upper_triangle(rng):
    matrix = make_sparse_matrix(rng, *rng.integers(1, 14, 2))
    dense = compute_similarities(matrix)
    tile = make_tile(entries(matrix), entries(matrix))
    upper = np.triu(dense["n_common"], 1)
    actual = [
        (*row[1:3], int(row[5]), float(row[6]))
        for row in output(matches.overlaps(tile, ascending_only=True))
    ]
    assert_same_rows(
        actual,
        [
            (a, b, upper[a, b], dense["cosine"][a, b])
            for a, b in np.argwhere(upper).tolist()
        ],
    )
    assert tile.n_partners.sum() == upper.sum()


@property_test_settings
@given(rng_strategy)
def test_pair_overlaps_match_brute_force(rng):
    matrix = make_sparse_matrix(rng, *rng.integers(1, 14, 2))
    dense = compute_similarities(matrix)
    queries = make_sparse_matrix(rng, len(matrix), len(matrix))
    np.fill_diagonal(queries, 0)
    expected = [
        (a, b, dense["n_common"][a, b] * 1.0, dense["cosine"][a, b])
        for a, b in np.argwhere(~np.isnan(queries)).tolist()
    ]
    pairs = entries(queries)
    actual = output(
        matches.pair_overlaps(
            make_tile(pairs | {"owner": pairs["id"]}, entries(matrix.T))
        )
    )
    assert_same_rows(
        [(a, b, float(n_common), float(dot)) for a, b, n_common, dot in actual],
        expected,
    )


@property_test_settings
@given(rng_strategy, st.sampled_from(["cosine", "jaccard"]))
def test_user_based_votes_match_brute_force(rng, measure):
    matrix = make_sparse_matrix(rng, *rng.integers(1, 14, 2))
    ratings, queries = entries(matrix), entries(make_sparse_matrix(rng, *matrix.shape))
    queries |= {
        "asked": queries["id"] >= 0,
        "size": (~np.isnan(matrix)).sum(axis=1)[queries["id"]],
    }
    tile = make_tile(
        concat_parts(ratings | {"asked": ratings["id"] < 0}, queries),
        ratings | {"dev": 2 * ratings["weight"]},
    )
    sims = compute_similarities(matrix)[measure]
    weighted_dev_sum = sims @ np.nan_to_num(2 * matrix)
    weight_sum = np.abs(sims) @ ~np.isnan(matrix)
    actual = {
        row[:2]: row[2:] for row in output(votes.sum_user_based_votes(tile, (measure,)))
    }
    assert actual == {
        cell: pytest.approx((weighted_dev_sum[cell], weight_sum[cell]))
        for cell in zip(queries["id"], queries["key"])
    }


@property_test_settings
@given(rng_strategy, lookup_cost_patches, st.booleans())
def test_best_movies_match_brute_force(rng, lookup_cost_patch, by_rating):
    weights, devs, means, weight_sum, predictions = make_neighborhood(rng)
    users = {
        "id": np.arange(len(means)),
        "quota": rng.integers(1, 6, len(means)),
        "user_avg": means,
    }
    with lookup_cost_patch:
        actual = listed(
            picks.best_movies(
                make_tile(weights, entries(devs.T, "dev"), users),
                devs.shape[1],
                by_rating,
            )
        )
    assert_same_rows(
        actual,
        brute_force_top_cells(
            predictions if by_rating else weight_sum, np.isnan(devs), users["quota"]
        ),
    )


@property_test_settings
@given(rng_strategy, lookup_cost_patches, st.integers(1, 5))
def test_best_viewers_match_brute_force(rng, lookup_cost_patch, n):
    weights, devs, means, weight_sum, predictions = make_neighborhood(rng)
    with lookup_cost_patch:
        tile = make_tile(
            entries(devs.T, "dev"), weights | {"user_avg": means[weights["id"]]}
        )
        actual = listed(picks.best_viewers(tile, n))
    assert_same_rows(
        actual,
        brute_force_top_cells(predictions.T, (np.isnan(devs) & (weight_sum > 0)).T, n),
    )


def make_neighbor_tile(devs: np.ndarray, sims: np.ndarray, mean: float) -> Tile:
    users = {
        "id": np.arange(len(sims)),
        "quota": np.full(len(sims), 3),
        "user_avg": np.full(len(sims), mean),
    }
    return make_tile(entries(sims), entries(devs.T, "dev"), users)


def test_movies_with_nonnegative_deviation_tie_when_user_mean_is_max_rating():
    tile = make_neighbor_tile(
        np.linspace(-0.001, 0.999, 1_001)[None], np.array([[0.5]]), mean=5.0
    )
    assert listed(picks.best_movies(tile, 1_001, by_rating=True)) == [
        (0, 0, 1, 5.0),
        (0, 1, 2, 5.0),
        (0, 2, 3, 5.0),
    ]


@pytest.mark.parametrize("n_accounts", [1, 2, 3])
@pytest.mark.parametrize("by_rating", [True, False])
def test_best_movies_prunes_most_candidates_when_neighbors_are_heavy_raters(
    n_accounts, by_rating
):
    rng = np.random.default_rng(1)
    n_users = 10
    n_items = 20_000
    devs = rng.choice([np.nan, -1.0, -0.5, 0.0, 0.5, 1.0], (n_accounts, n_items))
    sims = rng.uniform(-1, 1, (n_users, n_accounts))
    with mock.patch.object(
        product.Slab, "best", autospec=True, side_effect=product.Slab.best
    ) as ranking_spy:
        actual = listed(
            picks.best_movies(
                make_neighbor_tile(devs, sims, mean=3.0), n_items, by_rating
            )
        )
    weight_sum = np.abs(sims) @ ~np.isnan(devs)
    scores = (
        3 + 2 * (sims @ np.nan_to_num(devs)) / np.where(weight_sum > 0, weight_sum, 1)
        if by_rating
        else weight_sum
    )
    assert_same_rows(actual, brute_force_top_cells(scores, np.ones_like(scores), 3))
    assert (
        sum(len(call.args[1]) for call in ranking_spy.call_args_list)
        < n_users * n_items / 20
    )
