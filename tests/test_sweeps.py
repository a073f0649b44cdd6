"""Matrix products that exceed one shard give the same results without replicating the ratings to every block."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from types import SimpleNamespace
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from tastemill import session
from tastemill.kernels import matches, sweep
from tastemill.kernels.product import Block
from tastemill.operators import tiles
from tastemill.plans.catalog import named_queries
from tests.comparing import collect_rows
from tests.settings import compute_all, configured

SMALL_TILE_CONF = {session.BLOCK_ENTRIES.key: 60, session.SHARD_ENTRIES.key: 250}
# Each bin holds only a subset of the ratings, and the longest list must fit in a single task.
SHARD_ENTRIES = {"binned": 40, "plain": 250, "wide": 1_000}
QUERIES = {
    "erase_inactive_accounts": "plain",
    "error_summary": "plain",
    "knn_coverage_sweep": "wide",
    "knn_jaccard_neighbors": "plain",
    "knn_neighbors": "plain",
    "ranking_quality": "wide",
    "refresh_knn_neighbors": "plain",
    "mae_by_user_activity": "wide",
    "neighbor_hubs": "plain",
    "neighbor_rule_comparison": "wide",
    "knn_in_taste_bins": "binned",
    "knn_approx": "binned",
    "quarantine_rating_rings": "binned",
    "pair_similarity": "plain",
}


@contextmanager
def without_copies(spark, shard_entries: int) -> Iterator[None]:
    with configured(spark, {session.SHARD_ENTRIES.key: shard_entries}):
        with mock.patch.object(
            tiles,
            "_sharded",
            side_effect=AssertionError("lists were copied to their blocks"),
        ):
            yield


def _uses_results_fixture(item, request) -> bool:
    return item.module is request.module and "results" in item.fixturenames


@pytest.fixture(scope="module")
def results(request, spark, awkward_dir, small_dir) -> dict[str, tuple]:
    """Run the selected queries with small shards and map each name to its input directory and result future."""
    results_by_query, queries = {}, named_queries()
    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if _uses_results_fixture(item, request)
    ]
    for kind, shard_entries in SHARD_ENTRIES.items():
        data_dir = small_dir if kind == "wide" else awkward_dir
        builders = {
            name: partial(queries[name], spark, data_dir)
            for name in selected
            if QUERIES[name] == kind
        }
        with without_copies(spark, shard_entries):
            results_by_query |= {
                name: (data_dir, future)
                for name, future in compute_all(builders).items()
            }
    return results_by_query


@pytest.mark.parametrize("exact", [False, True])
@pytest.mark.parametrize("n", [1, 4, 50])
def test_top_k_combiner_merges_shards_and_breaks_ties_by_lower_id(n, exact):
    rng = np.random.default_rng(n)
    ids = rng.permutation(40) - 20
    scores = rng.integers(-2, 3, 40) / 4 + rng.integers(0, 2, 40) * 1e-12

    def select_top_k(indices: np.ndarray) -> dict:
        top = sorted(
            indices,
            key=lambda index: (-round(scores[index], 15 if exact else 9), ids[index]),
        )[:n]
        return {
            "id": np.array([7]),
            "other_ids": pa.array([ids[top]]),
            "scores": pa.array([scores[top]]),
        }

    shards = ([select_top_k(indices)] for indices in np.split(np.arange(40), 8))
    [combined] = sweep.TopKCombiner(n, exact)(
        SimpleNamespace(row_ids=np.array([3, 7])), shards
    )
    assert collect_rows(pa.table(combined)) == collect_rows(
        pa.table(select_top_k(np.arange(40)))
    )


def test_parcel_compression_reduces_size_and_is_lossless():
    batch = pa.record_batch(
        {
            "neighbor_ids": [list(range(row, row + 900)) for row in range(8)],
            "part": [0] * 8,
        }
    )
    [uncompressed], [compressed] = (
        sweep.pack_parcels([batch], compression) for compression in (None, "zstd")
    )
    assert compressed.nbytes < uncompressed.nbytes / 2
    assert pa.ipc.open_stream(
        compressed["parcel"][0].as_py()
    ).read_next_batch() == batch.drop_columns("part")


@pytest.mark.parametrize("measure", ["cosine", "jaccard"])
def test_later_shards_prune_candidates_below_top_k_threshold(measure):
    ids = np.random.default_rng(0).permutation(1_000) + 1
    candidate_counts = []
    left = pa.table({"id": [0], "key": [5], "weight": [1.0], "size": [1]})
    right = pa.table(
        {
            "id": ids,
            "key": [5] * 1_000,
            "weight": 1 / (ids // 4 + 1),
            "size": ids // 4 + 1,
        }
    )
    block = Block(left, left.select(["id"]))

    def search_shard(shard: int) -> Iterator[dict]:
        tile = sweep._StreamedTile(
            block, block.wanted(right.slice(10 * shard, 10)), 0, shard, 100
        )
        for candidates in matches.nearest(
            tile, 5, measure, positive_only=False, min_common=1
        ):
            candidate_counts.append(len(candidates["other_ids"].flatten()))
            yield candidates

    [combined] = sweep.TopKCombiner(5, exact=measure == "jaccard")(
        block, map(search_shard, range(100))
    )
    assert (
        combined["other_ids"].to_pylist() == [[1, 2, 3, 4, 5]]
        and sum(candidate_counts) < 100
    )


def test_tile_size_is_bounded_when_each_scope_nearly_fills_a_shard(spark):
    def count_entries(tile) -> Iterator[dict]:
        yield {"n_entries": np.array([len(tile.row_of) + len(tile.col_of)])}

    matrix = spark.range(3_600).selectExpr(
        "id DIV 20 AS id", "id % 5 AS key", "int(id DIV 5 % 4) AS scope"
    )
    with configured(spark, {session.SHARD_ENTRIES.key: 1_000}):
        tile_sizes = tiles.partition_into_tiles(
            matrix, matrix, n_scopes=4, fold=sweep.Combiner()
        ).apply(count_entries, "n_entries BIGINT")
        assert max(collect_rows(tile_sizes)) <= (1_250,)


def test_shards_are_sent_to_tasks_compressed(spark):
    right = spark.range(0, 20_000, 1, 1).selectExpr(
        "id DIV 20 AS id", "id % 50 AS key", "id % 5 / 4 AS weight"
    )
    with configured(spark, {session.SHARD_ENTRIES.key: 10_000}):
        tiles_df = tiles.partition_into_tiles(
            right.filter("id = 0"), right, fold=sweep.Combiner()
        ).rows
    assert tiles_df.selectExpr("sum(length(passing))").first()[0] < 8 * 20_000
