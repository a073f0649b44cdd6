"""Nearest-neighbour lists of users.

Each list is one row: ``user_id`` with the parallel arrays ``neighbor_ids`` and ``sims``, most similar first.
Row size is bounded by the number of neighbours, and this is far cheaper to join and store than one row per pair.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.ratings import rank_key
from tastemill.operators.bins import Binning
from tastemill.operators.joins import lookup, materialize_if_large
from tastemill.operators.probes import SegmentedSearch
from tastemill.operators.profiles import Profiles
from tastemill.operators.rules import COSINE, SimilarityRule
from tastemill.operators.search import SearchInputs, nearest
from tastemill.operators.segments import cluster_users
from tastemill.operators.tiles import keep_top_n, pack_lists
from tastemill.session import SCAN_PRODUCTS, SHARD_ENTRIES
from tastemill.sources.scratch import materialize

DEFAULT_K = 10
# Neighbourhood size for recommendations, where ten neighbours cover too few movies.
WIDE_K = 300
# Number of user segments used when an exact search needs segment pruning.
EXACT_SEGMENTS = 16
LIST_COLUMNS = ("user_id", "neighbor_ids", "sims")


def find_neighbors(
    profiles: Profiles,
    k: int = DEFAULT_K,
    rule: SimilarityRule = COSINE,
    *,
    users: DataFrame | None = None,
    binning: Binning | None = None,
) -> DataFrame:
    """Find the ``k`` nearest neighbours of every user, or of those in ``users``.

    With ``binning``, the search runs within each bin and the per-bin lists are merged.
    """
    search_inputs = profiles.comparison(users)
    if binning is None:
        return to_user_lists(
            nearest(
                search_inputs,
                k,
                rule,
                partial(_search_with_segment_pruning, profiles, k, rule),
            )
        )
    memberships = binning.memberships(profiles.users)
    return build_neighbor_lists(
        _restrict_to_bins(
            search_inputs, memberships, binning.n_bins, binning.bins_per_user
        ),
        k,
        rule,
    )


def find_neighbors_in_segments(
    profiles: Profiles,
    segments: DataFrame,
    k: int = DEFAULT_K,
    recall: float | None = None,
) -> DataFrame:
    """Find each user's ``k`` nearest neighbours by probing a subset of ``segments`` (``user_id, bin_id`` rows).

    The lists are exact unless ``recall`` sets a target fraction of the true neighbours to find.
    """
    search = SegmentedSearch(profiles.comparison(), segments)
    return (search.exact(k) if recall is None else search.approximate(k, recall)).toDF(
        *LIST_COLUMNS
    )


def _search_with_segment_pruning(
    profiles: Profiles, k: int, rule: SimilarityRule, unsettled: SearchInputs
) -> DataFrame | None:
    """Replace a very expensive full scan with one that prunes whole user segments. It never computes more products."""
    if rule.measure != "cosine" or rule.min_common > 1:
        return None
    limit = SCAN_PRODUCTS.of(profiles.users.sparkSession)
    extent = unsettled.extent
    if (
        extent.n_entries * extent.largest_key <= limit
        or unsettled.n_products() <= limit
    ):
        return None
    return SegmentedSearch(unsettled, cluster_users(profiles, EXACT_SEGMENTS)).exact(
        k, rule
    )


def _restrict_to_bins(
    search_inputs: SearchInputs, memberships: DataFrame, n_bins: int, bins_per_user: int
) -> SearchInputs:
    scopes = materialize_if_large(
        memberships.selectExpr("user_id AS id", "bin_id AS scope"), "bins"
    )
    extent = replace(
        search_inputs.extent, n_entries=search_inputs.extent.n_entries * bins_per_user
    )

    def assign_bins(vectors: DataFrame) -> DataFrame:
        binned = lookup(vectors, scopes, "id", "inner")
        return (
            materialize(binned, "binned")
            if extent.n_entries > SHARD_ENTRIES.of(scopes.sparkSession)
            else binned
        )

    index = assign_bins(search_inputs.index)
    queries = (
        index
        if search_inputs.queries.sameSemantics(search_inputs.index)
        else assign_bins(search_inputs.queries)
    )
    return SearchInputs(queries, index, extent, n_bins)


def build_neighbor_lists(
    search_inputs: SearchInputs, k: int = DEFAULT_K, rule: SimilarityRule = COSINE
) -> DataFrame:
    """Build neighbour lists for the query vectors by searching the index vectors."""
    return to_user_lists(nearest(search_inputs, k, rule))


def to_user_lists(search_results: DataFrame) -> DataFrame:
    """Convert the results of a user search to the ``LIST_COLUMNS`` schema."""
    return search_results.select("id", "other_ids", "scores").toDF(*LIST_COLUMNS)


def explode_neighbor_lists(lists: DataFrame) -> DataFrame:
    """Explode lists into rows with ``other_id``, a 1-based ``neighbor_rank`` and ``sim``, keeping other columns."""
    passthrough_cols = [
        name for name in lists.columns if name not in ("neighbor_ids", "sims")
    ]
    exploded = lists.selectExpr(
        *passthrough_cols, "sims", "posexplode(neighbor_ids) AS (index, other_id)"
    )
    return exploded.selectExpr(
        *passthrough_cols,
        "other_id",
        "index + 1 AS neighbor_rank",
        "sims[index] AS sim",
    )


def filter_positive_neighbors(lists: DataFrame) -> DataFrame:
    """Keep only neighbours with positive similarity. They rank first, so the result matches a positive-only search."""
    positive = lists.selectExpr(
        "user_id", "neighbor_ids", "filter(sims, sim -> sim > 0) AS sims"
    )
    return positive.selectExpr(
        "user_id", "slice(neighbor_ids, 1, size(sims)) AS neighbor_ids", "sims"
    )


def select_top_k_neighbors(candidates: DataFrame, k: int) -> DataFrame:
    """Build each user's top-``k`` neighbour list from distinct ``user_id, other_id, sim`` rows."""
    rows = candidates.selectExpr("user_id AS id", "other_id", "sim AS score")
    return pack_lists(keep_top_n(rows, k)).toDF(*LIST_COLUMNS)


def update_neighbors(
    old_rows: DataFrame, profiles: Profiles, changed: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Incrementally update exact cosine lists, given their exploded rows from before the users in ``changed`` rated.

    Similarities between unchanged users remain valid, so those users are compared only with the changed ones.
    If a previously full list now ends with a worse entry, an unlisted user may qualify, so the list is recomputed.
    """
    changed = materialize_if_large(changed.select("user_id").distinct(), "changed")
    unchanged = lookup(profiles.vectors(), changed.toDF("id"), "id", "anti")
    candidate_lists = build_neighbor_lists(
        SearchInputs(unchanged, profiles.vectors(changed), profiles.extent), k
    )
    unchanged_user_rows = old_rows.join(changed, "user_id", "anti")
    valid_rows = lookup(
        unchanged_user_rows, changed.toDF("other_id"), "other_id", "anti"
    )
    merged = materialize(
        select_top_k_neighbors(
            valid_rows.unionByName(explode_neighbor_lists(candidate_lists)), k
        ),
        "merged",
    )

    kth_neighbors = unchanged_user_rows.filter(f"neighbor_rank = {k}").join(
        merged, "user_id", "left"
    )
    sim_delta = rank_key(F.get("sims", k - 1)) - rank_key("sim")
    is_exact = (sim_delta > 0) | (
        (sim_delta == 0) & (F.get("neighbor_ids", k - 1) <= F.col("other_id"))
    )
    stale_users = materialize(
        kth_neighbors.filter(~F.coalesce(is_exact, F.lit(False)))
        .select("user_id")
        .union(changed),
        "redo",
    )
    return merged.join(stale_users, "user_id", "anti").unionByName(
        find_neighbors(profiles, k, users=stale_users)
    )


def look_up_neighbors(pairs: DataFrame, lists: DataFrame) -> DataFrame:
    """Add the ``neighbor_rank`` and ``sim`` of ``other_id`` in the user's list to ``pairs`` (null and 0 if absent)."""
    joined = lookup(pairs, lists, "user_id")
    ranked = joined.selectExpr(
        "*", "int(nullif(array_position(neighbor_ids, other_id), 0)) AS neighbor_rank"
    )
    return ranked.selectExpr(
        *pairs.columns, "neighbor_rank", "coalesce(sims[neighbor_rank - 1], 0) AS sim"
    )
