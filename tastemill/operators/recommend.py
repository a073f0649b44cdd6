"""Neighbour-based recommendations: top movies per user, and top users per movie.

The full catalogue is ranked for every user without a user-movie cross join. Movies that no neighbour
rated get the user's default score, so only the first few of them in catalogue order can reach the top N.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.kernels.picks import best_movies, best_viewers
from tastemill.kernels.sweep import TopKCombiner
from tastemill.operators.joins import (
    lookup,
    lookup_expanded,
    materialize_if_large,
    union_all,
)
from tastemill.operators.knn import KnnModel
from tastemill.operators.neighbors import build_neighbor_lists, explode_neighbor_lists
from tastemill.operators.profiles import Profiles
from tastemill.operators.ranking import explode_range, add_row_numbers
from tastemill.operators.rules import JACCARD
from tastemill.operators.search import SearchInputs
from tastemill.operators.tiles import partition_into_tiles
from tastemill.session import run_concurrently
from tastemill.sources.scratch import materialize

DEFAULT_TOP_N = 3
LIST_COLUMNS = ("user_id", "rec_rank", "item_id", "title", "prediction")
# Sentinel weight that tells the kernels to exclude movies the user has already seen.
EXCLUSION_WEIGHT = "double('NaN')"


def filter_titled_movies(movies: DataFrame) -> DataFrame:
    """Return the movies that have a title and can therefore be displayed."""
    return movies.filter("title IS NOT NULL").select("item_id", "title")


@dataclass(frozen=True)
class Catalogue:
    """The movies eligible for recommendation. Their zero-based ``position`` breaks score ties."""

    movies: DataFrame
    size: int

    @classmethod
    def of(
        cls, movies: DataFrame, order: Sequence[Column | str] = ("item_id",)
    ) -> Catalogue:
        """Build a catalogue of the titled movies, assigning positions by ``order``."""
        numbered = add_row_numbers(
            movies.filter("title IS NOT NULL"), order, "position"
        )
        return cls(numbered.select("position", "item_id", "title"), numbered.count())

    def positions_of(self, profiles: Profiles) -> DataFrame:
        """Return the profile entries for movies in the catalogue, with each movie's ``position``."""
        positions = self.movies.select("item_id", "position")
        return lookup(
            profiles.entries,
            positions,
            "item_id",
            "inner",
            counts=profiles.rater_counts(),
        )

    def describe(self, recs: DataFrame, is_written: bool = False) -> DataFrame:
        """Replace ``position`` with ``item_id`` and ``title``. Materialized input (``is_written``) is joined as is."""
        join = partial(lookup, how="inner") if is_written else lookup_expanded
        return join(recs, self.movies, "position").drop("position")


def recommend(
    model: KnnModel,
    catalogue: Catalogue,
    n: int = DEFAULT_TOP_N,
    *,
    users: DataFrame | None = None,
    exclude_rated: bool = True,
) -> DataFrame:
    """Return the top ``n`` movies by predicted rating for every known user, or for those in ``users``."""
    profiles = model.profiles
    known_users = model.profiles.users.withColumn("quota", F.lit(n))
    if users is None:
        recs = _select_top_movies(
            model, known_users, catalogue, n, seen=profiles if exclude_rated else None
        )
    else:
        quotas = (
            users.select("user_id")
            .distinct()
            .withColumn("quota", F.lit(min(n, catalogue.size)))
        )
        recs = _select_top_movies(
            model,
            known_users.join(quotas, "user_id", "semi"),
            catalogue,
            n,
            seen=profiles if exclude_rated else None,
        )
        recs = union_all([recs, _recommend_for_unknown_users(quotas, profiles)])
    return catalogue.describe(recs, is_written=users is None).select(*LIST_COLUMNS)


def find_guest_neighbors(guests: Profiles, community: Profiles, k: int) -> DataFrame:
    """Find each guest's ``k`` nearest neighbours in ``community``, without adding the guests to the index.

    Only community entries for movies that the guests rated affect the result.
    """
    return build_neighbor_lists(
        SearchInputs(
            guests.vectors(), community.vectors(), guests.extent | community.extent
        ),
        k,
    )


def recommend_to_guests(
    guests: Profiles, model: KnnModel, catalogue: Catalogue, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Recommend ``n`` unseen movies per guest. ``model`` holds their neighbour lists and those neighbours' profiles."""
    recs = _select_top_movies(
        model, guests.users.withColumn("quota", F.lit(n)), catalogue, n, seen=guests
    )
    return catalogue.describe(recs, is_written=True).select(*LIST_COLUMNS)


def get_request_quotas(requests: DataFrame, catalogue_size: int) -> DataFrame:
    """Return the distinct ``request_id, user_id, quota`` rows whose ``quota`` (number of movies) is positive."""
    quota_expr = f"least(coalesce(top_n, {DEFAULT_TOP_N}), {catalogue_size}L) AS quota"
    quotas = (
        requests.selectExpr("request_id", "user_id", quota_expr)
        .filter("quota > 0")
        .distinct()
    )
    return materialize_if_large(quotas, "wishes")


def recommend_for_requests(
    requests: DataFrame, model: KnnModel, catalogue: Catalogue
) -> DataFrame:
    """Return the user's ``top_n`` movies per ``request_id``, including seen ones. Retried requests are deduplicated."""
    quotas = get_request_quotas(requests, catalogue.size)
    target_users = model.profiles.users.join(
        quotas.groupBy("user_id").agg(F.max("quota").alias("quota")), "user_id"
    )
    recs = _select_top_movies(
        model,
        target_users,
        catalogue,
        max_quota=quotas.agg(F.max("quota")).collect()[0][0] or 1,
    )
    request_ranks = explode_range(quotas, "quota", "slot").selectExpr(
        "*", "int(slot + 1) AS rec_rank"
    )
    responses = [
        lookup_expanded(request_ranks, recs, ["user_id", "rec_rank"]),
        _recommend_for_unknown_users(quotas, model.profiles),
    ]
    return catalogue.describe(union_all(responses)).select("request_id", *LIST_COLUMNS)


def recommend_next_watches(
    profiles: Profiles, movies: DataFrame, n: int = 10, k: int = 50
) -> DataFrame:
    """Return the ``n`` unseen movies that each user is most likely to watch, regardless of predicted rating.

    A movie's ``score`` is the summed Jaccard similarity of those among the user's ``k`` nearest neighbours
    who watched it. Popularity breaks ties and is the fallback for users with no neighbours.
    """
    rated_movies = movies.join(profiles.rater_counts(), "item_id")
    model, catalogue = run_concurrently(
        movies.sparkSession,
        lambda: KnnModel.fit(profiles, k, JACCARD),
        lambda: Catalogue.of(rated_movies, [F.desc("n_raters"), "item_id"]),
    )
    target_users = profiles.users.withColumn("quota", F.lit(n))
    recs = _select_top_movies(
        model,
        target_users,
        catalogue,
        n,
        seen=profiles,
        by_rating=False,
        all_lists=True,
    )
    enriched = catalogue.describe(recs, is_written=True)
    return enriched.selectExpr("user_id", "rec_rank", "item_id", "prediction AS score")


def find_movie_audiences(model: KnnModel, movies: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` users by predicted rating for each titled movie.

    A user is eligible if they haven't rated the movie but one of their neighbours has.
    """
    entries = lookup(
        model.profiles.entries,
        filter_titled_movies(movies).select("item_id"),
        "item_id",
        "semi",
    )
    neighbor_lists = model.lists.join(
        model.profiles.users.select("user_id", "user_avg"), "user_id"
    )
    weights = union_all(
        [
            explode_neighbor_lists(neighbor_lists).selectExpr(
                "user_id AS id", "other_id AS key", "sim AS weight", "user_avg"
            ),
            neighbor_lists.selectExpr(
                "user_id AS id",
                "user_id AS key",
                f"{EXCLUSION_WEIGHT} AS weight",
                "user_avg",
            ),
        ]
    )
    max_entries = max(
        model.profiles.extent.n_entries, model.profiles.n_users * (model.k + 1)
    )
    deviations = entries.selectExpr("item_id AS id", "user_id AS key", "dev")
    tiles = partition_into_tiles(
        deviations, weights, at_most=max_entries, fold=TopKCombiner(n)
    )
    top_users = tiles.best_rows(partial(best_viewers, n=n), n)
    return top_users.selectExpr(
        "id AS item_id",
        "place AS audience_rank",
        "other_id AS user_id",
        "score AS prediction",
    )


def compute_exposure(
    recs: DataFrame, profiles: Profiles, movies: DataFrame
) -> DataFrame:
    """Return each titled movie's rater count, plus its appearances, rank-1 count and mean prediction in ``recs``."""
    exposure = recs.groupBy("item_id").agg(
        F.expr("count(*) AS n_lists"),
        F.expr("count_if(rec_rank = 1) AS n_first"),
        F.expr("avg(prediction) AS avg_prediction"),
    )
    rater_counts = (
        filter_titled_movies(movies)
        .select("item_id")
        .join(profiles.rater_counts(), "item_id", "left")
    )
    return rater_counts.join(exposure, "item_id", "left").fillna(
        0, ["n_raters", "n_lists", "n_first"]
    )


def _recommend_for_unknown_users(quotas: DataFrame, profiles: Profiles) -> DataFrame:
    """Return the first ``quota`` catalogue positions per cold-start request, as all movies tie at the global mean."""
    positions = explode_range(
        lookup(quotas, profiles.users.select("user_id"), "user_id", "anti"),
        "quota",
        "position",
    )
    return positions.withColumns(
        {
            "rec_rank": F.expr("int(position + 1)"),
            "prediction": F.lit(profiles.global_avg),
        }
    )


def _select_top_movies(
    model: KnnModel,
    target_users: DataFrame,
    catalogue: Catalogue,
    max_quota: int,
    *,
    seen: Profiles | None = None,
    by_rating: bool = True,
    all_lists: bool = False,
) -> DataFrame:
    """Return ``rec_rank, position, prediction`` rows for ``target_users``, which must have ``user_avg`` and ``quota``.

    To exclude the movies they rated in ``seen``, users are added as their own neighbour with ``EXCLUSION_WEIGHT``.
    Set ``all_lists`` to skip the semi-join when every user with a neighbour list is a target.
    """

    def get_deviations(profiles: Profiles, key_kind: bool) -> DataFrame:
        entries = catalogue.positions_of(profiles)
        return entries.selectExpr(
            "position AS id", f"{key_kind} AS key_kind", "user_id AS key", "dev"
        )

    user_attrs = target_users.selectExpr(
        "user_id AS id", "bigint(quota) AS quota", "user_avg"
    )
    neighbors = explode_neighbor_lists(
        model.lists if all_lists else model.lists.join(target_users, "user_id", "semi")
    )
    weights = neighbors.selectExpr(
        "user_id AS id", "false AS key_kind", "other_id AS key", "sim AS weight"
    )
    deviations = get_deviations(model.profiles, False)
    n_deviations = model.profiles.extent.n_entries
    if seen is not None:
        seen_is_separate = seen is not model.profiles
        weights = weights.union(
            user_attrs.selectExpr("id", str(seen_is_separate), "id", EXCLUSION_WEIGHT)
        )
        if seen_is_separate:
            deviations = deviations.union(get_deviations(seen, True))
            n_deviations = n_deviations + seen.extent.n_entries

    max_entries = max((seen or model.profiles).n_users * (model.k + 1), n_deviations)
    tiles = partition_into_tiles(
        weights,
        deviations,
        roster=user_attrs,
        at_most=max_entries,
        shard_by="id",
        fold=TopKCombiner(max_quota),
    )
    top_movies = tiles.best_rows(
        partial(best_movies, catalogue_size=catalogue.size, by_rating=by_rating),
        max_quota,
    )
    return materialize(
        top_movies.selectExpr(
            "id AS user_id",
            "place AS rec_rank",
            "other_id AS position",
            "score AS prediction",
        ),
        "picks",
    )
