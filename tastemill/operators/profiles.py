"""User profiles: each user's latest ratings as a vector of deviations from their mean rating."""

from __future__ import annotations

from collections.abc import Sequence
from contextvars import Context, copy_context
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tastemill.functions.ratings import (
    MAX_RATING,
    ColumnOrName,
    apply_deviation,
    normalized_deviation,
    exact_mean,
    safe_divide,
)
from tastemill.operators.joins import (
    estimate_size_bytes,
    fits_broadcast,
    large_groups,
    lookup,
    materialize_if_large,
    split_by_key_match,
)
from tastemill.operators.ratings import (
    PAIR_KEYS,
    get_latest_ratings,
    filter_valid_ratings,
)
from tastemill.operators.search import SearchInputs, SizeBounds
from tastemill.session import GROUP_ROWS, core_count
from tastemill.sources.scratch import materialize

USER_COLUMNS = ("user_id", "n_items", "user_avg", "user_norm")


@dataclass(frozen=True)
class Profiles:
    """User statistics and rating vectors, the input to every similarity and neighbour method.

    ``users`` has the ``USER_COLUMNS``. ``entries`` has one row per user and rated movie, with
    ``item_id``, ``rating``, ``dev`` and ``unit_dev`` in addition to the user columns. A subset of
    profiles keeps the ``overall_mean`` of the full set.
    """

    users: DataFrame
    entries: DataFrame
    overall_mean: float | None = None
    _origin: Context = field(
        default_factory=copy_context, init=False, repr=False, compare=False
    )

    @classmethod
    def of(cls, ratings: DataFrame, recency: Sequence[str] = ("rated_at",)) -> Profiles:
        """Build profiles from each user-item pair's latest valid rating by ``recency``; ties go to the highest."""
        profile_rows = materialize(
            _build_profile_rows(filter_valid_ratings(ratings), recency), "profiles"
        )
        users = profile_rows.filter("is_first").select(*USER_COLUMNS)
        return cls.from_tables(
            materialize_if_large(users, "users"), profile_rows.drop("is_first")
        )

    @classmethod
    def of_viewings(cls, ratings: DataFrame) -> Profiles:
        """Build implicit-feedback profiles. Any valid row for a pair is enough, so timestamps are not shuffled."""
        return cls.of(
            filter_valid_ratings(ratings).select(
                *PAIR_KEYS, F.lit(MAX_RATING).alias("rating")
            ),
            recency=(),
        )

    @classmethod
    def from_tables(cls, users: DataFrame, ratings: DataFrame) -> Profiles:
        """Build profiles from their storage format: the latest ratings, denormalized with the user columns."""
        entries = ratings.withColumn("dev", normalized_deviation("rating", "user_avg"))
        return cls(
            users, entries.withColumn("unit_dev", safe_divide("dev", "user_norm"))
        )

    @classmethod
    def with_sheets(
        cls, ratings: DataFrame, sheets: DataFrame, sheet_order: Sequence[str] = ()
    ) -> Profiles:
        """Build profiles from a rating log and personal rating sheets, which take precedence over the log.

        Duplicates within a sheet resolve to the last row by the ``sheet_order`` columns, then to the highest rating.
        """
        log_ratings = ratings.selectExpr(
            *PAIR_KEYS, "rating", "rated_at", "false AS on_sheet"
        )
        sheet_ratings = sheets.selectExpr(
            *PAIR_KEYS, "rating", *sheet_order, "true AS on_sheet"
        )
        return cls.of(
            log_ratings.unionByName(sheet_ratings, allowMissingColumns=True),
            ["on_sheet", *sheet_order, "rated_at"],
        )

    @cached_property
    def _items(self) -> DataFrame:
        """Per-movie aggregates, computed in one pass. Valid for the lifetime of the profiles' scratch scope."""
        item_stats = self.entries.groupBy("item_id").agg(
            F.expr("count(*) AS n_raters"),
            F.expr("sum(rating) AS stars"),
            F.expr("max(n_items) AS longest"),
            F.expr("sum(1 / n_items) AS user_shares"),
        )
        return (
            item_stats
            if fits_broadcast(self.entries)
            else self._origin.copy().run(materialize, item_stats, "items")
        )

    @cached_property
    def _summary(self) -> Row:
        """Summary statistics used to plan downstream steps."""
        totals = self._items.selectExpr(
            "sum(n_raters) AS n_entries",
            "max(longest) AS longest",
            "max(n_raters) AS most_raters",
            "sum(user_shares) AS n_users",
            "sum(stars) / sum(n_raters) AS global_avg",
        )
        return totals.fillna(0).collect()[0]

    @property
    def global_avg(self) -> float:
        """The mean of all current ratings, or 0 if there are none."""
        return (
            self._summary.global_avg if self.overall_mean is None else self.overall_mean
        )

    @property
    def n_users(self) -> int:
        """The number of users with a current rating."""
        return round(self._summary.n_users)

    @property
    def extent(self) -> SizeBounds:
        """Size bounds for :meth:`vectors` and any subset of them."""
        return SizeBounds(
            self._summary.n_entries, self._summary.longest, self._summary.most_raters
        )

    def comparison(self, users: DataFrame | None = None) -> SearchInputs:
        """Build search inputs that compare ``users`` (all by default) against all users."""
        return SearchInputs(self.vectors(users), self.vectors(), self.extent)

    def vectors(self, users: DataFrame | None = None) -> DataFrame:
        """Return the unit vectors of ``users`` (all by default) in the search input schema."""
        entries = (
            self.entries
            if users is None
            else self._entries_of(users.select("user_id").distinct())
        )
        return entries.selectExpr(
            "user_id AS id", "item_id AS key", "unit_dev AS weight", "n_items AS size"
        )

    def _entries_of(self, selected_ids: DataFrame) -> DataFrame:
        """Filter the entries to the users in ``selected_ids``.

        Semi-joins on those ids or anti-joins on their complement, whichever is smaller, as it can often be broadcast.
        """
        if fits_broadcast(selected_ids):
            return lookup(self.entries, selected_ids, "user_id", "semi")
        selected_ids = materialize(selected_ids, "chosen")
        excluded_ids = materialize(
            self.entries.select("user_id").distinct().exceptAll(selected_ids), "others"
        )
        ids, how = min(
            (selected_ids, "semi"),
            (excluded_ids, "anti"),
            key=lambda option: estimate_size_bytes(option[0]),
        )
        return lookup(self.entries, ids, "user_id", how)

    def rater_counts(self) -> DataFrame:
        """Return ``n_raters`` for each rated movie."""
        return self._items.select("item_id", "n_raters")

    def with_user_avg(self, pairs: DataFrame) -> DataFrame:
        """Add ``user_avg`` to ``pairs``; it is null for unknown users."""
        return lookup(pairs, self.users.select("user_id", "user_avg"), "user_id")

    def prediction(self, deviation: ColumnOrName) -> Column:
        """Apply ``deviation`` to the row's ``user_avg``, falling back to the global mean for unknown users."""
        return F.coalesce(
            apply_deviation("user_avg", deviation), F.lit(self.global_avg)
        )


def _build_profile_rows(ratings: DataFrame, recency: Sequence[str]) -> DataFrame:
    """Return the latest ratings with per-user statistics, flagging one row per user as ``is_first``."""
    max_group_rows = GROUP_ROWS.of(ratings.sparkSession)
    skewed_users = (
        None
        if fits_broadcast(ratings)
        else large_groups(ratings, "user_id", max_group_rows)
    )
    if skewed_users is None or skewed_users.isEmpty():
        return _build_profiles_by_window(ratings, recency)
    skewed_ratings, regular_ratings = split_by_key_match(
        ratings, skewed_users, "user_id"
    )
    return _build_profiles_by_window(regular_ratings, recency).unionByName(
        _build_profiles_by_join(skewed_ratings, recency)
    )


def _build_profiles_by_window(ratings: DataFrame, recency: Sequence[str]) -> DataFrame:
    """Build profile rows for users whose ratings fit in one task. Deduplication, mean and norm share one shuffle."""
    partition_args = (
        [core_count(ratings.sparkSession)] if fits_broadcast(ratings) else []
    )
    latest = get_latest_ratings(
        ratings.repartition(*partition_args, "user_id"), recency=recency
    )
    user_window = Window.partitionBy("user_id")
    mean = exact_mean(
        F.avg("rating").over(user_window),
        F.min("rating").over(user_window),
        F.max("rating").over(user_window),
    )
    with_means = latest.select(
        *PAIR_KEYS,
        "rating",
        (F.col("item_id") == F.min("item_id").over(user_window)).alias("is_first"),
        F.count("*").over(user_window).alias("n_items"),
        mean.alias("user_avg"),
    )
    return with_means.withColumn(
        "user_norm",
        F.sqrt(
            F.sum(normalized_deviation("rating", "user_avg") ** 2).over(user_window)
        ),
    )


def _build_profiles_by_join(ratings: DataFrame, recency: Sequence[str]) -> DataFrame:
    """Build profile rows for histories of any length. Rows stay distributed; only partial aggregates are merged."""
    latest = materialize(
        get_latest_ratings(ratings, recency=recency).select(*PAIR_KEYS, "rating"),
        "prolific",
    )
    means = latest.groupBy("user_id").agg(
        F.min("item_id").alias("first_item"),
        F.count("*").alias("n_items"),
        exact_mean(F.avg("rating"), F.min("rating"), F.max("rating")).alias("user_avg"),
    )
    with_means = lookup(latest, means, "user_id")
    norms = with_means.groupBy("user_id").agg(
        F.sqrt(F.sum(normalized_deviation("rating", "user_avg") ** 2)).alias(
            "user_norm"
        )
    )
    return lookup(with_means, norms, "user_id", skewed_like=latest).selectExpr(
        "* EXCEPT (first_item)", "item_id = first_item AS is_first"
    )
