"""Point-in-time rating averages, for audits and for training features without data leakage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.joins import union_all
from tastemill.operators.ranking import add_running_sums
from tastemill.operators.ratings import PAIR_KEYS, filter_valid_ratings
from tastemill.sources.scratch import materialize

_AVG_COLUMN_BY_KIND = {"known": "global_avg", "user": "user_avg", "item": "item_avg"}
_UNPIVOT_ENTITIES_EXPR = (
    "stack(3, 'known', 0L, 'user', user_id, 'item', item_id) AS (kind, entity_id)"
)


def averages_as_of(
    requests: DataFrame, history: DataFrame, new_ratings: DataFrame
) -> DataFrame:
    """Return ``n_known, global_avg, n_user, user_avg, n_item, item_avg`` as of each request's timestamp.

    Uses the valid rows of ``history``, and those of ``new_ratings`` whose ``received_at`` is before ``requested_at``.
    A missing mean falls back to the global mean, which is 0 if there are no ratings. Ratings and requests are unioned
    into per-user, per-movie and global timelines, which avoids a range join of each request to all earlier ratings.
    """
    ratings = union_all(
        filter_valid_ratings(df)
        for df in (history.select(*PAIR_KEYS, "rating"), new_ratings)
    )
    deltas = ratings.selectExpr(
        "rating", "received_at AS moment", _UNPIVOT_ENTITIES_EXPR
    ).groupBy("kind", "entity_id", "moment")
    deltas = deltas.agg(F.expr("count(*) AS n"), F.expr("sum(rating) AS stars"))
    request_events = requests.selectExpr(
        "request_id",
        *PAIR_KEYS,
        "requested_at AS moment",
        _UNPIVOT_ENTITIES_EXPR,
        "0L AS n",
        "0D AS stars",
    )
    timeline = materialize(
        union_all([deltas, request_events.filter("entity_id IS NOT NULL")]), "timeline"
    )
    order = ["moment", F.asc_nulls_last("request_id")]
    totals = add_running_sums(
        timeline, ["kind", "entity_id"], order, ["n", "stars"]
    ).filter("request_id IS NOT NULL")

    def mean_expr(kind: str) -> str:
        return f"max(try_divide(stars, n)) FILTER (WHERE kind = '{kind}')"

    agg_exprs = []
    for kind, avg_col in _AVG_COLUMN_BY_KIND.items():
        agg_exprs.append(
            f"coalesce(max(n) FILTER (WHERE kind = '{kind}'), 0) AS n_{kind}"
        )
        agg_exprs.append(
            f"coalesce({mean_expr(kind)}, {mean_expr('known')}, 0) AS {avg_col}"
        )
    return totals.groupBy("request_id", *PAIR_KEYS).agg(*map(F.expr, agg_exprs))
