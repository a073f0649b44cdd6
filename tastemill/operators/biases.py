"""User and item biases, fitted jointly by ridge regression."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.joins import lookup, materialize_if_large
from tastemill.operators.linear import solve
from tastemill.operators.profiles import Profiles
from tastemill.sources.scratch import materialize

# L2 regularisation strength: equivalent to giving every user and movie this many extra average ratings.
L2_PENALTY = 10.0


def fit_biases(profiles: Profiles, penalty: float = L2_PENALTY) -> DataFrame:
    """Return ``kind``, ``entity_id``, ``n_ratings`` and ``adjusted_avg`` (global mean plus bias) per user and movie.

    At the optimum, each bias is the sum of its ratings' residuals, minus the corresponding movie or user biases,
    divided by ``n_ratings + penalty``. This gives a single linear system over all users and movies.
    """
    mean = F.lit(profiles.global_avg)
    node_keys = ["is_user", "entity_id"]
    unpivoted = profiles.entries.selectExpr(
        "stack(2, true, user_id, item_id, false, item_id, user_id) AS (is_user, entity_id, other_id)",
        "rating",
    )
    totals = unpivoted.groupBy(*node_keys).agg(
        F.count("*").alias("n_ratings"), F.sum(F.col("rating") - mean).alias("surplus")
    )
    nodes = materialize(
        totals.withColumn("constant", F.expr(f"surplus / (n_ratings + {penalty}D)")),
        "nodes",
    )
    rater_counts = nodes.filter("NOT is_user").selectExpr(
        "entity_id AS item_id", "n_ratings AS n_raters"
    )
    to_user = f"true, user_id, false, item_id, -1 / (n_items + {penalty}D)"
    to_movie = f"false, item_id, true, user_id, -1 / (n_raters + {penalty}D)"
    edges = lookup(
        profiles.entries, materialize_if_large(rater_counts, "raters"), "item_id"
    ).selectExpr(
        f"stack(2, {to_user}, {to_movie}) AS (to_is_user, to_entity_id, is_user, entity_id, weight)"
    )
    fitted = nodes.join(solve(nodes, edges, node_keys), node_keys).withColumn(
        "adjusted_avg", mean + F.col("value")
    )
    return fitted.selectExpr(
        "if(is_user, 'user', 'item') AS kind", "entity_id", "n_ratings", "adjusted_avg"
    )
