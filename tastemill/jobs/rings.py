"""Detect rings of accounts with near-identical ratings, and keep one account per ring in the training set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.graph import label_components_by_min_id
from tastemill.operators.joins import lookup, repartition_if_small
from tastemill.operators.profiles import Profiles
from tastemill.operators.ratings import PAIR_KEYS, get_latest_ratings
from tastemill.operators.twins import UserEquivalenceClasses
from tastemill.sources.scratch import materialize
from tastemill.sources.store import publish

MIN_SIM = 0.9
MIN_COMMON = 5


def find_rings(
    profiles: Profiles, min_sim: float = MIN_SIM, min_common: int = MIN_COMMON
) -> DataFrame:
    """Return ``n_ratings, n_links, representative_id, ring_size`` and a ``quarantined`` flag for each user.

    Two users are linked if they share at least ``min_common`` movies and have a cosine similarity of at least
    ``min_sim``. A ring is a connected component of that graph. Its representative is the member with the most ratings,
    with ties broken by lowest id; the others are quarantined. Duplicate accounts are counted, not compared pairwise.
    """
    classes = UserEquivalenceClasses.by_taste(profiles)
    edges = materialize(
        classes.cosine_pairs(min_sim, min_common).toDF(
            "node", "peer", "n_common", "sim"
        ),
        "links",
    )
    adjacency = edges.selectExpr(
        "stack(2, node, peer, peer, node) AS (class_id, peer)"
    ).distinct()
    peers = lookup(
        materialize(adjacency, "ends"),
        classes.representatives().selectExpr("class_id peer", "class_size"),
        "peer",
    )
    degrees = peers.groupBy("class_id").agg(
        F.expr("sum(class_size - int(class_id = peer)) AS n_links")
    )
    components = degrees.join(
        label_components_by_min_id(edges.select("node", "peer")).toDF(
            "class_id", "ring"
        ),
        "class_id",
        "left",
    )
    components = materialize(
        components.withColumn("ring", F.coalesce("ring", "class_id")), "ringed"
    )

    users = lookup(classes.members, components, "class_id").selectExpr(
        "user_id",
        "n_items AS n_ratings",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(ring, user_id) AS ring",
    )
    users = materialize(users, "ring_members")
    rings = users.groupBy("ring").agg(
        F.expr("min_by(user_id, struct(-n_ratings, user_id)) AS representative_id"),
        F.expr("count(*) AS ring_size"),
    )
    return lookup(users, rings, "ring").selectExpr(
        "* EXCEPT (ring)", "user_id != representative_id AS quarantined"
    )


def quarantine_rings(
    ratings: DataFrame,
    cleaned_path: str,
    quarantine_path: str,
    min_sim: float = MIN_SIM,
    min_common: int = MIN_COMMON,
) -> DataFrame:
    """Split the current ratings using :func:`find_rings` and return its result. A rerun overwrites both outputs.

    Ratings from quarantined users are published to ``quarantine_path`` with their ``representative_id``, and all
    other ratings to ``cleaned_path``.
    """
    current = materialize(
        get_latest_ratings(repartition_if_small(ratings, *PAIR_KEYS)), "current"
    )
    rings = materialize(find_rings(Profiles.of(current), min_sim, min_common), "rings")
    quarantined_users = materialize(
        rings.filter("quarantined").select("user_id", "representative_id"),
        "quarantined",
    )
    publish(lookup(current, quarantined_users, "user_id", "inner"), quarantine_path)
    publish(lookup(current, quarantined_users, "user_id", "anti"), cleaned_path)
    return rings
