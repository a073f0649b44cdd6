"""Algorithms on the directed neighbour graph: degrees, connected components and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.joins import lookup, salt_counts, salted_join, union_all
from tastemill.operators.knn import KnnModel
from tastemill.operators.linear import solve
from tastemill.operators.neighbors import explode_neighbor_lists
from tastemill.sources.scratch import IterationScratch, materialize

# PageRank damping factor: the fraction of a user's rank propagated to their neighbours.
DAMPING = 0.85


def _build_neighbor_edges(neighbors: DataFrame) -> DataFrame:
    """Return each linked ``user_id, other_id`` pair in both directions, with ``follows`` and ``followed`` flags."""
    endpoints = F.expr("least(user_id, other_id) AS low"), F.expr(
        "greatest(user_id, other_id) AS high"
    )
    pairs = neighbors.groupBy(*endpoints).agg(
        F.expr("any(user_id < other_id) AS up"),
        F.expr("any(user_id > other_id) AS down"),
    )
    return pairs.selectExpr(
        "stack(2, low, high, up, down, high, low, down, up) AS (user_id, other_id, follows, followed)"
    )


def compute_degrees(model: KnnModel) -> DataFrame:
    """Compute each user's out-degree, in-degree and number of mutual neighbours."""
    edges = union_all(
        [
            _build_neighbor_edges(explode_neighbor_lists(model.lists)),
            model.profiles.users.select("user_id"),
        ]
    )
    return edges.groupBy("user_id").agg(
        F.expr("count_if(follows) AS n_neighbors"),
        F.expr("count_if(followed) AS n_followers"),
        F.expr("count_if(follows AND followed) AS n_mutual"),
    )


def find_communities(model: KnnModel) -> DataFrame:
    """Return each user's community id (its lowest user id) and community size.

    A community is a connected component of mutual neighbours with positive similarity.
    """
    edges = _build_neighbor_edges(
        explode_neighbor_lists(model.lists).filter("sim > 0")
    ).filter("follows AND followed")
    labels = connected_components(
        edges.selectExpr("user_id AS node", "other_id AS peer")
    ).toDF("user_id", "label")
    members = model.profiles.users.join(labels, "user_id", "left").selectExpr(
        "user_id", "coalesce(label, user_id) AS label"
    )
    members = materialize(members, "members")
    communities = members.groupBy("label").agg(
        F.expr("min(user_id) AS community_id"), F.expr("count(*) AS community_size")
    )
    return lookup(members, communities, "label").drop("label")


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` its component's ``label``. ``edges`` must contain ``node, peer`` in both directions.

    Uses randomized contraction (Bögeholz, Brand, Todor): in each round, every node merges into the node with the
    lowest hash among itself and its peers. The graph shrinks by a constant fraction in expectation, regardless of its
    diameter. Each label is the id of a node in the component.
    """
    scratch = IterationScratch(edges.sparkSession)
    contractions = []
    with scratch.next():
        edges = materialize(edges, "links")
    while not edges.isEmpty():
        candidates = edges.selectExpr("node", "explode(array(node, peer)) AS choice")
        representative = F.expr(
            f"min_by(choice, xxhash64({len(contractions)}, choice)) AS label"
        )
        contractions.append(
            materialize(candidates.groupBy("node").agg(representative), "merge")
        )
        with scratch.next():
            # Edges are symmetric, so both endpoints have the same skew and can share salt counts.
            salts = salt_counts(edges, ["node"])
            reversed_edges = salted_join(
                edges, contractions[-1], ["node"], "left", salts
            ).selectExpr("peer AS node", "label AS peer")
            contracted = salted_join(
                reversed_edges, contractions[-1], ["node"], "left", salts
            ).selectExpr("label AS node", "peer")
            edges = materialize(contracted.filter("node != peer").distinct(), "links")
    labels = contractions.pop() if contractions else edges.toDF("node", "label")
    for contraction in reversed(contractions):
        with scratch.next():
            relabelled = lookup(contraction, labels.toDF("label", "final"), "label")
            labels = materialize(
                relabelled.selectExpr("node", "coalesce(final, label) AS label"),
                "labels",
            )
    return labels


def label_components_by_min_id(
    edges: DataFrame, initial_labels: DataFrame | None = None
) -> DataFrame:
    """Return each component's lowest id as the ``label`` of every other ``node``. ``edges`` contains ``node, peer``.

    Each iteration hooks nodes to their lowest peer and compresses paths. Every component merges within two iterations,
    so a star graph of any size takes two, whereas :func:`connected_components` takes logarithmically many. Pass a
    previous result as ``initial_labels`` to update it incrementally with ``edges``.
    """
    ordered_endpoints = ("greatest(node, peer) AS node", "least(node, peer) AS peer")
    labels = initial_labels
    while True:
        if labels is not None:
            for endpoint in ("node", "peer"):
                with_root = lookup(edges, labels.toDF(endpoint, "root"), endpoint)
                edges = with_root.withColumn(
                    endpoint, F.coalesce("root", endpoint)
                ).drop("root")
        edges = materialize(
            edges.filter("node != peer").selectExpr(*ordered_endpoints), "links"
        )
        if edges.isEmpty():
            return edges.toDF("node", "label") if labels is None else labels
        parents = edges.groupBy("node").agg(F.min("peer").alias("label"))
        labels = _compress_paths(
            materialize(parents if labels is None else labels.union(parents), "hooks")
        )


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Replace each ``node``'s parent ``label`` with its root by pointer jumping, halving the depth per iteration."""
    while True:
        with_grandparent = materialize(
            lookup(forest, forest.toDF("label", "above"), "label"), "forest"
        )
        forest = with_grandparent.selectExpr("node", "coalesce(above, label) AS label")
        if with_grandparent.filter("above IS NOT NULL").isEmpty():
            return forest


def compute_pagerank(model: KnnModel) -> DataFrame:
    """Compute each user's PageRank, normalized to a mean of 1, with edges weighted by positive ``sim``.

    Dangling nodes (users with no such edges) distribute their rank uniformly. This only scales the solution,
    so their contribution is omitted from the linear system and restored by the final normalization.
    """
    with_totals = model.lists.selectExpr(
        "*", "aggregate(sims, 0D, (total, sim) -> total + greatest(sim, 0)) AS total"
    )
    edges = (
        explode_neighbor_lists(with_totals)
        .filter("sim > 0")
        .selectExpr(
            "user_id", "other_id AS to_user_id", f"{DAMPING}D * sim / total AS weight"
        )
    )
    ranks = solve(
        model.profiles.users.selectExpr("user_id", "1 AS constant"), edges, ["user_id"]
    )
    normalized_rank = F.col("value") / ranks.select(F.avg("value")).scalar()
    return ranks.select(
        "user_id", F.greatest(normalized_rank, F.lit(1 - DAMPING)).alias("influence")
    )
