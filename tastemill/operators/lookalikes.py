"""Detection of users who rated almost the same movies, using MinHash LSH with exact verification."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.crowds import FINGERPRINT_COLUMNS, fingerprint_vectors
from tastemill.operators.joins import lookup, materialize_if_large
from tastemill.operators.profiles import Profiles
from tastemill.operators.search import SearchInputs, compute_overlaps
from tastemill.operators.similarity import compare_users
from tastemill.sources.scratch import materialize

# Two users become a candidate pair if all hashes in a band match. MISS_RATE is the probability
# that a pair right at the similarity threshold matches in no band.
HASHES_PER_BAND = 6
MISS_RATE = 0.005


def find_near_duplicate_users(
    profiles: Profiles, min_sim: float = 0.8, min_items: int = 5
) -> DataFrame:
    """Find pairs ``user_id < other_id`` whose movie sets have a Jaccard ``sim`` of at least ``min_sim``.

    Users with identical sets are always paired, and only one representative per set is included in the search.
    """
    if not 0 < min_sim < 1:
        raise ValueError(f"min_sim must lie between 0 and 1, not {min_sim}")
    vectors = profiles.vectors().filter(f"size >= {min_items}")
    fingerprints = materialize_if_large(fingerprint_vectors(vectors, "key"), "prints")
    representatives = fingerprints.groupBy(*FINGERPRINT_COLUMNS).agg(
        F.expr("min(id) AS leader")
    )
    members = materialize(
        lookup(fingerprints, representatives, FINGERPRINT_COLUMNS).select(
            "leader", "id"
        ),
        "members",
    )

    distinct_sets = lookup(
        vectors, members.filter("id = leader").select("id"), "id", "semi"
    )
    candidate_pairs = compute_overlaps(
        SearchInputs.within(_compute_lsh_band_keys(distinct_sets, min_sim))
    ).selectExpr("id AS user_id", "other_id")
    self_pairs = (
        members.filter("id != leader")
        .selectExpr("leader AS user_id", "leader AS other_id")
        .distinct()
    )
    verified = compare_users(
        materialize(candidate_pairs.union(self_pairs), "suspects"), profiles
    ).filter(f"jaccard >= {min_sim}D")
    return _expand_representative_pairs(materialize(verified, "verified"), members)


def _compute_lsh_band_keys(vectors: DataFrame, min_sim: float) -> DataFrame:
    """Compute one key per user and band, in vector format. Users that share a key match on all hashes in the band."""
    n_bands = math.ceil(math.log(MISS_RATE) / math.log(1 - min_sim**HASHES_PER_BAND))
    banded = vectors.selectExpr("id", "key", f"explode(sequence(1, {n_bands})) AS band")
    minhashes_sql = ", ".join(
        f"min(xxhash64(band, {i}, key))" for i in range(HASHES_PER_BAND)
    )
    keys = banded.groupBy("id", "band").agg(F.expr(f"xxhash64({minhashes_sql}) AS key"))
    return materialize(
        keys.selectExpr("id", "key", "1D AS weight", f"{n_bands}L AS size"), "bands"
    )


def _expand_representative_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand pairs of group representatives into pairs of their group members."""
    left_expanded = materialize(
        lookup(members.toDF("user_id", "first"), pairs, "user_id", "inner"),
        "half_expanded",
    )
    expanded = lookup(
        left_expanded.repartition("first"),
        members.toDF("other_id", "second"),
        "other_id",
        "inner",
    )
    return expanded.filter("user_id != other_id OR first < second").selectExpr(
        "least(first, second) AS user_id",
        "greatest(first, second) AS other_id",
        "n_common",
        "jaccard AS sim",
    )
