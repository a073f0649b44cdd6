"""Find all pairs of unit vectors whose cosine similarity meets a threshold, using prefix filtering on rare keys.

Sort the keys by descending frequency, and define a vector's *cumulative norm* at a key as its L2 norm up to that key.
Two vectors have no overlap after their last common key, so by Cauchy-Schwarz their cosine is at most the product of
their cumulative norms at that key. Both norms must then be at least the threshold. A vector is therefore indexed only
from the key where its cumulative norm meets the threshold: for 0.9, the rarest fifth of its squared weight. A very
popular movie is indexed only for users who rated little else. Candidate pairs are verified on their full vectors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemill.functions.ratings import RANK_SCALE_FACTOR, rank_key
from tastemill.operators.joins import lookup
from tastemill.operators.search import (
    SearchInputs,
    overlap_similarity,
    compute_overlaps,
    compute_pair_overlaps,
)
from tastemill.sources.scratch import materialize

# Keys are bucketed into ordered bands, so that even the longest vector has only a few thousand running totals. These
# set the number of frequency classes per doubling of key frequency, and the number of hash bands per class.
CLASSES_PER_DOUBLING = 4
BANDS_PER_CLASS = 16


def find_similar_pairs(
    vectors: DataFrame, min_sim: float, min_common: int = 1
) -> DataFrame:
    """Return ``id < other_id, n_common, sim`` for pairs with at least ``min_common`` common keys and cosine >= ``min_sim``.

    The cosine is compared to nine decimal places. See ``operators.search`` for the schema of ``vectors``.
    """
    if not 1 / RANK_SCALE_FACTOR < min_sim <= 1:
        raise ValueError(f"min_sim must lie above 0 and up to 1, not {min_sim}")
    lower_bound = min_sim - 1 / RANK_SCALE_FACTOR
    candidates = compute_overlaps(
        SearchInputs.within(select_prefix_entries(vectors, lower_bound, min_common))
    ).filter(F.col("dot") >= lower_bound)
    longer_first = (
        "if(size < other_size, other_id, id) AS id",
        "if(size < other_size, id, other_id) AS other_id",
    )
    overlaps = compute_pair_overlaps(
        materialize(candidates.selectExpr(*longer_first), "candidates"), vectors
    )
    similar_pairs = overlaps.withColumn("sim", overlap_similarity("cosine")).filter(
        rank_key("sim") >= rank_key(F.lit(min_sim))
    )
    return similar_pairs.filter(F.col("n_common") >= min_common).selectExpr(
        "least(id, other_id) AS id",
        "greatest(id, other_id) AS other_id",
        "n_common",
        "sim",
    )


def select_prefix_entries(
    vectors: DataFrame, min_norm: float, min_keys: int
) -> DataFrame:
    """Materialize the entries whose cumulative norm and key count are at least ``min_norm`` and ``min_keys``.

    Each entry's ``weight`` is replaced with the cumulative norm at its band.
    """
    rarity_sql = f"-int({CLASSES_PER_DOUBLING} * log2(count(*))) * {BANDS_PER_CLASS}"
    bands = vectors.groupBy("key").agg(
        F.expr(f"{rarity_sql} + pmod(hash(key), {BANDS_PER_CLASS}) AS band")
    )
    banded = materialize(lookup(vectors, materialize(bands, "bands"), "key"), "banded")
    band_totals = banded.groupBy("id", "band").agg(
        F.expr("sum(weight * weight) AS squares"), F.expr("count(*) AS n_keys")
    )
    cumulative_window = Window.partitionBy("id").orderBy("band")
    cumulative_squares, cumulative_keys = (
        F.sum(name).over(cumulative_window) for name in ("squares", "n_keys")
    )
    cumulative_norms = band_totals.withColumns(
        {"weight": F.sqrt(cumulative_squares), "n_keys": cumulative_keys}
    )
    prefix_bands = cumulative_norms.filter(
        (F.col("weight") >= min_norm) & (F.col("n_keys") >= min_keys)
    ).drop("squares", "n_keys")
    return materialize(
        lookup(banded.drop("weight"), prefix_bands, ["id", "band"], "inner").drop(
            "band"
        ),
        "rare_parts",
    )
