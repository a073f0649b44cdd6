"""Mix sources to target weights by upsampling and downsampling, using only native Spark expressions.

A source's sampling rate is its target size divided by its actual size. Each document is emitted ``floor(rate)`` times,
plus once more if its seeded hash is below the fractional part of the rate. Sources are never collected to the driver,
so there can be any number of them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.columns import text_or_empty, split_words
from tastemill.operators.joins import lookup
from tastemill.operators.ranking import add_row_numbers
from tastemill.sources.scratch import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFunction:
    """Assign weights by source name. Unlisted sources, including null, get ``default``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_map = F.create_map(
            *(
                F.lit(item)
                for name, weight in weights.items()
                for item in (name, float(weight))
            )
        )
        return sources.withColumn(
            "weight",
            F.coalesce(weight_map[F.col("source")].cast("double"), F.lit(default)),
        )

    return add_weights


def cycling_weights(*weights: float) -> WeightFunction:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = add_row_numbers(sources, [F.asc_nulls_last("source")], "place")
        weight = F.lit([float(weight) for weight in weights])[
            F.col("place") % len(weights)
        ]
        return numbered.withColumn("weight", weight).drop("place")

    return add_weights


@dataclass(frozen=True)
class Recipe:
    """Settings for a mix of ``share`` times the corpus size, with at most ``max_repeats`` copies of each document.

    Sizes are word counts. Each target is capped at ``max_repeats`` times the source size, and the excess is
    redistributed to the other sources by weight. A source with no words or zero weight contributes nothing.
    """

    weigher: WeightFunction
    share: float = 1.0
    max_repeats: int = 3
    seed: int = 0


def plan_mix(docs: DataFrame, config: Recipe) -> DataFrame:
    """Return ``doc_id, size, source_size, target``, ``taken`` (words sampled), ``copies`` and ``source`` for each row.

    Null is treated as a regular source, and a null text has size 0. The random draw depends only on the seed, id and
    text, so reruns are deterministic and duplicate rows get the same result. Extra columns are ignored, and empty
    input returns no rows.
    """
    doc_sizes = materialize(
        docs.select("doc_id", "source", _word_count(), _uniform_hash(config)), "sizes"
    )
    plan = _with_copy_counts(doc_sizes, compute_sampling_rates(doc_sizes, config))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def sample_mix(docs: DataFrame, config: Recipe) -> DataFrame:
    """Emit each row, with all columns unchanged, the number of times given by :func:`plan_mix`."""
    rates = compute_sampling_rates(docs.select("source", _word_count()), config)
    plan = _with_copy_counts(
        docs.select(F.struct("*").alias("row"), "source", _uniform_hash(config)), rates
    )
    return plan.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select("row.*")


def compute_sampling_rates(doc_sizes: DataFrame, config: Recipe) -> DataFrame:
    """Compute ``source_size``, ``target`` and ``rate`` per ``source`` from rows of ``source, size``."""
    source_sizes = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sources"
    )
    sources = config.weigher(source_sizes).withColumn(
        "ceiling", F.col("source_size") * float(config.max_repeats)
    )
    target = F.least(
        "ceiling", F.col("weight") * _words_per_weight(sources, config.share)
    )
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return materialize(
        sources.select(
            "source", "source_size", target.alias("target"), rate.alias("rate")
        ),
        "rates",
    )


def _words_per_weight(sources: DataFrame, share: float) -> float:
    """Find the scale at which the targets ``min(ceiling, scale * weight)`` sum to the mix size or are all capped.

    Uses water-filling: the scale increases until no more sources reach their cap.
    """
    total_words, min_weight = sources.select(
        F.sum("source_size"), F.min("weight")
    ).first()
    if min_weight is not None and min_weight < 0:
        raise ValueError("weights must not be negative")
    scale = 0.0
    while True:
        is_capped = F.col("ceiling") <= F.col("weight") * scale
        capped_words, uncapped_weight = sources.select(
            F.sum(F.when(is_capped, F.col("ceiling")).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (next_scale := (share * total_words - capped_words) / uncapped_weight)
            <= scale
        ):
            return scale
        scale = next_scale


def _word_count() -> Column:
    return F.size(split_words(text_or_empty())).cast("long").alias("size")


def _uniform_hash(config: Recipe) -> Column:
    """Return a uniform value in [0, 1) from the upper 53 bits of the document's hash."""
    document_hash = F.xxhash64(
        F.lit(config.seed), F.col("doc_id").cast("long"), text_or_empty()
    )
    return (F.shiftrightunsigned(document_hash, 11) / float(2**53)).alias("draw")


def _with_copy_counts(df: DataFrame, rates: DataFrame) -> DataFrame:
    # Wrap the join key in a struct to make it null-safe: structs with null fields compare equal.
    join_key = F.struct("source")
    joined = lookup(
        df.withColumn("source_key", join_key),
        rates.withColumn("source_key", join_key).drop("source"),
        "source_key",
    )
    return joined.withColumn(
        "copies", F.expr("int(floor(rate)) + int(draw < rate - floor(rate))")
    )
